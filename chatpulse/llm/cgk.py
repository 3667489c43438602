"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The embedding of Chakraborty, Goldenberg and Koucky (2016) is a random walk over a sequence. Each
step emits the current word, then advances or stays based on a hash of the step and the word. Two
walks misaligned by an edit drift until they resynchronize, so edit distance becomes Hamming
distance, for which sampling a few positions is a locality-sensitive hash (Zhang and Zhang, 2017).
"""

import numpy as np

from chatpulse.llm.arrays import GOLDEN_GAMMA, mix64

#: The value a walk emits past the end of its sequence.
PADDING = np.uint64(0)

_KEYS_PER_WALK = 8
_POSITIONS_PER_KEY = 4
_TRIALS = 300


class WindowHasher:
    """Hashes windows of ``size`` words by sampling independent embeddings several times each."""

    def __init__(self, size: int, num_walks: int, seed: int):
        rng = np.random.default_rng([seed, size])
        self.size, self.walks = size, num_walks
        # A walk advances on every second step on average, so it takes 2 * size steps.
        self._coins = rng.integers(0, 1 << 32, (2 * size, num_walks, 1), np.uint32) | 1
        self._places = rng.integers(
            0, 2 * size, (_POSITIONS_PER_KEY, _KEYS_PER_WALK, num_walks)
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the low 32 bits of the word emitted at each step, for each walk and window."""
        words = np.full((len(windows), self.size + 1), PADDING, np.uint32)
        words[:, :-1] = windows
        positions = np.tile(np.arange(len(windows)) * (self.size + 1), (self.walks, 1))
        embeddings = np.empty((len(self._coins), *positions.shape), np.uint32)
        for multipliers, current in zip(self._coins, embeddings):
            words.take(positions, out=current, mode="clip")
            # Padding always hashes to 0, so a walk never advances past it.
            positions += current * multipliers >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window. Each column uses a different hash function."""
        embeddings = self.embed(windows)
        keys = mix64(np.arange(1, _KEYS_PER_WALK * self.walks + 1, dtype=np.uint64))
        keys = keys.astype(np.uint32).reshape(_KEYS_PER_WALK, self.walks, 1)
        for steps in self._places:
            keys = (
                keys * np.uint32(GOLDEN_GAMMA >> 32)
                + embeddings[steps, np.arange(self.walks)]
            )
        return keys.reshape(_KEYS_PER_WALK * self.walks, len(windows)).T


def hasher_for_recall(
    size: int, max_edits: int, recall: float, seed: int
) -> WindowHasher:
    """Return a hasher with enough walks for ``recall`` on simulated copies with ``max_edits``."""
    rng = np.random.default_rng([seed, size, max_edits])
    texts = rng.integers(1, 1 << 64, (_TRIALS, size + max_edits + 1), np.uint64)
    originals = texts[:, :size]
    positions = np.arange(texts.shape[1])
    for _ in range(max_edits):
        edit_position = rng.integers(0, size, (_TRIALS, 1))
        # Shift the suffix left for a deletion, right for an insertion, or not for a substitution.
        shift = rng.integers(-1, 2, (_TRIALS, 1))
        source_indices = np.clip(
            positions + shift * (positions >= edit_position), 0, positions[-1]
        )
        new_words = rng.integers(1, 1 << 64, (_TRIALS, 1), np.uint64)
        shifted = np.take_along_axis(texts, source_indices, axis=1)
        texts = np.where((positions == edit_position) & (shift < 1), new_words, shifted)
    num_walks = 1 + 4 * max_edits
    while True:
        hasher = WindowHasher(size, num_walks, seed)
        if (hasher.keys(originals) == hasher.keys(texts[:, :size])).any(
            axis=1
        ).mean() >= recall:
            return hasher
        num_walks += 1 + num_walks // 2
