"""NumPy and Arrow helpers for processing batches of text on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_sorted_matches(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in ``query_keys`` and in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1
    )
    matched_indices = np.flatnonzero(sorted_keys[positions] == query_keys)
    return matched_indices, positions[matched_indices]


def group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct group ID with its indices in ascending order. IDs must be non-negative."""
    # Downcast because NumPy uses radix sort for small integer types.
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    return zip(
        group_ids[order[group_starts]].tolist(), np.split(order, group_starts[1:])
    )


def compress(values: np.ndarray) -> bytes:
    """Compress integers with Zstandard, byte-shuffling them first for a better ratio."""
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(byte_planes).ravel(), 1)


def decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.stack(byte_planes, axis=1).view("<i8").ravel()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of non-null strings."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def batch_slices(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield slices within ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    offsets, start = utf8_bytes(texts).offsets, 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, so release the memory Arrow would otherwise retain.
    pa.default_memory_pool().release_unused()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(texts: pa.Array, stem_bytes: int | None = None) -> RaggedArray:
    """Return a 64-bit hash of each lowercased word in each non-null text.

    Words are delimited by non-alphanumeric ASCII characters and by the spaces, punctuation and
    symbols in U+0080 to U+00BF and U+2000 to U+203F. For a word longer than ``stem_bytes``, the
    hash of its first ``stem_bytes`` bytes is emitted before the hash of the full word.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = utf8_bytes(pc.binary_join_element_wise(lowered, "", " "))
    in_word = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_offsets = np.flatnonzero(data == 0xE2)
    in_word[lead_offsets[data[lead_offsets + 1] == 0x80, None] + np.arange(3)] = False
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    if stem_bytes:
        long_words = np.flatnonzero(lengths > stem_bytes)
        starts = np.insert(starts, long_words, starts[long_words])
        lengths = np.insert(lengths, long_words, stem_bytes)
    return RaggedArray(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in eight-byte chunks.

    Most words fit in one chunk. Further chunks are mixed with their offset and added to the hash.
    """
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(tail_chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes
