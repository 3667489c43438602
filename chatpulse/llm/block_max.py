"""Exact cosine nearest-neighbour search using a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from chatpulse.llm.arrays import lengths_to_offsets, utf8_bytes

#: Term IDs in ascending order and their positive, L2-normalized weights.
SparseVector = tuple[np.ndarray, np.ndarray]

# A term is common if it occurs in more than this fraction of vectors. Does not affect results.
_COMMON_TERM_FRACTION = 1 / 16
# Relax bounds by more than the rounding error of float32 sums.
_UPPER_BOUND_SLACK = 1 + 1e-3
_QUERY_BATCH_SIZE = 128


class BlockMaxIndex:
    """Inverted index that tracks common terms' maximum weights per block of consecutive vectors.

    Vectors with the same ID in ``groups`` are deduplicated in the results, keeping the nearest.
    """

    def __init__(
        self,
        vectors: Collection[SparseVector],
        n_terms: int,
        block_size: int = 128,
        groups: np.ndarray | None = None,
    ):
        n_blocks = max(-(-len(vectors) // block_size), 1)
        self._shape = n_blocks, block_size
        self._groups = np.arange(len(vectors)) if groups is None else groups
        doc_freqs = np.zeros(n_terms, np.int64)
        for terms, _ in vectors:
            doc_freqs[terms] += 1
        is_common = doc_freqs > _COMMON_TERM_FRACTION * len(vectors)
        self._column_of = np.where(is_common, is_common.cumsum() - 1, -1).astype(
            np.int32
        )
        self._common = np.zeros((n_blocks * block_size, is_common.sum()), np.float32)
        self._number_type = np.min_scalar_type(len(vectors))
        offsets = lengths_to_offsets(np.where(is_common, 0, doc_freqs))
        posting_ids = np.zeros(offsets[-1], self._number_type)
        posting_weights = np.zeros(offsets[-1], np.float32)
        write_offsets = offsets[:-1].copy()
        for vector_id, (terms, weights) in enumerate(vectors):
            is_rare = ~is_common[terms]
            self._common[vector_id, self._column_of[terms[~is_rare]]] = weights[
                ~is_rare
            ]
            positions = write_offsets[terms[is_rare]]
            posting_ids[positions], posting_weights[positions] = (
                vector_id,
                weights[is_rare],
            )
            write_offsets[terms[is_rare]] += 1
        self._numbers = _to_binary_array(posting_ids, offsets)
        self._weights = _to_binary_array(posting_weights, offsets)
        self._maxima = self._common.reshape(*self._shape, is_common.sum()).max(axis=1)

    def nearest(self, query: SparseVector, k: int) -> list[tuple[int, float]]:
        """Return the IDs and cosine scores of the top ``k`` vectors sharing a term with ``query``.

        The short posting lists of rare terms are scored first to find initial candidates. Common
        terms are then scored only in blocks whose upper bound reaches the k-th best candidate's
        score. Ties are broken by the lower vector ID.
        """
        return next(self.nearest_to_each([query], k))

    def nearest_to_each(
        self, queries: Iterable[SparseVector], k: int
    ) -> Iterator[list[tuple[int, float]]]:
        """Yield ``nearest`` results for each query, scoring each block for a batch at a time."""
        queries = iter(queries)
        while batch := list(islice(queries, _QUERY_BATCH_SIZE)):
            yield from self._search(batch, k)

    def _search(
        self, queries: Sequence[SparseVector], k: int
    ) -> Iterator[list[tuple[int, float]]]:
        n_blocks, block_size = self._shape
        rare_scores = np.zeros((len(queries), len(self._common)), np.float32)
        common_weights = np.zeros((len(queries), self._common.shape[1]), np.float32)
        rare_bounds = np.zeros((len(queries), n_blocks))
        thresholds = np.zeros(len(queries), np.float32)
        for row, (terms, weights) in enumerate(queries):
            columns = self._column_of[terms]
            is_rare = columns < 0
            common_weights[row, columns[~is_rare]] = weights[~is_rare]
            self._add_postings(rare_scores[row], terms[is_rare], weights[is_rare])
            top_ids = self._tops(rare_scores[row])
            rare_bounds[row] = rare_scores[row, top_ids]
            top_ids = top_ids[np.argsort(-rare_bounds[row])[: 2 * k]]
            thresholds[row] = self._kth(
                top_ids, rare_scores[row], common_weights[row], k
            )

        block_mask = (rare_bounds + common_weights @ self._maxima.T).T >= thresholds
        scores = rare_scores.copy()
        for block, rows in enumerate(map(np.flatnonzero, block_mask)):
            block_slice = slice(block * block_size, (block + 1) * block_size)
            scores[rows, block_slice] += (
                common_weights[rows] @ self._common[block_slice].T
            )

        # Rescore the candidates because the rounding of a matrix product depends on its shape.
        for row in range(len(queries)):
            candidate_ids = self._finalists(scores[row], thresholds[row], k)
            neighbours = self._best(
                candidate_ids, rare_scores[row], common_weights[row], k
            )
            yield [(vector_id, min(score, 1.0)) for vector_id, score in neighbours]

    def _add_postings(
        self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        term_ids = pa.array(terms)
        posting_ids = utf8_bytes(self._numbers.take(term_ids))
        posting_weights = utf8_bytes(self._weights.take(term_ids))
        contributions = weights.astype(np.float32).repeat(
            posting_weights.lengths() // 4
        )
        contributions *= posting_weights.values.view(np.float32)
        np.add.at(scores, posting_ids.values.view(self._number_type), contributions)

    def _tops(self, scores: np.ndarray) -> np.ndarray:
        """Return the ID of the highest-scoring vector in each block."""
        return scores.reshape(self._shape).argmax(axis=1) + np.arange(
            0, len(scores), self._shape[1]
        )

    def _kth(
        self,
        vector_ids: np.ndarray,
        rare_scores: np.ndarray,
        common_weights: np.ndarray,
        k: int,
    ) -> float:
        """Return a positive lower bound on the top ``k`` scores, based on the given vectors."""
        top_k = self._best(vector_ids, rare_scores, common_weights, k)
        return (
            top_k[-1][1] / _UPPER_BOUND_SLACK
            if len(top_k) == k
            else np.finfo(np.float32).tiny
        )

    def _finalists(self, scores: np.ndarray, threshold: float, k: int) -> np.ndarray:
        """Return the ascending IDs of vectors that score near or above the k-th best group."""
        vector_ids = np.flatnonzero(scores >= threshold)
        candidate_scores = scores[vector_ids]
        top_n = 2 * k
        while top_n < len(vector_ids):
            top_indices = np.argpartition(-candidate_scores, top_n)[:top_n]
            top_indices = top_indices[np.argsort(-candidate_scores[top_indices])]
            _, first_indices = np.unique(
                self._groups[vector_ids[top_indices]], return_index=True
            )
            if len(first_indices) >= k:
                return vector_ids[
                    candidate_scores
                    >= candidate_scores[top_indices[np.sort(first_indices)[k - 1]]]
                    / _UPPER_BOUND_SLACK
                ]
            top_n *= 4
        return vector_ids

    def _best(
        self,
        vector_ids: np.ndarray,
        rare_scores: np.ndarray,
        common_weights: np.ndarray,
        k: int,
    ) -> list[tuple[int, float]]:
        scores = rare_scores[vector_ids] + np.einsum(
            "ij,j->i", self._common[vector_ids], common_weights
        )
        order = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]
        vector_ids, best_by_group = vector_ids[order], {}
        neighbours = zip(vector_ids.tolist(), scores[order].tolist())
        for group, neighbour in zip(self._groups[vector_ids].tolist(), neighbours):
            best_by_group.setdefault(group, neighbour)
        return list(best_by_group.values())[:k]


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap numeric rows in an Arrow binary array, which gathers much faster than NumPy indexing."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
