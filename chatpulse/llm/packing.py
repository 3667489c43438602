"""Hierarchical multi-length packing of documents into training sequences.

Based on Wang et al., "Hierarchical Balance Packing" (2025). Documents are hash-partitioned into
pools, which also mixes the sources. Each pool is tokenised and packed within one task, so token ids
are never shuffled, and the result does not depend on the input's partitioning or order.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatpulse.llm.arrays import batch_slices
from chatpulse.llm.bpe import BpeEncoder, shared_encoder
from chatpulse.llm.documents import total_text_bytes, sanitized_text

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step": pa.int64(),
        "rank": pa.int32(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    tiers: Sequence[int] = (256, 512, 1024),
    ranks: int = 8,
    eos_id: int = 0,
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack documents into sequences of the lengths in ``tiers``, returning one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``; a null or empty text is just
    ``eos_id``. All rows are packed, including duplicates, and every token is in exactly one piece.
    ``token_ids`` holds a piece's ids as little-endian uint32 values, ``start`` is its position in
    the document and ``offset`` its position in the sequence. Only a pool's last sequence can be
    partially filled.

    A ``step`` is up to ``ranks`` sequences of the same ``tier`` and similar attention cost, one per
    ``rank`` of a data-parallel job. Sequence and step ids are unique but not consecutive.
    """
    if min(*tiers, ranks, pool_bytes) < 1:
        raise ValueError("tiers, ranks and pool_bytes must be positive")
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    tiers_desc = sorted(set(tiers), reverse=True)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for pool in _split_into_pools(
            _tokenise(batches, encoder(), eos_id), pool_bytes
        ):
            rows = []
            for tier, sequences in _pack_tiers(pool, tiers_desc):
                for step_sequences, step in zip(
                    _balanced_steps(sequences, ranks), step_ids
                ):
                    for rank, sequence in enumerate(step_sequences):
                        rows += _piece_rows(
                            sequence, next(sequence_ids), (tier, step, rank)
                        )
            yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)

    return (
        docs.select("doc_id", sanitized_text().alias("text"))
        .withColumn("order", F.xxhash64("doc_id", "text"))
        .repartition(total_text_bytes(docs) // pool_bytes + 1, "order")
        .sortWithinPartitions("order")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def _tokenise(
    batches: Iterable[pa.RecordBatch], encoder: BpeEncoder, eos_id: int
) -> Iterator[_Piece]:
    for batch in batches:
        for chunk in batch_slices(batch["text"], 4 << 20):
            tokens = encoder.encode(batch["text"][chunk])
            for index, doc_id in enumerate(batch["doc_id"][chunk].to_pylist()):
                ids = np.append(tokens.row(index), np.uint32(eos_id))
                yield _Piece(doc_id, len(ids), 0, ids)


def _split_into_pools(
    documents: Iterable[_Piece], target_tokens: int
) -> Iterator[list[_Piece]]:
    """Split documents into pools to bound task memory, even on heavily skewed partitions."""
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += document.doc_tokens
        if num_tokens >= target_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


class _PendingPieces:
    """Pieces not yet packed, indexed by length. A tier's pieces are those in its length range."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[_Piece]] = defaultdict(list)

    def add(self, piece: _Piece) -> None:
        if not self._pieces[len(piece.ids)]:
            insort(self.lengths, len(piece.ids))
        self._pieces[len(piece.ids)].append(piece)

    def take(self, capacity: int) -> _Piece:
        """Pop the longest piece within ``capacity``, or a prefix of the shortest if none fits."""
        index = max(bisect_right(self.lengths, capacity) - 1, 0)
        piece = self._pieces[self.lengths[index]].pop()
        if not self._pieces[len(piece.ids)]:
            del self.lengths[index]
        if len(piece.ids) > capacity:
            piece, remainder = piece.cut(capacity)
            self.add(remainder)
        return piece


def _pack_tiers(
    pool: list[_Piece], tiers: list[int]
) -> Iterator[tuple[int, list[list[_Piece]]]]:
    """Yield each tier with its packed sequences, longest tier first.

    Full-length windows are split off each document, and the remainder goes to the shortest tier
    that fits it. Each tier adds sequences until its pieces are packed, filling spare capacity with
    pieces from shorter tiers.
    """
    pending, sequences = _PendingPieces(), []
    for piece in pool:
        while len(piece.ids) > tiers[0]:
            window, piece = piece.cut(tiers[0])
            sequences.append([window])
        pending.add(piece)
    for tier, shorter_tier in zip(tiers, [*tiers[1:], 0]):
        while pending.lengths and pending.lengths[-1] > shorter_tier:
            sequence, capacity = [], tier
            while capacity and pending.lengths:
                sequence.append(pending.take(capacity))
                capacity -= len(sequence[-1].ids)
            sequences.append(sequence)
        yield tier, sequences
        sequences = []


def _balanced_steps(
    sequences: list[list[_Piece]], ranks: int
) -> list[list[list[_Piece]]]:
    """Group sequences by attention cost (quadratic in piece length) to avoid straggler ranks."""
    by_cost = sorted(
        sequences, key=lambda pieces: -sum(len(piece.ids) ** 2 for piece in pieces)
    )
    return [by_cost[start : start + ranks] for start in range(0, len(by_cost), ranks)]


def _piece_rows(
    sequence: list[_Piece], sequence_id: int, schedule: tuple
) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in sequence:
        yield doc_id, start, len(
            ids
        ), ids.tobytes(), doc_tokens, sequence_id, offset, *schedule
        offset += len(ids)
