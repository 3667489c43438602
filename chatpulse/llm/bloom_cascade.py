"""A cascade of Bloom filters: exact membership in a few bits per key (Larisch et al., 2017).

The first level encodes the member keys. The second encodes the first level's false positives from a
known universe, the third the member keys that are false positives of the second, and so on until
none remain. A key in the universe is a member if it passes an odd number of consecutive levels.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatpulse.llm.arrays import GOLDEN_GAMMA, mix64
from chatpulse.scratch import stage
from chatpulse.shipping import ship_library

#: Maximum size of one cascade, which is broadcast to every executor.
MAX_CASCADE_BYTES = 128 << 20

_BITS_PER_KEY = 12
_NUM_PROBES = 8


class CascadeTooLarge(ValueError):
    """Raised when a cascade would exceed its size limit."""


@dataclass(frozen=True)
class KeyShare:
    """One of ``shares`` equal hash partitions of the key space."""

    number: int = 0
    shares: int = 1

    def holds(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.shares)) == self.number

    def halves(self) -> list["KeyShare"]:
        return [
            KeyShare(self.number + offset, 2 * self.shares)
            for offset in (0, self.shares)
        ]


@dataclass(frozen=True)
class _BloomFilter:
    seed: int
    words: np.ndarray

    def admits(self, keys: pa.Array) -> np.ndarray:
        word_indices, bit_masks = _probe_positions(keys, self.seed, len(self.words))
        return (self.words[word_indices] & bit_masks != 0).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact within its universe. Other keys may be false positives."""

    levels: tuple[_BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.admits(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member

    def first_listed(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a UDF that finds the first member in an array of keys, or null if none."""
        broadcast_cascade = spark.sparkContext.broadcast(self)

        @F.arrow_udf("string")
        def find_first_member(key_lists: pa.Array) -> pa.Array:
            keys = key_lists.flatten()
            member_indices = np.flatnonzero(broadcast_cascade.value.contains(keys))
            parent_rows = key_lists.value_parent_indices().to_numpy()
            rows, first_indices = np.unique(
                parent_rows[member_indices], return_index=True
            )
            selected_indices = np.full(len(key_lists), -1)
            selected_indices[rows] = member_indices[first_indices]
            return keys.take(pa.array(selected_indices, mask=selected_indices < 0))

        return find_first_member


def build_bounded_cascades(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Iterator[tuple[KeyShare, BloomCascade]]:
    """Yield hash partitions covering all keys, each with an exact cascade of at most ``max_bytes``.

    A partition that exceeds the limit is split in two. Cascades are built lazily.
    """
    if max_bytes < 64:
        raise ValueError("max_bytes must be at least 64")
    pending = [KeyShare()]
    while pending:
        partition = pending.pop()
        predicate = partition.holds(F.col("key"))
        try:
            cascade = build_cascade(
                members.filter(predicate), universe.filter(predicate), max_bytes
            )
        except CascadeTooLarge:
            pending += partition.halves()
        else:
            yield partition, cascade


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Encode which of the non-null string ``key`` values in ``universe`` are in ``members``.

    The universe is scanned once, and only keys that pass the first level are shuffled. Cascades are
    broadcast, so ``CascadeTooLarge`` is raised before building one that would exceed ``max_bytes``.
    """
    ship_library(members.sparkSession)
    levels = []
    level_keys = members.select("key").distinct()
    candidates = level_keys.withColumn("listed", F.lit(True)).unionByName(
        universe.select("key", F.lit(False).alias("listed"))
    )
    while num_keys := level_keys.count():
        num_words = num_keys * _BITS_PER_KEY // 64 + 1
        if 8 * num_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise CascadeTooLarge(f"The cascade needs more than max_bytes={max_bytes}")
        levels.append(_build_level(level_keys, len(levels), num_words))
        positives = _filter_by_level(candidates, levels[-1])
        candidates = stage(
            positives.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        level_keys = candidates.filter(F.col("listed") == (len(levels) % 2 == 0))
    return BloomCascade(tuple(levels))


def _probe_positions(
    keys: pa.Array, seed: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and bit masks. Per-level seeds keep keys from colliding at all levels."""
    raw_keys = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, raw_keys, repeat(seed)), np.uint64, len(raw_keys)
    )
    positions = mix64(
        hashes[:, None] + np.arange(_NUM_PROBES, dtype=np.uint64) * GOLDEN_GAMMA
    ) % (64 * num_words)
    return (positions >> 6).view(np.int64), (np.uint64(1) << (positions & 63)).view(
        np.int64
    )


def _build_level(keys: DataFrame, seed: int, num_words: int) -> _BloomFilter:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, bit_masks = _probe_positions(batch["key"], seed, num_words)
            yield pa.record_batch(
                {"word": word_indices.ravel(), "bits": bit_masks.ravel()}
            )

    probes = keys.select("key").mapInArrow(compute_bit_masks, "word long, bits long")
    merged = probes.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return _BloomFilter(seed, words)


def _filter_by_level(keys: DataFrame, level: _BloomFilter) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(broadcast_level.value.admits(batch))

    return keys.filter(might_contain("key"))
