"""Partition rows into shards, minimizing the size of the largest shard.

Groups of rows that must stay together are ordered deterministically and split into contiguous
shards. The minimum shard capacity is found by binary search with a greedy feasibility check. The
search never collects all groups: it works on the total sizes of ranges of groups, and Spark
subdivides only the ranges that contain a shard boundary.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.arrays import lengths_to_offsets
from chatpulse.llm.documents import row_struct
from chatpulse.operators.ordering import number_rows
from chatpulse.scratch import stage, stage_with_metrics
from chatpulse.sources.files import write_table

_POSITION_BITS = 62


class _Ranges(NamedTuple):
    """Consecutive ranges of groups: first and last positions, and cumulative size before each."""

    firsts: np.ndarray
    lasts: np.ndarray
    before: np.ndarray


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    sort_key: Column,
    shards: int,
    fan_out: int = 256,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its zero-based index within the shard.

    Rows with the same ``group_key``, including null, share a shard and are ordered by ``sort_key``.
    Groups at least as large as the average shard come first and get dedicated shards, so the rest
    stay balanced. The remaining groups are ordered by ``group_position``. With few groups, trailing
    shards may be empty. A ``size`` that is null or below 1 is treated as 1. Existing ``shard`` and
    ``slot`` columns are overwritten.

    Each search pass scans one row per group and collects at most ``fan_out`` additional sums per
    shard. The number of passes is logarithmic in the number of groups.
    """
    if shards < 1 or fan_out < 2:
        raise ValueError("shards must be at least 1, and fan_out at least 2")
    positioned_df = stage(
        df.select(
            row_struct(df),
            group_position(group_key).alias("position"),
            sort_key.alias("order"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        )
    )
    group_sizes = positioned_df.groupBy("position").agg(F.sum("size").alias("size"))
    group_sizes, metrics = stage_with_metrics(group_sizes, total=F.sum("size"))
    oversized = _find_oversized_groups(group_sizes, metrics["total"], shards)
    boundaries = _find_minimax_boundaries(
        group_sizes.filter(~F.col("position").isin(oversized)),
        shards - len(oversized),
        fan_out,
    )

    dedicated_shard = (
        F.array_position(F.lit(oversized).cast("array<long>"), F.col("position")) - 1
    )
    shard = F.when(dedicated_shard >= 0, dedicated_shard).otherwise(
        len(oversized) + bucketize("position", boundaries)
    )
    sharded_df = positioned_df.withColumn("shard", shard.cast("int"))
    numbered_df = number_rows(
        sharded_df, ["position", "order"], by=["shard"], name="number"
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet files partitioned by shard, with file names that sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_df, path, ["shard"])


def group_position(group_key: Column) -> Column:
    """Hash a group key to its sort position, which also randomizes the order of the groups."""
    return F.shiftrightunsigned(F.xxhash64(group_key), 64 - _POSITION_BITS)


def bucketize(value: Column | str, edges: Sequence[int]) -> Column:
    """Return a non-null integer's bucket index: the number of sorted ``edges`` at or below it."""
    edge_array = np.array(edges, np.int64)

    @F.arrow_udf("long")
    def bucketize_udf(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edge_array, values.to_numpy(), "right"))

    return bucketize_udf(value)


def _find_oversized_groups(
    group_sizes: DataFrame, total_size: int, shards: int
) -> list[int]:
    oversized = []
    for position, size in group_sizes.orderBy(F.desc("size"), "position").take(
        shards - 1
    ):
        if size * (shards - len(oversized)) < total_size:
            break
        oversized.append(position)
        total_size -= size
    return oversized


def _find_minimax_boundaries(
    group_sizes: DataFrame, shards: int, fan_out: int
) -> list[int]:
    """Return the start position of each shard after the first.

    Relaxing the problem so that a multi-group range can be split anywhere gives a lower bound on
    the capacity. Once all boundaries fall between groups, that bound is feasible and thus optimal.
    """
    edges = _split_range(0, (1 << _POSITION_BITS) - 1, fan_out * shards)
    while True:
        ranges = _measure_ranges(group_sizes, edges)
        capacities = range(int(ranges.before[-1]) + 1)
        min_capacity = bisect_left(
            capacities,
            True,
            key=lambda c: _fill_shards_greedily(ranges, c, shards) is not None,
        )
        boundaries = _fill_shards_greedily(ranges, min_capacity, shards)
        ranges_to_split = {
            index for index, offset in boundaries if offset != ranges.before[index]
        }
        if not ranges_to_split:
            return [ranges.firsts[index] for index, _ in boundaries]
        refined_edges = [
            _split_range(ranges.firsts[i], ranges.lasts[i], fan_out)
            for i in ranges_to_split
        ]
        edges = np.unique(np.concatenate([ranges.firsts, *refined_edges]))


def _split_range(first: int, last: int, n_parts: int) -> np.ndarray:
    return np.array(range(first, last + 1, (last - first) // n_parts + 1), np.int64)


def _measure_ranges(group_sizes: DataFrame, edges: np.ndarray) -> _Ranges:
    range_stats = group_sizes.groupBy(bucketize("position", edges).alias("range")).agg(
        F.min("position"), F.max("position"), F.sum("size")
    )
    _, firsts, lasts, sizes = (
        column.to_numpy() for column in range_stats.toArrow().sort_by("range").columns
    )
    return _Ranges(firsts, lasts, lengths_to_offsets(sizes))


def _fill_shards_greedily(
    ranges: _Ranges, capacity: int, shards: int
) -> list[tuple[int, int]] | None:
    """Return each shard boundary as (range index, cumulative size), or None if rows do not fit."""
    boundaries, offset = [], 0
    for _ in range(shards):
        offset += capacity
        if offset >= ranges.before[-1]:
            return boundaries
        index = int(ranges.before.searchsorted(offset, "right")) - 1
        if ranges.firsts[index] == ranges.lasts[index]:
            offset = int(ranges.before[index])
        boundaries.append((index, offset))
    return None
