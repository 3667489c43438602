"""Joins that handle data skew, where one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from chatpulse.functions.times import floor_time
from chatpulse.scratch import checkpoint_with_metrics
from chatpulse.session import get_shuffle_partitions

#: Session config key for the maximum size of a broadcast table, in bytes.
BROADCAST_LIMIT_CONF = "spark.chatpulse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# Maximum number of counters that Spark allows in a frequent-items sketch.
_SKETCH_COUNTERS = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed or streaming ``df`` to a lookup table with few rows per key.

    ``lookup_df`` is materialized and measured unless ``table_bytes`` gives an upper bound on its
    size. If it fits the broadcast limit, it is broadcast and ``df`` is not shuffled. Otherwise both
    sides are shuffled, with hot keys salted across tasks. ``how`` is inner, left, left_semi or
    left_anti. The columns of ``df`` come first in the result.
    """
    if table_bytes is None:
        lookup_df, table_bytes = materialize_with_size(lookup_df)
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    if table_bytes <= limit:
        joined = df.join(F.broadcast(lookup_df), list(on), how)
    else:
        joined = _salted_join(df, lookup_df, on, how)
    left_cols = df.columns
    return joined.select(
        *left_cols, *(name for name in joined.columns if name not in left_cols)
    )


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its size in bytes."""
    materialized, metrics = checkpoint_with_metrics(df, size=total_bytes(df))
    return materialized, metrics["size"]


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's in-memory size in bytes."""
    row_bytes = F.lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += 8 * F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    num_salts = get_shuffle_partitions(df.sparkSession)
    if df.isStreaming:
        # Hot keys are unknown when a stream starts, so salt every key. The square root balances
        # a hot key's load per task against the replication factor of the lookup table.
        is_hot = F.lit(True)
        num_salts = math.isqrt(num_salts - 1) + 1
    else:
        is_hot = F.xxhash64(*on).isin(_hot_key_hashes(df, on, num_salts))
    salt = F.when(is_hot, F.pmod(_row_hash(df), F.lit(num_salts))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated = lookup_df.withColumn("_salt", all_salts).hint("merge")
    return (
        df.withColumn("_salt", salt).join(replicated, [*on, "_salt"], how).drop("_salt")
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that, unlike a random salt, is deterministic across task retries.

    Timestamps, offsets and numeric ids distinguish most rows without reading wide columns.
    Including the input partition id also spreads identical rows.
    """
    atomic_fields = [
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    cols = [
        f.name
        for f in atomic_fields
        if not isinstance(f.dataType, (StringType, BinaryType))
    ]
    return F.hash(F.spark_partition_id(), *cols)


def _hot_key_hashes(df: DataFrame, on: Sequence[str], num_tasks: int) -> list[int]:
    """Return the hashes of keys with more than half of an average task's rows.

    There are fewer than ``2 * num_tasks`` such keys.
    """
    num_counters = min(100 * num_tasks, _SKETCH_COUNTERS)
    top_k = F.expr(f"approx_top_k(key_hash, {2 * num_tasks}, {num_counters})")
    total, top_keys = (
        df.select(F.xxhash64(*on).alias("key_hash")).agg(F.count("*"), top_k).first()
    )
    return [key_hash for key_hash, count in top_keys if 2 * num_tasks * count > total]


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time_col: str, slice_seconds: int = 60
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key at or before its timestamp.

    Each side must be unique on key and timestamp. To avoid sorting all of a key's rows in one task,
    time is split into slices, and each slice is seeded with the last value from earlier slices.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    time_slice = floor_time(F.col(time_col), slice_seconds).alias("_slice")
    changes = history.select(
        key, time_col, time_slice, F.struct(*value_cols).alias("_value")
    )
    left_df = df.select("*", time_slice, F.lit(True).alias("_wanted"))

    end_values = changes.groupBy(key, "_slice").agg(
        F.max_by("_value", time_col).alias("_value")
    )
    earlier_slices = (
        Window.partitionBy(key)
        .orderBy(F.unix_seconds("_slice"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    start_values = (
        left_df.select(key, "_slice")
        .distinct()
        .unionByName(end_values, allowMissingColumns=True)
        .withColumn("_value", F.last("_value", ignorenulls=True).over(earlier_slices))
    )

    # Nulls sort first, so the start value leads its slice and changes precede left rows on ties.
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(time_col, "_wanted")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left_df.unionByName(changes, allowMissingColumns=True)
        .unionByName(start_values, allowMissingColumns=True)
        .withColumn("_value", F.last("_value", ignorenulls=True).over(fill_window))
        .filter("_wanted")
        .select(*df.columns, "_value.*")
    )
