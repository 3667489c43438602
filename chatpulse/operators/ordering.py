"""Row numbering and first/last row selection, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.operators.joins import lookup_join
from chatpulse.scratch import checkpoint

# Oldest first. The remaining columns are tie-breakers that make the order deterministic.
EVENT_TIME_ORDER = ("sent_at", "message_id", "channel", "author", "content")

_COPIES_PER_RUN = 100_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number rows consecutively from 1 within each non-null ``by`` group, ascending, nulls last.

    Rows are sorted into evenly sized range partitions. A row's number is its position in its range
    plus the size of the earlier ranges, so the only window runs over one row per group and range.
    """
    sorted_df = checkpoint(range_partition_and_sort(df, [*by, *order_by]))
    offsets = with_row_offsets(compute_range_sizes(sorted_df, by), by).select(
        *by, "_range", "_shift"
    )
    joined = lookup_join(sorted_df, offsets, [*by, "_range"])
    return joined.select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition id ``_range`` and the row id ``_row``.

    ``_row`` is consecutive within a partition. Materialize the result before using it.
    """
    sort_keys = [F.asc_nulls_last(column) for column in order_by]
    # Including the input partition id lets large sets of identical rows span several ranges.
    return (
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_range")
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def compute_range_sizes(sorted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``size`` and ``first_row`` of each group within each range partition."""
    return sorted_df.groupBy(*by, "_range").agg(
        F.count("*").alias("size"), F.min("_row").alias("first_row")
    )


def with_row_offsets(range_sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``_shift``, the offset that converts ``_row`` to a row number within its group."""
    rows_before = F.sum("size").over(Window.partitionBy(*by).orderBy("_range")) - F.col(
        "size"
    )
    return range_sizes.withColumn("_shift", rows_before + 1 - F.col("first_row"))


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index to duplicate rows, without sorting them in one task.

    Duplicates are counted, then exploded back into rows in chunks of bounded size.
    """
    last_index = F.col("_copies") - 1
    chunk_start = F.col("_first")
    chunk_indices = F.sequence(
        chunk_start, F.least(last_index, chunk_start + _COPIES_PER_RUN - 1)
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN))),
        )
        .repartition(*df.columns, chunk_start)
        .withColumn("copy", F.explode(chunk_indices))
        .drop("_copies", "_first")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key (ascending, nulls last), using map-side partial aggregation."""
    sort_keys = [
        col for name in order_by for col in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return _select_per_key(df, keys, F.min(F.struct(*sort_keys, *other_cols)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key (ascending, nulls first), using map-side partial aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return _select_per_key(df, keys, F.max(F.struct(*order_by, *other_cols)))


def _select_per_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    selected = df.groupBy(*keys).agg(agg_expr.alias("_picked"))
    return selected.select(*keys, "_picked.*").select(*df.columns)
