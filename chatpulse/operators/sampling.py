"""Exact-size stratified sampling for groups too large to sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.draws import DEFAULT_SEED, fast_draw
from chatpulse.operators.joins import lookup_join
from chatpulse.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 8


def sample_groups(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    one_in: int,
    seed: int = DEFAULT_SEED,
    lots: int | None = None,
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each group's ``n`` rows, and add ``group_size``.

    Rows are hashed into ``lots`` buckets by ``id_cols``, which must be a unique key. Bucket counts
    determine how many whole buckets fit in the sample and how many rows to take from the next one.
    The default keeps each bucket much smaller than a task's share, even for the largest group.
    """
    lots = lots or _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    # Buckets are hash ranges, so the lowest hashes are sampled regardless of the bucket count.
    hashed = df.withColumn("_draw", fast_draw(seed, "sample", *id_cols))
    bucketed = hashed.withColumn("_lot", F.floor(F.col("_draw") * (lots / 2**64)))
    group_window = Window.partitionBy(group_col)
    size = F.sum("count").over(group_window)
    rows_before = F.sum("count").over(group_window.orderBy("_lot")) - F.col("count")
    cutoffs = (
        bucketed.groupBy(group_col, "_lot")
        .count()
        .withColumns(
            {"group_size": size, "_places": F.ceil(size / one_in) - rows_before}
        )
        .filter(F.col("_places").between(1, F.col("count")))
        .select(group_col, "group_size", "_places", F.col("_lot").alias("_last_lot"))
    )
    rank = F.row_number().over(
        Window.partitionBy(group_col, "_lot").orderBy("_draw", *id_cols)
    )
    return (
        lookup_join(bucketed, cutoffs, [group_col])
        .filter(F.col("_lot") <= F.col("_last_lot"))
        .withColumn("_place", rank)
        .filter(
            (F.col("_lot") < F.col("_last_lot")) | (F.col("_place") <= F.col("_places"))
        )
        .select(*df.columns, "group_size")
    )
