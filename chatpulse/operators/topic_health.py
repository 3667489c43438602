"""Topic health checks: offset gaps, consumer lag and delivery reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatpulse.functions.keys import message_key
from chatpulse.functions.labels import sum_columns
from chatpulse.operators.joins import lookup_join
from chatpulse.operators.messages import with_key_fields
from chatpulse.operators.ordering import last_per_key
from chatpulse.sources.schemas import TOPIC_PARTITION

_CONSUMER_PARTITION_KEY = ("group_name", *TOPIC_PARTITION)


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest commit per partition, even if it rewinds the offset."""
    return last_per_key(
        commits, _CONSUMER_PARTITION_KEY, ["committed_at", "commit_id"]
    ).drop("commit_id")


def filter_unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Join batch or streaming records to ``positions`` and keep those at or after ``next_offset``.

    Partitions without a position return no rows. A position may point to a missing record.
    """
    joined = lookup_join(records, positions, TOPIC_PARTITION)
    return joined.filter(F.col("msg_offset") >= F.col("next_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the backlog, in records and bytes, that each consumer group would read on restart."""
    positions = get_latest_commits(commits)
    backlog = (
        filter_unread_records(records, positions)
        .groupBy(*_CONSUMER_PARTITION_KEY)
        .agg(
            F.count("*").alias("backlog_records"),
            F.sum(F.octet_length("msg_value")).alias("backlog_bytes"),
            F.min("msg_time").alias("oldest_time"),
        )
    )
    lag = positions.join(backlog, list(_CONSUMER_PARTITION_KEY), "left")
    return lag.fillna(0, ["backlog_records", "backlog_bytes"])


def find_offset_gaps(records: DataFrame, block_bits: int = 12) -> DataFrame:
    """Return each partition's missing offset ranges, with the timestamps before and after each gap.

    To avoid sorting a whole partition, gaps are detected at three levels: between the records in
    each block of ``2 ** block_bits`` offsets, between the blocks in each group of that many blocks,
    and finally between those groups.
    """
    boundary = F.struct("msg_offset", "msg_time")
    spans = records.select(
        *TOPIC_PARTITION, boundary.alias("first"), boundary.alias("last")
    )
    block_key = (*TOPIC_PARTITION, "block")
    gaps = []
    for bits in (block_bits, 2 * block_bits):
        spans = spans.withColumn("block", F.shiftright("first.msg_offset", bits))
        gaps.append(_find_gaps_between_spans(spans, Window.partitionBy(*block_key)))
        spans = spans.groupBy(*block_key).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return reduce(
        DataFrame.unionByName,
        gaps,
        _find_gaps_between_spans(spans, Window.partitionBy(*TOPIC_PARTITION)),
    )


def _find_gaps_between_spans(spans: DataFrame, window: WindowSpec) -> DataFrame:
    lower = F.col("before.msg_offset")
    upper = F.col("first.msg_offset")
    return (
        spans.withColumn("before", F.lag("last").over(window.orderBy(upper)))
        .filter(upper - lower > 1)
        .select(
            *TOPIC_PARTITION,
            (lower + 1).alias("first_missing"),
            (upper - 1).alias("last_missing"),
            (upper - lower - 1).alias("missing"),
            F.col("before.msg_time").alias("time_before"),
            F.col("first.msg_time").alias("time_after"),
        )
    )


def reconcile_delivery(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Compare messages with the topic and count delivered, missing and surplus records per channel.

    Keys are not unique, so both sides are counted per key and value instead of being joined.
    """
    expected = messages.select(
        "channel",
        message_key(F.col("channel"), F.col("sent_at")).cast("binary").alias("msg_key"),
        F.col("content").cast("binary").alias("msg_value"),
        F.lit(False).alias("in_topic"),
    )
    published = (
        with_key_fields(records)
        .filter("key_ok")
        .select("channel", "msg_key", "msg_value", F.lit(True).alias("in_topic"))
    )
    return (
        expected.unionByName(published)
        .groupBy("channel", "msg_key", "msg_value")
        .agg(
            F.count_if(~F.col("in_topic")).alias("expected"),
            F.count_if("in_topic").alias("published"),
        )
        .withColumn("delivered", F.least("expected", "published"))
        .groupBy("channel")
        .agg(*sum_columns("expected", "published", "delivered"))
        .withColumns(
            {
                "missing": F.col("expected") - F.col("delivered"),
                "surplus": F.col("published") - F.col("delivered"),
            }
        )
    )
