"""Stateful operators on a stream of valid messages. Each uses a watermark to bound its state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.labels import sentiment_polarity

_DELIVERY_FIELDS = ("message_id", "channel", "author", "content")


def deduplicate_messages(
    messages: DataFrame, watermark_delay: str = "30 minutes"
) -> DataFrame:
    """Deduplicate messages by ID, channel, author, content and send time.

    Rows with a null ID cannot be matched and are all kept. State holds a fixed-size digest of each
    message until it is older than ``watermark_delay``; rows arriving later than that are dropped.
    """
    dedup_key = F.struct(*_DELIVERY_FIELDS, F.unix_micros("sent_at"))
    digest = F.unhex(F.sha2(F.to_json(dedup_key), 256))
    has_id = F.col("message_id").isNotNull()
    # Spark's initial watermark is the epoch, so clamp earlier times or they would always be late.
    event_time = F.greatest("sent_at", F.timestamp_millis(F.lit(1)))
    # Streaming deduplication has no map-side combine. Dropping duplicates within each Arrow batch
    # before the shuffle keeps a burst of copies of one message from skewing a single task.
    is_duplicate = F.pandas_udf(lambda digests: digests.duplicated(), "BOOLEAN")
    deduplicated_df = (
        messages.where(has_id)
        .withColumns({"_digest": digest, "_clock": event_time})
        .where(~is_duplicate.asNondeterministic()("_digest"))
        .withWatermark("_clock", watermark_delay)
        .dropDuplicates(["_clock", "_digest"])
    )
    return messages.where(~has_id).unionByName(
        deduplicated_df.select(*messages.columns)
    )


def aggregate_chatter_sessions(
    labelled_df: DataFrame,
    gap_duration: str = "5 minutes",
    watermark_delay: str = "5 seconds",
) -> DataFrame:
    """Aggregate activity and net sentiment per author, channel and closed session window."""
    return (
        labelled_df.where(F.col("author").isNotNull())
        .withWatermark("sent_at", watermark_delay)
        .groupBy("channel", "author", F.session_window("sent_at", gap_duration))
        .agg(
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
            F.count("*").alias("messages"),
            F.sum(sentiment_polarity(F.col("sentiment"))).alias("net_sentiment"),
        )
        .drop("session_window")
    )
