"""The feed job: score chat from live channels and write it in event-time order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.models import SentimentModel
from chatpulse.operators.channels import drop_unlisted_channels, filter_listed_channels
from chatpulse.operators.messages import (
    inbound_audit_line,
    audit_lines,
    drop_echoes,
    rejected_messages,
    outbound_audit_line,
    valid_messages,
)
from chatpulse.operators.ordering import EVENT_TIME_ORDER, number_rows
from chatpulse.sources.chat import ChatSource
from chatpulse.sources.directory import read_responses
from chatpulse.sources.files import write_table
from chatpulse.sources.versioned import LoadId
from chatpulse.streaming.reorder import ReorderBuffer
from chatpulse.streaming.sinks import (
    AVAILABLE_NOW,
    append_batch_once,
    start_foreach_batch,
)


def write_scores(
    spark: SparkSession, source: ChatSource, model: SentimentModel, output: str
) -> DataFrame:
    """Write all non-echo messages with the full model output as ``sentiment``."""
    return write_table(model.score(drop_echoes(source.read(spark))), output)


def write_audit(
    scored: DataFrame, output: str, processed_at: datetime | None = None
) -> DataFrame:
    """Write IN and OUT audit lines for scored messages. The processing time defaults to now."""
    timestamped = scored.filter(F.col("sent_at").isNotNull())
    lines = audit_lines(
        timestamped, inbound_audit_line(), outbound_audit_line(_clock(processed_at))
    )
    return write_table(lines, output)


def write_feed(
    spark: SparkSession,
    source: ChatSource,
    directory: str,
    model: SentimentModel,
    output: str,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Write scored chat from live channels in global event-time order, and return the feed.

    Creates ``quarantine``, ``feed`` and ``audit`` under the new folder ``output``.
    """
    chat = source.read(spark)
    write_table(rejected_messages(chat), f"{output}/quarantine")

    live_messages = filter_listed_channels(
        valid_messages(chat), read_responses(spark, directory)
    )
    # Sorting evaluates its input twice, so score afterwards to run the model only once.
    ordered = number_rows(live_messages, EVENT_TIME_ORDER, name="feed_position")
    feed = write_table(model.score(ordered), f"{output}/feed")
    write_audit(feed, f"{output}/audit", processed_at)
    return feed


def start_feed(
    spark: SparkSession,
    source: ChatSource,
    directory: str,
    model: SentimentModel,
    output: str,
    checkpoint: str,
    hold_seconds: int = 5,
    trigger: str = AVAILABLE_NOW,
    audit: str | None = None,
    quarantine: str | None = None,
    processed_at: datetime | None = None,
) -> StreamingQuery:
    """Stream landed chat, score it and append it in event-time order per channel.

    Writes an IN line to ``audit`` when a message arrives, and an OUT line when it leaves the reorder
    buffer, using ``processed_at`` or the current time. Rows without a channel or timestamp go to
    ``quarantine``. All writes are exactly-once across restarts.
    """
    buffer = ReorderBuffer(spark, checkpoint, hold_seconds)

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        if quarantine:
            append_batch_once(rejected_messages(batch), quarantine, load_id)
        incoming = valid_messages(batch)
        with buffer.release(incoming, load_id) as ready:
            released = append_batch_once(model.score(ready), output, load_id)
            if audit:
                outbound = audit_lines(
                    released, outbound_audit_line(_clock(processed_at))
                )
                append_batch_once(
                    audit_lines(incoming, inbound_audit_line()).unionByName(outbound),
                    audit,
                    load_id,
                )

    messages = drop_unlisted_channels(
        drop_echoes(source.read_stream(spark)), read_responses(spark, directory)
    )
    return start_foreach_batch(messages, write_batch, checkpoint, trigger)


def _clock(processed_at: datetime | None) -> Column:
    return F.lit(processed_at) if processed_at else F.current_timestamp()
