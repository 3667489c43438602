"""Clean chat messages and convert them to and from topic records, in batch or streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.keys import (
    parse_key_millis,
    message_key,
    parse_message_key,
    time_from_millis,
)
from chatpulse.functions.once import with_column_no_inline
from chatpulse.functions.text import lenient_text
from chatpulse.functions.times import utc_text_with_micros

# Raw IRC line format: optional tags, sender, command and channel.
_RAW_LINE_CHANNEL_PATTERN = r"\A(?:@[^ ]* )?:[^ ]* PRIVMSG #([^ ]+)"

_NOT_AFTER_EPOCH = "time_not_after_epoch"


def is_complete() -> Column:
    """Return whether a message has the channel and timestamp required for a topic record."""
    return F.col("channel").isNotNull() & F.col("sent_at").isNotNull()


def drop_echoes(chat: DataFrame) -> DataFrame:
    """Drop messages sent by the collector itself. Rows with a null ``echo`` flag are kept."""
    return chat.filter(F.col("echo").isNull() | ~F.col("echo"))


def valid_messages(chat: DataFrame) -> DataFrame:
    """Return non-echo messages that have both a channel and a timestamp."""
    return drop_echoes(chat).filter(is_complete())


def rejected_messages(chat: DataFrame) -> DataFrame:
    """Return non-echo messages missing a channel or timestamp, with a rejection ``reason``."""
    reason = F.when(F.col("channel").isNull(), "missing_channel").otherwise(
        "missing_timestamp"
    )
    return drop_echoes(chat).filter(~is_complete()).withColumn("reason", reason)


def split_for_watermark(chat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split chat into messages valid for a watermarked stream and rejects with a ``reason``.

    Spark's initial watermark is the epoch, so it would silently drop messages at or before it.
    """
    messages = valid_messages(chat)
    is_after_epoch = F.unix_micros("sent_at") > 0
    too_early = messages.filter(~is_after_epoch).withColumn(
        "reason", F.lit(_NOT_AFTER_EPOCH)
    )
    return messages.filter(is_after_epoch), rejected_messages(chat).unionByName(
        too_early
    )


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Fill a missing channel from the raw line and a missing timestamp from the tags.

    The ``repaired`` flag is true if the message has both afterwards.
    """
    channel = F.nullif(
        F.regexp_extract("raw_data", _RAW_LINE_CHANNEL_PATTERN, 1), F.lit("")
    )
    sent_at = time_from_millis(F.col("tags")["sent-ts"])
    return rejected.withColumns(
        {
            "channel": F.coalesce("channel", channel),
            "sent_at": F.coalesce("sent_at", sent_at),
        }
    ).withColumn("repaired", is_complete())


def prepare_messages(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert valid messages to topic records, timestamped with event time in milliseconds."""
    millis = F.unix_millis("sent_at")
    return messages.select(
        *passthrough_cols,
        "channel",
        message_key(F.col("channel"), F.col("sent_at")).alias("msg_key"),
        F.col("content").alias("msg_value"),
        millis.alias("timestamp_ms"),
        F.timestamp_millis(millis).alias("msg_time"),
    )


def with_text(records: DataFrame) -> DataFrame:
    """Decode each record's value into ``msg_text``, tolerating invalid bytes."""
    return records.withColumn("msg_text", lenient_text(F.col("msg_value")))


def with_key_fields(records: DataFrame) -> DataFrame:
    """Parse each record's key into ``channel`` and ``event_time``, and add a ``key_ok`` flag.

    For a malformed key, the channel is null and the event time falls back to the record timestamp.
    """
    key = F.col("_key")
    fields = {
        "key_ok": key.isNotNull(),
        "channel": key["channel"],
        "event_time": F.coalesce(key["time"], "msg_time"),
    }
    parsed = with_column_no_inline(records, "_key", parse_message_key(F.col("msg_key")))
    return parsed.withColumns(fields).drop("_key")


def with_key_time(records: DataFrame, max_lead_seconds: int) -> DataFrame:
    """Add the timestamp from each record's key as ``sent_at``, or a rejection ``reason``.

    A single far-future timestamp would advance the watermark and permanently close every window,
    so the key's time may be at most ``max_lead_seconds`` ahead of the record timestamp. Keys
    without a time fall back to the record timestamp.
    """
    record_ms = F.unix_millis("msg_time")
    event_ms = F.col("_millis")
    parsed_ms = F.coalesce(
        parse_key_millis(F.col("msg_key"), F.col("msg_time")), record_ms
    )
    is_ahead = event_ms > record_ms + 1000 * max_lead_seconds
    reason = F.when(event_ms <= 0, _NOT_AFTER_EPOCH).when(
        is_ahead, "time_ahead_of_stamp"
    )
    fields = {
        "sent_at": F.when(reason.isNull(), F.timestamp_millis(event_ms)),
        "reason": reason,
    }
    return (
        with_column_no_inline(records, "_millis", parsed_ms)
        .withColumns(fields)
        .drop("_millis")
    )


def with_stamp_time(records: DataFrame) -> DataFrame:
    """Add the record timestamp as ``sent_at``, and a ``reason`` if a watermark would drop it."""
    reason = F.when(F.unix_micros("msg_time") < 0, _NOT_AFTER_EPOCH)
    return records.withColumns({"sent_at": F.col("msg_time"), "reason": reason})


def inbound_audit_line() -> Column:
    """Build the ``direction`` and ``log_line`` audit struct for a received message."""
    return _audit_line("IN", F.col("received_at"))


def outbound_audit_line(processed_at: Column) -> Column:
    """Build the ``direction`` and ``log_line`` audit struct for a scored message and its label."""
    return _audit_line("OUT", processed_at, SENTIMENT=F.col("sentiment.label"))


def audit_lines(messages: DataFrame, *lines: Column) -> DataFrame:
    """Explode each message into one audit row per entry in ``lines``."""
    id_cols = ("channel", "message_id", "sent_at")
    exploded = messages.select(*id_cols, F.inline(F.array(*lines)))
    return exploded.select("direction", *id_cols, "log_line")


def _audit_line(direction: str, logged_at: Column, **extra_fields: Column) -> Column:
    fields = {
        "CHAT_TIME_STAMP": utc_text_with_micros(F.col("sent_at")),
        "CURRENT_TIME_STAMP": utc_text_with_micros(logged_at),
        "AUTHOR": F.col("author"),
        "CONTENT": F.col("content"),
        "ID": F.col("message_id"),
        **extra_fields,
    }
    parts = [
        F.concat(F.lit(f" {name}: "), F.coalesce(value, F.lit("None")))
        for name, value in fields.items()
    ]
    line = F.concat(F.lit(f"{direction}:"), *parts)
    return F.struct(F.lit(direction).alias("direction"), line.alias("log_line"))
