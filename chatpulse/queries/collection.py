"""Queries that ingest raw chat into the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators import channels, messages
from chatpulse.plans import archive, collector
from chatpulse.queries import inputs
from chatpulse.queries.inputs import MESSAGE_COLUMNS
from chatpulse.queries.outputs import run_to_table
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.chat_logs import parse_log_lines
from chatpulse.sources.tables import read_table, stream_table, table_path
from chatpulse.sources.topics import FolderTopic
from chatpulse.streaming.sinks import await_queries


def read_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat as a stream with its declared schema, and write every row exactly once."""
    chat = run_to_table(stream_table(spark, data_dir, "chat_messages"), "chat")
    return chat.select(*MESSAGE_COLUMNS, "received_at", "echo", "is_first")


def read_chat_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON log lines into typed columns, flagging corrupt lines instead of failing."""
    return parse_log_lines(read_table(spark, data_dir, "chat_log_lines")).select(
        "line_id",
        "corrupt",
        "message_id",
        "channel",
        "author",
        "content",
        "echo",
        "is_first",
        F.col("tags")["badges"].alias("badges"),
        F.col("hype_chat_data")["amount"].alias("paid_amount"),
        "sent_at",
    )


def drop_echoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out messages sent by the collector itself."""
    chat = read_table(spark, data_dir, "chat_messages")
    return messages.drop_echoes(chat).select(*MESSAGE_COLUMNS)


def live_channel_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a collector receives if it never refreshes its startup channel list."""
    chat = messages.drop_echoes(read_table(spark, data_dir, "chat_messages"))
    first_poll = channels.startup_responses(
        read_table(spark, data_dir, "directory_responses")
    )
    return channels.filter_listed_channels(chat, first_poll).select(*MESSAGE_COLUMNS)


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split chat into valid and quarantined messages, and return the quarantined ones."""
    scratch_dir = new_scratch_path(spark, "split")
    chat = read_table(spark, data_dir, "chat_messages")
    _, quarantined = collector.split_malformed(
        chat, f"{scratch_dir}/valid", f"{scratch_dir}/quarantine"
    )
    return quarantined.select(*MESSAGE_COLUMNS, "received_at", "reason")


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to recover the channel or timestamp of rejected messages, flagging those repaired."""
    scratch_dir = new_scratch_path(spark, "repair")
    rejected = messages.rejected_messages(read_table(spark, data_dir, "chat_messages"))
    repaired, unrepaired = collector.repair_quarantine(
        rejected, f"{scratch_dir}/repaired", f"{scratch_dir}/quarantine"
    )
    return repaired.unionByName(unrepaired.drop("reason")).select(
        "message_id", "channel", "sent_at", "content", "received_at", "repaired"
    )


def prepare_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the key, text and epoch-millisecond timestamp to publish for each valid message."""
    return messages.prepare_messages(inputs.messages(spark, data_dir)).drop("msg_time")


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid message to a topic in batch, and read the records back."""
    topic = FolderTopic(new_scratch_path(spark, "messages"))
    topic.write(messages.prepare_messages(inputs.messages(spark, data_dir)))
    return _format_records(topic.read(spark))


def ingest_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming collector, and return the records that it published."""
    scratch_dir = new_scratch_path(spark, "collector")
    topic = FolderTopic(f"{scratch_dir}/messages")
    queries = collector.start_collector(
        spark,
        source=inputs.chat_source(data_dir),
        directory=table_path(data_dir, "directory_responses"),
        output=topic,
        quarantine=f"{scratch_dir}/quarantine",
        checkpoint=f"{scratch_dir}/checkpoint",
    )
    await_queries(*queries)
    return _format_records(topic.read(spark))


def ingest_chat_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector over raw log lines, and return its date-partitioned output."""
    scratch_dir = new_scratch_path(spark, "log-collector")
    table = collector.collect_logs(
        spark,
        source=table_path(data_dir, "chat_log_lines"),
        directory=table_path(data_dir, "directory_responses"),
        output=f"{scratch_dir}/records",
        quarantine=f"{scratch_dir}/quarantine",
    )
    return table.read().select(
        "line_id", "event_date", "channel", "msg_key", "msg_value", "timestamp_ms"
    )


def collector_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count echo, quarantined, unlisted and published rows per arrival hour."""
    chat = read_table(spark, data_dir, "chat_messages")
    return channels.hourly_collector_outcomes(
        chat, read_table(spark, data_dir, "directory_responses")
    )


def merge_chat_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the chat, upsert the log lines into it, and return one row per message id."""
    scratch_dir = new_scratch_path(spark, "archive")
    chat = read_table(spark, data_dir, "chat_messages")
    lines = read_table(spark, data_dir, "chat_log_lines")
    archive.start_archive(chat, f"{scratch_dir}/archive", f"{scratch_dir}/quarantine")
    merged = archive.merge_into_archive(
        lines, f"{scratch_dir}/archive", f"{scratch_dir}/quarantine"
    )
    return merged.read().select(*MESSAGE_COLUMNS, "merge_action")


def _format_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        F.unix_millis("msg_time").alias("timestamp_ms"),
    )
