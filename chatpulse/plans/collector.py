"""The collector: publishes chat from live channels to the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse import scratch
from chatpulse.functions.times import utc_date
from chatpulse.operators.channels import filter_listed_channels
from chatpulse.operators.messages import (
    is_complete,
    prepare_messages,
    rejected_messages,
    repair_messages,
    valid_messages,
)
from chatpulse.sources import schemas
from chatpulse.sources.chat import ChatSource
from chatpulse.sources.chat_logs import parse_log_lines
from chatpulse.sources.directory import read_responses
from chatpulse.sources.files import read_files, write_table
from chatpulse.sources.topics import Topic
from chatpulse.sources.versioned import VersionedTable
from chatpulse.streaming.sinks import (
    AVAILABLE_NOW,
    start_parquet_sink,
    start_topic_sink,
)


def to_records(
    chat: DataFrame, responses: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Convert valid messages from listed channels to topic records, in batch or streaming."""
    return prepare_messages(
        filter_listed_channels(valid_messages(chat), responses), *passthrough_cols
    )


def start_collector(
    spark: SparkSession,
    source: ChatSource,
    directory: str | None,
    output: Topic,
    quarantine: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start two streaming queries over landed chat: one to the topic and one to the quarantine.

    The channel list is read once at startup; without a ``directory``, all channels are collected.
    Late messages are not dropped. A folder topic that restamps records uses ``received_at`` as
    their timestamp.
    """
    chat = source.read_stream(spark)
    messages = valid_messages(chat)
    if directory:
        messages = filter_listed_channels(messages, read_responses(spark, directory))
    timestamp = F.col("received_at" if output.restamps else "msg_time")
    records = prepare_messages(messages, "received_at").withColumn(
        "msg_time", timestamp
    )
    return [
        start_topic_sink(
            records.drop("received_at"), output, f"{checkpoint}/records", trigger
        ),
        start_parquet_sink(
            rejected_messages(chat), quarantine, f"{checkpoint}/quarantine", trigger
        ),
    ]


def collect_logs(
    spark: SparkSession, source: str, directory: str, output: str, quarantine: str
) -> VersionedTable:
    """Convert a table of log lines to topic records, partitioned by ``event_date``.

    Each run overwrites the date partitions it has data for, so ``source`` must contain all lines
    for those dates. Invalid lines are quarantined by landing date, with their raw text and a reason.
    """
    lines = read_files(spark, source, schemas.LOG_LINES)
    # Parsing is expensive, so checkpoint it for both outputs. Only invalid lines keep their raw text.
    chat = scratch.checkpoint(
        parse_log_lines(lines, ["channel", "content", "echo", "sent_at"]).withColumn(
            "line_text", F.when(~is_complete(), F.col("line_text"))
        )
    )

    invalid_lines = rejected_messages(chat).select(
        *lines.columns,
        F.when(F.col("corrupt"), "corrupt").otherwise(F.col("reason")).alias("reason"),
        utc_date(F.col("landed_at")).alias("landed_date"),
    )
    VersionedTable(spark, quarantine, partition_by="landed_date").upsert(
        invalid_lines, ["line_id"]
    )

    records = to_records(chat, read_responses(spark, directory), "line_id")
    table = VersionedTable(spark, output, partition_by="event_date")
    table.replace_partitions(
        records.withColumn("event_date", utc_date(F.col("msg_time")))
    )
    return table


def split_malformed(
    chat: DataFrame, output: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Split non-echo messages into new valid and quarantine tables, and return both."""
    valid = write_table(valid_messages(chat), output)
    return valid, write_table(rejected_messages(chat), quarantine)


def repair_quarantine(
    rejected: DataFrame, output: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Repair rejected messages, writing the repaired rows to one new table and the rest to another."""
    repair_results = scratch.checkpoint(repair_messages(rejected.drop("reason")))
    repaired = write_table(repair_results.filter("repaired"), output)
    return repaired, write_table(rejected_messages(repair_results), quarantine)
