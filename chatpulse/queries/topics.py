"""Queries that read the message topic and check its health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.text import lenient_text
from chatpulse.operators import messages, topic_health
from chatpulse.plans.consumer import POSITIONS_SCHEMA, ReaderGroup, collect_offsets
from chatpulse.queries import inputs
from chatpulse.queries.outputs import run_to_table
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.files import create_literal_table
from chatpulse.sources.schemas import RECORD_ID
from chatpulse.sources.tables import read_table
from chatpulse.sources.topics import Offsets

DECIDER_GROUP = "decider"


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire message topic to a table, writing each record once with its metadata."""
    records = run_to_table(inputs.message_topic(data_dir).read_stream(spark), "topic")
    decoded_cols = {
        name: lenient_text(F.col(name)) for name in ("msg_key", "msg_value")
    }
    return records.withColumns(decoded_cols)


def resume_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume streaming from the committed offsets of the decision job's consumer group."""
    topic = inputs.message_topic(data_dir).starting_at(
        _get_committed_offsets(spark, data_dir, DECIDER_GROUP)
    )
    backlog = messages.with_text(topic.read_stream(spark))
    return run_to_table(backlog.select(*RECORD_ID, "msg_time", "msg_text"), "resumed")


def consume_and_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume each group's backlog from its last commit and return the new committed offsets."""
    scratch_dir = new_scratch_path(spark, "readers")
    positions = create_literal_table(spark, [], POSITIONS_SCHEMA)
    group_names = (
        read_table(spark, data_dir, "offset_commits").select("group_name").distinct()
    )
    for (name,) in group_names.collect():
        group = ReaderGroup(spark, scratch_dir, name)
        group.consume(
            inputs.message_topic(data_dir),
            _get_committed_offsets(spark, data_dir, name),
        )
        positions = positions.unionByName(group.positions())
    return positions


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's text and parse the channel and event time from its key."""
    decoded = messages.with_key_fields(inputs.read_decoded_records(spark, data_dir))
    return decoded.select(*RECORD_ID, "msg_text", "key_ok", "channel", "event_time")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets that a consumer would silently skip."""
    return topic_health.find_offset_gaps(read_table(spark, data_dir, "message_topic"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog each consumer group would have to process after a restart."""
    records = read_table(spark, data_dir, "message_topic")
    return topic_health.consumer_lag(
        records, read_table(spark, data_dir, "offset_commits")
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived chat with the topic: delivered, missing and surplus counts per channel."""
    records = read_table(spark, data_dir, "message_topic")
    return topic_health.reconcile_delivery(inputs.messages(spark, data_dir), records)


def _get_committed_offsets(
    spark: SparkSession, data_dir: str, group_name: str
) -> Offsets:
    commits = read_table(spark, data_dir, "offset_commits").filter(
        F.col("group_name") == group_name
    )
    return collect_offsets(topic_health.get_latest_commits(commits), "next_offset")
