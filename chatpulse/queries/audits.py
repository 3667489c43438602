"""Queries that audit the decisions published by deployments."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import decision_audit
from chatpulse.plans import upserts, validation
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.schemas import RECORD_ID
from chatpulse.sources.tables import read_table
from chatpulse.streaming.replay import split_by_time


def compact_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two loads into one current row per published window, with delivery and version counts."""
    output = new_scratch_path(spark, "compacted")
    records = read_table(spark, data_dir, "decision_topic")
    for batch_id, batch in enumerate(split_by_time(records, "msg_time", 2)):
        table = upserts.compact_decisions(batch, output, f"records-{batch_id}")
    return table.read().drop("key_hour")


def validate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every published decision, and quarantine invalid ones with their raw bytes."""
    scratch_dir = new_scratch_path(spark, "validation")
    records = read_table(spark, data_dir, "decision_topic")
    results = validation.write_validation_results(
        records, f"{scratch_dir}/verdicts", f"{scratch_dir}/quarantine"
    )
    return results.select(
        *RECORD_ID, "window_start", "avg_sentiment", "button", "verdict"
    )


def decision_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time intervals for which a deployment published no decision."""
    return decision_audit.decision_outages(
        read_table(spark, data_dir, "decision_topic")
    )


def decision_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each deployment's latency from window end to the first published decision."""
    return decision_audit.decision_delays(read_table(spark, data_dir, "decision_topic"))


def button_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how uniformly buttons were sampled from each sentiment's allowed set."""
    return decision_audit.button_fairness(read_table(spark, data_dir, "decision_topic"))
