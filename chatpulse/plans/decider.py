"""The decision job: label each message, vote per window, choose a button and publish it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.draws import DEFAULT_SEED
from chatpulse.functions.times import utc_date
from chatpulse.models import RandomModel, SentimentModel
from chatpulse.operators.decisions import choose_buttons, decision_records, with_payload
from chatpulse.operators.messages import with_key_time, with_stamp_time, with_text
from chatpulse.operators.voting import (
    ONE_MINUTE,
    compute_sentiment_vote,
    compute_window_winners,
    with_window_bounds,
)
from chatpulse.sources.topics import Topic
from chatpulse.sources.versioned import VersionedTable
from chatpulse.streaming.sinks import (
    AVAILABLE_NOW,
    start_parquet_sink,
    start_topic_sink,
)


@dataclass(frozen=True)
class VoteRules:
    """Configuration for windowed voting."""

    #: Window duration.
    window: str = ONE_MINUTE
    #: Watermark delay: how far event time must advance past a window's end before it closes.
    lateness: str = "5 seconds"
    #: Random seed for button selection, and for labels if no model is given.
    seed: int = DEFAULT_SEED
    #: Whether to read event time from the record key. Defaults to true if the topic restamps records.
    time_from_key: bool | None = None
    #: Clock skew tolerance: how far the key's timestamp may be ahead of the record timestamp.
    max_lead_seconds: int = 5


DEFAULT_RULES = VoteRules()


def decide(
    messages: DataFrame,
    model: SentimentModel,
    rules: VoteRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one decision per window and ``by`` group from rows with ``content`` and ``sent_at``.

    Batch input yields every window. Streaming input emits each window once, when it closes.
    """
    labelled = model.label(messages.withWatermark("sent_at", rules.lateness))
    if model.standard_labels:
        votes = compute_sentiment_vote(labelled, "sent_at", rules.window, by)
    else:
        votes = compute_window_winners(
            labelled, "sentiment", "sent_at", rules.window, by
        )
    return with_window_bounds(with_payload(choose_buttons(votes, by, rules.seed)))


def voters(
    records: DataFrame, topic: Topic, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Return the topic records with a valid event time, adding ``content`` and ``sent_at``."""
    valid = _with_vote_time(records, topic, rules).filter(F.col("sent_at").isNotNull())
    return with_text(valid.drop("reason")).withColumnRenamed("msg_text", "content")


def start_time_quarantine(
    spark: SparkSession,
    source: Topic,
    quarantine: str,
    checkpoint: str,
    rules: VoteRules = DEFAULT_RULES,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Quarantine records that ``start_decider`` skips for an invalid event time, with a ``reason``."""
    rejected = _with_vote_time(source.read_stream(spark), source, rules).filter(
        F.col("reason").isNotNull()
    )
    return start_parquet_sink(rejected.drop("sent_at"), quarantine, checkpoint, trigger)


def start_decider(
    spark: SparkSession,
    source: Topic,
    output: Topic,
    checkpoint: str,
    model: SentimentModel | None = None,
    rules: VoteRules = DEFAULT_RULES,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish each window's decision when it closes. State for open windows is checkpointed.

    Votes are aggregated across all channels. Without a model, labels are assigned at random.
    """
    messages = voters(source.read_stream(spark), source, rules)
    decisions = decide(messages, model or RandomModel(rules.seed), rules)
    return start_topic_sink(decision_records(decisions), output, checkpoint, trigger)


def backfill_decisions(
    spark: SparkSession,
    source: Topic,
    output: str,
    model: SentimentModel | None = None,
    rules: VoteRules = DEFAULT_RULES,
) -> VersionedTable:
    """Recompute every window's decision from a stored topic and overwrite those date partitions."""
    messages = voters(source.read(spark), source, rules)
    decisions = decide(messages, model or RandomModel(rules.seed), rules)
    table = VersionedTable(spark, output, partition_by="event_date")
    table.replace_partitions(
        decisions.withColumn("event_date", utc_date(F.col("window_start")))
    )
    return table


def _with_vote_time(records: DataFrame, topic: Topic, rules: VoteRules) -> DataFrame:
    use_key_time = (
        topic.restamps if rules.time_from_key is None else rules.time_from_key
    )
    return (
        with_key_time(records, rules.max_lead_seconds)
        if use_key_time
        else with_stamp_time(records)
    )
