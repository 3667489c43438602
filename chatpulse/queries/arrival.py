"""Queries that handle late, incremental and duplicate delivery of chat messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.labels import COUNTERS
from chatpulse.functions.times import HOUR, floor_time
from chatpulse.operators import lateness
from chatpulse.plans import decider, tallies
from chatpulse.queries import inputs
from chatpulse.queries.inputs import MESSAGE_COLUMNS
from chatpulse.queries.outputs import run_to_table
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.directory import extract_directory_listings
from chatpulse.sources.files import stream_files
from chatpulse.sources.tables import stream_table
from chatpulse.sources.topics import FolderTopic
from chatpulse.sources.versioned import VersionedTable
from chatpulse.streaming.chat import deduplicate_messages
from chatpulse.streaming.recently_listed import start_listed_channel_filter
from chatpulse.streaming.replay import split_by_time, replay
from chatpulse.streaming.sinks import await_queries


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes that would be dropped under each of five allowed-lateness settings."""
    return lateness.lateness_sweep(inputs.messages(spark, data_dir))


def late_vote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute windows that received votes after closing, and correct the stored winners."""
    labelled = inputs.labelled_messages(spark, data_dir)
    return tallies.correct_late_votes(labelled, new_scratch_path(spark, "winners"))


def merge_window_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vote counts per channel, minute and label in hourly loads, retrying the last once."""
    output = new_scratch_path(spark, "tallies")
    labelled = inputs.labelled_messages(spark, data_dir)
    tallies.merge_hourly_tallies(labelled, output)

    last_hour = labelled.agg(
        F.unix_micros(floor_time(F.max("received_at"), HOUR))
    ).first()[0]
    retry_batch = labelled.filter(
        F.col("received_at") >= F.timestamp_micros(F.lit(last_hour or 0))
    )
    return tallies.merge_hourly_tallies(retry_batch, output).read().drop("event_hour")


def stream_late_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes on a stream replayed in three batches, in the original arrival order."""
    scratch_dir = new_scratch_path(spark, "late-tally")
    timestamps = inputs.messages(spark, data_dir).select("sent_at", "received_at")

    def start_query() -> StreamingQuery:
        stream = stream_files(
            spark, f"{scratch_dir}/landing", timestamps.schema.toDDL()
        )
        return tallies.start_vote_count(
            stream, f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint"
        )

    replay(
        split_by_time(timestamps, "received_at", 3),
        f"{scratch_dir}/landing",
        start_query,
    )
    vote_counts = spark.read.parquet(f"{scratch_dir}/counts")
    tallies.report_dropped(timestamps, vote_counts, f"{scratch_dir}/dropped")
    return vote_counts.select("window_start", "votes")


def stream_live_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in two batches, and return each minute's leading sentiment and counts."""
    scratch_dir = new_scratch_path(spark, "scoreboard")
    model = inputs.load_lexicon_model(spark, data_dir)
    records = inputs.message_topic(data_dir).read(spark)

    def start_query() -> StreamingQuery:
        topic = FolderTopic(f"{scratch_dir}/landing")
        labelled = model.label(decider.voters(topic.read_stream(spark), topic))
        return tallies.start_scoreboard(
            labelled, f"{scratch_dir}/scoreboard", f"{scratch_dir}/checkpoint"
        )

    replay(split_by_time(records, "msg_time", 2), f"{scratch_dir}/landing", start_query)
    scoreboard = VersionedTable(spark, f"{scratch_dir}/scoreboard").read()
    return scoreboard.select(
        "window_start", F.col("avg_sentiment").alias("leader"), *COUNTERS
    )


def stream_dedupe_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages in the chat stream."""
    messages = inputs.stream_valid_messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    return run_to_table(deduplicate_messages(messages), "deduplicated")


def stream_live_channel_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the chat stream to channels listed in the directory stream in the last ten minutes."""
    messages = inputs.stream_valid_messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    listings = extract_directory_listings(
        stream_table(spark, data_dir, "directory_responses")
    )
    scratch_dir = new_scratch_path(spark, "recently-listed")
    await_queries(
        start_listed_channel_filter(
            messages, listings, f"{scratch_dir}/chat", f"{scratch_dir}/checkpoint"
        )
    )
    return spark.read.parquet(f"{scratch_dir}/chat").select(*MESSAGE_COLUMNS)
