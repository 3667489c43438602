"""Queries that run the decision job variants and the player that consumes their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.labels import COUNTERS
from chatpulse.models import SentimentModel
from chatpulse.operators import decisions
from chatpulse.plans import decider, player
from chatpulse.plans.live_chain import LivePipeline
from chatpulse.plans.training import train_model
from chatpulse.queries import inputs
from chatpulse.queries.outputs import run_to_table
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.schemas import RECORD_ID
from chatpulse.sources.tables import read_table, table_path
from chatpulse.sources.topics import FolderTopic, Topic
from chatpulse.streaming.replay import split_by_time, replay
from chatpulse.streaming.sinks import await_queries


def chat_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming decision job with the lexicon model, and return the published decisions."""
    published = _run_decider_job(
        spark, data_dir, inputs.load_lexicon_model(spark, data_dir)
    )
    return published.select("decision_key", "avg_sentiment", "button", "payload")


def chat_decisions_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming decision job with random sentiment labels instead of a model."""
    return _run_decider_job(spark, data_dir, model=None).select(
        "decision_key", "messages", "avg_sentiment", "votes", "button", "payload"
    )


def learned_chat_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming decision job with a model trained on hand-labelled chat."""
    examples = read_table(spark, data_dir, "labelled_messages")
    training_result = train_model(examples, new_scratch_path(spark, "training"))
    accuracy = F.lit(training_result.accuracy).cast("double").alias("accuracy")
    return _run_decider_job(spark, data_dir, training_result.model).select(
        "window_start", "messages", *COUNTERS, "avg_sentiment", "button", accuracy
    )


def write_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decisions using event time from the keys, for a topic with broker-set timestamps."""
    rules = decider.VoteRules(time_from_key=True)
    published = _run_decider_job(
        spark, data_dir, inputs.load_lexicon_model(spark, data_dir), rules
    )
    return published.select("decision_key", "payload")


def chat_decisions_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the decision job halfway through the topic, restart it, and return both runs' output."""
    scratch_dir = new_scratch_path(spark, "restart")
    source = FolderTopic(f"{scratch_dir}/messages")
    output = FolderTopic(f"{scratch_dir}/decisions")
    model = inputs.load_lexicon_model(spark, data_dir)

    def start_query() -> StreamingQuery:
        return decider.start_decider(
            spark, source, output, f"{scratch_dir}/checkpoint", model
        )

    records = read_table(spark, data_dir, "message_topic")
    replay(split_by_time(records, "msg_time", 2), source.path, start_query)
    # With no new input, one more restart publishes nothing.
    await_queries(start_query())
    return _read_published_decisions(spark, output).select(
        "decision_key", "avg_sentiment", "votes", "button"
    )


def live_broker_decisions(
    spark: SparkSession,
    data_dir: str,
    source: Topic | None = None,
    output: Topic | None = None,
) -> DataFrame:
    """Start the decision job at a topic's latest offsets, then publish the stored messages to it.

    Pass two ``KafkaTopic`` instances to test a deployment through its broker. By default, two new
    folder topics are used and no broker is involved. Returns the decisions in the output topic.
    """
    scratch_dir = new_scratch_path(spark, "rehearsal")
    records = read_table(spark, data_dir, "message_topic")
    model = inputs.load_lexicon_model(spark, data_dir)
    output = output or FolderTopic(f"{scratch_dir}/decisions")
    if source is None:
        source = FolderTopic(f"{scratch_dir}/messages", restamps=True)
        source.write(records.limit(0))
        source = source.from_latest(spark, f"{scratch_dir}/checkpoint")

    def start_query() -> StreamingQuery:
        return decider.start_decider(
            spark, source, output, f"{scratch_dir}/checkpoint", model
        )

    await_queries(start_query())
    source.write(records)
    await_queries(start_query())
    published = decisions.key_presses(output.read(spark))
    return published.select("decision_key", "avg_sentiment", "button")


def stream_collect_and_decide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest chat into a topic with append-time timestamps, and decide each minute by event time.

    ``restored_votes`` counts the votes that append time would have assigned to a different minute.
    """
    pipeline = LivePipeline(spark, new_scratch_path(spark, "chain"))
    pipeline.catch_up(
        inputs.chat_source(data_dir), inputs.load_lexicon_model(spark, data_dir)
    )
    published = _read_published_decisions(spark, pipeline.decisions).select(
        "window_start", "avg_sentiment", "votes"
    )
    return published.join(
        pipeline.scoreboard().select("window_start", "restored_votes"), "window_start"
    )


def chat_decisions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all decisions in batch into a date-partitioned table, and return its rows."""
    model = inputs.load_lexicon_model(spark, data_dir)
    output = new_scratch_path(spark, "backfill")
    table = decider.backfill_decisions(
        spark, inputs.message_topic(data_dir), output, model
    )
    return table.read().select(
        "decision_key", "event_date", "avg_sentiment", "votes", "button", "payload"
    )


def stream_channel_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming decisions per channel, so that each channel controls its own game."""
    messages = inputs.stream_valid_messages(spark, data_dir)
    channel_decisions = decider.decide(
        messages, inputs.load_lexicon_model(spark, data_dir), by=["channel"]
    )
    columns = ("channel", "window_start", "avg_sentiment", "votes", "button")
    return run_to_table(channel_decisions.select(*columns), "channel-decisions")


def encode_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decision key and JSON payload to publish for each minute of stored chat."""
    model = inputs.load_lexicon_model(spark, data_dir)
    return decider.decide(inputs.messages(spark, data_dir), model).select(
        "decision_key", "payload"
    )


def choose_buttons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically resample the button for each stored decision."""
    return decisions.redraw_buttons(read_table(spark, data_dir, "decision_topic"))


def decode_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sentiment and button from each published payload, flagging corrupt payloads."""
    decoded = decisions.decode_decisions(read_table(spark, data_dir, "decision_topic"))
    return decoded.select(*RECORD_ID, "corrupt", "avg_sentiment", "button")


def map_buttons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decisions per deployment and button, with the keyboard key each button maps to."""
    presses = decisions.key_presses(read_table(spark, data_dir, "decision_topic"))
    return presses.groupBy("topic", "button", "pressed_key").agg(
        F.count("*").alias("decisions")
    )


def play_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming player, and return its table of key presses."""
    scratch_dir = new_scratch_path(spark, "player")
    source = FolderTopic(table_path(data_dir, "decision_topic"))
    await_queries(
        player.start_player(
            spark, source, f"{scratch_dir}/key_presses", f"{scratch_dir}/checkpoint"
        )
    )
    presses = spark.read.parquet(f"{scratch_dir}/key_presses")
    return presses.select(*RECORD_ID, "corrupt", "button", "pressed_key")


def chat_to_key_presses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector, decision job and player over stored chat, and return the key presses."""
    presses = player.run_batch_pipeline(
        spark,
        source=inputs.chat_source(data_dir),
        directory=table_path(data_dir, "directory_responses"),
        output=new_scratch_path(spark, "play"),
        model=inputs.load_lexicon_model(spark, data_dir),
    )
    return presses.select("decision_key", "avg_sentiment", "button", "pressed_key")


def _run_decider_job(
    spark: SparkSession,
    data_dir: str,
    model: SentimentModel | None,
    rules: decider.VoteRules = decider.DEFAULT_RULES,
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "decider")
    source = inputs.message_topic(data_dir)
    output = FolderTopic(f"{scratch_dir}/decisions")
    await_queries(
        decider.start_decider(
            spark, source, output, f"{scratch_dir}/checkpoint", model, rules
        )
    )
    return _read_published_decisions(spark, output)


def _read_published_decisions(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read decision records and their stored vote counts, adding the key and value as strings."""
    binary_columns = {"decision_key": F.col("msg_key"), "payload": F.col("msg_value")}
    return spark.read.parquet(topic.path).withColumns(
        {name: column.cast("string") for name, column in binary_columns.items()}
    )
