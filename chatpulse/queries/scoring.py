"""Queries for text labelling and scoring, the scored feed, and model training and evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chatpulse.functions.draws import DEFAULT_SEED
from chatpulse.models import RandomModel, evaluation
from chatpulse.operators.messages import drop_echoes
from chatpulse.operators.ordering import EVENT_TIME_ORDER, number_rows
from chatpulse.plans import feed
from chatpulse.plans.training import learn_slang, train_model
from chatpulse.queries import inputs
from chatpulse.queries.inputs import MESSAGE_COLUMNS
from chatpulse.queries.outputs import flatten_scores
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.schemas import RECORD_ID
from chatpulse.sources.tables import read_table, table_path
from chatpulse.streaming.reorder import start_reordering
from chatpulse.streaming.sinks import await_queries

# A fixed processing time keeps audit log lines reproducible for a given data directory.
AUDIT_PROCESSED_AT = datetime(2025, 5, 18, 4, tzinfo=UTC)


def label_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record in the message topic with the supplied model."""
    return inputs.read_labelled_records(spark, data_dir).select(
        *RECORD_ID, "msg_time", "sentiment"
    )


def label_random(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each record a uniformly random label, deterministic for a given seed."""
    records = inputs.read_decoded_records(spark, data_dir)
    return RandomModel(seed).label(records, "msg_text").select(*RECORD_ID, "sentiment")


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message with the model's label and confidence, and return the written rows."""
    source = inputs.chat_source(data_dir)
    model = inputs.load_lexicon_model(spark, data_dir)
    scored = feed.write_scores(spark, source, model, new_scratch_path(spark, "scores"))
    return flatten_scores(scored).select(
        "message_id",
        "channel",
        "author",
        "content",
        "is_first",
        "sent_at",
        "sentiment",
        "score",
    )


def audit_log(
    spark: SparkSession, data_dir: str, processed_at: datetime = AUDIT_PROCESSED_AT
) -> DataFrame:
    """Write an IN line for each message received and an OUT line once it is scored."""
    chat = drop_echoes(read_table(spark, data_dir, "chat_messages"))
    scored = inputs.load_lexicon_model(spark, data_dir).score(chat)
    return feed.write_audit(
        scored, new_scratch_path(spark, "audit"), processed_at
    ).drop("channel")


def order_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid message a global row number in ascending event-time order."""
    messages = inputs.messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    return number_rows(messages, EVENT_TIME_ORDER, name="feed_position")


def stream_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer streamed messages for five seconds and emit them in event-time order per channel."""
    scratch_dir = new_scratch_path(spark, "reorder")
    messages = inputs.stream_valid_messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    await_queries(
        start_reordering(
            messages, f"{scratch_dir}/ordered", f"{scratch_dir}/checkpoint"
        )
    )
    return spark.read.parquet(f"{scratch_dir}/ordered").select(
        *MESSAGE_COLUMNS, "feed_position"
    )


def scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch feed job and return live channels' scored messages with global positions."""
    feed_df = feed.write_feed(
        spark,
        source=inputs.chat_source(data_dir),
        directory=table_path(data_dir, "directory_responses"),
        model=inputs.load_lexicon_model(spark, data_dir),
        output=new_scratch_path(spark, "feed"),
    )
    return flatten_scores(feed_df).select(
        "feed_position", *EVENT_TIME_ORDER, "sentiment", "score"
    )


def scored_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming feed job and return the messages emitted for each channel."""
    scratch_dir = new_scratch_path(spark, "live-feed")
    _run_feed(spark, data_dir, scratch_dir)
    return flatten_scores(spark.read.parquet(f"{scratch_dir}/feed")).select(
        "channel",
        "feed_position",
        "sent_at",
        "message_id",
        "author",
        "content",
        "sentiment",
        "score",
    )


def stream_feed_audit(
    spark: SparkSession, data_dir: str, processed_at: datetime = AUDIT_PROCESSED_AT
) -> DataFrame:
    """Return the streaming feed's audit log: a line each time a message is received or emitted."""
    scratch_dir = new_scratch_path(spark, "audited-feed")
    output_paths = {name: f"{scratch_dir}/{name}" for name in ("audit", "quarantine")}
    _run_feed(spark, data_dir, scratch_dir, processed_at=processed_at, **output_paths)
    return spark.read.parquet(output_paths["audit"]).drop("batch")


def evaluate_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplied model's precision and recall on ground truth, by language and label."""
    examples = evaluation.valid_examples(
        read_table(spark, data_dir, "labelled_messages")
    )
    predictions = evaluation.predict(
        examples, inputs.load_lexicon_model(spark, data_dir)
    )
    return evaluation.precision_and_recall(predictions, by="lang")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and return its predictions for the held-out examples."""
    examples = read_table(spark, data_dir, "labelled_messages")
    training_result = train_model(examples, new_scratch_path(spark, "training"))
    return training_result.predictions.select(
        "example_id", "sentiment", "predicted", "score"
    )


def learn_chat_slang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the supplied lexicon with slang and emote sentiment inferred from unlabelled chat."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    examples = read_table(spark, data_dir, "labelled_messages")
    messages = inputs.messages(spark, data_dir)
    return learn_slang(
        lexicon, messages, examples, new_scratch_path(spark, "slang")
    ).lexicon


def _run_feed(spark: SparkSession, data_dir: str, scratch_dir: str, **options) -> None:
    query = feed.start_feed(
        spark,
        source=inputs.chat_source(data_dir),
        directory=table_path(data_dir, "directory_responses"),
        model=inputs.load_lexicon_model(spark, data_dir),
        output=f"{scratch_dir}/feed",
        checkpoint=f"{scratch_dir}/checkpoint",
        **options,
    )
    await_queries(query)
