"""Sentiment reports by channel, game and user segment."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import mood
from chatpulse.operators.clusters import cluster_by_sentiment
from chatpulse.operators.threads import aggregate_reply_threads
from chatpulse.queries import inputs
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.directory import extract_directory_listings
from chatpulse.sources.tables import read_table
from chatpulse.streaming.mood_flips import start_mood_alerts
from chatpulse.streaming.sinks import await_queries


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's mean sentiment per minute, with a five-minute moving average."""
    return mood.sentiment_timeline(inputs.labelled_messages(spark, data_dir))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, authors and labels by channel and hour, with subtotals and a grand total."""
    return mood.sentiment_rollup(inputs.labelled_messages(spark, data_dir))


def sentiment_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by the game each channel was showing when a message was sent."""
    listings = extract_directory_listings(
        read_table(spark, data_dir, "directory_responses")
    )
    return mood.sentiment_by_game(inputs.labelled_messages(spark, data_dir), listings)


def mood_viewer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each channel's sentiment with its viewer growth between directory polls."""
    listings = extract_directory_listings(
        read_table(spark, data_dir, "directory_responses")
    )
    return mood.mood_viewer_correlation(
        inputs.labelled_messages(spark, data_dir), listings
    )


def sentiment_by_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by channel and badge, including viewers with no badge."""
    return mood.sentiment_by_badge(inputs.labelled_messages(spark, data_dir))


def paid_message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated paid messages by channel, currency and sentiment."""
    chat = read_table(spark, data_dir, "chat_messages")
    return mood.paid_message_sentiment(chat, inputs.load_lexicon_model(spark, data_dir))


def chat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes when a channel's message volume spiked, with their sentiment."""
    return mood.detect_chat_bursts(inputs.labelled_messages(spark, data_dir))


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth and sentiment of each reply thread."""
    chat = read_table(spark, data_dir, "chat_messages")
    return aggregate_reply_threads(chat, inputs.load_lexicon_model(spark, data_dir))


def channel_mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into four clusters by sentiment distribution."""
    return cluster_by_sentiment(inputs.labelled_messages(spark, data_dir), clusters=4)


def stream_mood_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alerts emitted when a channel's sentiment changes polarity."""
    scratch_dir = new_scratch_path(spark, "mood-alerts")
    labelled = inputs.stream_labelled_messages(spark, data_dir)
    await_queries(
        start_mood_alerts(
            labelled, f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint"
        )
    )
    return spark.read.parquet(f"{scratch_dir}/alerts").drop("batch")
