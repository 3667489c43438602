"""Queries that measure audience activity and detect vote manipulation."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import communities, sketches, vote_stuffing
from chatpulse.queries import inputs
from chatpulse.queries.outputs import run_to_table
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.tables import read_table
from chatpulse.streaming.chat import aggregate_chatter_sessions


def flooding_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors who sent ten or more messages to a channel within thirty seconds."""
    return vote_stuffing.find_flooding_authors(inputs.messages(spark, data_dir))


def copy_paste_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts in which three or more authors post the same text to a channel."""
    return vote_stuffing.copy_paste_waves(inputs.messages(spark, data_dir))


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into communities by the overlap between their chatters."""
    return communities.channel_communities(read_table(spark, data_dir, "chat_messages"))


def stream_chatter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by channel and author, emitting after five minutes of inactivity."""
    labelled = inputs.stream_labelled_messages(spark, data_dir)
    return run_to_table(aggregate_chatter_sessions(labelled), "sessions")


def approx_distinct_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct chatters at every grain from sketches stored per channel and hour."""
    sketch_path = new_scratch_path(spark, "chatter-sketches")
    sketches.chatter_sketches(inputs.messages(spark, data_dir)).write.parquet(
        sketch_path
    )
    return sketches.estimate_chatters(spark.read.parquet(sketch_path))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-channel percentiles of message delivery latency to the collector."""
    return sketches.estimate_delay_quantiles(inputs.messages(spark, data_dir))


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's most frequent messages without counting every distinct text."""
    return sketches.find_frequent_messages(read_table(spark, data_dir, "message_topic"))
