"""Input readers shared by the queries.

*Messages* are valid chat rows: not echoes, and with a non-null channel and timestamp. *Records* are
rows of the message topic. *Labelled* inputs include the lexicon model's label as ``sentiment``.
"""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.models import LexiconModel
from chatpulse.operators.messages import valid_messages, with_text
from chatpulse.sources.chat import ChatSource
from chatpulse.sources.tables import read_table, stream_table, table_path
from chatpulse.sources.topics import FolderTopic

MESSAGE_COLUMNS = ("message_id", "channel", "author", "content", "sent_at")


def load_lexicon_model(spark: SparkSession, data_dir: str) -> LexiconModel:
    return LexiconModel(read_table(spark, data_dir, "sentiment_lexicon"))


def chat_source(data_dir: str) -> ChatSource:
    return ChatSource(table_path(data_dir, "chat_messages"))


def message_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "message_topic"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_messages(read_table(spark, data_dir, "chat_messages"))


def stream_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_messages(stream_table(spark, data_dir, "chat_messages"))


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon_model(spark, data_dir).label(messages(spark, data_dir))


def stream_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon_model(spark, data_dir).label(
        stream_valid_messages(spark, data_dir)
    )


def read_decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_text(read_table(spark, data_dir, "message_topic"))


def read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon_model(spark, data_dir).label(
        read_decoded_records(spark, data_dir), "msg_text"
    )
