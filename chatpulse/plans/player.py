"""The player: converts published decisions to key presses, standalone or as the final pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatpulse.models import RandomModel, SentimentModel
from chatpulse.operators.decisions import decision_records, key_presses
from chatpulse.operators.messages import rejected_messages
from chatpulse.operators.ordering import number_duplicates
from chatpulse.plans.collector import to_records
from chatpulse.plans.decider import DEFAULT_RULES, VoteRules, decide, voters
from chatpulse.sources.chat import ChatSource
from chatpulse.sources.directory import read_responses
from chatpulse.sources.files import write_table
from chatpulse.sources.topics import FolderTopic, Topic
from chatpulse.streaming.sinks import AVAILABLE_NOW, start_parquet_sink


def start_player(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append one row per decision record to the key-press table, flagging corrupt records."""
    return start_parquet_sink(
        key_presses(source.read_stream(spark)), output, checkpoint, trigger
    )


def run_batch_pipeline(
    spark: SparkSession,
    source: ChatSource,
    directory: str,
    output: str,
    model: SentimentModel | None = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the collector, decision job and player in batch, each reading the previous stage's output.

    Creates ``quarantine``, ``messages``, ``decisions`` and ``key_presses`` under the new folder
    ``output``, and returns the key presses. Without a model, random labels are derived from message
    fields rather than topic offsets, so results are deterministic for the same input.
    """
    chat = source.read(spark)
    message_topic = FolderTopic(f"{output}/messages")
    decision_topic = FolderTopic(f"{output}/decisions")

    write_table(rejected_messages(chat), f"{output}/quarantine")
    message_topic.write(to_records(chat, read_responses(spark, directory)))
    messages = voters(message_topic.read(spark), message_topic, rules)
    if model is None:
        messages = number_duplicates(messages.select("msg_key", "content", "sent_at"))
        model = RandomModel(rules.seed, identity=messages.columns)
    decision_topic.write(decision_records(decide(messages, model, rules)))
    return write_table(key_presses(decision_topic.read(spark)), f"{output}/key_presses")
