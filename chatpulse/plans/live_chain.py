"""Run the collector, decision job and scoreboard as streams linked by a topic that restamps records."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.models import SentimentModel
from chatpulse.plans.collector import start_collector
from chatpulse.plans.decider import start_decider, start_time_quarantine, voters
from chatpulse.plans.tallies import start_scoreboard
from chatpulse.sources.chat import ChatSource
from chatpulse.sources.topics import FolderTopic
from chatpulse.sources.versioned import VersionedTable
from chatpulse.streaming.sinks import await_queries


class LivePipeline:
    """A streaming pipeline that keeps its topics, tables and checkpoints under one base path.

    Like a broker, the message topic overwrites record timestamps, so event time is preserved only
    in the key. Chat without a channel or timestamp goes to ``quarantine/chat``. Records with an
    invalid key timestamp go to ``quarantine/records`` so they cannot advance the watermark.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path
        self.messages = FolderTopic(f"{base_path}/messages", restamps=True)
        self.decisions = FolderTopic(f"{base_path}/decisions")

    def scoreboard(self) -> DataFrame:
        """Return the current per-minute tallies, including open windows."""
        return VersionedTable(self._spark, f"{self._folder}/scoreboard").read()

    def catch_up(
        self, source: ChatSource, model: SentimentModel, directory: str | None = None
    ) -> None:
        """Process all available chat through every stage, each resuming from its own checkpoint."""
        spark, topic = self._spark, self.messages
        checkpoint_root = f"{self._folder}/checkpoints"
        quarantine_root = f"{self._folder}/quarantine"
        await_queries(
            *start_collector(
                spark,
                source,
                directory,
                topic,
                f"{quarantine_root}/chat",
                f"{checkpoint_root}/chat",
            )
        )

        labelled = model.label(voters(topic.read_stream(spark), topic))
        await_queries(
            start_decider(
                spark, topic, self.decisions, f"{checkpoint_root}/decider", model
            ),
            start_scoreboard(
                labelled, f"{self._folder}/scoreboard", f"{checkpoint_root}/scoreboard"
            ),
            start_time_quarantine(
                spark, topic, f"{quarantine_root}/records", f"{checkpoint_root}/records"
            ),
        )
