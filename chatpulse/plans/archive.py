"""The chat archive: one current row per message id, upserted from landed log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse import scratch
from chatpulse.functions.times import utc_date
from chatpulse.operators.joins import lookup_join
from chatpulse.operators.ordering import first_per_key, last_per_key
from chatpulse.sources.chat_logs import parse_log_lines
from chatpulse.sources.versioned import VersionedTable

_MESSAGE_FIELDS = ("sent_at", "channel", "author", "content")
_LINE_ORDER = ("landed_at", "line_id")


class Archive:
    """A merge-on-read message table: a base snapshot plus one ``generation`` of changes per load.

    Message ids are random, so each load's changes are spread across the whole archive. Appending
    them and resolving them at read time means a merge writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, partition_by="generation")

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the latest row per message. The base is not shuffled while the changes are small."""
        base_generation, *later_generations = sorted(
            map(int, self._table.partitions())
        ) or [0]
        df = self._table.read([base_generation])
        if later_generations:
            changes = last_per_key(
                self._table.read(later_generations), ["message_id"], ["generation"]
            )
            df = lookup_join(
                df, changes.select("message_id"), ["message_id"], "left_anti"
            )
            df = df.unionByName(changes)
        return df.drop("generation")

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Return the latest row of each message whose ``message_id`` is in ``ids``."""
        matched = lookup_join(self._table.read(), ids, ["message_id"], "left_semi")
        return last_per_key(matched, ["message_id"], ["generation"]).drop("generation")

    def append(self, changes: DataFrame) -> None:
        """Append a new generation whose rows supersede existing rows with the same message id."""
        generation = F.lit(self._table.version())
        self._table.replace_partitions(changes.withColumn("generation", generation))

    def compact(self) -> None:
        """Compact all generations into a new base so that reads are a plain scan again."""
        self._table.replace_all(self.read().withColumn("generation", F.lit(0)))


def start_archive(chat: DataFrame, output: str, quarantine: str) -> Archive:
    """Create the archive from each message's first delivery, quarantining rows without an id."""
    archive = Archive(chat.sparkSession, output)
    if archive.exists():
        raise FileExistsError(f"{output} already holds an archive")
    has_id = F.col("message_id").isNotNull()
    quarantine_table = VersionedTable(chat.sparkSession, f"{quarantine}/chat")
    quarantine_table.replace_all(
        chat.filter(~has_id).withColumn("reason", F.lit("missing_id"))
    )

    deliveries = chat.filter(has_id).select(
        "message_id", "received_at", *_MESSAGE_FIELDS
    )
    messages = first_per_key(
        deliveries, ["message_id"], ["received_at", *_MESSAGE_FIELDS]
    )
    archive.append(
        messages.drop("received_at").withColumns(
            {
                "landed_at": F.lit(None).cast("timestamp"),
                "line_id": F.lit(None).cast("bigint"),
                "merge_action": F.lit("unchanged"),
            }
        )
    )
    return archive


def merge_into_archive(lines: DataFrame, output: str, quarantine: str) -> Archive:
    """Upsert log lines by message id. ``merge_action`` records the effect of each row's latest line.

    Each row tracks its source line, so stale or duplicate lines have no effect.
    """
    spark = lines.sparkSession
    has_id = F.col("message_id").isNotNull()
    # Parsing is expensive, so checkpoint it for both outputs. Only invalid lines keep their raw text.
    parsed = scratch.checkpoint(
        parse_log_lines(lines, ["message_id", *_MESSAGE_FIELDS]).withColumn(
            "line_text", F.when(~has_id, F.col("line_text"))
        )
    )

    invalid_lines = parsed.filter(~has_id).select(
        *lines.columns,
        F.when(F.col("corrupt"), "corrupt").otherwise("missing_id").alias("reason"),
        utc_date(F.col("landed_at")).alias("landed_date"),
    )
    quarantine_table = VersionedTable(
        spark, f"{quarantine}/lines", partition_by="landed_date"
    )
    quarantine_table.upsert(invalid_lines, ["line_id"])

    updates = parsed.filter(has_id).select("message_id", *_MESSAGE_FIELDS, *_LINE_ORDER)
    changes = last_per_key(updates, ["message_id"], _LINE_ORDER)
    changes = changes.withColumn("merge_action", F.lit("inserted"))
    archive = Archive(spark, output)
    archive.append(
        _filter_newer_changes(changes, archive) if archive.exists() else changes
    )
    return archive


def _filter_newer_changes(changes: DataFrame, archive: Archive) -> DataFrame:
    message = F.struct(*_MESSAGE_FIELDS)
    line_order = F.struct(*_LINE_ORDER)
    existing = archive.look_up(changes.select("message_id"))
    previous = existing.select(
        "message_id", message.alias("old_message"), line_order.alias("old_line")
    )
    is_new = F.col("old_message").isNull()
    action = (
        F.when(is_new, "inserted")
        .when(message == F.col("old_message"), "unchanged")
        .otherwise("updated")
    )
    return (
        changes.join(previous, "message_id", "left")
        .filter(is_new | (line_order > F.col("old_line")))
        .withColumn("merge_action", action)
        .select(*changes.columns)
    )
