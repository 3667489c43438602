"""Read a topic as a named consumer group that resumes from its last committed offsets."""

import hashlib
import re
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.scratch import new_scratch_path
from chatpulse.sources.files import create_literal_table
from chatpulse.sources.schemas import TOPIC, TOPIC_PARTITION
from chatpulse.sources.topics import LATEST, Offsets, Topic
from chatpulse.sources.versioned import VersionedTable
from chatpulse.streaming.sinks import AVAILABLE_NOW, start_foreach_batch, await_queries

POSITIONS_SCHEMA = """
    group_name STRING, topic STRING, partition_no INT,
    start_offset BIGINT, records_read BIGINT, lost_offsets BIGINT, saved_offset BIGINT
"""


@dataclass
class _PartitionProgress:
    """Offsets and record counts for one partition during a single run."""

    start_offset: int
    records_read: int
    lost_offsets: int
    saved_offset: int

    def advance(self, record_count: int, end_offset: int) -> None:
        offset_delta = max(end_offset - self.saved_offset, 0)
        self.records_read += record_count
        self.lost_offsets += offset_delta - record_count
        self.saved_offset += offset_delta


class ReaderGroup:
    """Stores a group's records and offsets in its own subfolder. Concurrent runs are not supported."""

    def __init__(self, spark: SparkSession, base_path: str, name: str):
        self._spark, self._name = spark, name
        # Group names can be any string, so sanitize and hash them for use in a path.
        digest = hashlib.sha256(name.encode()).hexdigest()[:16]
        group_path = (
            f"{base_path}/group-{re.sub('[^0-9A-Za-z]', '', name)[:40]}-{digest}"
        )
        self._records = VersionedTable(
            spark, f"{group_path}/records", partition_by="delivery"
        )
        self._positions = VersionedTable(spark, f"{group_path}/positions")

    def records(self) -> DataFrame:
        """Return all records the group has consumed."""
        return self._records.read().drop("delivery")

    def positions(self) -> DataFrame:
        """Return the last run's offsets and record counts per partition (see ``POSITIONS_SCHEMA``)."""
        return self._positions.read()

    def consume(
        self,
        source: Topic,
        start_offsets: Offsets | None = None,
        trigger: str = AVAILABLE_NOW,
    ) -> None:
        """Store each partition's records from ``start_offsets``, falling back to its committed offset.

        A partition with neither, or with the offset ``LATEST``, starts at its end. Offset gaps are
        counted as lost. Offsets are committed after the records and are the only state needed to
        resume: the next run overwrites any batch that was written but not committed.
        """
        committed = (
            collect_offsets(self.positions(), "saved_offset")
            if self._positions.exists()
            else {}
        )
        end_offsets = collect_offsets(
            _summarize_partitions(source.read(self._spark)), "end"
        )
        offsets = {
            **dict.fromkeys(end_offsets, LATEST),
            **committed,
            **(start_offsets or {}),
        }
        progress = {}
        for partition, offset in offsets.items():
            resolved_offset = (
                end_offsets.get(partition, 0) if offset == LATEST else offset
            )
            progress[partition] = _PartitionProgress(offset, 0, 0, resolved_offset)

        def write_batch(batch: DataFrame) -> None:
            delivery_id = self._positions.version()
            tagged_batch = batch.withColumn("delivery", F.lit(delivery_id))
            self._records.replace_partitions(tagged_batch, dropped=[delivery_id])
            for *partition, count, end in _summarize_partitions(
                self._records.read([delivery_id])
            ).collect():
                progress[tuple(partition)].advance(count, end)
            self._commit(progress)

        resumed_source = source.starting_at(
            {key: state.saved_offset for key, state in progress.items()}
        )
        records = resumed_source.read_stream(self._spark)
        checkpoint = new_scratch_path(self._spark, "reader")
        # Write an empty batch to commit the starting offsets.
        write_batch(create_literal_table(self._spark, [], TOPIC))
        await_queries(
            start_foreach_batch(
                records, lambda batch, _: write_batch(batch), checkpoint, trigger
            )
        )

    def _commit(self, progress: dict[tuple[str, int], _PartitionProgress]) -> None:
        rows = [
            (self._name, *partition, *astuple(state))
            for partition, state in progress.items()
        ]
        self._positions.replace_all(
            create_literal_table(self._spark, rows, POSITIONS_SCHEMA).coalesce(1)
        )


def collect_offsets(positions: DataFrame, offset_col: str) -> Offsets:
    """Collect a DataFrame with one row per topic partition into starting offsets for a source."""
    rows = positions.select(*TOPIC_PARTITION, offset_col).collect()
    return {(topic, partition): offset for topic, partition, offset in rows}


def _summarize_partitions(records: DataFrame) -> DataFrame:
    end_offset = F.max("msg_offset") + 1
    return records.groupBy(*TOPIC_PARTITION).agg(
        F.count("*").alias("records"), end_offset.alias("end")
    )
