"""Topics of keyed records, backed by Kafka or by a directory of Parquet files.

Both backends return the ``schemas.TOPIC`` envelope on read and accept rows with ``msg_key``,
``msg_value`` and ``msg_time`` columns on write, so a job runs unchanged on either.
"""

import json
import operator
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatpulse.operators.topic_health import filter_unread_records
from chatpulse.sources import schemas
from chatpulse.sources.files import read_files, create_literal_table, stream_files
from chatpulse.sources.filesystem import SharedPath

#: Maps (topic name, partition number) to the first offset to read.
Offsets = Mapping[tuple[str, int], int]
#: Sentinel offset for the end of a partition.
LATEST = -1

# Parquet readers evaluate pushed-down predicates recursively, so limit the number of terms.
_MAX_PUSHDOWN_BOUNDS = 32

_TIMESTAMP_TYPE_CREATE_TIME = 0
_LANDED_AT = "_metadata.file_modification_time"

# Maps each envelope column to its name in the Kafka connector.
_KAFKA_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "partition_no": "partition",
    "msg_offset": "offset",
    "msg_time": "timestamp",
    "time_type": "timestampType",
}


class Topic(Protocol):
    """Interface that jobs use to read and write a topic."""

    #: Whether ``msg_time`` is the record's publish time rather than the message's send time.
    restamps: bool

    def starting_at(self, offsets: Offsets) -> "Topic":
        """Return a copy that streams only the given partitions, each from its starting offset."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""

    def write(self, records: DataFrame) -> None:
        """Append a batch of records."""

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of records."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once streaming writes.

    Columns outside the envelope are also stored, for consumers that read the directory as a table.
    """

    path: str
    files_per_batch: int | None = None
    #: Streams skip files modified at or before this time, in epoch milliseconds.
    skip_until: int | None = None
    restamps: bool = False
    #: Matches only records stored with their offsets, such as those exported from a broker.
    start_offsets: Offsets | None = None

    def starting_at(self, offsets: Offsets) -> "FolderTopic":
        if LATEST in offsets.values():
            raise ValueError(
                "A folder needs real offsets; use from_latest to start at its end"
            )
        return replace(self, start_offsets=offsets)

    def from_latest(self, spark: SparkSession, checkpoint_dir: str) -> "FolderTopic":
        """Return a copy that streams only new files, like Kafka's ``startingOffsets=latest``.

        The cutoff is saved in the stream's checkpoint, so a restart skips no additional files.
        """
        cutoff_file = SharedPath(spark, f"{checkpoint_dir}/skip_until")
        if not cutoff_file.exists():
            max_modified_at = F.unix_millis(F.max(_LANDED_AT))
            cutoff_ms = (
                read_files(spark, self.path, schemas.TOPIC)
                .agg(max_modified_at)
                .first()[0]
            )
            cutoff_file.publish_bytes(str(cutoff_ms or 0).encode())
        return replace(self, skip_until=int(cutoff_file.read_bytes()))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._identified(read_files(spark, self.path, schemas.TOPIC))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        records = stream_files(
            spark,
            self.path,
            schemas.TOPIC,
            files_per_batch=self.files_per_batch,
            # As with Kafka topics, do not fail on records deleted by retention.
            ignoreMissingFiles="true",
        )
        if self.skip_until is not None:
            records = records.filter(F.unix_millis(_LANDED_AT) > self.skip_until)
        if self.start_offsets is not None:
            return _filter_from_offsets(records, self.start_offsets)
        return self._identified(records)

    def write(self, records: DataFrame) -> None:
        if SharedPath(records.sparkSession, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"A stream writes {self.path}, so its readers would not see a batch"
            )
        self._enveloped(records).write.mode("append").parquet(self.path)

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            self._enveloped(records)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _enveloped(self, records: DataFrame) -> DataFrame:
        """Apply this topic's envelope, dropping any source topic, partition and offset."""
        return records.drop(*schemas.RECORD_ID).withColumns(
            {
                "msg_key": F.col("msg_key").cast("binary"),
                "msg_value": F.col("msg_value").cast("binary"),
                "topic": F.lit(self.path.rstrip("/").rpartition("/")[2]),
                "time_type": F.lit(_TIMESTAMP_TYPE_CREATE_TIME),
            }
        )

    @staticmethod
    def _identified(records: DataFrame) -> DataFrame:
        """Fill null partitions and offsets from 62 bits of the file name hash and the row index."""
        file_hash = F.xxhash64("_metadata.file_name")
        synthetic_partition = F.shiftrightunsigned(file_hash, 33).cast("int")
        base_offset = F.shiftleft(file_hash.bitwiseAND((1 << 31) - 1), 32)
        return records.withColumns(
            {
                "partition_no": F.coalesce("partition_no", synthetic_partition),
                "msg_offset": F.coalesce(
                    "msg_offset", base_offset + F.col("_metadata.row_index")
                ),
            }
        )


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. Setting a username enables SASL/PLAIN over verified TLS."""

    servers: str
    username: str | None = None
    password: str = field(default="", repr=False)

    def options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username is None:
            return options
        jaas_config = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f"username={_quote(self.username)} password={_quote(self.password)};"
        )
        return options | {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.ssl.endpoint.identification.algorithm": "https",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": jaas_config,
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires the ``spark-sql-kafka-0-10`` package.

    Reads do not fail on records deleted by retention. Writes are at-least-once, and Spark's
    connector cannot set record timestamps, so consumers see the publish time.
    """

    broker: Broker
    name: str
    starting_offsets: str | Offsets = "latest"
    records_per_batch: int | None = None
    #: Consumer group ID, for brokers that use group-based authorization.
    group: str | None = None
    restamps: bool = True

    def starting_at(self, offsets: Offsets) -> "KafkaTopic":
        return replace(self, starting_offsets=offsets)

    def stream_options(self) -> dict[str, str]:
        options = self.read_options() | {"startingOffsets": self.starting_offsets}
        if not isinstance(self.starting_offsets, str):
            topic_offsets = defaultdict(dict)
            for (topic, partition), offset in sorted(self.starting_offsets.items()):
                topic_offsets[topic][partition] = offset
            # Use "assign" because "subscribe" would require an offset for every partition.
            del options["subscribe"]
            options["assign"] = json.dumps(
                {topic: list(topic_offsets[topic]) for topic in topic_offsets}
            )
            options["startingOffsets"] = json.dumps(topic_offsets)
        if self.group:
            options["kafka.group.id"] = self.group
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def read_options(self) -> dict[str, str]:
        return self.broker.options() | {
            "subscribe": self.name,
            "failOnDataLoss": "false",
        }

    def write_options(self) -> dict[str, str]:
        return self.broker.options() | {"topic": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.read_options()))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.stream_options())
        )

    def write(self, records: DataFrame) -> None:
        to_kafka(records).write.save(
            format="kafka", mode="append", **self.write_options()
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the envelope schema."""
    return df.select(
        *(F.col(kafka_name).alias(name) for name, kafka_name in _KAFKA_COLUMNS.items())
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Select the binary ``key`` and ``value`` columns for the Kafka sink."""
    return records.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


def _filter_from_offsets(records: DataFrame, offsets: Offsets) -> DataFrame:
    """Skip consumed records, pushing down a shared bound for partitions with similar offsets."""
    sorted_offsets = sorted(
        (offset, *partition) for partition, offset in offsets.items()
    )
    chunk_size = len(sorted_offsets) // _MAX_PUSHDOWN_BOUNDS + 1
    predicates = []
    for start in range(0, len(sorted_offsets), chunk_size):
        chunk_offsets, topics, partitions = zip(
            *sorted_offsets[start : start + chunk_size]
        )
        in_chunk = F.col("topic").isin(set(topics)) & F.col("partition_no").isin(
            set(partitions)
        )
        predicates.append((F.col("msg_offset") >= chunk_offsets[0]) & in_chunk)
    schema = "next_offset BIGINT, topic STRING, partition_no INT"
    offsets_df = create_literal_table(records.sparkSession, sorted_offsets, schema)
    prefiltered_df = (
        records.filter(reduce(operator.or_, predicates)) if predicates else records
    )
    return filter_unread_records(prefiltered_df, offsets_df).drop("next_offset")


def _quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
