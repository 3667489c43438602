"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

import uuid
from collections.abc import Callable
from concurrent.futures import Future
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatpulse.session import (
    SHUFFLE_PARTITIONS,
    fallback_settings,
    is_local,
    get_shuffle_partitions,
)
from chatpulse.sources.filesystem import SharedPath
from chatpulse.sources.topics import Topic
from chatpulse.sources.versioned import LoadId

#: Trigger that processes all available data and stops. Other values are intervals, e.g. "5 seconds".
AVAILABLE_NOW = "available-now"

_STREAM_SETTINGS = {
    # State grows with traffic, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition first, so a high-volume author is not shuffled row by row.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_LOCAL_STREAM_SETTINGS = {
    # On a local filesystem, the default manager spawns several processes for each file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = Lock()


def start_topic_sink(
    records: DataFrame, topic: Topic, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream of records to a topic."""
    return _start_query(
        records.sparkSession, topic.stream_writer(records), checkpoint, trigger
    )


def start_parquet_sink(
    df: DataFrame, path: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(df.sparkSession, writer, checkpoint, trigger)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, LoadId], None],
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``. A failed batch is replayed with the same load ID.

    The load name is the query ID, which has the same lifetime as the checkpoint.
    """
    query_id: Future[str] = Future()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, LoadId(query_id.result(), batch_id))

    writer = df.writeStream.foreachBatch(handle_batch)
    query = _start_query(df.sparkSession, writer, checkpoint, trigger)
    query_id.set_result(query.id)
    return query


def append_batch_once(df: DataFrame, path: str, load: LoadId) -> DataFrame:
    """Idempotently write a micro-batch as one Parquet ``batch`` partition and read it back."""
    partition_dir = f"{path}/batch={load.number:012d}-{load.name}"
    target = SharedPath(df.sparkSession, partition_dir)
    if not target.exists():
        # Readers skip names that start with an underscore.
        staging_dir = f"{path}/_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir)
        target.publish(SharedPath(df.sparkSession, staging_dir))
    return df.sparkSession.read.schema(df.schema).parquet(partition_dir)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    settings = _STREAM_SETTINGS | {
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))
    }
    if is_local(spark):
        settings |= _LOCAL_STREAM_SETTINGS
    # A streaming query copies the session configuration when it starts.
    with _start_lock, fallback_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
