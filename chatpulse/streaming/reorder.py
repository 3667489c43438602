"""Reorder a message stream by event time and assign per-channel sequence numbers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.joins import lookup_join, materialize_with_size
from chatpulse.operators.ordering import (
    EVENT_TIME_ORDER,
    compute_range_sizes,
    range_partition_and_sort,
    with_row_offsets,
)
from chatpulse.scratch import checkpoint_with_metrics
from chatpulse.sources.versioned import LoadId, VersionedTable
from chatpulse.streaming.sinks import (
    AVAILABLE_NOW,
    append_batch_once,
    start_foreach_batch,
)


def start_reordering(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    delay_seconds: int = 5,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each message, with its ``feed_position``, once a ``ReorderBuffer`` releases it."""
    buffer = ReorderBuffer(messages.sparkSession, checkpoint, delay_seconds)

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        with buffer.release(batch, load) as ready:
            append_batch_once(ready, output, load)

    return start_foreach_batch(messages, write_batch, checkpoint, trigger)


class ReorderBuffer:
    """Buffers each message until event time has advanced ``seconds`` past it.

    The watermark follows the latest message across all channels, so idle channels are flushed too.
    Late messages are not dropped: they take their channel's next position.

    Gapless positions require grouping by channel, and Spark's grouped state would process each
    channel in a single task. This class uses a distributed sort instead. One state table alongside
    the checkpoint stores the buffered messages and, in separate rows, each channel's ``released``
    count.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, seconds: int):
        if seconds <= 0:
            raise ValueError("The time to hold messages must be positive")
        self._millis = 1000 * seconds
        self._state = VersionedTable(spark, f"{checkpoint}/hold")

    @contextmanager
    def release(self, batch: DataFrame, load: LoadId) -> Iterator[DataFrame]:
        """Yield the messages that are ready after a micro-batch, then remove them from state.

        Writes in the ``with`` block must be idempotent per load, like ``append_batch_once``.
        """
        is_counter = F.col("released").isNotNull()
        empty_state = batch.limit(0).withColumn("released", F.lit(None).cast("bigint"))
        state = self._state.read() if self._state.exists() else empty_state
        pending = batch.unionByName(state.filter(~is_counter).drop("released"))
        # The latest message always stays buffered, so the watermark never moves backwards.
        partitioned, metrics = checkpoint_with_metrics(
            range_partition_and_sort(pending, ["channel", *EVENT_TIME_ORDER]),
            newest=F.unix_millis(F.max("sent_at")),
        )
        watermark = F.timestamp_millis(
            F.lit(metrics["newest"]).cast("bigint") - self._millis
        )
        is_ready = F.col("sent_at") <= watermark
        ready = partitioned.filter(is_ready)
        buffered = partitioned.filter(~is_ready)

        # Treat each channel's released count as an extra leading range, so numbering continues.
        previous_counts = state.filter(is_counter).selectExpr(
            "channel", "-1 AS _range", "released AS size"
        )
        range_sizes = compute_range_sizes(ready, ["channel"]).unionByName(
            previous_counts, allowMissingColumns=True
        )
        channel_window = Window.partitionBy("channel").orderBy("_range")
        total = F.when(
            F.lead("size").over(channel_window).isNull(),
            F.sum("size").over(channel_window),
        )
        summary, summary_bytes = materialize_with_size(
            with_row_offsets(range_sizes, ["channel"]).withColumn("released", total)
        )

        offsets = summary.filter("_range >= 0").select("channel", "_range", "_shift")
        numbered = lookup_join(
            ready, offsets, ["channel", "_range"], table_bytes=summary_bytes
        )
        position = (F.col("_row") + F.col("_shift")).alias("feed_position")
        yield numbered.select(*batch.columns, position)

        counters = summary.filter(is_counter).select("channel", "released")
        new_state = buffered.select(*batch.columns).unionByName(
            counters, allowMissingColumns=True
        )
        self._state.replace_all(new_state, load)
