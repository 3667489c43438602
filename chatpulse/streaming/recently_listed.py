"""Filter chat messages to recently listed channels, using the directory as a second stream.

A stream-stream join would keep every message in state and rescan a channel's messages for each of
its listings, all in one task. Instead, listings are aggregated to one *coverage* row per channel
and time slice. Messages are joined to that coverage, and only unmatched messages are buffered.

Buffered messages are never rewritten. Coverage only grows, so a buffered message is emitted exactly
when a new poll covers it for the first time. State is evicted one whole slice at a time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.times import MINUTE, floor_time, plus_seconds
from chatpulse.operators.joins import lookup_join, materialize_with_size
from chatpulse.scratch import checkpoint_with_metrics
from chatpulse.sources.versioned import LoadId, VersionedTable
from chatpulse.streaming.sinks import (
    AVAILABLE_NOW,
    append_batch_once,
    start_foreach_batch,
)

_COVERAGE_KEY = ("listed_channel", "slice")
_CLOCKS = ("message", "poll")
_MIN_TIME_SENTINEL = -(1 << 62)


def start_listed_channel_filter(
    messages: DataFrame,
    listings: DataFrame,
    output: str,
    checkpoint: str,
    freshness_seconds: int = 10 * MINUTE,
    lateness_seconds: int = 30 * MINUTE,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each message sent at most ``freshness_seconds`` after its channel was listed.

    Either stream may run ahead by any amount. A time slice of buffered messages or coverage is
    evicted once the other stream has passed the end of the slice by ``lateness_seconds``.
    """
    polls = listings.select(F.col("channel").alias("listed_channel"), "fetched_at")
    handler = _ListingJoinHandler(
        messages.sparkSession, output, checkpoint, freshness_seconds, lateness_seconds
    )
    combined = messages.unionByName(polls, allowMissingColumns=True)
    return start_foreach_batch(combined, handler, checkpoint, trigger)


class _ListingJoinHandler:
    """Micro-batch handler that joins messages to listing coverage and maintains the join state."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        freshness_seconds: int,
        lateness_seconds: int,
    ):
        self._output = output
        self._fresh = freshness_seconds
        self._lateness = lateness_seconds
        # Buffered messages have one partition per slice and micro-batch: "<slice>_<batch number>".
        self._waiting = VersionedTable(
            spark, f"{checkpoint}/waiting", partition_by="lot"
        )
        self._covers = VersionedTable(spark, f"{checkpoint}/covers")
        self._clocks = VersionedTable(spark, f"{checkpoint}/clocks")

    def __call__(self, batch: DataFrame, load: LoadId) -> None:
        batch, metrics = checkpoint_with_metrics(
            batch,
            message=F.unix_seconds(F.max("sent_at")),
            poll=F.unix_seconds(F.max("fetched_at")),
            polled=F.collect_set(self._slice_of(F.col("fetched_at"))),
        )
        max_message_time, max_poll_time = self._advance_clocks(
            batch.sparkSession, metrics, load
        )
        is_poll = F.col("fetched_at").isNotNull()
        coverage, coverage_bytes = materialize_with_size(
            self._all_covers(batch.filter(is_poll))
        )

        def with_coverage(messages: DataFrame) -> DataFrame:
            join_keys = {
                "listed_channel": F.lower("channel"),
                "slice": self._slice_of(F.col("sent_at")),
            }
            return lookup_join(
                messages.withColumns(join_keys),
                coverage,
                _COVERAGE_KEY,
                "left",
                coverage_bytes,
            )

        messages = batch.filter(~is_poll).drop("listed_channel", "fetched_at")
        incoming = with_coverage(messages)
        is_covered = _is_within("since", "until")
        matched = incoming.filter(is_covered)
        slice_by_partition = {
            name: int(name.partition("_")[0]) for name in self._waiting.partitions()
        }
        updated_slices = {
            start + offset for start in metrics["polled"] for offset in (0, self._fresh)
        }
        if affected_partitions := [
            name
            for name in slice_by_partition
            if slice_by_partition[name] in updated_slices
        ]:
            buffered = with_coverage(
                self._waiting.read(affected_partitions).drop("lot")
            )
            matched = matched.unionByName(
                buffered.filter(is_covered & ~_is_within("old_since", "old_until"))
            )

        # Each write is idempotent per load, so retrying an interrupted load completes it.
        append_batch_once(matched.select(*messages.columns), self._output, load)

        min_slice = max_poll_time - self._lateness - self._fresh
        unmatched = incoming.filter(~is_covered & (F.col("slice") >= min_slice))
        partition_col = F.concat_ws("_", "slice", F.lit(load.number)).alias("lot")
        expired_partitions = [
            name for name in slice_by_partition if slice_by_partition[name] < min_slice
        ]
        self._waiting.replace_partitions(
            unmatched.select(*messages.columns, partition_col), load, expired_partitions
        )

        # Retain coverage for slices that are still buffered: it records which messages were emitted.
        buffered_slices = {
            int(name.partition("_")[0]) for name in self._waiting.partitions()
        }
        is_recent = F.col("slice") >= max_message_time - self._lateness - self._fresh
        retained_coverage = coverage.filter(
            is_recent | F.col("slice").isin(buffered_slices)
        )
        self._covers.replace_all(retained_coverage.drop("old_since", "old_until"), load)

    def _slice_of(self, timestamp: Column) -> Column:
        return F.unix_seconds(floor_time(timestamp, self._fresh))

    def _advance_clocks(
        self, spark: SparkSession, metrics: dict, load: LoadId
    ) -> list[int]:
        """Update and return the maximum message and poll times across batches, in epoch seconds."""
        previous_times = (
            self._clocks.read().first()
            if self._clocks.exists()
            else (_MIN_TIME_SENTINEL, _MIN_TIME_SENTINEL)
        )
        batch_times = [
            _MIN_TIME_SENTINEL if metrics[name] is None else metrics[name]
            for name in _CLOCKS
        ]
        max_times = list(map(max, previous_times, batch_times))
        columns = [
            F.lit(max_time).cast("bigint").alias(name)
            for name, max_time in zip(_CLOCKS, max_times)
        ]
        self._clocks.replace_all(spark.range(1, numPartitions=1).select(*columns), load)
        return max_times

    def _all_covers(self, polls: DataFrame) -> DataFrame:
        """Merge new polls with the stored coverage, returning one row per channel and slice.

        A slice is covered from its first poll (``since``) onwards, and up to the expiry of earlier
        polls (``until``). ``old_since`` and ``old_until`` hold those bounds before the merge.
        """
        fetched_at = F.col("fetched_at")
        expires_at = plus_seconds(F.col("fetched_at"), self._fresh)
        null_timestamp = F.lit(None).cast("timestamp")

        def build_coverage(since: Column, until: Column) -> Column:
            time_slice = self._slice_of(F.coalesce(since, until))
            return F.struct(
                time_slice.alias("slice"), since.alias("since"), until.alias("until")
            )

        slice_bounds = F.array(
            build_coverage(fetched_at, null_timestamp),
            build_coverage(null_timestamp, expires_at),
        )
        coverage = polls.select(
            "listed_channel", F.inline(slice_bounds), F.lit(False).alias("old")
        )
        if self._covers.exists():
            coverage = coverage.unionByName(
                self._covers.read().withColumn("old", F.lit(True))
            )
        return coverage.groupBy(*_COVERAGE_KEY).agg(
            F.min("since").alias("since"),
            F.max("until").alias("until"),
            F.min(F.when(F.col("old"), F.col("since"))).alias("old_since"),
            F.max(F.when(F.col("old"), F.col("until"))).alias("old_until"),
        )


def _is_within(since_col: str, until_col: str) -> Column:
    sent_at = F.col("sent_at")
    return ((sent_at <= F.col(until_col)) | (sent_at >= F.col(since_col))).eqNullSafe(
        True
    )
