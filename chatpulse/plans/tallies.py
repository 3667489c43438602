"""Persisted vote counts that handle late, incremental and duplicate chat loads."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse import scratch
from chatpulse.functions.labels import COUNTERS, count_labels, sum_columns
from chatpulse.functions.times import HOUR, MINUTE, floor_time, plus_seconds, utc_date
from chatpulse.operators.lateness import with_late_flag
from chatpulse.operators.voting import (
    sum_tallies,
    tally_sentiment,
    with_window_bounds,
    with_winner,
)
from chatpulse.sources.files import write_table
from chatpulse.sources.versioned import LoadId, VersionedTable
from chatpulse.streaming.sinks import (
    AVAILABLE_NOW,
    start_parquet_sink,
    start_foreach_batch,
)

log = logging.getLogger(__name__)


def merge_hourly_tallies(labelled: DataFrame, output: str) -> VersionedTable:
    """Merge chat into vote counts per channel, minute and label, one ingestion hour at a time.

    ``labelled`` must contain complete clock hours of ``received_at``. Each hour is an idempotent
    load, applied oldest first, that rewrites only the event-hour partitions it has votes for. If an
    hour is reloaded with a different message count, the job fails before merging anything.
    """
    table = VersionedTable(labelled.sparkSession, output, partition_by="event_hour")
    sent_at = F.col("sent_at")
    keys = ["event_hour", "channel", "window_start", "sentiment"]
    windowed = labelled.withColumns(
        {
            "received_hour": F.unix_seconds(floor_time(F.col("received_at"), HOUR)),
            "event_hour": F.unix_seconds(floor_time(sent_at, HOUR)),
            "window_start": floor_time(sent_at, MINUTE),
        }
    )
    # Aggregate all loads in a single pass. Each merge then reads only its own partition.
    counts = write_table(
        windowed.groupBy("received_hour", *keys).agg(F.count("*").alias("votes")),
        scratch.new_scratch_path(labelled.sparkSession, "loads"),
        partition_by=["received_hour"],
    )
    hourly_totals = sorted(counts.groupBy("received_hour").sum("votes").collect())
    # Use the message count as the load number so the table persists it for later validation.
    load_ids = {
        hour: LoadId(f"received-{hour}", total) for hour, total in hourly_totals
    }
    merged_loads = table.last_loads()
    for hour, load_id in load_ids.items():
        if merged_loads.get(load_id.name, load_id.number) != load_id.number:
            raise ValueError(
                f"The hour from {datetime.fromtimestamp(hour, UTC)} was merged with "
                f"{merged_loads[load_id.name]} messages and now has {load_id.number}: load whole hours only"
            )
    for hour, load_id in load_ids.items():
        votes = counts.filter(F.col("received_hour") == hour).drop("received_hour")
        table.accumulate(votes, keys, load_id)
    if not table.exists():
        table.replace_all(counts.drop("received_hour"))
    return table


def start_scoreboard(
    labelled: DataFrame,
    output: str,
    checkpoint: str,
    window_seconds: int = MINUTE,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update each window's label counts and winner from labelled topic records.

    Records are windowed by ``sent_at``; ``restored_votes`` counts those whose ``msg_time`` is outside
    the window. The table is the only state, so windows never close and late records always count.
    """
    table = VersionedTable(labelled.sparkSession, output, partition_by="event_date")
    keys = ("event_date", "window_start")
    counts = [
        F.count("*").alias("messages"),
        F.count_if("restored").alias("restored_votes"),
    ]

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = sum_columns("messages", "restored_votes", *COUNTERS)
        return with_winner(incoming.unionByName(existing).groupBy(*keys).agg(*sums))

    def merge_batch(batch: DataFrame, load_id: LoadId) -> None:
        table.merge(
            with_winner(batch.groupBy(*keys).agg(*counts, *count_labels())),
            merge_counts,
            load_id,
        )

    window_start = floor_time(F.col("sent_at"), window_seconds)
    votes = labelled.select(
        utc_date(window_start).alias("event_date"),
        window_start.alias("window_start"),
        (floor_time(F.col("msg_time"), window_seconds) != window_start).alias(
            "restored"
        ),
        "sentiment",
    )
    return start_foreach_batch(votes, merge_batch, checkpoint, trigger)


def start_vote_count(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    window_seconds: int = MINUTE,
    lateness_seconds: int = 5,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each window's vote count once. Late messages for a closed window are dropped."""
    windows = messages.withWatermark("sent_at", f"{lateness_seconds} seconds").groupBy(
        F.window("sent_at", f"{window_seconds} seconds")
    )
    counts = with_window_bounds(windows.agg(F.count("*").alias("votes")))
    return start_parquet_sink(counts, output, checkpoint, trigger)


def report_dropped(
    messages: DataFrame,
    vote_counts: DataFrame,
    output: str,
    window_seconds: int = MINUTE,
    lateness_seconds: int = 5,
) -> int:
    """Write how many messages ``start_vote_count`` dropped per closed window, and return the total.

    Spark's built-in metric is unsuitable because it counts partially aggregated rows, not messages.
    """
    window_start = floor_time(F.col("sent_at"), window_seconds).alias("window_start")
    windows = messages.groupBy(window_start).agg(
        F.count("*").alias("messages"), F.max("sent_at").alias("newest")
    )
    windows, metrics = scratch.checkpoint_with_metrics(
        windows, newest=F.unix_micros(F.max("newest"))
    )
    closes_at = plus_seconds(F.col("window_start"), window_seconds + lateness_seconds)
    dropped_counts = (
        windows.filter(F.unix_micros(closes_at) <= F.lit(metrics["newest"]))
        .join(vote_counts, "window_start", "left")
        .withColumn("dropped", F.col("messages") - F.coalesce("votes", F.lit(0)))
        .filter(F.col("dropped") > 0)
        .select("window_start", "dropped")
    )
    total_dropped = (
        write_table(dropped_counts, output).agg(F.sum("dropped")).first()[0] or 0
    )
    log.info(
        "%d messages came after their window had closed; see %s", total_dropped, output
    )
    return total_dropped


def correct_late_votes(
    labelled: DataFrame, output: str, lateness_seconds: int = 5
) -> DataFrame:
    """Write the winners a streaming job would publish, then recompute windows with late messages.

    Windows already in the table keep their existing winner until they are recomputed. Returns one
    row per recomputed window, with the winner before and after including late messages.
    """
    table = VersionedTable(labelled.sparkSession, output, partition_by="event_date")
    flagged = with_late_flag(labelled, lateness_seconds)
    tallies = scratch.checkpoint(tally_sentiment(flagged, "window_start", "late"))
    on_time_winners = _select_winners(tallies.filter(~F.col("late")))
    table.merge(on_time_winners, _insert_new_windows)

    late_counts = tallies.filter("late").select(
        "window_start", F.col("messages").alias("late_messages")
    )
    corrected_tallies = sum_tallies(
        tallies.join(late_counts, "window_start", "left_semi"), "window_start"
    )
    table.upsert(_select_winners(corrected_tallies), ["window_start"])

    return (
        late_counts.join(
            _prefix_winner_columns(on_time_winners, "old"), "window_start", "left"
        )
        .join(_prefix_winner_columns(table.read(), "new"), "window_start")
        .fillna(0, ["old_votes"])
        .withColumn(
            "changed", ~F.col("old_sentiment").eqNullSafe(F.col("new_sentiment"))
        )
    )


def _select_winners(tallies: DataFrame) -> DataFrame:
    event_date = utc_date(F.col("window_start")).alias("event_date")
    return with_winner(tallies).select(
        event_date, "window_start", "avg_sentiment", "votes"
    )


def _insert_new_windows(existing: DataFrame, winners: DataFrame) -> DataFrame:
    return existing.unionByName(winners.join(existing, "window_start", "left_anti"))


def _prefix_winner_columns(winners: DataFrame, prefix: str) -> DataFrame:
    return winners.select(
        "window_start",
        F.col("avg_sentiment").alias(f"{prefix}_sentiment"),
        F.col("votes").alias(f"{prefix}_votes"),
    )
