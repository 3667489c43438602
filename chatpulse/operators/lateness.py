"""Find the votes that a streaming job would drop as late data, given the actual arrival order.

For a given watermark delay, a window closes on the first arrival of a message sent at least that
long after the window's end. Any of its messages received after that are late. One closing time per
window is therefore enough to classify every message, without sorting the messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.times import MINUTE, floor_time
from chatpulse.operators.joins import lookup_join


def with_late_flag(
    messages: DataFrame, delay_seconds: int, window_seconds: int = MINUTE
) -> DataFrame:
    """Add ``window_start`` and a ``late`` flag to each message."""
    windowed = _with_closing_times(messages, [delay_seconds], window_seconds)
    closed_at_col = _closing_column(delay_seconds)
    is_late = (F.col("received_at") > F.col(closed_at_col)).eqNullSafe(True)
    return windowed.withColumn("late", is_late).drop(closed_at_col)


def lateness_sweep(
    messages: DataFrame,
    delays: Sequence[int] = (0, 5, 30, 60, 300),
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Count late messages and affected windows for each watermark delay, given in seconds."""
    late_counts = [
        F.count_if(F.col("received_at") > F.col(_closing_column(delay))).alias(
            f"late_{delay}"
        )
        for delay in delays
    ]
    window_counts = (
        _with_closing_times(messages, delays, window_seconds)
        .groupBy("window_start")
        .agg(F.count("*").alias("messages"), *late_counts)
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
            F.coalesce(F.sum(f"late_{delay}"), F.lit(0)).alias("late_messages"),
            F.count_if(F.col(f"late_{delay}") > 0).alias("windows_hit"),
        )
        for delay in delays
    ]
    return (
        window_counts.agg(F.array(*delay_stats).alias("settings"))
        .select(F.inline("settings"))
        .withColumn("late_share", F.try_divide("late_messages", "messages"))
    )


def _with_closing_times(
    messages: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """Add ``window_start`` and the window's closing time per delay (null if it never closed)."""
    # The unpartitioned window has one row per time window, so it scales with time span, not volume.
    later_rows = Window.orderBy(F.desc("window_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closing_times = _watermark_arrivals(messages, delays, window_seconds).withColumns(
        {name: F.min(name).over(later_rows) for name in map(_closing_column, delays)}
    )
    windowed = messages.withColumn(
        "window_start", floor_time(F.col("sent_at"), window_seconds)
    )
    return lookup_join(windowed, closing_times, ["window_start"])


def _watermark_arrivals(
    messages: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """For each window and delay, return the first arrival whose watermark falls in the window.

    A message's watermark is its event time minus the delay.
    """
    first_arrivals = messages.groupBy(
        floor_time(F.col("sent_at"), 1).alias("second")
    ).agg(F.min("received_at").alias("received_at"))

    def min_received_at(delay: int) -> Column:
        received_at = F.when(F.col("delay") == delay, F.col("received_at"))
        return F.min(received_at).alias(_closing_column(delay))

    watermark = F.timestamp_seconds(F.unix_seconds("second") - F.col("delay"))
    # Always include a delay of 0 so that every window with messages gets a row.
    return (
        first_arrivals.withColumn("delay", F.explode(F.lit(sorted({0, *delays}))))
        .groupBy(floor_time(watermark, window_seconds).alias("window_start"))
        .agg(*map(min_received_at, delays))
    )


def _closing_column(delay_seconds: int) -> str:
    return f"closed_at_{delay_seconds}"
