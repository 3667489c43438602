"""Sessionize each key's events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.times import floor_time, plus_seconds


def time_slot(time_col: str, gap_seconds: int) -> Column:
    """Return the ``slot`` that ``aggregate_session_slots`` assigns to an event."""
    return floor_time(F.col(time_col), gap_seconds).alias("slot")


def aggregate_session_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *measures: Column
) -> DataFrame:
    """Aggregate events per key and time slot, and assign each slot its ``session_start``.

    Inactivity longer than ``gap_seconds`` starts a new session. Slots are as long as the gap, so a
    slot never spans two sessions, and only one row per key and slot is sorted regardless of event
    volume. Each row has ``first_at``, ``last_at`` and the ``measures``.
    """
    slots = events.groupBy(*keys, time_slot(time_col, gap_seconds)).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *measures
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    within_gap = F.col("first_at") <= plus_seconds(
        F.lag("last_at").over(key_window), gap_seconds
    )
    session_start = F.when(within_gap, None).otherwise(F.col("first_at"))
    return slots.withColumn("session_start", session_start).withColumn(
        "session_start", F.max("session_start").over(key_window)
    )
