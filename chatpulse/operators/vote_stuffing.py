"""Detect vote stuffing: message floods from one author and text duplicated across many authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.labels import sum_columns
from chatpulse.functions.once import with_column_no_inline
from chatpulse.functions.text import normalize_text
from chatpulse.functions.times import floor_time, plus_seconds
from chatpulse.operators.joins import lookup_join
from chatpulse.operators.sessions import aggregate_session_slots, time_slot

_SENDER_KEY = ("channel", "author")
_SPANS_PER_SLICE = 4


def copy_paste_waves(
    messages: DataFrame, gap_seconds: int = 30, min_authors: int = 3
) -> DataFrame:
    """Sessionize by channel and normalized text, keeping sessions with at least ``min_authors`` authors."""
    keys = ["channel", "wave_text"]
    normalized = with_column_no_inline(
        messages, "wave_text", normalize_text(F.col("content"))
    )
    non_empty = normalized.filter(F.col("wave_text") != "").select(
        *keys, "author", "sent_at"
    )
    session_window = Window.partitionBy(*keys, "session_start")
    # Most texts are never repeated, so count distinct authors only in sessions with enough messages.
    candidates = (
        aggregate_session_slots(
            non_empty, keys, "sent_at", gap_seconds, F.count("author").alias("signed")
        )
        .withColumn("signed", F.sum("signed").over(session_window))
        .filter(F.col("signed") >= min_authors)
        .select(*keys, "slot", F.col("session_start").alias("wave_start"))
    )
    slotted = non_empty.select("*", time_slot("sent_at", gap_seconds))
    return (
        lookup_join(slotted, candidates, [*keys, "slot"])
        .groupBy(*keys, "wave_start")
        .agg(
            F.max("sent_at").alias("wave_end"),
            F.count("*").alias("messages"),
            F.count_distinct("author").alias("authors"),
        )
        .filter(F.col("authors") >= min_authors)
    )


def find_flooding_authors(
    messages: DataFrame, window_seconds: int = 30, min_peak: int = 10
) -> DataFrame:
    """Find authors who sent a channel at least ``min_peak`` messages within a sliding window.

    Redeliveries are counted once. The count is partitioned into short time slices that overlap by
    one window length, so a bot's entire history is never sorted in a single task.
    """
    sent_at = F.col("sent_at")
    distinct_messages = F.count_distinct("message_id") + F.count_if(
        F.col("message_id").isNull()
    )
    timestamp_counts = (
        _filter_candidate_senders(
            messages.filter(F.col("author").isNotNull()), window_seconds, min_peak
        )
        .groupBy(*_SENDER_KEY, "sent_at")
        .agg(distinct_messages.alias("messages"))
    )
    slice_seconds = _SPANS_PER_SLICE * window_seconds
    event_slice = floor_time(sent_at, slice_seconds)
    expiry_slice = floor_time(plus_seconds(sent_at, window_seconds), slice_seconds)
    # Add messages to the count when sent and subtract them one window length later. A running sum of
    # these deltas takes linear time, whereas Spark recomputes a sliding frame for every row.
    deltas = [
        F.struct(
            plus_seconds(sent_at, delay).alias("at"),
            (sign * F.col("messages")).alias("step"),
        )
        for delay, sign in ((0, 1), (window_seconds, -1))
    ]
    cumulative_window = Window.partitionBy(*_SENDER_KEY, "slice").orderBy("at")
    return (
        timestamp_counts.withColumn(
            "slice", F.explode(F.array_distinct(F.array(event_slice, expiry_slice)))
        )
        .select("*", F.inline(F.array(*deltas)))
        .withColumn("rate", F.sum("step").over(cumulative_window))
        .filter((F.col("slice") == event_slice) & (F.col("step") > 0))
        .groupBy(*_SENDER_KEY)
        .agg(
            F.max("rate").alias("peak_messages"),
            F.min(F.struct(-F.col("rate"), sent_at))["sent_at"].alias("peak_at"),
            *sum_columns("messages"),
        )
        .filter(F.col("peak_messages") >= min_peak)
    )


def _filter_candidate_senders(
    messages: DataFrame, window_seconds: int, min_peak: int
) -> DataFrame:
    """Prefilter messages to the few senders who could have reached ``min_peak``.

    A sliding window overlaps at most two fixed slots of the same length, so one of them holds at
    least half of the peak. Grouping by a hash reduces shuffle size, and a collision only adds a
    false-positive candidate.
    """
    hashed = messages.withColumn("_sender", F.xxhash64(*_SENDER_KEY))
    slot_counts = hashed.groupBy(
        "_sender", time_slot("sent_at", window_seconds)
    ).count()
    candidates = (
        slot_counts.filter(2 * F.col("count") >= min_peak).select("_sender").distinct()
    )
    return lookup_join(hashed, candidates, ["_sender"], "left_semi")
