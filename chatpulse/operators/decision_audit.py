"""Data quality checks on published decisions: validity, completeness, latency and uniformity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.buttons import (
    ALL_BUTTONS,
    BUTTON_SETS,
    allowed_buttons,
    button_set,
)
from chatpulse.functions.keys import is_aligned_window, parse_window_key
from chatpulse.functions.once import with_column_no_inline
from chatpulse.functions.times import MINUTE
from chatpulse.operators.decisions import decode_decisions


def validate_decisions(records: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Add each record's decoded fields and a ``verdict``: ``ok`` or the first failed check."""
    button = F.col("button")
    status = (
        F.when(F.col("corrupt"), "corrupt")
        .when(~is_aligned_window(F.col("window"), window_seconds), "bad_key")
        .when(button.isNull() | ~button.isin(*ALL_BUTTONS), "unknown_button")
        .when(
            ~F.array_contains(allowed_buttons(F.col("avg_sentiment")), button),
            "wrong_button",
        )
        .otherwise("ok")
    )
    validated = with_column_no_inline(
        _with_windows(decode_decisions(records)), "verdict", status
    )
    return validated.withColumn("window_start", F.col("window.start")).drop(
        "window", "corrupt"
    )


def decision_outages(records: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Find the gaps between consecutive published windows in each topic.

    Replays are deduplicated first, so each topic's sort handles at most one row per time window.
    """
    windows = (
        _with_windows(records.select("topic", "msg_key").distinct())
        .filter(is_aligned_window(F.col("window"), window_seconds))
        .select("topic", "window.*")
    )
    previous_end = F.lag("end").over(Window.partitionBy("topic").orderBy("start"))
    gap_seconds = F.unix_seconds("outage_end") - F.unix_seconds("outage_start")
    return (
        windows.select("topic", previous_end.alias("outage_start"), "start")
        .withColumnRenamed("start", "outage_end")
        .withColumn("missing_windows", (gap_seconds / window_seconds).cast("bigint"))
        .filter(F.col("missing_windows") > 0)
    )


def decision_delays(records: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum delay to first publication, per topic."""
    first_published = records.groupBy("topic", "msg_key").agg(
        F.min("msg_time").alias("msg_time")
    )
    delay_ms = F.unix_millis("msg_time") - F.unix_millis("window.end")
    histogram = (
        _with_windows(first_published)
        .filter(F.col("window").isNotNull())
        .groupBy("topic", delay_ms.alias("delay"))
        .count()
    )
    window_spec = Window.partitionBy("topic")
    total = F.sum("count").over(window_spec)
    running_total = F.sum("count").over(window_spec.orderBy("delay"))
    cumulative = histogram.withColumns({"total": total, "reached": running_total})

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("delay"))
        )

    return cumulative.groupBy("topic").agg(
        F.sum("count").alias("decisions"),
        percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"),
        F.max("delay").alias("max_ms"),
    )


def button_fairness(records: DataFrame) -> DataFrame:
    """Count presses per button and compute each set's chi-square against a uniform distribution."""
    decisions = decode_decisions(records).withColumn(
        "button_set", button_set(F.col("avg_sentiment"))
    )

    def count_presses(set_name: str, button: str) -> Column:
        presses = F.count_if(
            (F.col("button_set") == set_name) & (F.col("button") == button)
        )
        return F.struct(
            F.lit(set_name).alias("button_set"),
            F.lit(button).alias("button"),
            presses.alias("presses"),
        )

    count_exprs = [
        count_presses(name, button)
        for name, buttons in BUTTON_SETS.items()
        for button in buttons
    ]
    window_spec = Window.partitionBy("button_set")
    chi_square_term = F.try_divide(
        (F.col("presses") - F.col("expected")) ** 2, F.col("expected")
    )
    return (
        decisions.agg(F.array(*count_exprs).alias("cells"))
        .select(F.inline("cells"))
        .withColumn("expected", F.avg("presses").over(window_spec))
        .withColumn("chi_square", F.sum(chi_square_term).over(window_spec))
    )


def _with_windows(records: DataFrame) -> DataFrame:
    return with_column_no_inline(records, "window", parse_window_key(F.col("msg_key")))
