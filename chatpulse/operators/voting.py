"""Compute the most frequent value in event-time windows.

Windows are epoch-aligned and end-exclusive. Every row with a timestamp counts as one vote. Null is
counted like any other value, and ties go to the greatest value, with null sorting lowest. All
operators except ``rank_top_words`` also support streams with a watermark on the time column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.labels import (
    COUNTERS,
    count_labels,
    leader,
    rank_labels,
    sum_columns,
)
from chatpulse.functions.once import with_column_no_inline
from chatpulse.functions.text import words
from chatpulse.functions.times import parse_utc

ONE_MINUTE = "1 minute"


def window_tally(
    df: DataFrame,
    value_col: str,
    time_col: str,
    duration: str = ONE_MINUTE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row ``count`` per ``window`` and value of ``value_col``."""
    return df.groupBy(F.window(time_col, duration), *by, value_col).count()


def compute_window_winners(
    df: DataFrame,
    value_col: str,
    time_col: str,
    duration: str = ONE_MINUTE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each window's mode as ``avg_<value_col>``, with its ``votes`` and total ``messages``."""
    return (
        window_tally(df, value_col, time_col, duration, by)
        .groupBy("window", *by)
        .agg(
            F.max(F.struct("count", value_col)).alias("top"),
            F.sum("count").alias("messages"),
        )
        .select(
            "window",
            *by,
            F.col("top")[value_col].alias(f"avg_{value_col}"),
            F.col("top")["count"].alias("votes"),
            "messages",
        )
    )


def tally_sentiment(labelled: DataFrame, *keys: Column | str) -> DataFrame:
    """Count each group's total ``messages`` and its messages per label."""
    return labelled.groupBy(*keys).agg(F.count("*").alias("messages"), *count_labels())


def sum_tallies(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up sentiment tallies to a coarser grouping."""
    return tallies.groupBy(*keys).agg(*sum_columns("messages", *COUNTERS))


def with_winner(tallies: DataFrame) -> DataFrame:
    """Add each tally's most frequent label as ``avg_sentiment``, along with its ``votes``."""
    # Fail on unknown labels, which have no counter and would silently lose regardless of their votes.
    all_counted = sum(map(F.col, COUNTERS)) == F.col("messages")
    label_error = F.raise_error(
        "This vote needs the labels positive, negative and neutral"
    )
    winner = F.when(all_counted, leader()).otherwise(label_error)
    return tallies.withColumns(
        {"avg_sentiment": winner["label"], "votes": winner["votes"]}
    )


def compute_sentiment_vote(
    labelled: DataFrame,
    time_col: str,
    duration: str = ONE_MINUTE,
    by: Sequence[str] = (),
) -> DataFrame:
    """``window_winner`` for the standard labels, in one shuffle and with every label's count."""
    return with_winner(tally_sentiment(labelled, F.window(time_col, duration), *by))


def compute_sliding_sentiment_vote(
    labelled: DataFrame, time_col: str, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Compute the vote over sliding windows, pre-aggregating into panes to avoid duplicating rows."""
    if window_seconds % slide_seconds:
        raise ValueError("The window length must be a multiple of the slide")
    slide = f"{slide_seconds} seconds"
    panes = tally_sentiment(labelled, F.window(time_col, slide))
    return with_winner(
        sum_tallies(panes, F.window("window", f"{window_seconds} seconds", slide))
    )


def with_margins(votes: DataFrame) -> DataFrame:
    """Add the runner-up, the winning margin and the winner's vote share to a sentiment vote."""
    runner_up = F.get(rank_labels(), 1)
    return votes.withColumns(
        {
            "runner_up": runner_up["label"],
            "runner_up_votes": F.coalesce(runner_up["votes"], F.lit(0)),
        }
    ).withColumns(
        {
            "margin": F.col("votes") - F.col("runner_up_votes"),
            "vote_share": F.col("votes") / F.col("messages"),
        }
    )


def rank_top_words(
    df: DataFrame,
    text_col: str,
    time_col: str,
    duration: str = ONE_MINUTE,
    top_n: int = 3,
) -> DataFrame:
    """Return each window's most frequent words, with their ``word_rank`` and ``occurrences``."""
    occurrences = df.select(time_col, F.explode(words(F.col(text_col))).alias("word"))
    rank_window = Window.partitionBy("window").orderBy(F.desc("count"), F.desc("word"))
    # Filtering on the rank lets Spark keep only each task's top N rows before shuffling by window.
    rank = F.row_number().over(rank_window)
    return (
        window_tally(occurrences, "word", time_col, duration)
        .select(
            "window",
            rank.alias("word_rank"),
            "word",
            F.col("count").alias("occurrences"),
        )
        .filter(F.col("word_rank") <= top_n)
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    start = F.col("window.start")
    end = F.col("window.end")
    return df.select(start.alias("window_start"), end.alias("window_end"), "*").drop(
        "window"
    )


def split_by_parseable_time(
    df: DataFrame, text_col: str, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Parse ``text_col`` into the timestamp ``time_col`` and return the parsed and unparseable rows."""
    parsed = with_column_no_inline(df, time_col, parse_utc(F.col(text_col)))
    return parsed.filter(F.col(time_col).isNotNull()), parsed.filter(
        F.col(time_col).isNull()
    ).drop(time_col)
