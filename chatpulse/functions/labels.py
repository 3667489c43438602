"""Column expressions for counting and ranking sentiment labels.

With one counter column per label, vote counting is a single hash aggregation with fixed-width
state, and partial counts can be added or subtracted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("positive", "negative", "neutral")

# Maps each counter column to the label it counts.
COUNTERS = {**{label: label for label in LABELS}, "unlabelled": None}


def count_labels(counters: Sequence[str] = tuple(COUNTERS)) -> list[Column]:
    """Return one aggregate per counter, counting its label in the ``sentiment`` column."""
    sentiment = F.col("sentiment")
    return [
        F.count_if(sentiment.eqNullSafe(COUNTERS[name])).alias(name)
        for name in counters
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return aggregates that sum partial counts, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def leader(get_votes: Callable[[str], Column] = F.col) -> Column:
    """Return the winning ``label`` and its ``votes``, looking up counters with ``get_votes``.

    Ties are broken by label in descending order: positive, neutral, negative, then null.
    """
    return F.greatest(*_label_vote_structs(get_votes))


def rank_labels() -> Column:
    """Return an array of the labels with at least one vote, by descending vote count."""
    ranked = F.sort_array(F.array(*_label_vote_structs(F.col)), asc=False)
    return F.filter(ranked, lambda candidate: candidate["votes"] > 0)


def sentiment_polarity(sentiment: Column) -> Column:
    """Return 1 for positive, -1 for negative and 0 otherwise."""
    return (
        F.when(sentiment == "positive", 1)
        .when(sentiment == "negative", -1)
        .otherwise(0)
    )


def _label_vote_structs(get_votes: Callable[[str], Column]) -> list[Column]:
    return [
        F.struct(
            get_votes(name).alias("votes"), F.lit(label).cast("string").alias("label")
        )
        for name, label in COUNTERS.items()
    ]
