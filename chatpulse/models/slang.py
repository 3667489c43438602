"""Lexicon expansion: infer the sentiment of out-of-vocabulary words from co-occurrence in chat."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.labels import count_labels
from chatpulse.functions.once import with_column_no_inline
from chatpulse.functions.text import words
from chatpulse.models.lexicon import LexiconModel
from chatpulse.scratch import stage_with_metrics

_POLAR_LABELS = ("positive", "negative")
_MAX_WEIGHT = 3


def extend_lexicon(
    lexicon: DataFrame,
    messages: DataFrame,
    min_z_score: float = 3.5,
    min_log_odds: float = 0.8,
) -> DataFrame:
    """Return the lexicon's ``token`` and ``weight`` rows plus new tokens flagged as ``learned``.

    Messages are labelled with the existing lexicon. A new token's weight is its rounded log odds
    ratio of positive to negative texts against the baseline, with magnitude clamped to [1, 3]. A
    token is added only if its absolute log odds ratio is at least ``min_log_odds`` and its absolute
    z-score is at least ``min_z_score``. Normalized texts are deduplicated first, so repeated
    messages count only once.
    """
    normalized_text = F.array_join(words(F.col("content")), " ").alias("content")
    labelled = LexiconModel(lexicon).label(messages.select(normalized_text).distinct())
    tokens = (
        with_column_no_inline(labelled, "sentiment", F.col("sentiment"))
        .filter(F.col("sentiment").isin(*_POLAR_LABELS))
        .select(
            F.explode(F.array_distinct(F.split("content", " "))).alias("token"),
            "sentiment",
        )
    )
    oov_counts = (
        tokens.groupBy("token")
        .agg(*count_labels(_POLAR_LABELS))
        .join(lexicon, "token", "left_anti")
    )
    oov_counts, totals = stage_with_metrics(
        oov_counts, **{label: F.sum(label) for label in _POLAR_LABELS}
    )

    total_positive, total_negative = (
        (totals[label] or 0) + 1 for label in _POLAR_LABELS
    )
    base_rate = total_positive / (total_positive + total_negative)
    positive, negative = map(F.col, _POLAR_LABELS)
    num_texts = positive + negative
    z_score = (positive - base_rate * num_texts) / F.sqrt(
        num_texts * base_rate * (1 - base_rate)
    )
    # Smooth with two pseudo-counts, split at the base rate, to keep the odds finite.
    odds = (positive + 2 * base_rate) / (negative + 2 * (1 - base_rate))
    log_odds_ratio = F.log(odds) - math.log(total_positive / total_negative)
    magnitude = F.least(
        F.greatest(F.round(F.abs(log_odds_ratio)), F.lit(1)), F.lit(_MAX_WEIGHT)
    )

    is_significant = (F.abs(z_score) >= min_z_score) & (
        F.abs(log_odds_ratio) >= min_log_odds
    )
    learned = oov_counts.filter(is_significant).select(
        "token", (F.signum(log_odds_ratio) * magnitude).cast("int").alias("weight")
    )
    seed_lexicon = lexicon.select("token", "weight", F.lit(False).alias("learned"))
    return seed_lexicon.unionByName(learned.withColumn("learned", F.lit(True)))
