"""A random placeholder model for running jobs before a real model is chosen."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.draws import DEFAULT_SEED, fast_draw, pick_element
from chatpulse.functions.labels import LABELS
from chatpulse.models.base import SentimentModel, result
from chatpulse.sources.schemas import RECORD_ID


@dataclass(frozen=True)
class RandomModel(SentimentModel):
    """Assigns a uniformly random label seeded by the ``identity`` columns, even for null text."""

    seed: int = DEFAULT_SEED
    identity: Sequence[str] = RECORD_ID

    def score(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        label = pick_element(
            F.lit(list(LABELS)), fast_draw(self.seed, "sentiment", *self.identity)
        )
        return df.withColumn("sentiment", result(label, F.lit(1 / len(LABELS))))
