"""The interface between jobs and sentiment models."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SentimentModel(ABC):
    """Predicts a sentiment label and confidence score for text in batch or streaming DataFrames."""

    #: Whether labels are limited to positive, negative and neutral, making vote counting cheaper.
    standard_labels: bool = True

    @abstractmethod
    def score(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        """Add a ``sentiment`` column: a struct of ``label`` and ``score``, null for null text."""

    def label(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        """Add a ``sentiment`` column containing only the label."""
        return self.score(df, text_col).withColumn(
            "sentiment", F.col("sentiment.label")
        )


def result(label: Column, score: Column) -> Column:
    """Build the ``sentiment`` struct that ``SentimentModel.score`` adds."""
    return F.struct(label.alias("label"), score.alias("score"))
