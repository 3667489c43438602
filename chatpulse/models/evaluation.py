"""Model evaluation against hand-labelled examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.labels import LABELS
from chatpulse.models.base import SentimentModel


def valid_examples(examples: DataFrame) -> DataFrame:
    """Filter to examples with non-null content and one of the three supported labels."""
    return examples.filter(
        F.col("content").isNotNull() & F.col("sentiment").isin(*LABELS)
    )


def predict(examples: DataFrame, model: SentimentModel) -> DataFrame:
    """Add the model's ``predicted`` label and ``score``, preserving the ground-truth label."""
    scored = model.score(examples.withColumnRenamed("sentiment", "_hand_label"))
    prediction = F.col("sentiment")
    return scored.withColumns(
        {
            "sentiment": F.col("_hand_label"),
            "predicted": prediction["label"],
            "score": prediction["score"],
        }
    ).drop("_hand_label")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the example count and overall accuracy."""
    is_correct = (F.col("predicted") == F.col("sentiment")).cast("int")
    return predictions.agg(
        F.count("*").alias("examples"), F.avg(is_correct).alias("accuracy")
    )


def precision_and_recall(predictions: DataFrame, by: str = "lang") -> DataFrame:
    """Compute precision, recall and F1 for each of the three labels in each group."""
    confusion_matrix = predictions.groupBy(
        by, F.col("sentiment").alias("hand"), F.col("predicted").alias("model")
    ).count()
    is_actual = F.col("hand") == F.col("sentiment")
    is_predicted = F.col("model") == F.col("sentiment")
    conditions = {
        "examples": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    count_exprs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        confusion_matrix.withColumn("sentiment", F.explode(F.lit(list(LABELS))))
        .groupBy(by, "sentiment")
        .agg(*count_exprs)
        .withColumns(
            {
                "precision_rate": F.try_divide("correct", "predicted"),
                "recall_rate": F.try_divide("correct", "examples"),
                "f1": F.try_divide(
                    2 * F.col("correct"), F.col("examples") + F.col("predicted")
                ),
            }
        )
    )
