"""The training jobs: train a sentiment model or extend a lexicon, then save and evaluate it."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.models import LearnedModel, LexiconModel
from chatpulse.models.evaluation import accuracy, predict, valid_examples
from chatpulse.models.slang import extend_lexicon
from chatpulse.sources.files import write_table

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """The reloaded model, with its predictions and accuracy on the held-out examples."""

    model: LearnedModel
    predictions: DataFrame
    accuracy: float | None


def train_model(examples: DataFrame, output: str) -> TrainingResult:
    """Train a model and write ``model``, held-out ``predictions`` and ``accuracy`` to a new folder."""
    dataset = valid_examples(examples)
    LearnedModel.train(dataset.filter(~F.col("held_out"))).save(f"{output}/model")

    # Evaluate the saved model that other jobs will load, which also verifies that it is complete.
    model = LearnedModel.load(f"{output}/model")
    predictions = write_table(
        predict(dataset.filter("held_out"), model), f"{output}/predictions"
    )
    report = write_table(accuracy(predictions), f"{output}/accuracy").first()
    log.info("Accuracy on %d held-out examples: %s", report.examples, report.accuracy)
    return TrainingResult(model, predictions, report.accuracy)


class LexiconExtensionResult(NamedTuple):
    """The saved lexicon and the accuracy of the "supplied" and "extended" lexicons."""

    lexicon: DataFrame
    accuracy: dict[str, float | None]


def learn_slang(
    lexicon: DataFrame, messages: DataFrame, examples: DataFrame, output: str
) -> LexiconExtensionResult:
    """Write the extended ``lexicon``, which any job accepts as its model, and its ``accuracy``.

    The hand-labelled ``examples`` are used only for evaluation.
    """
    extended = write_table(extend_lexicon(lexicon, messages), f"{output}/lexicon")

    def evaluate_lexicon(name: str, weights: DataFrame) -> DataFrame:
        predictions = predict(valid_examples(examples), LexiconModel(weights))
        return accuracy(predictions).withColumn("lexicon", F.lit(name))

    metrics = evaluate_lexicon("supplied", lexicon).unionByName(
        evaluate_lexicon("extended", extended)
    )
    report = dict(
        write_table(metrics, f"{output}/accuracy")
        .select("lexicon", "accuracy")
        .collect()
    )
    log.info("Accuracy on hand-labelled examples: %s", report)
    return LexiconExtensionResult(extended, report)
