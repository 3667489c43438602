"""A Spark ML sentiment model trained on hand-labelled chat messages."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.labels import LABELS
from chatpulse.functions.text import words
from chatpulse.models.base import SentimentModel, result
from chatpulse.scratch import checkpoint_with_metrics

# Prepended to every text's terms so that even an empty text has a feature.
_START_TOKEN = "^"


class LearnedModel(SentimentModel):
    """Language-agnostic logistic regression over unigrams and bigrams.

    Bigrams capture negations such as "not good". Scoring runs entirely in the JVM.
    """

    def __init__(self, pipeline: PipelineModel):
        self._stages = pipeline

    @classmethod
    def train(
        cls, examples: DataFrame, max_features: int = 1 << 18, max_iter: int = 30
    ) -> "LearnedModel":
        """Fit on rows with a non-null ``content`` and one of the three labels as ``sentiment``.

        Feature hashing retains every term without building a vocabulary. The feature dimension
        is ``max_features``, or smaller if the training set has too few terms to need that many.
        """
        training_df, num_rows, num_terms = _training_rows(examples)
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="_features",
            numFeatures=min(max_features, 4 * num_terms),
            binary=True,
        )
        classifier = LogisticRegression(
            featuresCol="_features",
            labelCol="_class",
            rawPredictionCol="_margins",
            probabilityCol="_probabilities",
            predictionCol="_predicted",
            family="multinomial",
            # Standardizing binary features would under-regularize the rarest terms.
            standardization=False,
            regParam=1 / num_rows,
            maxIter=max_iter,
        ).fit(hashing_tf.transform(training_df))
        return cls(PipelineModel([hashing_tf, classifier]))

    @classmethod
    def load(cls, path: str) -> "LearnedModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        self._stages.save(path)

    def score(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        predictions = self._stages.transform(_with_terms(df, text_col))
        label = F.get(F.lit(list(LABELS)), F.col("_predicted").cast("int"))
        score = F.array_max(vector_to_array(F.col("_probabilities")))
        sentiment = F.when(F.col(text_col).isNotNull(), result(label, score))
        temp_cols = set(predictions.columns) - set(df.columns)
        return predictions.withColumn("sentiment", sentiment).drop(*temp_cols)


def _training_rows(examples: DataFrame) -> tuple[DataFrame, int, int]:
    # Add-one smoothing of the class prior gives unseen labels a non-zero probability.
    smoothing_df = examples.sparkSession.range(len(LABELS), numPartitions=1).select(
        F.lit("").alias("content"), F.col("id").alias("_class")
    )
    class_index = F.array_position(F.lit(list(LABELS)), F.col("sentiment")) - 1
    combined = examples.select("content", class_index.alias("_class")).unionByName(
        smoothing_df
    )
    # Rebalance partitions: labelled data comes in few files, and fitting scans it dozens of times.
    rebalanced = combined.hint("rebalance")
    training_df, metrics = checkpoint_with_metrics(
        _with_terms(rebalanced, "content").drop("content"),
        count=F.count("*"),
        terms=F.sum(F.size("_terms")),
    )
    return training_df, metrics["count"], metrics["terms"]


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    tokenized = df.withColumn("_words", words(F.coalesce(text_col, F.lit(""))))
    bigrams = F.transform(
        "_words",
        lambda word, index: F.concat(word, F.lit(" "), F.get("_words", index + 1)),
    )
    terms = F.concat(F.array(F.lit(_START_TOKEN)), "_words", F.array_compact(bigrams))
    return tokenized.withColumn("_terms", terms).drop("_words")
