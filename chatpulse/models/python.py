"""Batched inference on the executors for arbitrary Python classifiers."""

import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.models.base import SentimentModel
from chatpulse.shipping import ship_library

#: Returns one mapping per input text, with a ``label`` and an optional ``score``.
Classifier = Callable[[list[str]], Sequence[Mapping]]

_RESULT_TYPE = pa.struct([("label", pa.string()), ("score", pa.float64())])

# Python workers are reused across tasks, so caching avoids reloading the model every micro-batch.
_model_cache: dict[str, Classifier] = {}
_MODELS_PER_WORKER = 2


class PythonModel(SentimentModel):
    """Wraps a classifier that ``load`` builds on each executor.

    Only the text column is serialized to Python. Within each Arrow batch, nulls are skipped and
    texts are deduplicated, then sorted by length to reduce padding.
    """

    def __init__(
        self,
        load: Callable[[], Classifier],
        batch_size: int = 64,
        standard_labels: bool = False,
    ):
        self._id = uuid.uuid4().hex
        self._load = load
        self._batch_size = batch_size
        self.standard_labels = standard_labels

    @classmethod
    def per_text(
        cls, classify: Callable[[str], Sequence[Mapping]], **options
    ) -> "PythonModel":
        """Wrap a function that classifies a single text, using the first prediction it returns."""
        return cls(
            lambda: lambda texts: [classify(text)[0] for text in texts], **options
        )

    def score(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        ship_library(df.sparkSession)

        @F.arrow_udf("label STRING, score DOUBLE")
        def classify(texts: pa.Array) -> pa.Array:
            return self._classify(texts)

        return df.withColumn("sentiment", classify(text_col))

    def _classify(self, texts: pa.Array) -> pa.Array:
        unique_texts = pc.unique(texts).drop_null()
        unique_texts = unique_texts.take(
            pc.sort_indices(pc.binary_length(unique_texts))
        )
        results = []
        for start in range(0, len(unique_texts), self._batch_size):
            batch = unique_texts.slice(start, self._batch_size).to_pylist()
            predictions = self._classifier()(batch)
            if len(predictions) != len(batch):
                raise ValueError(
                    f"The model gave {len(predictions)} results for {len(batch)} texts"
                )
            results += [(pred.get("label"), pred.get("score")) for pred in predictions]
        return pa.array(results, _RESULT_TYPE).take(pc.index_in(texts, unique_texts))

    def _classifier(self) -> Classifier:
        if self._id not in _model_cache:
            if len(_model_cache) >= _MODELS_PER_WORKER:
                del _model_cache[next(iter(_model_cache))]
            _model_cache[self._id] = self._load()
        return _model_cache[self._id]
