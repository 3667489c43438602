"""Pretrained neural classifiers in ONNX format. ONNX Runtime is only required on executors."""

import json
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from chatpulse.functions.labels import LABELS
from chatpulse.models.python import PythonModel
from chatpulse.shipping import ship_folder
from chatpulse.sources.filesystem import SharedPath


def onnx_model(
    spark: SparkSession, model_dir: str, max_tokens: int = 512, batch_size: int = 64
) -> PythonModel:
    """A text classifier exported as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    ``folder`` is on shared storage. The labels are the ``id2label`` entries of the configuration.
    """
    config = json.loads(SharedPath(spark, f"{model_dir}/config.json").read_bytes())
    resolve_path = ship_folder(spark, model_dir)
    return PythonModel(
        lambda: OnnxClassifier(resolve_path(), max_tokens, batch_size),
        batch_size,
        standard_labels=set(config["id2label"].values()) <= set(LABELS),
    )


class OnnxClassifier:
    """Chunks texts longer than ``max_tokens`` and averages the probabilities, weighted by length."""

    def __init__(self, model_dir: str, max_tokens: int, batch_size: int):
        import onnxruntime
        from tokenizers import Tokenizer

        root = Path(model_dir)
        config = json.loads((root / "config.json").read_text(encoding="utf-8"))
        self._labels = {
            int(index): label for index, label in config["id2label"].items()
        }
        self._padding = config.get("pad_token_id") or 0
        self._batch_size = batch_size
        self._tokenizer = Tokenizer.from_file(str(root / "tokenizer.json"))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._piece_tokens = max_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(str(root / "model.onnx"), options)

    def __call__(self, texts: list[str]) -> list[dict]:
        chunks = [
            (text_index, ids)
            for text_index, text in enumerate(texts)
            for ids in self._pieces(text)
        ]
        scores = np.zeros((len(texts), len(self._labels)))
        for start in range(0, len(chunks), self._batch_size):
            text_indices, batch = zip(*chunks[start : start + self._batch_size])
            lengths = np.array([[max(len(ids), 1)] for ids in batch])
            np.add.at(scores, list(text_indices), lengths * self._probabilities(batch))
        scores /= scores.sum(axis=1, keepdims=True)
        return [
            {"label": self._labels[row.argmax()], "score": row.max()} for row in scores
        ]

    def _pieces(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._piece_tokens)
        processed = self._tokenizer.post_process(encoding)
        return [chunk.ids for chunk in (processed, *processed.overflowing)]

    def _probabilities(self, batch: tuple[list[int], ...]) -> np.ndarray:
        input_ids = np.full(
            (len(batch), max(1, *map(len, batch))), self._padding, dtype=np.int64
        )
        mask = np.zeros_like(input_ids)
        for row, ids in enumerate(batch):
            input_ids[row, : len(ids)] = ids
            mask[row, : len(ids)] = 1
        tensors = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": mask * 0,
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._network.get_inputs()}
        logits = self._network.run(None, inputs)[0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
