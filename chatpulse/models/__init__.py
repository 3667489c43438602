"""Sentiment models. Every job accepts any built-in or custom ``SentimentModel``."""

from chatpulse.models.base import SentimentModel
from chatpulse.models.chance import RandomModel
from chatpulse.models.learned import LearnedModel
from chatpulse.models.lexicon import LexiconModel
from chatpulse.models.pretrained import onnx_model
from chatpulse.models.python import PythonModel

__all__ = [
    "LearnedModel",
    "LexiconModel",
    "PythonModel",
    "RandomModel",
    "SentimentModel",
    "onnx_model",
]
