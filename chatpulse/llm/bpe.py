"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from chatpulse.llm.arrays import RaggedArray, lengths_to_offsets, utf8_bytes
from chatpulse.shipping import ship_library

# The byte-level pre-tokenization pattern. It omits the rule for the last whitespace before a word,
# which needs a slow lookahead and is handled by ``BpeEncoder._cuts`` instead.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
# Non-ASCII whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class BpeEncoder:
    """A fast encoder whose token ids match ``tokenizers`` with ``add_special_tokens=False``.

    ``tokenizer_json`` must define a plain byte-level BPE with at least one added token and ids in
    merge order, so that its vocabulary can be used as ``tiktoken`` ranks.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_level(config):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _unicode_to_bytes()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "bytes",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self.vocabulary_size = self._merger.n_vocab
        self._separator = min(added_tokens, key=len)
        tokens = self._merger.decode_tokens_bytes(range(self.vocabulary_size))
        self._token_bytes = np.array(list(map(len, tokens)))
        self._added = [token.encode() for token in added_tokens]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the uint32 token ids of each non-null text."""
        data, offsets = utf8_bytes(texts)
        splits = self._cuts(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        dict_array = words.dictionary_encode()
        ids = self._encode_words(dict_array.dictionary.cast(pa.string())).take(
            dict_array.indices
        )
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the tokenizer splits regardless of context.

        The last whitespace character before a word starts a new pre-token: a space joins the word,
        and other whitespace stands alone. A comma or period after a letter also starts one.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        ascii_spaces = np.flatnonzero(
            (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
        )
        unicode_spaces = _find_occurrences(
            data, is_split, [chr(code).encode() for code in _UNICODE_SPACES]
        )
        starts, ends = np.concatenate(
            [[ascii_spaces, ascii_spaces + 1], unicode_spaces], axis=1
        )
        can_start_word = ~is_split
        can_start_word[starts] = can_start_word[
            _find_occurrences(data, is_split, self._added)[0]
        ] = False
        starts = starts[can_start_word[ends]]
        ends = ends[can_start_word[ends]]
        is_split[starts] = is_split[ends[data[starts] != ord(" ")]] = True
        punct = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        is_split[
            punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
        ] = True
        return np.flatnonzero(is_split)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call, appending an added token to each as a separator."""
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(words, "", self._separator)
        )
        ids = self._merger.encode_to_numpy(str(data, "utf-8"), allowed_special="all")
        bounds = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        word_offsets = bounds - np.arange(len(bounds))
        token_ids = np.delete(ids, bounds[1:] - 1)
        return pa.LargeListArray.from_arrays(word_offsets, token_ids)


def shared_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], BpeEncoder]:
    """Broadcast a local ``tokenizers`` file and return a function to load its encoder in any task.

    The file defaults to ``byte_bpe_50k.json`` in the ``$TOKENIZER_DIR`` directory.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer_json = file.read_text(encoding="utf-8")
    _load(tokenizer_json)
    ship_library(spark)
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: _load(broadcast_json.value)


@lru_cache(maxsize=1)
def _load(tokenizer_json: str) -> BpeEncoder:
    return BpeEncoder(tokenizer_json)


def _find_occurrences(
    data: np.ndarray, is_split: np.ndarray, patterns: list[bytes]
) -> np.ndarray:
    """Return the start and end offsets of pattern matches that do not cross a split point."""
    starts_by_byte = {
        byte: np.flatnonzero(data == byte)
        for byte in {pattern[0] for pattern in patterns}
    }
    spans = []
    for pattern in patterns:
        starts = starts_by_byte[pattern[0]]
        for offset, byte in enumerate(pattern[1:], 1):
            starts = starts[~is_split[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        spans.append([starts, starts + len(pattern)])
    return np.concatenate(spans, axis=1)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        return False
    model = config["model"]
    added_tokens = config["added_tokens"]
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    unsupported = [config.get(name) for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    ]
    unsupported += [re.search(r"[\s,.]", token["content"]) for token in added_tokens]
    is_plain = not pre_tokenizer["add_prefix_space"] and not any(unsupported)
    return is_plain and bool(added_tokens) and merge_ids == sorted(merge_ids)


def _unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary code points from U+0100 up to the invisible Latin-1 bytes they represent."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(invisible, 0x100))
