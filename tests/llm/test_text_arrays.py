"""Tests that the vectorised word splitter and tokenizer match their reference implementations."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatpulse.llm.arrays import hash_words, batch_slices
from chatpulse.llm.bpe import shared_encoder
from tests.llm.corpus import token_ids

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "—",
    "“",
]
TEXT_FRAGMENTS += [
    "a",
    "Ab",
    "longerword",
    "É",
    "最",
    "😀",
    "7",
    "'s",
    "'",
    ".",
    "<",
    "<|endoftext|>",
]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@pytest.fixture(scope="module")
def encoder(spark):
    return shared_encoder(spark)()


@settings(max_examples=500, deadline=None)
@given(text_batches)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    encoded = encoder.encode(pa.array(["skipped ", *texts], pa.string())[1:])
    assert [encoded.row(row).tolist() for row in range(len(texts))] == list(
        map(token_ids, texts)
    )


def test_encodes_millions_of_consecutive_spaces(encoder):
    assert encoder.encode(pa.array([" " * 2_000_000 + "x"])).lengths().tolist() == [
        2_000_000
    ]


@settings(max_examples=300, deadline=None)
@given(text_batches)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(texts, pa.string()))
    words = [
        re.findall("[0-9a-z\xc0-\u1fff\u2040-\U0010ffff]+", text.lower())
        for text in texts
    ]
    assert hashes.lengths().tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_batch_slices_cover_all_texts_and_respect_byte_and_row_limits():
    texts = pa.array(["aa", "bb", "c" * 9, "", "", "", "", "d"])
    assert list(batch_slices(texts, 4, 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 8),
    ]


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    (tmp_path / "words.json").write_text('{"pre_tokenizer": {"type": "Whitespace"}}')
    with pytest.raises(ValueError, match="byte-level"):
        shared_encoder(spark, str(tmp_path / "words.json"))
