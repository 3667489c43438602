"""Tests for closed syncmer selection, text similarity and shared span detection."""

import random

import pytest
from pyspark.sql import functions as F

from chatpulse.llm.arrays import GOLDEN_GAMMA
from chatpulse.llm.syncmers import decode_anchors, fingerprint, likeness, shared_spans
from tests.compare import collect_rows
from tests.llm.corpus import documents, with_ids, make_edge_case_rows, generate_words


def generate_text(seed, num_words=300):
    return " ".join(generate_words(random.Random(seed), num_words))


def closed_syncmers(data, k):
    smers = [
        int.from_bytes(data[start : start + 8], "little")
        for start in range(len(data) - 7)
    ]
    ranks = [smer * int(GOLDEN_GAMMA) % 2**64 >> 32 for smer in smers]
    windows = [ranks[start : start + k - 7] for start in range(len(data) - k + 1)]
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def evaluate_measure(spark, measure, *pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    result_df = pairs_df.select(measure(fingerprint("one"), fingerprint("other")))
    return [value for (value,) in collect_rows(result_df)]


@pytest.mark.parametrize("k", [16, 32, 45])
def test_anchors_match_closed_syncmers_regardless_of_adjacent_rows(spark, k):
    rows = make_edge_case_rows() + with_ids(
        [generate_text(seed, seed) for seed in range(30)]
    )
    docs = documents(spark, rows, clashing=True)
    kmer_hashes = set()
    for text, encoded in collect_rows(docs.select("text", fingerprint("text", k))):
        data, (positions, hashes) = (text or "").encode(), decode_anchors(encoded)
        expected = closed_syncmers(data, k)
        assert positions.tolist() == (expected or [0])
        assert expected or len(data) < 2 * k - 9
        assert all(b - a <= k - 8 for a, b in zip(expected, expected[1:]))
        kmer_hashes |= {
            (data[start : start + k], h) for start, h in zip(expected, hashes.tolist())
        }
    assert (
        len(kmer_hashes)
        == len(dict(kmer_hashes))
        == len(set(dict(kmer_hashes).values()))
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    half = len(text) // 2
    identical, shifted, half_shared, unrelated, repetitive, empty, short = (
        evaluate_measure(
            spark,
            likeness,
            (text, text),
            (text, "é " + text),
            (text, text[:half] + other_text[:half]),
            (text, other_text),
            ("a" * 100_000, "a" * 50_000),
            (None, ""),
            ("a", "b"),
        )
    )
    assert (identical, unrelated, empty, short) == (1, 0, 1, 0) and shifted > 0.98
    assert half_shared == pytest.approx(
        1 / 3, abs=0.06
    ) and repetitive == pytest.approx(0.5, abs=0.01)


def test_every_shared_passage_of_55_bytes_matches(spark):
    text = generate_text(6)
    passages = [text[start : start + 55] for start in range(len(text) - 55)]
    pairs = [(f"{passage}|", f"#{passage}") for passage in passages]
    assert all(evaluate_measure(spark, likeness, *pairs)) and all(
        evaluate_measure(spark, shared_spans, *pairs)
    )


def test_locates_moved_passage_in_both_texts(spark):
    passage = generate_text(3, 60)
    text, other_text = (
        f"{generate_text(4)}|{passage}|",
        f"#{passage}#{generate_text(5)}",
    )
    ((span,),) = evaluate_measure(spark, shared_spans, (text, other_text))
    shared = text[span["start"] :][: span["length"]]
    assert shared == other_text[span["other_start"] :][: span["length"]]
    assert shared in passage and len(shared) > len(passage) - 2 * 24


def test_handles_null_fingerprints_and_empty_input(spark):
    null_col = F.lit(None).cast("string")
    measures = [
        measure(fingerprint("text"), null_col) for measure in (likeness, shared_spans)
    ]
    assert collect_rows(documents(spark, [(1, "text")]).select(*measures)) == [
        (None, None)
    ]
    assert collect_rows(documents(spark, []).select(*measures)) == []
