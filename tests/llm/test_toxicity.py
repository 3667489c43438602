"""Tests for block-max search against brute force, and toxicity scores against held-out labels."""

import math
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import queries
from chatpulse.llm.block_max import BlockMaxIndex
from chatpulse.llm.tables import read_corpus_table
from chatpulse.llm.toxicity import (
    count_terms,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    INSULTS,
    WORDS,
    assert_retained_docs,
    documents,
    edited,
    make_edge_case_rows,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_rows(count):
    """Generate (doc_id, text) rows in which every fifth document contains insults."""
    rng = random.Random(1)
    insults = [rng.choices(INSULTS, k=3 * (doc_id % 5 == 0)) for doc_id in range(count)]
    return [
        (doc_id, " ".join(generate_words(rng, 50) + suffix))
        for doc_id, suffix in enumerate(insults)
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(0, 0), (1, 0), (2, None), (3, 7), (None, 1), (9999, 1)]
    docs = documents(spark, generate_rows(300) + generate_rows(10), clashing=True)
    return fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_index_finds_exact_nearest_neighbours(block_size):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (400, 25)) * (rng.random((400, 25)) < 0.12)
    dense[100:150] = dense[399] = dense[0] + np.eye(25)[0]
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors[:300], 25, block_size)
    for query in range(300, 400):
        cosines, neighbours = dense[:300] @ dense[query], index.nearest(
            vectors[query], 9
        )
        expected = sorted(cosines[cosines > 0], reverse=True)[:9]
        assert [cosine for _, cosine in neighbours] == pytest.approx(expected)
        assert [cosines[vector_id] for vector_id, _ in neighbours] == pytest.approx(
            expected
        )
    assert [vector_id for vector_id, _ in neighbours] == list(range(100, 109))


def test_detects_unlabelled_toxic_docs_with_toxic_examples_as_evidence(
    spark, toxicity_model
):
    scored = score_toxicity(documents(spark, generate_rows(300)[200:]), toxicity_model)
    for doc_id, score, evidence in collect_rows(scored):
        assert score > 0.8 if doc_id % 5 == 0 else score < 0.1
        assert len(evidence) == 15
        assert all(example["toxic"] == (doc_id % 5 == 0) for example in evidence)
        assert all(
            example["toxic"] == (example["example_id"] in range(0, 200, 5))
            for example in evidence
        )


def test_document_frequencies_include_unlabelled_documents(toxicity_model):
    rows = generate_rows(300) + generate_rows(10)
    doc_freq = sum("snarf" in text for _, text in rows)
    (term_counts,) = count_terms(pa.array(["Snarf, snarf!"]), toxicity_model.terms)
    assert term_counts.counts.tolist() == [2]
    assert toxicity_model.idf[term_counts.terms] == pytest.approx(
        1 + math.log(311 / (1 + doc_freq))
    )


def test_retains_edge_case_rows_unless_toxic(spark, toxicity_model):
    toxic_rows = [(None, "snarf grubnik"), (21, "BLERGH snarf")]
    docs = documents(spark, make_edge_case_rows() + toxic_rows, clashing=True)
    assert_retained_docs(drop_toxic(docs, toxicity_model), docs, make_edge_case_rows())
    assert drop_toxic(documents(spark, []), toxicity_model).count() == 0


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(3, 1)], True)]
)
def test_too_few_labels_give_constant_prediction(spark, labels, toxic):
    docs = documents(spark, make_edge_case_rows())
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    predictions = [
        (doc_id, score >= 0.5)
        for doc_id, score, _ in collect_rows(scored)
        if 0 <= score <= 1
    ]
    assert_rows_equal(
        predictions, [(doc_id, toxic) for doc_id, _ in make_edge_case_rows()]
    )


def test_max_examples_limits_sample_size(spark):
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(5000)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, generate_rows(300)), labels, max_examples=40
    )
    assert len(set(model.example_ids)) == 40


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, data_dirs):
    scored = queries.toxicity_scores(spark, data_dirs["sf0.1"]).filter("held_out")
    labelled_df = scored.join(
        read_corpus_table(spark, data_dirs["sf0.1"], "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        collect_rows(labelled_df, "score", "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() >= 0.85 and predicted[toxic == 0].mean() <= 0.01
    assert (
        abs(score.mean() - toxic.mean()) < 0.02 and ((score - toxic) ** 2).mean() < 0.02
    )


def test_indexes_every_word_in_training_examples(toxicity_model):
    texts = pa.array([text for _, text in generate_rows(200)])
    assert all(
        doc.counts.sum() == doc.length
        for doc in count_terms(texts, toxicity_model.terms)
    )


def test_large_toxic_near_duplicate_group_does_not_reduce_per_language_recall(spark):
    # Simulate a second language by reversing the text of the first.
    rng = random.Random(2)
    rows = [
        (n, text[::-1], "de") if n % 2 else (n, text, "en")
        for n, text in generate_rows(600)
    ]
    original = generate_words(rng, 1500) + INSULTS[:1] * 3
    rows += [
        (n, " ".join(edited(rng, original, 5, WORDS)), "en") for n in range(1000, 1200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (n, 1) for n in range(1000, 1200)
    ]
    model = fit_toxicity_model(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored = collect_rows(score_toxicity(documents(spark, rows[400:600]), model))
    for language in (0, 1):
        flagged_ids = {
            n for n, score, _ in scored if n % 2 == language and score >= 0.5
        }
        assert flagged_ids == set(range(400 + 5 * language, 600, 10))
    assert all(
        sum(example["example_id"] >= 1000 for example in evidence) <= 1
        for *_, evidence in scored
    )


def test_index_is_exact_for_rare_and_common_terms_and_deduplicates_by_group():
    rng = np.random.default_rng(2)
    dense = rng.random((400, 300)) * (rng.random((400, 300)) < 2 / np.arange(2, 302))
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors[:300], 300, 8, groups=np.arange(300) // 3)
    for query in range(300, 400):
        expected = np.sort((dense[:300] @ dense[query]).reshape(100, 3).max(axis=1))[
            ::-1
        ]
        assert [
            cosine for _, cosine in index.nearest(vectors[query], 9)
        ] == pytest.approx(expected[:9])


def test_fit_does_not_collect_unpacked_examples_to_driver(spark):
    # Each synthetic text contains about half of the same 2,000 numbers, selected by hash.
    words = F.expr("filter(sequence(1, 2000), word -> xxhash64(id, word) > 0)")
    docs = spark.range(1000).select(
        F.col("id").alias("doc_id"), words.cast("string").alias("text")
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    result_sizes = []

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            result_sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "toArrow"):
            patch.setattr(
                type(docs), name, track_result_size(getattr(type(docs), name))
            )
        model = fit_toxicity_model(docs, labels)
    assert sorted(model.example_ids) == list(range(1000)) and len(model.terms) == 2000
    # There are about a million (term, count) pairs, which take eight bytes each when unpacked.
    assert sum(result_sizes) < 2_000_000


def test_prunes_other_vectors_from_rescoring_when_neighbours_share_a_block(monkeypatch):
    rng = np.random.default_rng(3)
    dense = rng.random((1000, 20)) + 0.01
    dense[:100, 0] += 5
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex([(np.arange(20), row) for row in dense], 20)
    rescored_ids, original_best = [], index._best

    def spy_best(vector_ids, *args):
        rescored_ids.extend(vector_ids)
        return original_best(vector_ids, *args)

    monkeypatch.setattr(index, "_best", spy_best)
    neighbour_ids = [
        vector_id for vector_id, _ in index.nearest((np.arange(20), dense[0]), 15)
    ]
    assert neighbour_ids == np.argsort(-dense @ dense[0])[:15].tolist()
    assert len(rescored_ids) < 100
