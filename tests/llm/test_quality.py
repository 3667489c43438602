"""Tests for the sharded language model against a reference, and for the quality filter using it."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import queries
from chatpulse.llm.arrays import RaggedArray, decompress
from chatpulse.llm.kneser_ney import train_ngram_model
from chatpulse.llm.perplexity import _build_lookup_requests, compute_perplexities
from chatpulse.llm.quality import drop_low_quality, evaluate_quality, trusted_documents
from chatpulse.llm.tables import is_held_out, read_corpus_table, training_labels
from chatpulse.scratch import get_shared_folder
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    assert_retained_docs,
    documents,
    with_ids,
    make_edge_case_rows,
    generate_words,
    token_ids,
)


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[order] = [0, *estimates]
            higher_order_counts, counts = counts, Counter()
            for ngram, count in higher_order_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                counts[ngram[1:]] += count if ngram[1:2] == ("<s>",) else 1

    @staticmethod
    def trigrams(text):
        tokens = ["<s>", "<s>", *token_ids(text), "</s>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def chance(self, ngram):
        if not ngram:
            return 1 / 50_258
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.chance(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        discounted = count - discounts[min(count, 3)]
        return (discounted + backoff_mass * self.chance(ngram[1:])) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        ngrams = Counter(self.trigrams(text))
        log_prob = sum(
            count * math.log(self.chance(ngram)) for ngram, count in ngrams.items()
        )
        return math.exp(-log_prob / ngrams.total())


def make_synthetic_texts(seed, count):
    rng = random.Random(seed)
    return [" ".join(generate_words(rng, 60)) for _ in range(count)]


TRUSTED_TEXTS = [*make_synthetic_texts(1, 120), "", None, "baba baba", "baba baba"]


@pytest.fixture(scope="module")
def ngram_model(spark):
    return train_ngram_model(documents(spark, with_ids(TRUSTED_TEXTS)))


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(["baba koba", "baba liba koba", "koba"])
    context = reference.trigrams("baba koba")[1][1:]
    total = sum(
        reference.chance((*context, token)) for token in [*range(50_257), "</s>"]
    )
    assert total == pytest.approx(1)


@pytest.mark.parametrize("copied_ngrams", [0, 300, 1 << 20])
def test_perplexities_match_reference_for_any_broadcast_size(
    spark, ngram_model, copied_ngrams
):
    texts = [*TRUSTED_TEXTS[:5], *make_synthetic_texts(2, 10), *EDGE_CASE_TEXTS]
    docs = documents(spark, with_ids(texts)).withColumn(
        "key", F.col("doc_id").cast("string")
    )
    scored = collect_rows(compute_perplexities(docs, ngram_model, copied_ngrams))
    _, token_counts, actual = zip(*sorted(scored, key=lambda row: int(row[0])))
    assert list(token_counts) == [len(token_ids(text)) + 1 for text in texts]
    assert actual == pytest.approx(
        list(map(ReferenceKneserNeyModel(TRUSTED_TEXTS).perplexity, texts)), rel=1e-5
    )


def test_each_language_has_its_own_threshold(spark, ngram_model):
    clean = make_synthetic_texts(3, 20)
    uppercase = [text.upper() for text in make_synthetic_texts(4, 20)]
    rows = [(n, text, "en") for n, text in enumerate([*clean, uppercase[0]])]
    rows += [(n, text, None) for n, text in enumerate(uppercase, 100)]
    verdicts = collect_rows(
        evaluate_quality(documents(spark, rows), ngram_model), "doc_id", "keep"
    )
    assert dict(verdicts) == {doc_id: doc_id != 20 for doc_id, _, _ in rows}


def test_retains_edge_case_rows_unless_text_is_null_or_empty(spark, ngram_model):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    retained_df = drop_low_quality(docs, ngram_model, quantile=1.0, tolerance=1.0)
    assert_retained_docs(
        retained_df, docs, [row for row in make_edge_case_rows() if row[1]]
    )


def test_empty_training_set_gives_uniform_distribution(spark):
    empty_model = train_ngram_model(documents(spark, []))
    ((perplexity, keep),) = collect_rows(
        evaluate_quality(documents(spark, [(1, "any text")]), empty_model),
        "perplexity",
        "keep",
    )
    assert perplexity == pytest.approx(50_258, rel=1e-5) and keep
    assert evaluate_quality(documents(spark, []), empty_model).count() == 0


def test_retains_good_held_out_docs_and_drops_most_low_quality_docs(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_ngram_model(trusted_documents(docs, training_labels(spark, data_dir)))
    eval_labels = labels.filter(is_held_out() | (F.col("quality") == 0))
    verdicts = evaluate_quality(docs, model).join(eval_labels, "doc_id")
    keep_rates = dict(
        collect_rows(verdicts.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))))
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.2


def test_query_returns_one_verdict_per_document(spark, data_dirs):
    verdicts = queries.quality_verdicts(spark, data_dirs["sf0.001"])
    docs = read_corpus_table(spark, data_dirs["sf0.001"], "documents")
    assert sorted(collect_rows(verdicts, "doc_id")) == sorted(
        collect_rows(docs, "doc_id")
    )


def test_large_duplicate_groups_do_not_skew_threshold(spark):
    # Uppercased prose simulates low-quality text. Each group has a third of the rows.
    clean = make_synthetic_texts(5, 200)
    low_quality = make_synthetic_texts(6, 1)[0].upper()
    near_duplicates = [f"{clean[0]} {word}" for word in WORDS[:100]] * 2
    docs = documents(spark, with_ids([*clean, *near_duplicates, *[low_quality] * 200]))
    labels = (
        spark.range(400).filter("id % 5 < 3").selectExpr("id AS doc_id", "1 AS quality")
    )
    verdicts = evaluate_quality(
        docs, train_ngram_model(trusted_documents(docs, labels))
    )
    assert dict(collect_rows(verdicts, "doc_id", "keep")) == {
        n: n < 400 for n in range(600)
    }


@pytest.mark.parametrize("group", ["doc_id", "2 * doc_id"])
def test_full_and_out_of_fold_models_from_one_training_run_match_reference(
    spark, group
):
    trusted_df = documents(spark, with_ids(TRUSTED_TEXTS)).withColumn(
        "copy_group", F.expr(group)
    )
    model = train_ngram_model(
        trusted_df.withColumn("has_copies", F.expr("doc_id % 3 = 0"))
    )
    texts = [*TRUSTED_TEXTS[:5], *make_synthetic_texts(2, 5), ""]
    docs = documents(spark, with_ids(texts)).withColumn(
        "key", F.col("doc_id").cast("string")
    )
    train_rows = collect_rows(trusted_df, "copy_group", "text")
    for fold, variant in zip((None, 0, 1), (model, *model.without_fold), strict=True):
        reference = ReferenceKneserNeyModel(
            [text for group_id, text in train_rows if group_id % 2 != fold]
        )
        expected = {str(n): reference.perplexity(text) for n, text in with_ids(texts)}
        actual = dict(
            collect_rows(compute_perplexities(docs, variant, 300), "key", "perplexity")
        )
        assert actual == pytest.approx(expected, rel=1e-5)


def test_training_leaves_only_weights_on_disk(spark):
    folder = Path(get_shared_folder(spark))
    existing_files = set(folder.rglob("*.parquet"))
    model = train_ngram_model(documents(spark, with_ids(TRUSTED_TEXTS)))
    new_files = {
        file.as_uri() for file in set(folder.rglob("*.parquet")) - existing_files
    }
    assert new_files == set(model.weights.inputFiles())


def test_lookup_request_peak_memory_is_under_twice_ngram_array_size():
    ngram_ids = np.random.default_rng(1).integers(1, 50_000, 1_000_000)
    block = pa.record_batch(
        {"key": list(map(str, range(1000))), "place": np.arange(1000)}
    )
    ngrams = RaggedArray(ngram_ids, 1000 * np.arange(1001))
    broadcast_weights = (np.arange(1, 1000),) * 2
    tracemalloc.start()
    local_result, *requests = _build_lookup_requests(
        block, ngrams, broadcast_weights, 0, 16
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert decompress(local_result["sums"]).sum() == ngram_ids[ngram_ids < 1000].sum()
    assert (
        sum(len(decompress(request["rows"])) for request in requests)
        == (ngram_ids >= 1000).sum()
    )
    assert peak < 2 * ngram_ids.nbytes
