"""Tests that injected copies of benchmark items are detected and verified by exact edit distance."""

import random

import numpy as np
import pytest

from chatpulse.llm.cgk import WindowHasher
from chatpulse.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    WORDS,
    assert_retained_docs,
    documents,
    edit_distance,
    edited,
    with_ids,
    make_edge_case_rows,
    generate_words,
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_single_deletion_changes_few_embedding_positions():
    words = np.random.default_rng(1).integers(1, 1 << 64, 61, np.uint64)
    embeddings = WindowHasher(60, 200, seed=1).embed(
        np.stack([words[:60], np.delete(words, 5)])
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).sum(axis=0)) < 15


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(index_bytes=3000)])
def test_meets_target_recall_at_max_allowed_edits(spark, search):
    rng = random.Random(1)
    items = [generate_words(rng, length) for length in (*range(8, 66, 3), 64, 130, 200)]
    injected_ids = [index % len(items) for index in range(400)]
    copies = [
        edited(rng, items[item_id], len(items[item_id]) // 5, WORDS)
        for item_id in injected_ids
    ]
    texts = [
        generate_words(rng, rng.choice([0, 80]))
        + c
        + generate_words(rng, rng.choice([0, 80]))
        for c in copies
    ]
    texts += [generate_words(rng, 300) for _ in range(100)] + [
        item[: len(item) // 2] for item in items
    ]
    docs = documents(spark, with_ids(map(" ".join, texts)))
    leaks = collect_rows(
        find_leaks(docs, benchmark(spark, with_ids(map(" ".join, items))), search)
    )

    assert (
        len({doc_id for doc_id, *_ in leaks}) == len(leaks) >= 0.97 * len(injected_ids)
    )
    for doc_id, item_id, edits, start, end in leaks:
        assert item_id == injected_ids[doc_id]
        assert (
            edits
            == edit_distance(items[item_id], texts[doc_id][start:end])
            <= len(items[item_id]) / 5
        )


def test_does_not_flag_documents_above_edit_threshold(spark):
    item = WORDS[:20]
    texts = [
        ["new" if n in range(1, 3 * k, 3) else w for n, w in enumerate(item)]
        for k in (4, 5)
    ]
    texts += [item[:10], item[10:]]
    docs = documents(spark, with_ids(map(" ".join, texts))).coalesce(1)
    flags = collect_rows(
        flag_contaminated(docs, benchmark(spark, [(1, " ".join(item))]))
    )
    assert_rows_equal(
        flags, [(0, True, 1, 4), *((doc_id, False, 0, None) for doc_id in (1, 2, 3))]
    )


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark, no_broadcast):
    items = [
        (1, None),
        (2, "?!"),
        (None, "Without an ID"),
        (4, "Told"),
        (4, "Told"),
        (5, "é b c"),
    ]
    contaminated_row = (30, "ba ko " * 20_000 + "“É”—b\u00a0C.")
    docs = documents(spark, [*make_edge_case_rows(), contaminated_row], clashing=True)
    clean_rows = [
        row
        for row in make_edge_case_rows()
        if row[1] not in ("twice told", "without an id")
    ]
    assert_retained_docs(
        drop_contaminated(docs, benchmark(spark, items)), docs, clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, make_edge_case_rows()), benchmark(spark, [])
        ).count()
        == 0
    )
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )
