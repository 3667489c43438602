"""Tests for license notice detection, edit distances and spans. Misspellings are synthetic."""

import random

import pytest

from chatpulse.llm import queries, queries_sql
from chatpulse.llm.licenses import CORE_NOTICES, LicenseNotice, scan_licenses
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    edit_distance,
    edited,
    with_ids,
    make_edge_case_rows,
    generate_words,
)

LICENSE_EDGE_CASES = [
    "mit license MIT-License mit\nlicense",
    "permit license",
    "mit licenseé",
    "MİT license",
]
LICENSE_EDGE_CASES += [
    "general public apache license",
    "x " * 30_000 + "GNU (General) Public_License",
]


def test_seed_search_matches_brute_force(spark):
    rng, texts, expected = random.Random(1), [], []
    for doc_id in range(300):
        mutated = "".join(
            edited(rng, rng.choice(CORE_NOTICES).phrase, rng.randrange(5), "aeé x")
        )
        texts.append(
            " ".join(
                [
                    *generate_words(rng, rng.randrange(2)),
                    mutated,
                    *generate_words(rng, rng.randrange(2)),
                ]
            )
        )
        words = texts[-1].split()
        ngrams = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        for phrase, label, max_edits in CORE_NOTICES:
            if (
                edits := min(edit_distance(phrase, ngram) for ngram in ngrams)
            ) <= max_edits:
                expected.append((doc_id, label, edits))
    scanned = collect_rows(
        scan_licenses(documents(spark, with_ids(texts)), CORE_NOTICES)
    )
    actual = [
        (doc_id, hit["label"], hit["edits"])
        for doc_id, _, hits in scanned
        for hit in hits
    ]
    assert_rows_equal(actual, expected)


def test_span_offsets_refer_to_original_text(spark):
    text = "最高 😀 -- the MIT\n  Licence; é GNU Lesser General-Public License."
    ((_, n_words, hits),) = collect_rows(scan_licenses(documents(spark, [(1, text)])))
    actual = [
        (text[hit["start"] : hit["end"]], hit["first_word"], hit["edits"])
        for hit in hits
    ]
    assert n_words == 11 and actual == [
        ("MIT\n  Licence", 3, 1),
        ("Lesser General-Public License", 7, 0),
        ("General-Public License", 8, 0),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=len)
def test_scans_all_edge_case_rows(spark, rows):
    scanned = scan_licenses(documents(spark, rows, clashing=True), notices=[])
    assert_rows_equal(
        collect_rows(scanned.filter("size(notices) = 0"), "doc_id"),
        [row[:1] for row in rows],
    )


def test_rejects_unnormalized_notice_phrase(spark):
    with pytest.raises(ValueError, match="lower-case"):
        scan_licenses(documents(spark, []), [LicenseNotice("CC-BY", "cc", 0)])


def test_exact_match_labels_agree_with_reference_sql(spark, data_dirs, tmp_path):
    rows = with_ids([*LICENSE_EDGE_CASES, *(text for _, text in make_edge_case_rows())])
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (data_dirs["sf0.01"], str(tmp_path)):
        labelled = queries.license_labels(spark, data_dir)
        assert_columns_match_sql(labelled, data_dir, queries_sql.EXACT_LICENSE_LABELS)
        for base_labels, labels, score in collect_rows(
            labelled, "base_labels", "labels", "score"
        ):
            assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
            assert 0 < score <= 1 if labels else score == 0
