"""Tests for SimHash fingerprints, similar pairs and groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatpulse.llm import queries
from chatpulse.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    near_duplicate_groups,
)
from chatpulse.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import assert_retained_docs, documents, make_edge_case_rows

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return list(zip([doc_id for doc_id, _ in rows], fingerprints, group_ids))


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(0, 128), (2, 128), (2, 5), (3, 20)]
)
def test_finds_exactly_the_pairs_within_max_hamming_distance(
    spark, max_distance, tile_size
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0, ALL_BITS, 1 << 63]
    bit_flips = [rng.sample(range(64), rng.randrange(4)) for _ in range(500)]
    values = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    values |= {centres[0] ^ mask << 20 for mask in range(256)}
    signed = sorted(value - (value >> 63 << 64) for value in values)
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    candidates = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= 3
    ]
    expected = [
        (a, b)
        for a, b in candidates
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    assert_rows_equal(
        collect_rows(find_similar_pairs(df, max_distance, tile_size)), expected
    )


def test_query_matches_brute_force(spark, data_dirs):
    rows = collect_rows(
        read_corpus_table(spark, data_dirs["sf0.001"], "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in reference_groups(rows)
    ]
    assert_rows_equal(
        collect_rows(queries.near_duplicates(spark, data_dirs["sf0.001"])), expected
    )


def test_edge_case_groups_match_brute_force(spark, no_broadcast):
    actual = collect_rows(
        near_duplicate_groups(documents(spark, make_edge_case_rows(), clashing=True))
    )
    unsigned = [
        (doc_id, bits & ALL_BITS, group_id) for doc_id, bits, group_id in actual
    ]
    assert_rows_equal(unsigned, reference_groups(make_edge_case_rows()))


def test_deduplication_retains_one_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    duplicates = {(1, ""), (2, " \t\r\n"), (None, None), (20, "x")}
    assert_retained_docs(
        drop_near_duplicates(docs), docs, list(set(make_edge_case_rows()) - duplicates)
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_groups_100k_exact_duplicates_without_pairwise_comparison(spark):
    docs = spark.range(5, 100_005).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text")
    )
    assert collect_rows(
        near_duplicate_groups(docs).groupBy("component_id").count()
    ) == [(5, 100_000)]
