"""Tests that packing includes each token exactly once, minimizes padding and balances steps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chatpulse.llm import queries
from chatpulse.llm.packing import pack_documents
from chatpulse.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    documents,
    with_ids,
    make_edge_case_rows,
    generate_words,
    token_ids,
)

SETTINGS = {"tiers": (32, 64, 128), "ranks": 4, "pool_bytes": 40_000}


def make_synthetic_rows():
    rng = random.Random(1)
    return with_ids(
        [
            " ".join(generate_words(rng, int(rng.lognormvariate(2.5, 1))))
            for _ in range(900)
        ]
    )


def group_pieces_by(pieces, column):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        groups[piece[column]].append(piece)
    return list(groups.values())


def assert_all_tokens_once(pieces, rows):
    packed_tokens = [
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    ]
    tokenized = [(doc_id, [*token_ids(text), 0]) for doc_id, text in rows]
    assert_rows_equal(
        packed_tokens,
        [
            (doc_id, len(ids), *token)
            for doc_id, ids in tokenized
            for token in enumerate(ids)
        ],
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(documents(spark, make_synthetic_rows()), **SETTINGS).collect()


def test_each_token_appears_in_exactly_one_piece(pieces):
    assert_all_tokens_once(pieces, make_synthetic_rows())


def test_sequences_are_contiguous_with_at_most_one_underfilled_per_pool(pieces):
    underfilled_by_pool = Counter()
    for sequence in group_pieces_by(pieces, "sequence_id"):
        end_offsets = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= sequence[0].tier
        underfilled_by_pool[sequence[0].sequence_id >> 32] += (
            end_offsets[-1] < sequence[0].tier
        )
    assert len(underfilled_by_pool) > 1 and max(underfilled_by_pool.values()) <= 1


def test_sequences_start_with_same_tier_piece_and_fill_from_shorter_tiers(pieces):
    assert {piece.tier for piece in pieces} == {32, 64, 128}
    upper_tier_pieces = [piece for piece in pieces if piece.tier > 32]
    assert all(
        2 * piece.length > piece.tier
        for piece in upper_tier_pieces
        if piece.offset == 0
    )
    assert any(piece.doc_tokens <= 32 for piece in upper_tier_pieces)
    piece_counts = Counter(piece.doc_id for piece in pieces if piece.doc_tokens <= 128)
    assert list(piece_counts.values()).count(1) > 0.8 * len(piece_counts)


def test_ranks_in_a_step_have_same_tier_and_similar_attention_costs(pieces):
    allocated_cost = useful_cost = 0
    for step in group_pieces_by(pieces, "step"):
        ranks = group_pieces_by(step, "rank")
        assert len({piece.tier for piece in step}) == 1
        assert len(ranks) == len(group_pieces_by(step, "sequence_id")) <= 4
        costs = [sum(piece.length**2 for piece in rank) for rank in ranks]
        allocated_cost = allocated_cost + len(costs) * max(costs)
        useful_cost = useful_cost + sum(costs)
    assert useful_cost > 0.95 * allocated_cost


def test_packing_is_independent_of_input_order_and_partitioning(spark, pieces):
    shuffled = documents(spark, make_synthetic_rows()[::-1]).repartition(5)
    assert sorted(pack_documents(shuffled, **SETTINGS).collect()) == sorted(pieces)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, "a b c")] * 300, []], ids=len
)
def test_packs_all_edge_case_rows(spark, rows):
    packed = pack_documents(documents(spark, rows, clashing=True), pool_bytes=20_000)
    assert_all_tokens_once(packed.collect(), rows)


def test_query_returns_token_id_checksum_per_piece(spark, data_dirs):
    docs = read_corpus_table(spark, data_dirs["sf0.001"], "documents")
    tokens_by_doc = {
        doc_id: [*token_ids(text), 0]
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    }
    actual = queries.packed_pieces(spark, data_dirs["sf0.001"]).collect()
    assert sum(piece.length for piece in actual) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in actual:
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
