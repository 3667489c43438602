"""Tests that shard assignment minimises the largest shard over all contiguous partitionings."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chatpulse.llm import queries
from chatpulse.llm.sharding import assign_shards, group_position, write_shards
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows


def min_shard_capacity(sizes, shards):
    """Return the minimum shard capacity by dynamic programming over contiguous partitionings."""
    best = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(shards - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return best[-1]


def run_assign_shards(spark, rows, shards, fan_out=256):
    df = spark.createDataFrame(rows, "id long, team long, bytes long")
    return assign_shards(
        df, F.col("bytes"), F.col("team"), F.col("id"), shards, fan_out
    )


def assert_contiguous_slots(sharded_df):
    actual = collect_rows(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in actual)
    assert_rows_equal(
        actual, [(shard, slot) for shard in counts for slot in range(counts[shard])]
    )


@pytest.mark.parametrize(("shards", "fan_out"), [(1, 256), (3, 2), (8, 3), (8, 256)])
def test_minimises_largest_shard(spark, shards, fan_out):
    rng = random.Random(shards)
    rows = [
        (n, rng.randrange(250), 1 + int(rng.lognormvariate(3, 1))) for n in range(500)
    ]
    sharded_df = run_assign_shards(spark, rows, shards, fan_out)
    groups = sharded_df.groupBy(group_position(F.col("team")), "shard").sum("bytes")
    positions, shard_ids, sizes = zip(*sorted(collect_rows(groups)))
    assert len(set(positions)) == len(positions) and list(shard_ids) == sorted(
        shard_ids
    )
    loads = dict(collect_rows(sharded_df.groupBy("shard").sum("bytes")))
    assert set(loads) <= set(range(shards)) and max(
        loads.values()
    ) == min_shard_capacity(sizes, shards)
    assert_contiguous_slots(sharded_df)


def test_skewed_group_leaves_other_shards_balanced(spark):
    sharded_df = run_assign_shards(
        spark, [(n, n if n < 700 else None, 1) for n in range(1050)], 8
    )
    assert dict(collect_rows(sharded_df.groupBy("shard").count())) == dict(
        enumerate([350] + [100] * 7)
    )
    assert_contiguous_slots(sharded_df)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, "only")], []], ids=len)
def test_shards_and_writes_all_edge_case_rows(spark, tmp_path, rows):
    docs = documents(spark, rows, clashing=True)
    sharded_df = assign_shards(
        docs, F.octet_length("text"), F.col("text"), F.col("doc_id"), 4
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert sharded_df.columns == docs.columns
    assert_rows_equal(
        collect_rows(written_df, "doc_id", "text", "size"),
        [(*row, "own") for row in rows],
    )
    assert len(set(collect_rows(written_df, "text", "shard"))) == len(
        {text for _, text in rows}
    )
    assert_contiguous_slots(written_df)


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, data_dirs):
    sharded_df = queries.document_shards(spark, data_dirs["sf0.1"])
    loads = dict(collect_rows(sharded_df.groupBy("shard").sum("size")))
    assert (
        set(loads) == set(range(8))
        and max(loads.values()) < 1.01 * sum(loads.values()) / 8
    )
    assignments = set(collect_rows(sharded_df, "text_crc32", "size", "shard"))
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
