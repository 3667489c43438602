"""Check that skew-aware operators match brute-force results and spread hot keys across tasks."""

import math
import random
from collections import Counter
from itertools import combinations
from time import monotonic

import pytest
from pyspark.sql import functions as F

from chatpulse.operators.communities import channel_communities
from chatpulse.operators.graphs import connected_components, find_roots
from chatpulse.operators.joins import as_of_join, lookup_join
from chatpulse.operators.ordering import first_per_key, number_duplicates, number_rows
from chatpulse.operators.sampling import sample_groups
from chatpulse.operators.topic_health import find_offset_gaps
from chatpulse.operators.vote_stuffing import find_flooding_authors
from chatpulse.session import fallback_settings
from tests.compare import assert_rows_equal, make_table_df, collect_rows
from tests.made_up import at, message, make_record


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that skew is measurable in small shuffles."""
    with fallback_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_share(df):
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcast, how):
    join_key = F.when(F.col("id") % 2 == 0, 1).when(
        F.col("id") % 7 > 0, F.col("id") % 50
    )
    df = spark.range(400, numPartitions=8).withColumn("key", join_key)
    lookup_rows = [(1, "a"), (1, "b"), (3, "c"), (99, "d"), (None, "e")]
    lookup_df = spark.createDataFrame(lookup_rows, "key BIGINT, value STRING")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_rows_equal(
        collect_rows(joined_df),
        collect_rows(df.join(lookup_df, "key", how), *joined_df.columns),
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    skewed_df = spark.range(8000, numPartitions=1).withColumn(
        "key", F.least("id", F.lit(80))
    )
    lookup_df = spark.range(100).withColumnRenamed("id", "key")
    assert largest_share(lookup_join(skewed_df, lookup_df, ["key"])) < 0.4


def test_number_rows_sorts_with_nulls_last(spark, fixed_partitions):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), rng.choice([None, *range(20)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "team STRING, value INT")
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row))
    expected = [
        (*row, position)
        for team in "ab"
        for position, row in enumerate(
            (row for row in sorted_rows if row[0] == team), 1
        )
    ]
    assert_rows_equal(collect_rows(number_rows(df, ["value"], by=["team"])), expected)


def test_number_rows_spreads_duplicates_across_partitions(spark, fixed_partitions):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        F.least("id", F.lit(1)).alias("value")
    )
    numbered_df = number_rows(duplicates_df, ["value"])
    assert sorted(collect_rows(numbered_df, "position")) == [
        (i + 1,) for i in range(8000)
    ]
    assert largest_share(numbered_df) <= 0.26


def test_duplicates_are_numbered_without_gaps(spark):
    df = spark.range(250_001).select(F.when(F.col("id") == 0, 1).alias("value"))
    aggregates = F.count("*"), F.count_distinct("copy"), F.max("copy")
    summary = collect_rows(number_duplicates(df).groupBy("value").agg(*aggregates))
    assert_rows_equal(summary, [(1, 1, 1, 0), (None, 250_000, 250_000, 249_999)])


def test_first_per_key_sorts_with_nulls_last(spark):
    rows = [("k", None, "a"), ("k", 1, None), ("k", 1, "z"), ("k", 2, "a")]
    df = spark.createDataFrame(rows, "key STRING, time INT, text STRING")
    assert collect_rows(first_per_key(df, ["key"], ["time", "text"])) == [("k", 1, "z")]


@pytest.mark.parametrize("slice_seconds", [1, 7, 3600])
def test_as_of_join_is_independent_of_time_bucket_size(spark, slice_seconds):
    rng = random.Random(2)
    events = {(rng.choice("abc"), at(rng.randrange(100))) for _ in range(150)}
    history = {
        (rng.choice("abd"), at(rng.randrange(100))): rng.choice([None, n])
        for n in range(25)
    }

    def get_value_as_of(key, time):
        candidates = [
            entry for entry in history if entry[0] == key and entry[1] <= time
        ]
        return history[max(candidates)] if candidates else None

    events_df = spark.createDataFrame(list(events), "key STRING, time TIMESTAMP")
    history_df = spark.createDataFrame(
        [(*entry, value) for entry, value in history.items()],
        "key STRING, time TIMESTAMP, value INT",
    )
    joined_df = as_of_join(events_df, history_df, "key", "time", slice_seconds)
    assert_rows_equal(
        collect_rows(joined_df), [(*row, get_value_as_of(*row)) for row in events]
    )


@pytest.mark.parametrize("lots", [1, 5, 4096])
def test_sample_has_exact_size_and_is_independent_of_partitioning_and_bucket_count(
    spark, lots
):
    df = spark.range(1, 3000).withColumn("group", F.floor(F.log2("id")))
    sample = collect_rows(sample_groups(df, "group", ["id"], one_in=10, lots=lots))
    group_sizes = Counter(row_id.bit_length() - 1 for row_id in range(1, 3000))
    assert Counter((group, size) for _, group, size in set(sample)) == {
        (group, size): math.ceil(size / 10) for group, size in group_sizes.items()
    }
    repartitioned_sample_df = sample_groups(
        df.repartition(3), "group", ["id"], one_in=10
    )
    assert_rows_equal(collect_rows(repartitioned_sample_df), sample)


@pytest.mark.parametrize("block_bits", [0, 2, 20])
def test_finds_offset_gaps_within_and_across_blocks(spark, block_bits):
    offsets = sorted(random.Random(3).sample(range(120), 60))
    records_df = make_table_df(
        spark,
        "message_topic",
        [make_record(offset, -offset, "x") for offset in offsets],
    )
    expected = [
        ("chat", 0, low + 1, high - 1, high - low - 1, at(-low), at(-high))
        for low, high in zip(offsets, offsets[1:])
        if high - low > 1
    ]
    assert_rows_equal(collect_rows(find_offset_gaps(records_df, block_bits)), expected)


def test_flood_detection_counts_across_time_buckets_and_ignores_redeliveries(spark):
    def make_messages(author, times):
        return [message(time, author=author, message_id=f"m{time}") for time in times]

    messages = make_messages("across", range(115, 125)) + make_messages("across", [900])
    messages += make_messages("redelivered", range(5)) * 3
    messages += make_messages("too slow", [0, *range(22, 31)])
    messages += [message(7, author="without ids")] * 10
    actual = collect_rows(
        find_flooding_authors(make_table_df(spark, "chat_messages", messages)).drop(
            "channel"
        )
    )
    assert_rows_equal(
        actual, [("across", 10, at(124), 11), ("without ids", 10, at(7), 10)]
    )


def test_flood_window_includes_tied_timestamps_and_excludes_lower_bound(spark):
    times = {"inside": [0] * 5 + [29.999999] * 5, "outside": [0] * 5 + [30] * 5}
    messages = [
        message(time, author=author) for author in times for time in times[author]
    ]
    actual = collect_rows(
        find_flooding_authors(
            make_table_df(spark, "chat_messages", messages), min_peak=5
        )
    )
    assert_rows_equal(
        actual,
        [
            ("alpha", "inside", 10, at(29.999999), 10),
            ("alpha", "outside", 5, at(0), 10),
        ],
    )


def test_flood_detection_handles_200k_message_burst_within_time_limit(spark):
    flood_df = spark.range(200_000).selectExpr(
        "'c' AS channel",
        "'bot' AS author",
        "string(id) AS message_id",
        "timestamp_micros(300 * id) AS sent_at",
    )
    start_time = monotonic()
    assert collect_rows(
        find_flooding_authors(flood_df), "peak_messages", "messages"
    ) == [(100_000, 200_000)]
    assert monotonic() - start_time < 60


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(300)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1003)]
    nodes_df = spark.createDataFrame(
        [*chain, *cycles, (2000, None)], "node INT, parent INT"
    )
    expected = [(node, 0, node) for node in range(300)] + [(2000, 2000, 0)]
    assert_rows_equal(collect_rows(find_roots(nodes_df)), expected)


def test_connected_components_handles_long_paths_with_random_node_order(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges = [
        sorted(pair) for index, pair in enumerate(zip(nodes, nodes[1:])) if index != 120
    ]
    roots = {
        node: min(component)
        for node, component in find_connected_components(nodes, edges).items()
    }
    actual_df = connected_components(spark.createDataFrame(edges, "low INT, high INT"))
    assert_rows_equal(
        collect_rows(actual_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize("hub_channels", [0, 3, 12, 20, 1000])
def test_communities_are_independent_of_hub_threshold(spark, hub_channels):
    rng = random.Random(5)
    audiences = {
        f"c{i:02}": {f"bot{bot}" for bot in range(4) if rng.random() < 0.5 / (bot + 1)}
        | {f"user{rng.randrange(500)}" for _ in range(rng.choice([1, 4, 5, 9, 18]))}
        for i in range(90)
    }
    edges = [
        (src, dst)
        for (src, src_authors), (dst, dst_authors) in combinations(audiences.items(), 2)
        if 10 * len(src_authors & dst_authors) >= len(src_authors | dst_authors)
    ]
    components = find_connected_components(audiences, edges)
    degrees = Counter(sum(edges, ()))
    expected = [
        (
            name,
            len(authors),
            degrees[name],
            min(components[name]),
            len(components[name]),
        )
        for name, authors in audiences.items()
    ]
    rows = [
        message(0, channel=name, author=author)
        for name in audiences
        for author in audiences[name]
    ]
    chat_df = make_table_df(spark, "chat_messages", rows * 2)
    actual_df = channel_communities(chat_df, hub_channels=hub_channels)
    assert_rows_equal(collect_rows(actual_df), expected)


def test_communities_avoid_pair_explosion_with_one_bot_in_100k_channels(spark):
    chat_df = spark.range(100_000).select(
        F.format_string("c%06d", "id").alias("channel"),
        F.explode(F.array(F.lit("bot"), F.col("id").cast("string"))).alias("author"),
        F.lit(False).alias("echo"),
    )
    summary_df = channel_communities(chat_df).drop("channel").distinct()
    assert collect_rows(summary_df) == [(2, 99_999, "c000000", 100_000)]


def test_communities_avoid_pair_explosion_with_5k_bots(spark):
    chat_df = spark.range(5000 * 100).selectExpr(
        "string(id % 100) AS channel", "string(id div 100) AS author", "false AS echo"
    )
    assert collect_rows(channel_communities(chat_df).drop("channel").distinct()) == [
        (5000, 99, "0", 100)
    ]
