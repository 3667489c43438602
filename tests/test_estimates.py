"""Check that approximate and randomized queries stay within their stated error bounds."""

import json
import math

import numpy as np
import pytest

from chatpulse.functions.buttons import ALL_BUTTONS, BUTTONS_BY_SENTIMENT
from chatpulse.functions.labels import COUNTERS, LABELS
from chatpulse.operators import clusters, sketches
from chatpulse.queries import (
    arrival,
    arrival_sql,
    audience,
    audience_sql,
    decisions,
    decisions_sql,
    mood,
    mood_sql,
    votes,
)
from tests.compare import assert_rows_equal, make_table_df, collect_rows, run_sql
from tests.made_up import message, make_record


def index_by_key(rows, key_length):
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def label_counts(data_dir):
    """Return the topic's exact positive, negative, neutral and unlabelled counts per window."""
    exact = run_sql(data_dir, arrival_sql.STREAM_LIVE_LEADER)
    return {
        start: counts
        for start, *counts in collect_rows(exact, "window_start", *COUNTERS)
    }


def closed_window_sizes(data_dir):
    closed_starts = {
        key[:19]
        for key, *_ in collect_rows(run_sql(data_dir, decisions_sql.CHAT_DECISIONS))
    }
    sizes = {
        f"{start:%F %T}": sum(counts)
        for start, counts in label_counts(data_dir).items()
    }
    return {start: size for start, size in sizes.items() if start in closed_starts}


def test_approx_distinct_chatters_within_tolerance_at_every_grain(spark, data_dir):
    estimated = index_by_key(
        collect_rows(audience.approx_distinct_chatters(spark, data_dir)), 3
    )
    exact = index_by_key(
        collect_rows(run_sql(data_dir, audience_sql.EXACT_DISTINCT_CHATTERS)), 3
    )
    assert estimated.keys() == exact.keys()
    for key, (message_count, chatter_count) in exact.items():
        assert estimated[key] == (
            message_count,
            pytest.approx(chatter_count, rel=0.05, abs=2),
        )


def test_approx_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    estimated = index_by_key(
        collect_rows(audience.approx_delay_quantiles(spark, data_dir)), 1
    )
    exact = index_by_key(collect_rows(run_sql(data_dir, audience_sql.SORTED_DELAYS)), 1)
    assert estimated.keys() == exact.keys()
    for channel, (delays,) in exact.items():
        count, *quantiles, max_delay = estimated[channel]
        assert (count, max_delay) == (len(delays), delays[-1])
        for fraction, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == value]
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_approx_frequent_messages_finds_heavy_hitters_within_tolerance(spark, data_dir):
    estimated = index_by_key(
        collect_rows(audience.approx_frequent_messages(spark, data_dir)), 2
    )
    exact = index_by_key(
        collect_rows(run_sql(data_dir, audience_sql.EXACT_TEXT_COUNTS)), 2
    )
    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    }
    for key, estimate in estimated.items():
        count, total = exact[key]
        assert count >= 0.004 * total
        assert estimate == (pytest.approx(count, abs=0.001 * total), total)


def test_finds_frequent_messages_when_cardinality_exceeds_sketch_capacity(spark):
    texts = ["common"] * 500 + ["too rare"] * 399 + [f"text {i}" for i in range(99_101)]
    records_df = make_table_df(
        spark, "message_topic", [make_record(0, 0, text) for text in texts]
    )
    ((_, text, occurrences, total),) = collect_rows(
        sketches.find_frequent_messages(records_df.coalesce(2))
    )
    assert (text, occurrences, total) == (
        "common",
        pytest.approx(500, abs=100),
        100_000,
    )


def test_sampled_vote_uses_ten_percent_of_each_window(spark, data_dir):
    sampled = index_by_key(collect_rows(votes.sampled_window_vote(spark, data_dir)), 1)
    exact = {
        (start,): row[:3]
        for start, row in label_counts(data_dir).items()
        if any(row[:3])
    }
    assert sampled.keys() == exact.keys()
    sampling_error, total_sampled = np.zeros(3), 0
    for window, (message_count, sample_size, *counts, winner) in sampled.items():
        assert message_count == sum(exact[window])
        assert sample_size == sum(counts) == math.ceil(message_count / 10)
        assert all(
            count <= exact_count for count, exact_count in zip(counts, exact[window])
        )
        assert winner == max(zip(counts, LABELS))[1]
        sampling_error += (
            np.array(counts) - sample_size * np.array(exact[window]) / message_count
        )
        total_sampled += sample_size
    assert np.abs(sampling_error).max() <= 2.5 * math.sqrt(total_sampled)


def test_random_decisions_cover_all_closed_windows_and_are_reproducible(
    spark, data_dir
):
    decision_rows = collect_rows(decisions.chat_decisions_random(spark, data_dir))
    assert_rows_equal(
        [(row[0][:19], row[1]) for row in decision_rows],
        closed_window_sizes(data_dir).items(),
    )
    for _, message_count, winner, vote_count, button, payload in decision_rows:
        assert (
            message_count / 3
            <= vote_count
            <= min(message_count, message_count / 3 + 3 * math.sqrt(message_count))
        )
        assert winner in LABELS and button in BUTTONS_BY_SENTIMENT.get(
            winner, ALL_BUTTONS
        )
        assert json.loads(payload) == {"avg_sentiment": winner, "button": button}
    assert_rows_equal(
        collect_rows(decisions.chat_decisions_random(spark, data_dir)), decision_rows
    )


def test_learned_decisions_count_all_records_in_closed_windows(spark, data_dir):
    decision_rows = collect_rows(decisions.learned_chat_decisions(spark, data_dir))
    sizes = [
        (f"{start:%F %T}", message_count) for start, message_count, *_ in decision_rows
    ]
    assert_rows_equal(sizes, closed_window_sizes(data_dir).items())
    exact = label_counts(data_dir)
    for start, message_count, *counts, winner, button, accuracy in decision_rows:
        assert (sum(counts), counts[3]) == (message_count, exact[start][3])
        assert (winner or "") == max(zip(counts, (*LABELS, "")))[1]
        assert button in BUTTONS_BY_SENTIMENT.get(winner, ALL_BUTTONS)
        assert 0 <= accuracy <= 1


def test_stream_in_arrival_order_drops_only_late_votes(spark, data_dir):
    vote_counts = dict(collect_rows(arrival.stream_late_tally(spark, data_dir)))
    bounds = collect_rows(run_sql(data_dir, arrival_sql.VOTE_COUNT_BOUNDS))
    assert vote_counts.keys() <= {start for start, *_ in bounds}
    assert all(low <= vote_counts.get(start, 0) <= high for start, low, high in bounds)


def test_sentiment_clusters_are_compact_and_non_empty(spark, data_dir):
    channels = collect_rows(mood.channel_mood_clusters(spark, data_dir))
    assert_rows_equal(
        [row[:4] for row in channels],
        collect_rows(run_sql(data_dir, mood_sql.CHANNEL_SHARES)),
    )
    if not channels:
        return
    points = np.array([row[1:4] for row in channels])
    cluster_ids = np.array([row[4] for row in channels])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.6 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_distinct_points_get_separate_clusters_when_fewer_than_k(spark, model):
    texts = [("a", "good"), ("b", "good"), ("b", "great"), ("c", "bad")]
    chat_df = make_table_df(
        spark, "chat_messages", [message(0, text, channel=name) for name, text in texts]
    )
    cluster_ids = dict(
        collect_rows(
            clusters.cluster_by_sentiment(model.label(chat_df)), "channel", "cluster_no"
        )
    )
    assert cluster_ids["a"] == cluster_ids["b"] and {
        cluster_ids["a"],
        cluster_ids["c"],
    } == {0, 1}


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    columns = [f"{label}_share" for label in LABELS]
    points_df = spark.createDataFrame(
        [(1.0, 0.0, 0.0), (0.9, 0.1, 0.0), (0.0, 0.0, 1.0)], columns
    )
    centroids = clusters.reseed_empty_clusters(
        points_df, [[9.0, 9.0, 9.0], [1.0, 0.0, 0.0]], 2
    )
    assert centroids == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0]]
