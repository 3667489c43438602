"""Check that every query with a reference SQL implementation matches it exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chatpulse.queries.catalog import all_queries, sql_of
from tests.compare import assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if sql_of(query)}

CHECKED_DATASETS = ("sf0.01", "awkward", "empty")

QUERIES_WITH_LOOKUPS = [
    "channel_communities",
    "consumer_lag",
    "copy_paste_waves",
    "decisive_channels",
    "ingest_chat",
    "lateness_sweep",
    "reply_thread_sentiment",
    "resume_topic_read",
    "scored_feed",
    "scored_feed_stream",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dirs, subtests, name):
    query = QUERIES[name]

    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, sql_of(query))

    # Small jobs leave most cores idle, so check the datasets concurrently.
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(check_dataset, data_dirs[dataset])
            for dataset in CHECKED_DATASETS
        }
    for dataset, future in futures.items():
        with subtests.test(tables=dataset):
            future.result()


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, data_dirs, no_broadcast, name
):
    query = QUERIES[name]
    data_dir = data_dirs["awkward"]
    assert_matches_sql(query(spark, data_dir), data_dir, sql_of(query))
