"""Tests for Bloom filter cascade exactness and longest-match URL rules. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import queries, queries_sql
from chatpulse.llm.bloom_cascade import build_bounded_cascades, build_cascade
from chatpulse.llm.url_filter import apply_url_rules
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import assert_columns_match_sql, with_clashing_columns

RULES_SCHEMA = "host string, path string, verdict string"


def keys(spark, *range_args):
    return spark.range(*range_args).select(F.col("id").cast("string").alias("key"))


def test_later_levels_correct_all_first_level_false_positives(spark):
    cascade = build_cascade(keys(spark, 0, 120_000, 20), keys(spark, 100_000))
    is_member = cascade.contains(pa.array(map(str, range(120_000))))
    assert is_member[:100_000].nonzero()[0].tolist() == list(range(0, 100_000, 20))
    assert is_member[::20].all() and len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 6000


def test_rejects_cascade_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(keys(spark, 1000), keys(spark, 1), max_bytes=100)


def test_partitions_large_key_set_across_bounded_cascades(spark):
    universe, matched_keys = keys(spark, 400), []
    for partition, cascade in build_bounded_cascades(
        keys(spark, 0, 400, 2), universe, max_bytes=256
    ):
        assert (
            partition.shares > 1
            and sum(level.words.nbytes for level in cascade.levels) <= 256
        )
        partition_keys = (
            universe.filter(partition.holds(F.col("key")))
            .toArrow()["key"]
            .combine_chunks()
        )
        matched_keys += partition_keys.filter(
            cascade.contains(partition_keys)
        ).to_pylist()
    assert sorted(map(int, matched_keys)) == list(range(0, 400, 2))


def test_applies_longest_matching_rule_across_cascades(spark):
    hosts = [f"site{number}.net" for number in range(100)]
    rules = [
        (host, *rule) for host in hosts for rule in (("/", "allow"), ("/a/", "block"))
    ]
    expected = [
        (f"://www.{host}{path}x", host + path, verdict) for host, path, verdict in rules
    ]
    expected += [("://other.net/a/", "net/", "block"), (None, None, "allow")]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    rules_df = spark.createDataFrame([*rules, ("net", "/", "block")], RULES_SCHEMA)
    verdicts = apply_url_rules(with_clashing_columns(pages), rules_df, max_bytes=256)
    assert_rows_equal(collect_rows(verdicts, "url", "rule", "verdict"), expected)


def test_applies_longest_matching_rule(spark):
    rules = [
        *queries.URL_RULES,
        ("A.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("z", None, "block"),
    ]
    rules += [
        ("t", "/", "allow"),
        ("t", "/", "block"),
        ("t", "/", "block"),
        ("com", "/", None),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("co", "m/", "block")]
    expected = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?q=/en/", "example.net", "", None, "unknown"),
        ("http://example.com/de", "example.com", "/de", None, "unknown"),
        ("http://planet/", "planet", "/", None, "unknown"),
        ("http://net:80/", "net:80", "/", None, "unknown"),
        ("a://É.org/fr/\nb://net/", "É.org", "/fr/\nb://net/", "org/fr/", "allow"),
        ("://a.b/xy", "a.b", "/xy", "a.b/", "allow"),
        ("://t/" + "x" * 50_000, "t", "/" + "x" * 50_000, "t/", "block"),
        ("://z", "z", "", "z", "block"),
        ("example.net/", "", "", None, "unknown"),
        ("", "", "", None, "unknown"),
        *[(None, "", "", None, "unknown")] * 2,
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    rules_df = spark.createDataFrame(rules, RULES_SCHEMA)
    verdicts = apply_url_rules(
        with_clashing_columns(pages), rules_df, default="unknown"
    )
    actual = collect_rows(verdicts, "url", "host", "path", "rule", "verdict", "key")
    assert_rows_equal(actual, [(*row, "own") for row in expected])


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    rules_df = spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA)
    assert collect_rows(
        apply_url_rules(pages, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(pages.limit(0), rules_df).count() == 0


def test_query_matches_sql_without_join_or_shuffle(spark, data_dirs, capsys):
    verdicts = queries.url_verdicts(spark, data_dirs["sf0.1"])
    assert_columns_match_sql(verdicts, data_dirs["sf0.1"], queries_sql.URL_VERDICTS)
    verdicts.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
