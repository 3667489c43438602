"""Upsert jobs that maintain one current row per channel and per published decision.

Each merge produces the same table regardless of how its input is split into loads or the order in
which they are applied. Loads are idempotent: the caller names each one, and repeats are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.keys import parse_window_key
from chatpulse.functions.labels import sum_columns
from chatpulse.functions.text import lenient_text
from chatpulse.functions.times import HOUR, utc_date
from chatpulse.sources.directory import (
    extract_directory_listings,
    find_malformed_responses,
)
from chatpulse.sources.versioned import LoadId, VersionedTable

_LISTING_ORDER = ("last_seen", "response_id", "list_position")
_LISTING_FIELDS = ("user_name", "game_name", "title", "viewer_count")

_DECISION_KEY = ("key_hour", "topic", "decision_key")
_MALFORMED_KEY_PARTITIONS = 16
_RECORD_ORDER = ("published_at", "partition_no", "msg_offset")


def upsert_channels(
    responses: DataFrame, output: str, quarantine: str, load_name: str
) -> VersionedTable:
    """Upsert directory responses into a table of each channel's latest listing and summary stats."""
    spark = responses.sparkSession
    malformed_responses = find_malformed_responses(responses).withColumn(
        "fetched_date", utc_date(F.col("fetched_at"))
    )
    quarantine_table = VersionedTable(spark, quarantine, partition_by="fetched_date")
    quarantine_table.upsert(malformed_responses, ["response_id"], LoadId(load_name))

    listings = extract_directory_listings(responses).withColumns(
        {
            "first_seen": F.col("fetched_at"),
            "last_seen": F.col("fetched_at"),
            "peak_viewers": F.col("viewer_count"),
            "listings": F.lit(1),
        }
    )
    table = VersionedTable(spark, output, bucket_by=["channel"])
    table.merge(
        _aggregate_by_channel(listings),
        lambda old, new: _aggregate_by_channel(old.unionByName(new)),
        LoadId(load_name),
    )
    return table


def _aggregate_by_channel(listings: DataFrame) -> DataFrame:
    return (
        listings.groupBy("channel")
        .agg(
            F.max(F.struct(*_LISTING_ORDER, *_LISTING_FIELDS)).alias("current"),
            F.max("peak_viewers").alias("peak_viewers"),
            F.min("first_seen").alias("first_seen"),
            *sum_columns("listings"),
        )
        .select("channel", "current.*", "peak_viewers", "first_seen", "listings")
    )


def compact_decisions(
    records: DataFrame, output: str, load_name: str
) -> VersionedTable:
    """Merge decision records into ``<output>/current``, keeping the latest per topic and key.

    Distinct payload counts are not additive across loads, so ``<output>/versions`` stores one row
    per distinct payload, and the hours affected by a load are recomputed from it. Both tables are
    partitioned by the hour in the key, so loading recent decisions does not rewrite older hours.
    """
    spark = records.sparkSession
    versions_table = VersionedTable(
        spark, f"{output}/versions", partition_by="key_hour"
    )
    current_table = VersionedTable(spark, f"{output}/current", partition_by="key_hour")
    if current_table.has_applied(LoadId(load_name)):
        return current_table

    deliveries = records.filter(F.col("msg_key").isNotNull()).withColumns(
        {
            "key_hour": _key_hour(F.col("msg_key")),
            "decision_key": lenient_text(F.col("msg_key")),
            "payload": lenient_text(F.col("msg_value")),
            "published_at": F.col("msg_time"),
            "deliveries": F.lit(1),
        }
    )
    versions_table.merge(
        _aggregate_by_payload(deliveries),
        lambda old, new: _aggregate_by_payload(old.unionByName(new)),
        LoadId(load_name),
    )

    summaries = (
        versions_table.read_near(deliveries)
        .groupBy(*_DECISION_KEY)
        .agg(
            F.max_by("payload", F.struct(*_RECORD_ORDER)).alias("payload"),
            F.max("published_at").alias("published_at"),
            *sum_columns("deliveries"),
            F.count("*").alias("versions"),
        )
    )
    current_table.replace_partitions(
        summaries.hint("rebalance", "key_hour"), LoadId(load_name)
    )
    return current_table


def _key_hour(key: Column) -> Column:
    """Return the window start in epoch hours. Malformed keys hash to a few negative partitions."""
    hour = F.floor(F.unix_seconds(parse_window_key(key)["start"]) / HOUR)
    return F.coalesce(
        hour, -1 - F.pmod(F.hash(lenient_text(key)), _MALFORMED_KEY_PARTITIONS)
    )


def _aggregate_by_payload(deliveries: DataFrame) -> DataFrame:
    # Rebalance so that each task does not write a small file to every hourly partition.
    return (
        deliveries.groupBy(*_DECISION_KEY, "payload")
        .agg(
            F.max(F.struct(*_RECORD_ORDER)).alias("newest"), *sum_columns("deliveries")
        )
        .select(*_DECISION_KEY, "payload", "newest.*", "deliveries")
        .hint("rebalance", "key_hour")
    )
