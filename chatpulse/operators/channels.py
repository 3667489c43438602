"""Channel directory metrics, and filters that restrict chat to listed channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.labels import sum_columns
from chatpulse.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, floor_time
from chatpulse.operators.joins import lookup_join
from chatpulse.operators.messages import is_complete
from chatpulse.operators.sessions import aggregate_session_slots
from chatpulse.sources.directory import (
    extract_directory_entries,
    extract_directory_listings,
)


def startup_responses(responses: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return the first poll's pages: those fetched within ``window_seconds`` of the earliest."""
    earliest_micros = responses.agg(F.unix_micros(F.min("fetched_at"))).first()[0]
    if earliest_micros is None:
        return responses
    cutoff = F.timestamp_micros(
        F.lit(earliest_micros + window_seconds * MICROS_PER_SECOND)
    )
    return responses.filter(F.col("fetched_at") < cutoff)


def filter_listed_channels(chat: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter batch or streaming chat to channels listed in any response (case-insensitive).

    The channel list is read once, at call time. A stream does not pick up later responses.
    """
    return _join_listed(chat, responses, "left_semi")


def drop_unlisted_channels(chat: DataFrame, responses: DataFrame) -> DataFrame:
    """Like ``filter_listed_channels``, but keep rows missing a channel or time for quarantine."""
    flagged = _join_listed(chat, responses, "left")
    return flagged.filter(F.col("listed") | ~is_complete()).drop("listed")


def hourly_collector_outcomes(chat: DataFrame, responses: DataFrame) -> DataFrame:
    """Count rows by collector outcome per hour received. The counts sum to ``received``."""
    outcome = (
        F.when(F.col("echo"), "echoes")
        .when(~is_complete(), "quarantined")
        .when(F.col("listed"), "published")
        .otherwise("unlisted")
    )
    count_exprs = [
        F.count_if(outcome == name).alias(name)
        for name in ("echoes", "quarantined", "unlisted", "published")
    ]
    return (
        _join_listed(chat, responses, "left")
        .groupBy(floor_time(F.col("received_at"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("received"), *count_exprs)
    )


def _join_listed(chat: DataFrame, responses: DataFrame, how: str) -> DataFrame:
    listed_channels = (
        extract_directory_listings(responses)
        .select(F.col("channel").alias("_name"))
        .distinct()
    )
    keyed_chat = chat.withColumn("_name", F.lower("channel"))
    return lookup_join(
        keyed_chat, listed_channels.withColumn("listed", F.lit(True)), ["_name"], how
    ).drop("_name")


def sessionize_listings(
    listings: DataFrame, gap_seconds: int = 20 * MINUTE
) -> DataFrame:
    """Group each channel's listings into live sessions, split on gaps over ``gap_seconds``."""
    snapshots = listings.groupBy("channel", "fetched_at").agg(
        F.max("viewer_count").alias("viewers")
    )
    agg_exprs = (F.count("*").alias("sightings"), F.max("viewers").alias("viewers"))
    return (
        aggregate_session_slots(
            snapshots, ["channel"], "fetched_at", gap_seconds, *agg_exprs
        )
        .groupBy("channel", F.col("session_start").alias("live_from"))
        .agg(
            F.max("last_at").alias("live_until"),
            *sum_columns("sightings"),
            F.max("viewers").alias("peak_viewers"),
        )
    )


def directory_coverage(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each channel as collected, quiet, name_mismatch or unlisted.

    A name mismatch is a channel with messages that matches a directory login but is listed under
    an unrelated display name, so the collector never joins it.
    """
    names = F.create_map(F.lit("listing"), "user_name", F.lit("login"), "user_login")
    directory_channels = extract_directory_entries(responses).select(
        F.explode(names).alias("seen_as", "channel")
    )
    chat_channels = messages.select(F.lit("message").alias("seen_as"), "channel")
    count_exprs = [
        F.count_if(F.col("seen_as") == source).alias(f"{source}s")
        for source in ("listing", "login", "message")
    ]
    is_listed = F.col("listings") > 0
    has_messages = F.col("messages") > 0
    coverage = (
        F.when(is_listed & has_messages, "collected")
        .when(is_listed, "quiet")
        .when(F.col("logins") > 0, "name_mismatch")
        .otherwise("unlisted")
    )
    return (
        chat_channels.unionByName(
            directory_channels.filter(F.col("channel").isNotNull())
        )
        .groupBy(F.lower("channel").alias("channel"))
        .agg(*count_exprs)
        .filter(is_listed | has_messages)
        .select("channel", "listings", "messages", coverage.alias("coverage"))
    )
