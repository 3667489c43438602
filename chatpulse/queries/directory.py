"""Queries over the live channel directory."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import channels
from chatpulse.plans.upserts import upsert_channels
from chatpulse.queries import inputs
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.directory import (
    extract_directory_entries,
    extract_directory_listings,
)
from chatpulse.sources.tables import read_table
from chatpulse.streaming.replay import split_by_time


def extract_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract channel names and list positions from each stored response, keeping duplicates."""
    entries = extract_directory_entries(
        read_table(spark, data_dir, "directory_responses")
    )
    return entries.select("response_id", "list_position", "user_name")


def upsert_channel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each channel's latest game, title and viewer count into a table in two batches."""
    scratch_dir = new_scratch_path(spark, "channels")
    responses = read_table(spark, data_dir, "directory_responses")
    for index, batch in enumerate(split_by_time(responses, "fetched_at", 2)):
        load_id = f"polls-{index}"
        table = upsert_channels(
            batch, f"{scratch_dir}/channels", f"{scratch_dir}/quarantine", load_id
        )
    return table.read().select(
        "channel",
        "user_name",
        "game_name",
        "title",
        "viewer_count",
        "peak_viewers",
        "first_seen",
        "last_seen",
        "listings",
    )


def channel_live_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize directory polls into the periods when each channel was live."""
    responses = read_table(spark, data_dir, "directory_responses")
    return channels.sessionize_listings(extract_directory_listings(responses))


def directory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which channels the collector ingests and why the others are missing."""
    responses = read_table(spark, data_dir, "directory_responses")
    return channels.directory_coverage(inputs.messages(spark, data_dir), responses)
