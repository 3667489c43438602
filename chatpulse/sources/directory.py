"""Stored responses from the live channel directory: JSON pages with a ``data`` array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.strict_json import (
    as_array,
    as_integer,
    as_string,
    get_json_field,
    with_json_object,
)
from chatpulse.sources import schemas
from chatpulse.sources.files import read_files


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of stored responses."""
    return read_files(spark, path, schemas.DIRECTORY_RESPONSES)


def extract_directory_entries(responses: DataFrame) -> DataFrame:
    """Explode each page's ``data`` array into one row per entry, with its array position."""
    exploded_df = _parse_pages(responses).select(
        "response_id",
        "fetched_at",
        F.posexplode("entries").alias("list_position", "entry"),
    )
    entry = F.col("entry")
    string_fields = ("user_name", "user_login", "game_name", "title")
    return (
        exploded_df.withColumns(
            {name: as_string(get_json_field(entry, name)) for name in string_fields}
        )
        .withColumn("viewer_count", as_integer(get_json_field(entry, "viewer_count")))
        .drop("entry")
    )


def extract_directory_listings(responses: DataFrame) -> DataFrame:
    """Return entries that have a display name, adding the lowercased name as ``channel``."""
    listings_df = extract_directory_entries(responses).filter(
        F.col("user_name").isNotNull()
    )
    return listings_df.withColumn("channel", F.lower("user_name"))


def find_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return responses that have no ``data`` array, with a ``reason`` column."""
    reason = F.when(F.col("page").isNull(), "corrupt").otherwise("missing_data")
    malformed_df = _parse_pages(responses).filter(F.col("entries").isNull())
    return malformed_df.select(*responses.columns, reason.alias("reason"))


def _parse_pages(responses: DataFrame) -> DataFrame:
    pages_df = with_json_object(responses, "page", F.col("body"), "data VARIANT")
    return pages_df.withColumn("entries", as_array(F.col("page.data")))
