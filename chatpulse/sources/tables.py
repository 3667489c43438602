"""Readers for ``schemas.SCHEMAS_BY_TABLE`` tables, each a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources.files import read_files, stream_files
from chatpulse.sources.schemas import SCHEMAS_BY_TABLE


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return read_files(spark, table_path(data_dir, name), SCHEMAS_BY_TABLE[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream. Existing data arrives in a single micro-batch."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS_BY_TABLE[name])
