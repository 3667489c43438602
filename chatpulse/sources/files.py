"""Batch and streaming file readers with explicit schemas, and helpers for creating tables."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatpulse.sources.filesystem import SharedPath


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory with the given schema."""
    return spark.read.load(path, file_format, schema)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream files as they arrive in a directory, or replay a single file as a stream."""
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return spark.readStream.load(path, file_format, schema, **options)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, avoiding deserialization in Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
