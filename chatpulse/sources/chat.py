"""Source for raw chat messages that a collector client writes to a landing directory."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatpulse.sources import schemas
from chatpulse.sources.chat_logs import parse_log_lines
from chatpulse.sources.files import read_files, stream_files

_RAW_LINE_SCHEMA = "line_text STRING"


@dataclass(frozen=True)
class ChatSource:
    """Reads Parquet files or JSON logs into the ``schemas.CHAT`` schema.

    For JSON logs, ``raw_data`` is the original line and ``received_at`` is the file modification
    time. Corrupt lines have a null channel, so the jobs quarantine them.
    """

    path: str
    format: Literal["parquet", "json"] = "parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format == "json":
            return _log_lines_to_chat(
                read_files(spark, self.path, _RAW_LINE_SCHEMA, "text")
            )
        return read_files(spark, self.path, schemas.CHAT)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.format == "json":
            return _log_lines_to_chat(
                stream_files(
                    spark, self.path, _RAW_LINE_SCHEMA, "text", self.files_per_batch
                )
            )
        return stream_files(
            spark, self.path, schemas.CHAT, files_per_batch=self.files_per_batch
        )


def _log_lines_to_chat(lines: DataFrame) -> DataFrame:
    timestamped_df = lines.withColumn(
        "received_at", F.col("_metadata.file_modification_time")
    )
    chat_df = parse_log_lines(timestamped_df).withColumnRenamed("line_text", "raw_data")
    return chat_df.select(*StructType.fromDDL(schemas.CHAT).names)
