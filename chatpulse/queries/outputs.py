"""Helpers for materializing and reading query output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.scratch import new_scratch_path
from chatpulse.streaming.sinks import start_parquet_sink, await_queries


def run_to_table(stream: DataFrame, scratch_name: str) -> DataFrame:
    """Append all available stream data to a new table, with checkpointing, and read it back."""
    scratch_dir = new_scratch_path(stream.sparkSession, scratch_name)
    await_queries(
        start_parquet_sink(stream, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint")
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(
        f"{scratch_dir}/table"
    )


def flatten_scores(scored: DataFrame) -> DataFrame:
    """Flatten the model's prediction struct into ``sentiment`` and ``score`` columns."""
    prediction = F.col("sentiment")
    return scored.withColumns(
        {"sentiment": prediction["label"], "score": prediction["score"]}
    )
