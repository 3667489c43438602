"""Replay stored rows through a streaming job in batches to simulate scheduled incremental runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.streaming.sinks import await_queries


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split rows on a non-null timestamp into ``num_batches`` similar-sized batches, oldest first.

    Rows with equal timestamps stay together. Each batch is a filter that is pushed down to the scan.
    """
    fractions = [index / num_batches for index in range(num_batches)]
    quantiles = df.agg(F.percentile_approx(F.unix_micros(time_col), fractions)).first()[
        0
    ]
    batches = []
    for cutoff_micros in (quantiles or [0] * num_batches)[1:]:
        is_in_batch = F.col(time_col) <= F.timestamp_micros(F.lit(cutoff_micros))
        batches.append(df.filter(is_in_batch))
        df = df.filter(~is_in_batch)
    return [*batches, df]


def replay(
    batches: list[DataFrame],
    landing_dir: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Append each batch to the landing directory, running the query to completion after each."""
    for batch in batches:
        batch.write.mode("append").parquet(landing_dir)
        await_queries(start_query())
