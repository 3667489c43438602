"""Helpers for normalizing and comparing Spark and DuckDB results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources.schemas import SCHEMAS_BY_TABLE
from tests import made_up


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from test rows using the named table's schema."""
    return spark.createDataFrame(made_up.make_arrow_table(table_name, rows))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_TABLE:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and floats rounded to nine decimal places."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return [tuple(map(_normalize_value, row)) for row in zip(*values)]


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_rows_equal(collect_rows(result), collect_rows(expected))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return round(value, 9) if isinstance(value, float) else value
