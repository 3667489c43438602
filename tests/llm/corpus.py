"""Test corpus helpers. All words, insults and malformed texts here are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_rows

_SYLLABLES = "ba ko li mu ne ra so ti ve zu".split()
WORDS = [a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES]
INSULTS = ["grubnik", "snarf", "wretchling", "blergh"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÄB Cd\x0be\x00f",
    "最高 😀\u00a0ok\u2003 e\u0301",
    "a" * 3000,
]
EDGE_CASE_TEXTS += ["it's  <|endoftext|> \n<|endoftext|>\n\nend\n", "ba ko " * 20_000]

# Names of the operators' intermediate and output columns, plus one that needs quoting.
_CLASHING_COLUMNS = (
    """key row count size order position shard slot score keep leads place fingerprint
judgement perplexity language toxic quality item_id start offset host path rule verdict section
_salt _range _row number a.b""".split()
)


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Sample words from a Zipf-like distribution to mimic natural text."""
    return rng.choices(WORDS, [1 / rank for rank in range(3, len(WORDS) + 3)], k=length)


def with_ids(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows with nulls in both columns and duplicate texts, rows and IDs."""
    return [
        *with_ids(EDGE_CASE_TEXTS),
        (20, "x"),
        *[(21, "twice told")] * 2,
        (22, "one text"),
        (22, "another one entirely"),
        (None, "without an id"),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame of ID, text and optional language, coalesced to three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).coalesce(3)
    return with_clashing_columns(docs) if clashing else docs


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in _CLASHING_COLUMNS})


def assert_retained_docs(
    result: DataFrame, docs: DataFrame, expected: list[tuple]
) -> None:
    """Assert the expected IDs and texts, with the schema and clashing columns of ``docs`` intact."""
    table = result.toArrow()
    assert result.dtypes == docs.dtypes
    assert_rows_equal(collect_rows(table, "doc_id", "text"), expected)
    assert {
        value for row in collect_rows(table, *_CLASHING_COLUMNS) for value in row
    } <= {"own"}


def assert_columns_match_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` matches the SQL query's output on the columns the query selects."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        expected = connection.sql(query).to_arrow_table()
    assert_rows_equal(
        collect_rows(result, *expected.column_names), collect_rows(expected)
    )


def token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for a in source:
        previous_row, row = row, [row[0] + 1]
        for index, b in enumerate(target):
            row.append(
                min(
                    previous_row[index] + (a != b),
                    previous_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def edited(rng: random.Random, sequence, num_edits: int, alphabet) -> list:
    """Return a copy of ``sequence`` with ``num_edits`` random insertions, deletions or substitutions."""
    mutated = list(sequence)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(mutated)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        mutated[index : index + num_removed] = rng.choices(alphabet, k=num_added)
    return mutated


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
