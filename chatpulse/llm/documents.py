"""Helpers for reading document text and filtering documents without shuffling that text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.joins import lookup_join


def sanitized_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text`` and ``extra_columns``."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text", *extra_columns))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(df["*"]).alias("row")


def drop_documents(docs: DataFrame, key: Column, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``key`` is not in ``keys_to_drop.key``."""
    keyed_docs = docs.select(row_struct(docs), key.alias("key"))
    filtered_docs = lookup_join(
        keyed_docs, keys_to_drop.select("key").distinct(), ["key"], "left_anti"
    )
    return filtered_docs.select("row.*")


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
