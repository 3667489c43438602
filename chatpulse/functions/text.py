"""Decode, normalize and tokenize chat text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def decode_utf8_strict(raw: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return F.try_validate_utf8(raw.cast("string"))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def normalize_text(text: Column) -> Column:
    """Lowercase text, then collapse and trim whitespace, for detecting copy-pasted duplicates."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as an integer. Return null for any other input."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))
