"""Build and parse record keys: ``<channel>-<epoch ms>`` and ``<window start>_<window end>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatpulse.functions.text import parse_digits, decode_utf8_strict
from chatpulse.functions.times import (
    SECONDS_PATTERN,
    cast_utc,
    floor_time,
    plus_seconds,
    format_utc,
)

_MAX_MILLIS_DIGITS = 13
_MILLIS_PER_DAY = 86_400_000


def time_from_millis(text: Column) -> Column:
    """Parse a string of epoch milliseconds as a timestamp, or return null if it is invalid."""
    return F.timestamp_millis(parse_digits(text, _MAX_MILLIS_DIGITS))


def message_key(channel: Column, timestamp: Column) -> Column:
    """Build a message key. The timestamp spreads a hot channel across topic partitions."""
    return F.concat(channel, F.lit("-"), F.unix_millis(timestamp).cast("string"))


def parse_message_key(key: Column) -> Column:
    """Parse a binary message key into ``channel`` and ``time``, or return null if malformed."""
    text = decode_utf8_strict(key)
    millis = F.substring_index(text, "-", -1)
    channel = F.left(text, F.length(text) - F.length(millis) - 1)
    timestamp = time_from_millis(millis)
    parsed = F.struct(channel.alias("channel"), timestamp.alias("time"))
    return F.when((channel != "") & timestamp.isNotNull(), parsed)


def parse_key_millis(key: Column, record_timestamp: Column) -> Column:
    """Extract the trailing epoch milliseconds from a binary message key, or return null if absent.

    The value is not range-checked. A double dash is ambiguous: either the value is negative or
    the channel name ends in a dash. The latter is assumed only if it puts the message within a
    day of ``record_timestamp``.
    """
    suffix = F.regexp_extract(key.cast("string"), r"--?[0-9]{1,18}\z", 0)
    millis = F.substring_index(suffix, "-", -1).try_cast("bigint")
    exceeds_tolerance = (
        F.abs(millis - F.unix_millis(record_timestamp)) > _MILLIS_PER_DAY
    )
    return F.when(suffix.startswith("--") & exceeds_tolerance, -millis).otherwise(
        millis
    )


def window_key(window: Column) -> Column:
    """Build the record key used to publish a window's decision."""
    return F.concat(format_utc(window["start"]), F.lit("_"), format_utc(window["end"]))


def parse_window_key(key: Column) -> Column:
    """Parse a binary decision key into ``start`` and ``end``. Return null if either is invalid."""
    text = decode_utf8_strict(key)
    start = cast_utc(F.substring_index(text, "_", 1))
    end = cast_utc(F.substring_index(text, "_", -1))
    well_formed = text.rlike(rf"\A{SECONDS_PATTERN}_{SECONDS_PATTERN}\z")
    window = F.struct(start.alias("start"), end.alias("end"))
    return F.when(well_formed & start.isNotNull() & end.isNotNull(), window)


def is_aligned_window(window: Column, seconds: int) -> Column:
    """Check whether a window is epoch-aligned and exactly ``seconds`` long. Never returns null."""
    start, end = window["start"], window["end"]
    aligned = (start == floor_time(start, seconds)) & (
        end == plus_seconds(start, seconds)
    )
    return aligned.eqNullSafe(True)
