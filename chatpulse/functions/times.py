"""Parse, format and truncate UTC timestamps independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
MICROS_PER_SECOND = 1_000_000

SECONDS_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits. Return null if invalid."""
    well_formed = text.rlike(rf"\A{SECONDS_PATTERN}(\.[0-9]{{1,6}})?\z")
    return F.when(well_formed, cast_utc(text))


def cast_utc(text: Column) -> Column:
    """Cast a format-validated string to a UTC timestamp, or null if the date or time is invalid."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def format_utc(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if nonzero."""
    return _to_utc_ntz(time).cast("string")


def utc_text_with_micros(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND)).cast("string")
    return F.concat(
        F.substring_index(format_utc(time), ".", 1), F.lit("."), F.lpad(micros, 6, "0")
    )


def utc_date(time: Column) -> Column:
    """Return the calendar date in UTC."""
    return _to_utc_ntz(time).cast("date")


def floor_time(time: Column, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval of length ``seconds``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def plus_seconds(time: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def _to_utc_ntz(time: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch)
