"""Parser for chat logs in JSON Lines format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.strict_json import (
    as_boolean,
    as_string,
    as_string_map,
    with_json_object,
)
from chatpulse.functions.times import parse_utc


def _as_timestamp(value: Column) -> Column:
    return parse_utc(as_string(value))


# Maps each message column to its JSON field name and parser.
LINE_SCHEMA = {
    "message_id": ("id", as_string),
    "channel": ("channel", as_string),
    "author": ("author", as_string),
    "content": ("content", as_string),
    "echo": ("echo", as_boolean),
    "is_first": ("first", as_boolean),
    "hype_chat_data": ("hype_chat_data", as_string_map),
    "tags": ("tags", as_string_map),
    "sent_at": ("timestamp", _as_timestamp),
}


def parse_log_lines(
    lines: DataFrame, columns: Sequence[str] = tuple(LINE_SCHEMA)
) -> DataFrame:
    """Parse ``line_text`` and append a ``corrupt`` flag and the typed message columns.

    A line that is not a JSON object is flagged as corrupt and its message columns are null.
    Otherwise, a type mismatch nulls only the affected field. Only requested columns are parsed.
    """
    field_specs = {name: LINE_SCHEMA[name] for name in columns}
    json_schema = ", ".join(f"{field} VARIANT" for field, _ in field_specs.values())
    line = F.col("_line")
    typed_columns = {
        name: parser(line[field]) for name, (field, parser) in field_specs.items()
    }
    parsed_df = with_json_object(lines, "_line", F.col("line_text"), json_schema)
    return parsed_df.withColumns({"corrupt": line.isNull(), **typed_columns}).drop(
        "_line"
    )
