"""Strict JSON parsing that rejects malformed documents and does not coerce types.

Plain ``from_json`` accepts single quotes and trailing text, and reads the number ``7`` as the
string ``"7"``. Here fields are declared as ``VARIANT``, which preserves each value's JSON type.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.once import with_column_no_inline

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_END_SENTINEL = secrets.token_hex(8)


def with_json_object(df: DataFrame, name: str, text: Column, fields: str) -> DataFrame:
    """Add ``text`` parsed as a struct of ``fields``, or null if it is not a single JSON object.

    Duplicate keys at any depth resolve to the last value. Spark only supports this through a
    session-level config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    # The parser stops after the first value. Wrapping the text in an array that ends with an
    # unguessable sentinel forces it to consume the whole input and detect trailing content.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    elements = F.from_json(
        wrapped, f"ARRAY<STRUCT<{fields}, _end STRING>>", _STRICT_JSON_OPTIONS
    )
    parsed = with_column_no_inline(df, name, elements)
    is_complete = (F.size(name) == 2) & (F.get(name, 1)["_end"] == _END_SENTINEL)
    return parsed.withColumn(name, F.when(is_complete, F.get(name, 0)))


def get_json_field(value: Column, name: str) -> Column:
    """Return a JSON object's field, or null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_type(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_type(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _cast_if_type(value, "BIGINT")


def as_array(value: Column) -> Column:
    """Return the elements if the value is a JSON array, otherwise null."""
    return value.try_cast("array<variant>")


def as_string_map(value: Column) -> Column:
    """Convert a JSON object to a map, replacing non-string values with null."""
    variant_map = value.try_cast("map<string,variant>")
    return F.transform_values(variant_map, lambda _, entry: as_string(entry))


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))
