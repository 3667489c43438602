"""Test column functions against plain Python, using synthetic valid and malformed inputs."""

import json
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.functions import buttons, keys, strict_json, text, times
from tests.compare import collect_rows

large_example_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, values, arrow_type=None):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [
        value
        for (value,) in collect_rows(
            df.select(function(F.col("value")).alias("result"))
        )
    ]


@large_example_settings
@given(st.lists(st.binary(max_size=6), min_size=200))
def test_invalid_utf8_replacement_matches_python(spark, values):
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate_column_function(spark, text.lenient_text, values) == expected


def test_words_extracts_unicode_letter_sequences(spark):
    texts = ["It's GOOD2go", "ПЛОХО…最高", "e\u0301te\u200bs", "", "1 😀", None]
    expected = [
        ["it", "s", "good", "go"],
        ["плохо", "最高"],
        ["e", "te", "s"],
        [],
        [],
        None,
    ]
    assert evaluate_column_function(spark, text.words, texts) == expected


@large_example_settings
@given(st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=50))
def test_utc_timestamps_round_trip(spark, naive_times):
    # Cover the DST gap and overlap in the session time zone.
    naive_times += [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 30)]
    utc_times = [time.replace(tzinfo=UTC) for time in naive_times]
    formatted = evaluate_column_function(spark, times.utc_text_with_micros, utc_times)
    assert formatted == [f"{time:%F %T.%f}" for time in naive_times]
    assert evaluate_column_function(spark, times.parse_utc, formatted) == utc_times
    assert evaluate_column_function(spark, times.utc_date, utc_times) == [
        time.date() for time in naive_times
    ]


def test_parse_utc_returns_null_for_invalid_or_malformed_timestamps(spark):
    texts = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01",
    ]
    texts += [
        "0000-01-01 00:00:00",
        "2025-01-01 00:00:00.",
        "2025-01-01 00:00:00.1234567",
    ]
    texts += [
        "2025-01-01 00:00:00\n",
        " 2025-01-01 00:00:00",
        "2025-1-1 0:0:0",
        "now",
        "",
        None,
    ]
    assert set(evaluate_column_function(spark, times.parse_utc, texts)) == {None}


def test_floor_time_rounds_down_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    floored = evaluate_column_function(
        spark, lambda time: times.floor_time(time, 60), [pre_epoch]
    )
    assert floored == [datetime(1969, 12, 31, 23, 59, tzinfo=UTC)]


def test_message_key_splits_on_last_dash(spark):
    sent_at = datetime(2024, 1, 1, 0, 0, 7, 179_575, tzinfo=UTC)
    (key,) = evaluate_column_function(
        spark, lambda time: keys.message_key(F.lit("a-b"), time), [sent_at]
    )
    assert key == "a-b-1704067207179"
    malformed = [b"-1", b"a-", b"a-1x", b"1", b"a-12345678901234", b"\xff-1", None]
    parsed = evaluate_column_function(
        spark, keys.parse_message_key, [key.encode(), *malformed]
    )
    assert parsed[0] == {"channel": "a-b", "time": sent_at.replace(microsecond=179_000)}
    assert parsed[1:] == [None] * len(malformed)


def parse_json_field(spark, documents):
    df = spark.createDataFrame(pa.table({"text": pa.array(documents, pa.string())}))
    parsed_df = strict_json.with_json_object(df, "object", F.col("text"), "a VARIANT")
    extractors = (strict_json.as_string, strict_json.as_boolean, strict_json.as_integer)
    fields = [
        extract(F.col("object.a")).alias(extract.__name__) for extract in extractors
    ]
    return collect_rows(parsed_df.select(F.col("object").isNotNull(), *fields))


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**63), 2**63 - 1)
    | st.floats(0, 9)
    | st.text(),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from("ab"), inner),
    max_leaves=3,
)


@large_example_settings
@given(st.lists(json_values, min_size=60))
def test_json_fields_are_extracted_without_type_coercion(spark, values):
    documents = [json.dumps({"b": value, "a": value}) for value in values]
    expected = [
        (
            True,
            *(
                value if type(value) is field_type else None
                for field_type in (str, bool, int)
            ),
        )
        for value in values
    ]
    assert parse_json_field(spark, documents) == expected


def test_strict_json_requires_single_well_formed_object(spark):
    valid_json = '{"b":[1,{"c":"\\u00e9"}],"a":"x"}'
    documents = [valid_json[:length] for length in range(len(valid_json))]
    documents += [
        valid_json + suffix
        for suffix in (" x", valid_json, f",{valid_json}", "]", "}", ",", ",{}]")
    ]
    documents += [
        f"[{valid_json}]",
        "{'a':'x'}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\t"}',
        "null",
        None,
    ]
    assert set(parse_json_field(spark, documents)) == {(False, None, None, None)}


@pytest.mark.parametrize(
    ("sentiment", "expected"),
    [
        ("positive", {"up", "right", "A"}),
        ("negative", {"down", "left", "B"}),
        ("neutral", {"up", "right", "A", "down", "left", "B"}),
        ("POSITIVE", {"up", "right", "A", "down", "left", "B"}),
        (None, {"up", "right", "A", "down", "left", "B"}),
    ],
)
def test_draw_button_samples_uniformly_from_allowed_buttons(spark, sentiment, expected):
    label = F.lit(sentiment).cast("string")
    button_counts = Counter(
        evaluate_column_function(
            spark, lambda key: buttons.draw_button(label, key), range(6000)
        )
    )
    assert set(button_counts) == expected
    assert all(
        abs(count - 6000 / len(expected)) < 3 * 6000**0.5
        for count in button_counts.values()
    )


def test_pressed_key_requires_exact_button_name(spark):
    names = ["A", "B", "up", "down", "left", "right", "a", "UP", " B", "L", None]
    expected = ["x", "z", "up", "down", "left", "right"] + [None] * 5
    assert evaluate_column_function(spark, buttons.pressed_key, names) == expected
