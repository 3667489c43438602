"""Test data builders. All names, chat texts and corrupted values here are synthetic."""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chatpulse.sources.schemas import SCHEMAS_BY_TABLE

LEXICON = {
    "good": 2,
    "great": 3,
    "bad": -2,
    "awful": -3,
    "meh": 0,
    "süß": 1,
    "плохо": -1,
    "最高": 3,
}

# Shortly before midnight, so that the rows span two dates and two hours.
START = datetime(2025, 3, 8, 23, 40, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "MAP": pa.map_(pa.string(), pa.string()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def message(seconds: float | None, content: str | None = "good", **fields) -> dict:
    """Build a chat row sent (and, by default, received) ``seconds`` after ``START``."""
    sent_at = None if seconds is None else at(seconds)
    row = {"channel": "alpha", "author": "ann", "content": content, "sent_at": sent_at}
    return row | {"received_at": sent_at or START} | fields


def make_record(
    offset: int, seconds: float, value: str | bytes | None, **fields
) -> dict:
    """Build a topic record, encoding a string value as UTF-8."""
    payload = value.encode() if isinstance(value, str) else value
    envelope = {
        "topic": "chat",
        "partition_no": 0,
        "msg_offset": offset,
        "time_type": 0,
    }
    return envelope | {"msg_value": payload, "msg_time": at(seconds)} | fields


def make_response(response_id: int, seconds: float, *user_names: str, **fields) -> dict:
    """Build a directory response with one entry per user name."""
    body = json.dumps({"data": [{"user_name": name, **fields} for name in user_names]})
    return {"response_id": response_id, "fetched_at": at(seconds), "body": body}


def log_line(line_id: int, seconds: float, **fields) -> dict:
    """Build a log line whose ingestion time equals its event time."""
    text = json.dumps(
        {"channel": "alpha", "timestamp": f"{at(seconds):%F %T}"} | fields
    )
    return {
        "line_id": line_id,
        "file_name": "log",
        "landed_at": at(seconds),
        "line_text": text,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = re.findall(r"([a-z_]+) ([A-Z]+)", SCHEMAS_BY_TABLE[name])
    schema = pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns})
    return pa.Table.from_pylist(rows, schema)


def append_parquet_file(folder: Path, name: str, rows: list[dict]) -> str:
    """Write rows to a new Parquet file in ``folder`` using the named table's schema."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write each table as three Parquet files under ``data_dir``. Omitted tables are empty."""
    for name in SCHEMAS_BY_TABLE:
        for part in range(3):
            append_parquet_file(
                data_dir / f"{name}.parquet", name, tables.get(name, [])[part::3]
            )


_CHANNELS = ["hot"] * 6 + [
    "Hot",
    "a-b",
    "a-1",
    "",
    "канал",
    "quiet_one",
    "unlisted",
    "alias",
    None,
]
_AUTHORS = ["bot"] * 12 + [f"user{number}" for number in range(22)] + ["", None]
_TEXTS = ["good"] * 4 + [None] * 3
_TEXTS += [
    "bad",
    "bad",
    "GOOD bad",
    "awful,great,bad",
    "meh",
    "",
    "  ",
    "\u00a0good",
    " Good\t\n",
]
_TEXTS += [
    "SÜß",
    "su\u0308ß",
    "ПЛОХО",
    "最高 😀",
    "go\u200bod",
    "good1bad2bad",
    '"it\'s" \\ %s',
]
_TEXTS += [
    "!up",
    " !A ",
    "!a",
    "!B",
    "!down\n",
    "!left now",
    "\uffff",
    "😀",
    "bad " * 900 + "good",
]
_TIMES = [
    "2025-03-08 23:59:59.9999",
    "2025-03-09 02:30:00",
    "2025-03-09 00:00:00.000001",
] * 3
_TIMES += [
    "2025-02-30 10:00:00",
    "2025-03-08 24:00:00",
    "2025-03-08 23:59:60",
    "2025-03-08",
    "",
]
_TIMES += [
    "2025-03-08T23:59:59",
    "2025-03-08 23:59:59.1234567",
    "2025-03-08 23:59:59\n",
    "n/a",
]
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"id":"m1"}]',
    '"text"',
    "7",
    "<html>",
    '{"id":"m',
]
_NON_OBJECT_PAYLOADS += [
    '{"id":"m1"} tail',
    '{"id":"m1"}{"id":"m2"}',
    "{'id':'m1'}",
    '{"id":"m1"},{}',
]
_WRONG_TYPE_VALUES = [None, 7, 1.5, True, "true", "12", ["x"], {"user_name": "x"}]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with many ties, nulls, duplicates, hot keys and boundary values."""
    rng = random.Random(seed)
    messages = [_random_chat_row(rng) for _ in range(900)]
    messages += rng.choices(messages, k=60) + [
        row | {"received_at": at(2000)} for row in messages[:20]
    ]
    return {
        "chat_messages": messages,
        "chat_log_lines": [
            _random_log_line(rng, line_id, messages) for line_id in range(300)
        ],
        "directory_responses": [
            _random_response(rng, response_id) for response_id in range(40)
        ],
        "message_topic": _to_topic_records(
            rng, [_random_message_record(rng, messages) for _ in range(600)]
        ),
        "decision_topic": _to_topic_records(
            rng, [_random_decision_record(rng) for _ in range(300)]
        ),
        "offset_commits": [_commit(rng, commit_id) for commit_id in range(40)],
        "message_records": [_random_exported_record(rng) for _ in range(200)],
        "labelled_messages": [
            _random_labelled_example(rng, example_id) for example_id in range(200)
        ],
        "sentiment_lexicon": [
            {"token": token, "weight": weight}
            for token, weight in (LEXICON | {"it's": 3, "GOOD": -3, "": 1}).items()
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    seconds = rng.choice(
        [5 * rng.randrange(24), 30 * rng.randrange(60), 300 * rng.randrange(7)]
    )
    return at(seconds + rng.choice([0, 0, 0, 0, 1e-6, -1e-6, 0.0015]))


def _random_chat_row(rng: random.Random) -> dict:
    sent_at = _random_timestamp(rng)
    message_no = rng.randrange(1500)
    tags = {
        "badges": rng.choice(
            ["", "vip/1", "vip/1,vip/2,mod", ",/3", "none/1", "a/b/c", None]
        ),
        "sent-ts": rng.choice(
            ["1741477200123", "5", "12345678901234", "-5", "5\n", "٥", None]
        ),
        "reply-parent-msg-id": rng.choice(
            [None, "m7", f"m{message_no - rng.randint(-1, 3)}"]
        ),
    }
    payment = {
        "amount": rng.choice(
            ["100", "100", "0100", "999999999", "1234567890", "1.5", "", None]
        ),
        "currency": rng.choice(["EUR", "EUR", "", None]),
    }
    raw_lines = [
        ":x PRIVMSG #found :hi",
        "@a=b :x PRIVMSG #a-b",
        ":x PRIVMSG # :hi",
        None,
    ]
    raw_lines += [
        ":x WHISPER y :PRIVMSG #no",
        "@a=b  :x PRIVMSG #no",
        ": PRIVMSG ##a\nb c",
    ]
    return {
        "message_id": rng.choice([f"m{message_no}"] * 8 + ["m7", None]),
        "channel": rng.choice(_CHANNELS),
        "author": rng.choice(_AUTHORS),
        "content": rng.choice(_TEXTS),
        "echo": rng.choice([False] * 8 + [True, None]),
        "is_first": rng.choice([False, True, None]),
        "hype_chat_data": rng.choice([payment, {}, None]),
        "raw_data": rng.choice(raw_lines),
        "tags": rng.choice([tags] * 6 + [{}, None]),
        "sent_at": rng.choice([sent_at] * 12 + [None]),
        "received_at": sent_at
        + timedelta(seconds=rng.choice([0, 0, 0, 5, -5, 30, 60, 400])),
    }


def _corrupt_fields(rng: random.Random, fields: dict) -> dict:
    """Return the fields in random order, with some dropped or given a different JSON type."""
    retained = [
        name for name in rng.sample(list(fields), len(fields)) if rng.random() > 0.05
    ]
    return {
        name: rng.choice(_WRONG_TYPE_VALUES) if rng.random() < 0.08 else fields[name]
        for name in retained
    }


def _random_json_payload(rng: random.Random, fields: dict) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_NON_OBJECT_PAYLOADS)
    text = json.dumps(_corrupt_fields(rng, fields), ensure_ascii=rng.random() < 0.5)
    return text + rng.choice(["", " "])


def _random_log_line(rng: random.Random, line_id: int, messages: list[dict]) -> dict:
    row = rng.choice(messages)
    fields = {name: row[name] for name in ("channel", "author", "content", "echo")} | {
        "id": rng.choice([row["message_id"], f"new{line_id % 50}"]),
        "first": row["is_first"],
        "tags": _corrupt_fields(rng, row["tags"] or {}),
        "hype_chat_data": _corrupt_fields(rng, row["hype_chat_data"] or {}),
        "timestamp": rng.choice(
            [f"{row['sent_at'] or START:%F %T.%f}", rng.choice(_TIMES)]
        ),
    }
    return log_line(line_id, 600 * rng.randrange(4)) | {
        "line_text": _random_json_payload(rng, fields)
    }


def _random_response(rng: random.Random, response_id: int) -> dict:
    def make_entry() -> object:
        name = rng.choice(["HOT", "Hot", "A-B", "a-1", "", "КАНАЛ", "Silent", "別名"])
        fields = {
            "user_name": name,
            "user_login": "Alias" if name == "別名" else name.lower(),
            "game_name": rng.choice(["Chess", "Go", ""]),
            "title": rng.choice(["hello", 'a "quote"']),
            "viewer_count": rng.randrange(-1, 50),
        }
        return (
            _corrupt_fields(rng, fields)
            if rng.random() < 0.9
            else rng.choice(_WRONG_TYPE_VALUES)
        )

    seconds = rng.choice([-600, -541, -540, 0, 30, 1230, 1500, 2700.000001])
    body = _random_json_payload(
        rng, {"data": [make_entry() for _ in range(rng.randrange(4))]}
    )
    return make_response(response_id, seconds) | {"body": body}


def _random_message_record(rng: random.Random, messages: list[dict]) -> tuple:
    row = rng.choice(messages)
    since_epoch = (row["sent_at"] or START) - datetime.fromtimestamp(0, UTC)
    millis = since_epoch // timedelta(milliseconds=1)
    key = f"{row['channel']}-{millis}".encode()
    value = None if row["content"] is None else row["content"].encode()
    edge_case_keys = [
        None,
        b"",
        b"-5",
        b"hot-",
        b"17",
        b"a\nb-61007",
        b"\xff-5",
        key + b"0",
        key + b"\n",
    ]
    invalid_utf8 = [
        b"go\xffod",
        b"good\xf0\x9f\x98",
        b"\xed\xa0\x80bad",
        b"\xc3",
        b"\xff",
    ]
    return rng.choice([key] * 40 + edge_case_keys), rng.choice(
        [value] * 30 + invalid_utf8
    )


def _random_decision_record(rng: random.Random) -> tuple:
    window_start = at(60 * rng.randrange(60) + rng.choice([0] * 9 + [30]))
    window_end = window_start + timedelta(seconds=rng.choice([60] * 9 + [120, -60]))
    key = f"{window_start:%F %T}_{window_end:%F %T}".encode()
    edge_case_keys = [None, b"", key + b".0", key + b"\n", b"\xff" + key]
    edge_case_keys += [key.replace(b"-03-", b"-13-", 1)]
    fields = {
        "avg_sentiment": rng.choice(
            ["positive", "positive", "neutral", "POSITIVE", ""]
        ),
        "button": rng.choice(["up", "down", "left", "right", "A", "B", "a", " B"]),
    }
    text = _random_json_payload(rng, fields)
    value = None if text is None else text.encode()
    return rng.choice([key] * 30 + edge_case_keys), rng.choice(
        [value] * 20 + [b'{"button":"A\xff"}']
    )


def _to_topic_records(rng: random.Random, pairs: list[tuple]) -> list[dict]:
    next_offsets, records = {}, []
    for key, value in pairs:
        topic_partition = (rng.choice(["one", "one", "two"]), rng.choice([0, 0, 1, 2]))
        offset = next_offsets.get(topic_partition, (1 << 20) - 30)
        next_offsets[topic_partition] = offset + rng.choice([1] * 30 + [2, 9, 3 << 20])
        envelope = {
            "topic": topic_partition[0],
            "partition_no": topic_partition[1],
            "msg_key": key,
        }
        seconds = round((_random_timestamp(rng) - START).total_seconds(), 3)
        records.append(make_record(offset, seconds, value, **envelope))
    return records


def _commit(rng: random.Random, commit_id: int) -> dict:
    return {
        "commit_id": commit_id,
        "group_name": rng.choice(["decider", "archiver"]),
        "topic": rng.choice(["one", "two", "gone"]),
        "partition_no": rng.randrange(2),
        "next_offset": rng.choice([0, 1 << 20, 2 << 20, 1 << 40]),
        "committed_at": at(rng.randrange(3)),
    }


def _random_exported_record(rng: random.Random) -> dict:
    time_text = rng.choice([f"{_random_timestamp(rng):%F %T.%f}", rng.choice(_TIMES)])
    value = rng.choice(_TEXTS) or ""
    return {
        "record_key": "hot-1",
        "record_value": value,
        "time_text": time_text,
        "channel": "hot",
    }


def _random_labelled_example(rng: random.Random, example_id: int) -> dict:
    return {
        "example_id": example_id,
        "content": rng.choice(_TEXTS),
        "lang": rng.choice(["en"] * 30 + ["ja", None]),
        "sentiment": rng.choice(["positive", "negative", "neutral", "POSITIVE", None]),
        "held_out": rng.random() < 0.3,
    }
