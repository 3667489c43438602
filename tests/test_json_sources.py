"""Test parsing of synthetic logs and directory pages with duplicate keys and spoofed sentinels."""

from chatpulse.sources.chat_logs import parse_log_lines
from chatpulse.sources.directory import extract_directory_entries
from tests.compare import make_table_df, collect_rows


def test_log_parser_tolerates_duplicate_keys_and_rejects_spoofed_end_sentinel(spark):
    expected = {
        '{"id":"a","tags":{"n":{"k":1,"k":2},"badges":"b"},"channel":"c"}': (
            False,
            "a",
            "c",
            "b",
        ),
        '{"id":"a","tags":{"color":"1","color":"2","badges":"b"}}': (
            False,
            "a",
            None,
            "b",
        ),
        '{"id":{"k":1,"k":2},"tags":{"badges":"a","badges":"b"}}': (
            False,
            None,
            None,
            "b",
        ),
        '{"id":"a","id":"z","_end":true}': (False, "z", None, None),
        '{"id":"a"},{"_end":1}] junk': (True, None, None, None),
        '{"id":"a"},{"_end":true}]': (True, None, None, None),
    }
    lines_df = make_table_df(
        spark, "chat_log_lines", [{"line_text": text} for text in expected]
    )
    columns = ("line_text", "corrupt", "message_id", "channel", "tags.badges")
    assert {
        row[0]: row[1:]
        for row in collect_rows(parse_log_lines(lines_df).select(*columns))
    } == expected


def test_directory_page_keeps_all_entries_when_some_are_malformed(spark):
    body = (
        '{"data":[{"user_name":"A"},{"user_name":"B","title":"x","title":"y"},null,7]}'
    )
    entries_df = extract_directory_entries(
        make_table_df(spark, "directory_responses", [{"body": body}])
    )
    actual = collect_rows(entries_df, "list_position", "user_name", "title")
    assert actual == [(0, "A", None), (1, "B", "y"), (2, None, None), (3, None, None)]
