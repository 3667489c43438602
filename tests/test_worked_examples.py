"""Tests for queries against hand-computed results, each covering a tie, a null and a boundary.

Comparing with reference SQL cannot catch a rule that both implementations get wrong. All rows are synthetic.
"""

import json

import pytest

from chatpulse.queries.catalog import all_queries
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import LEXICON, at, message, make_record, make_response, write_tables

MIDNIGHT = 1200


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        lexicon = [
            {"token": token, "weight": weight} for token, weight in LEXICON.items()
        ]
        write_tables(tmp_path, {"sentiment_lexicon": lexicon, **tables})
        return collect_rows(all_queries()[query_name](spark, str(tmp_path)))

    return run_query


def make_decision_record(start_seconds, published_seconds, length=60):
    key = f"{at(start_seconds):%F %T}_{at(start_seconds + length):%F %T}"
    return make_record(0, published_seconds, None, msg_key=key.encode())


def test_moving_average_is_message_weighted_over_five_minute_range(answer):
    messages = [message(0), message(59.999999), message(60, None), message(240, "bad")]
    messages += [message(300), message(300, "bad"), message(301, "meh")]
    assert_rows_equal(
        answer("sentiment_timeline", chat_messages=messages),
        [
            ("alpha", at(0), 2, 1, 1),
            ("alpha", at(240), 1, -1, 0.333333333),
            ("alpha", at(300), 3, 0, -0.25),
        ],
    )


def test_rollup_counts_distinct_authors_at_every_grain(answer):
    messages = [message(MIDNIGHT - 0.000001, is_first=True), message(MIDNIGHT, "bad")]
    messages += [message(MIDNIGHT, None, channel="beta", author=None)]
    previous_hour = at(MIDNIGHT - 3600)
    midnight_hour = at(MIDNIGHT)
    assert_rows_equal(
        answer("sentiment_rollup", chat_messages=messages),
        [
            ("channel_hour", "alpha", previous_hour, 1, 1, 1, 1, 0, 0, 0),
            ("channel_hour", "alpha", midnight_hour, 1, 1, 0, 0, 1, 0, 0),
            ("channel_hour", "beta", midnight_hour, 1, 0, 0, 0, 0, 0, 1),
            ("channel", "alpha", None, 2, 1, 1, 1, 1, 0, 0),
            ("channel", "beta", None, 1, 0, 0, 0, 0, 0, 1),
            ("hour", None, previous_hour, 1, 1, 1, 1, 0, 0, 0),
            ("hour", None, midnight_hour, 2, 1, 0, 0, 1, 0, 1),
            ("total", None, None, 3, 1, 1, 1, 1, 0, 1),
        ],
    )


def test_message_counts_once_per_distinct_badge(answer):
    messages = [
        message(0, tags={"badges": "sub/1,sub/12,vip"}),
        message(0, "bad", tags=None),
    ]
    messages += [message(0, None, author=None, tags={"badges": ",/3"})]
    assert_rows_equal(
        answer("sentiment_by_badge", chat_messages=messages),
        [
            ("alpha", "sub", 1, 1, 1, 0, 0),
            ("alpha", "vip", 1, 1, 1, 0, 0),
            ("alpha", "none", 2, 1, 0, 1, 0),
        ],
    )


def test_payments_are_deduplicated_unless_id_is_null(answer):
    def make_paid_message(amount, message_id, currency="EUR"):
        payment = {"amount": amount, "currency": currency}
        return message(0, None, message_id=message_id, hype_chat_data=payment)

    messages = [make_paid_message("999999999", "m"), make_paid_message("5", None)] * 2
    messages += [
        make_paid_message("1000000000", "n"),
        make_paid_message("-1", "o"),
        make_paid_message("7", "p", None),
    ]
    expected = [("alpha", "EUR", None, 3, 1_000_000_009, 999_999_999)]
    assert answer("paid_message_sentiment", chat_messages=messages) == expected


def test_author_vote_uses_latest_message(answer):
    messages = [message(1)] * 5 + [
        message(2, "bad"),
        message(2, None),
        message(3, author=None),
    ]
    messages += [
        message(59.999999, "meh", author="bob"),
        message(60, None, author="bob"),
    ]
    expected = [(at(0), "neutral", 1, 2), (at(60), None, 1, 1)]
    assert_rows_equal(answer("one_vote_per_author", chat_messages=messages), expected)


def test_channel_vote_uses_winning_sentiment_even_if_null(answer):
    messages = [message(0)] * 9 + [
        message(59.999999, None, channel=name) for name in ("b", "c")
    ]
    messages += [
        message(60, "bad"),
        message(60, "meh"),
        message(61, "bad", channel="b"),
    ]
    expected = [(at(0), None, 2, 3), (at(60), "neutral", 1, 2)]
    assert_rows_equal(answer("one_vote_per_channel", chat_messages=messages), expected)


def test_only_exact_commands_count_and_greatest_value_wins_ties(answer):
    messages = [
        message(0, text) for text in (" !A ", "!B", "!a", "!A\t", "!up now", None)
    ]
    messages += [message(60, "!B"), message(60, "!down"), message(120, "up")]
    expected = [(at(0), "B", 1, 2, "z"), (at(60), "down", 1, 2, "down")]
    assert_rows_equal(answer("command_votes", chat_messages=messages), expected)


def test_consumer_lag_uses_latest_commit_even_if_offset_rewinds(answer):
    def make_commit(commit_id, partition, offset, seconds):
        key_fields = {"group_name": "g", "topic": "chat", "partition_no": partition}
        return key_fields | {
            "commit_id": commit_id,
            "next_offset": offset,
            "committed_at": at(seconds),
        }

    commits = [
        make_commit(9, 0, 99, 1),
        make_commit(1, 0, 0, 2),
        make_commit(2, 0, 5, 2),
        make_commit(3, 1, 0, 0),
    ]
    records = [
        make_record(4, 0, "read"),
        make_record(5, 30, "süß"),
        make_record(8, 20, None),
    ]
    assert_rows_equal(
        answer("consumer_lag", offset_commits=commits, message_topic=records),
        [
            ("g", "chat", 0, 5, at(2), 2, 5, at(20)),
            ("g", "chat", 1, 0, at(0), 0, 0, None),
        ],
    )


def test_reconciliation_matches_duplicate_keys_one_to_one(answer):
    key = f"a-b-{at(0).timestamp() * 1000:.0f}".encode()
    messages = [message(0.000999, text, channel="a-b") for text in ("x", "x", None)]
    records = [
        make_record(0, 0, value, msg_key=key) for value in ("x", None, None, None)
    ]
    records += [
        make_record(0, 0, "x", msg_key=unmatched_key)
        for unmatched_key in (b"other-1", b"-1", None)
    ]
    assert_rows_equal(
        answer(
            "delivery_reconciliation", chat_messages=messages, message_topic=records
        ),
        [("a-b", 3, 4, 2, 1, 2), ("other", 0, 1, 0, 0, 1)],
    )


def test_decision_delay_uses_first_publication_and_rounds_down(answer):
    records = [
        make_decision_record(0, 59.9995),
        make_decision_record(0, 900),
        make_decision_record(60, 119.9995),
        make_decision_record(120, 185),
    ]
    records += [make_decision_record(180, 247), make_record(0, 9999, None)]
    assert answer("decision_delays", decision_topic=records) == [
        ("chat", 4, -1, 7000, 7000)
    ]


def test_outage_is_gap_between_published_whole_minute_windows(answer):
    records = [make_decision_record(start, 0) for start in (0, 60, 60, 240, 150)]
    records += [make_decision_record(120, 0, length=120), make_record(0, 0, None)]
    assert answer("decision_outages", decision_topic=records) == [
        ("chat", at(120), at(240), 2)
    ]


def test_fairness_reports_all_twelve_buttons_including_unpressed(answer):
    decisions = [("positive", "up")] * 3 + [("positive", "A")] * 3 + [("positive", "B")]
    decisions += [(None, "B")] * 3 + [("POSITIVE", "B")] * 3 + [("negative", None)]
    payloads = [
        json.dumps({"avg_sentiment": sentiment, "button": button})
        for sentiment, button in decisions
    ]
    expected = [
        ("positive", *button_count, 2, 3)
        for button_count in (("up", 3), ("right", 0), ("A", 3))
    ]
    expected += [("negative", button, 0, 0, None) for button in ("down", "left", "B")]
    expected += [
        ("other", button, 0, 1, 30) for button in ("up", "right", "A", "down", "left")
    ]
    actual = answer(
        "button_fairness",
        decision_topic=[make_record(0, 0, payload) for payload in payloads],
    )
    assert_rows_equal(actual, [*expected, ("other", "B", 6, 1, 30)])


def test_mood_is_correlated_with_viewer_growth_until_next_poll(answer):
    viewer_counts = [
        (0, 10),
        (0, 3),
        (50, None),
        (100, 40),
        (200, 40),
        (300, 40),
        (400, 99),
    ]
    polls = [
        make_response(1, seconds, "ALPHA", "beta", viewer_count=count)
        for seconds, count in viewer_counts
    ]
    messages = [
        message(-1, "bad"),
        message(99.999999),
        message(100, "meh"),
        message(400),
    ]
    messages += [message(200, "bad", channel="Alpha"), message(300, None)]
    messages += [message(seconds, channel="beta") for seconds in (0, 100)]
    actual = answer(
        "mood_viewer_correlation", chat_messages=messages, directory_responses=polls
    )
    assert_rows_equal(actual, [("alpha", 3, 0.866025404), ("beta", 2, None)])
