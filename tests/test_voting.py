"""Tests for the voting rules, using synthetic chat data."""

import pytest
from pyspark.sql import functions as F

from chatpulse.operators import decisions, voting
from chatpulse.plans.decider import VoteRules, decide
from tests.compare import assert_rows_equal, make_table_df, collect_rows
from tests.made_up import at, message


def winners(spark, strategy, votes, window_duration="1 minute"):
    chat_df = make_table_df(spark, "chat_messages", [message(*vote) for vote in votes])
    labelled_df = chat_df.withColumnRenamed("content", "sentiment")
    if strategy == "any value":
        winners_df = voting.compute_window_winners(
            labelled_df, "sentiment", "sent_at", window_duration
        )
    else:
        winners_df = voting.compute_sentiment_vote(
            labelled_df, "sent_at", window_duration
        )
    return sorted(
        collect_rows(winners_df.select("window.start", "avg_sentiment", "votes"))
    )


@pytest.mark.parametrize("strategy", ["any value", "standard labels"])
class TestBothStrategies:
    def test_most_frequent_value_wins_and_duplicate_rows_count(self, spark, strategy):
        votes = [(10.767, "positive"), (10.767, "positive"), (10.767, "negative")]
        assert winners(spark, strategy, votes, "10 seconds") == [
            (at(10), "positive", 2)
        ]

    def test_greatest_value_wins_ties(self, spark, strategy):
        votes = [(1, "negative"), (2, "positive"), (3, "neutral")]
        votes += [(61, "negative"), (62, "neutral")]
        assert winners(spark, strategy, votes) == [
            (at(0), "positive", 1),
            (at(60), "neutral", 1),
        ]

    def test_null_can_win_but_loses_ties(self, spark, strategy):
        votes = [(1, None), (2, None), (3, "positive"), (61, None), (62, "negative")]
        assert winners(spark, strategy, votes) == [
            (at(0), None, 2),
            (at(60), "negative", 1),
        ]

    def test_window_end_is_exclusive_and_empty_windows_are_omitted(
        self, spark, strategy
    ):
        votes = [
            (59.999, "neutral"),
            (60, "neutral"),
            (180, "neutral"),
            (None, "neutral"),
        ]
        window_starts = [start for start, *_ in winners(spark, strategy, votes)]
        assert window_starts == [at(0), at(60), at(180)]


def test_voting_supports_whole_values_of_any_column_and_string_timestamps(spark):
    timestamp_str = "2025-03-08 23:40:00.767"
    votes = [
        ("two words", timestamp_str),
        ("two words", timestamp_str),
        ("two", timestamp_str),
        ("two", "n/a"),
    ]
    votes_df = spark.createDataFrame(votes, "value STRING, written STRING")
    parsed_df, unparseable_df = voting.split_by_parseable_time(
        votes_df, "written", "time"
    )
    winners_df = voting.compute_window_winners(parsed_df, "value", "time", "10 seconds")
    assert winners_df.columns == ["window", "avg_value", "votes", "messages"]
    assert collect_rows(voting.with_window_bounds(winners_df)) == [
        (at(0), at(10), "two words", 2, 3)
    ]
    assert collect_rows(unparseable_df) == [("two", "n/a")]


def test_sentiment_vote_rejects_nonstandard_labels(spark):
    with pytest.raises(Exception, match="needs the labels"):
        winners(spark, "standard labels", [(1, "POSITIVE")])


def test_sliding_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        voting.compute_sliding_sentiment_vote(spark.range(0), "id", 60, 25)


def test_decision_payload_round_trips_through_decoder(spark, model):
    chat_df = make_table_df(
        spark, "chat_messages", [message(1, None), message(61, "awful")]
    )
    decisions_df = decide(chat_df, model)
    (key, button, payload), _ = sorted(
        collect_rows(decisions_df, "decision_key", "button", "payload")
    )
    assert key == "2025-03-08 23:40:00_2025-03-08 23:41:00"
    assert payload == f'{{"avg_sentiment":null,"button":"{button}"}}'

    records_df = decisions_df.select(F.col("payload").cast("binary").alias("msg_value"))
    columns = ("avg_sentiment", "button")
    assert_rows_equal(
        collect_rows(decisions.decode_decisions(records_df), *columns),
        collect_rows(decisions_df, *columns),
    )


def test_buttons_depend_on_seed_and_channel_but_not_partitioning(spark, model):
    rows = [message(60 * minute, channel=name) for minute in range(40) for name in "ab"]
    chat_df = make_table_df(spark, "chat_messages", rows)

    def get_buttons(messages_df, seed):
        decisions_df = decide(messages_df, model, VoteRules(seed=seed), by=["channel"])
        return [
            row[-1]
            for row in sorted(
                collect_rows(decisions_df, "channel", "window_start", "button")
            )
        ]

    buttons = get_buttons(chat_df, seed=1)
    assert buttons == get_buttons(chat_df.repartition(5), seed=1)
    assert buttons != get_buttons(chat_df, seed=2)
    assert buttons[:40] != buttons[40:]
