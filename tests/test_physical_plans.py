"""Tests for the physical plan properties that determine how the jobs scale."""

from types import SimpleNamespace

import pytest

from chatpulse.queries import inputs
from chatpulse.queries.catalog import all_queries
from chatpulse.scratch import new_scratch_path, get_shared_folder
from chatpulse.session import fallback_settings
from chatpulse.streaming.chat import deduplicate_messages
from chatpulse.streaming.sinks import start_parquet_sink, await_queries


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(name):
        all_queries()[name](spark, data_dirs["sf0.001"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("label_with_model", 0),
        ("label_random", 0),
        ("choose_buttons", 0),
        ("decode_messages", 0),
        ("read_chat_logs", 0),
        ("live_channel_chat", 0),
        ("window_tally", 1),
        ("encode_decisions", 1),
        ("vote_margins", 1),
        ("approx_frequent_messages", 2),
        ("sliding_window_winner", 2),
        ("delivery_reconciliation", 2),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count(" Exchange ") == shuffles
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_vote_margins_prunes_columns_and_tokenizes_once(plan_of):
    plan = plan_of("vote_margins")
    assert "ReadSchema: struct<msg_value:binary,msg_time:timestamp>" in plan
    assert plan.count("regexp_extract_all") == 1
    assert "from_json" not in plan


def test_message_filters_are_pushed_down(plan_of):
    pushed_filters = plan_of("prepare_messages").partition("PushedFilters: ")[2]
    assert (
        "Or(IsNull(echo)," in pushed_filters and "IsNotNull(channel)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["choose_buttons", "read_chat_logs", "channel_live_spells"]
)
def test_json_is_parsed_once_despite_downstream_filters(plan_of, name):
    assert plan_of(name).count("from_json") == 1


def test_top_words_applies_partial_group_limit_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_words_per_window")


def test_channel_list_above_threshold_is_not_broadcast(plan_of, no_broadcast):
    assert "Broadcast" not in plan_of("live_channel_chat")


def test_frequent_messages_uses_two_stage_aggregation(plan_of):
    plan = plan_of("approx_frequent_messages")
    assert (
        "partial_approx_top_k_accumulate" in plan
        and "partial_approx_top_k_combine" in plan
    )


@pytest.fixture
def stream_plan_of(tmp_path, capsys):
    def explain(df):
        query = start_parquet_sink(
            df, str(tmp_path / "output"), str(tmp_path / "checkpoint")
        )
        await_queries(query)
        query.explain()
        return capsys.readouterr().out

    return explain


def test_starting_offsets_are_pushed_down(spark, data_dirs, stream_plan_of):
    offsets = {("chat", partition): 700 + partition for partition in range(500)}
    topic = inputs.message_topic(data_dirs["sf0.001"]).starting_at(offsets)
    with fallback_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = stream_plan_of(topic.read_stream(spark)).partition(
            "PushedFilters: "
        )[2]
    assert "GreaterThanOrEqual(msg_offset,700)" in pushed_filters


def test_deduplication_uses_one_shuffle_and_one_stateful_operator(
    spark, data_dirs, stream_plan_of
):
    plan = stream_plan_of(
        deduplicate_messages(inputs.stream_valid_messages(spark, data_dirs["sf0.001"]))
    )
    assert plan.count("StreamingDeduplicate") == plan.count("Exchange ") == 1


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
