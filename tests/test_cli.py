"""End-to-end tests for the CLI commands, using synthetic chat data."""

import pytest

from chatpulse import cli
from chatpulse.plans.consumer import ReaderGroup
from chatpulse.sources.versioned import VersionedTable
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import append_parquet_file, log_line, make_record, make_response


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args, **options):
        cli.main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def always_negative():
    return lambda texts: [{"label": "negative", "score": 1.0} for _ in texts]


def test_streaming_pipeline_converts_json_logs_to_key_presses(spark, run, tmp_path):
    lines = [log_line(0, seconds, content="hi")["line_text"] for seconds in (1, 2, 70)]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "chat.jsonl").write_text("\n".join([*lines, '{"cut']))
    directory = append_parquet_file(
        tmp_path / "directory", "directory_responses", [make_response(1, 0, "Alpha")]
    )

    def run_stream(command, source, output, **options):
        folders = {
            "source": source,
            "output": output,
            "checkpoint": f"{command}-checkpoint",
        }
        paths = {name: tmp_path / folder for name, folder in folders.items()}
        run(command, trigger="available-now", **paths, **options)

    quarantine = tmp_path / "quarantine"
    run_stream(
        "collect",
        "logs",
        "messages",
        format="json",
        directory=directory,
        quarantine=quarantine,
    )
    run_stream(
        "decide", "messages", "decisions", model=f"python:{__name__}.always_negative"
    )
    run_stream("play", "decisions", "presses")

    ((decision_key, pressed_key),) = collect_rows(
        spark.read.parquet(str(tmp_path / "presses")), "decision_key", "pressed_key"
    )
    assert (
        decision_key == "2025-03-08 23:40:00_2025-03-08 23:41:00"
        and pressed_key in ("down", "left", "z")
    )
    assert_rows_equal(
        collect_rows(spark.read.parquet(str(quarantine)), "raw_data"), [('{"cut',)]
    )


@pytest.mark.parametrize(
    ("command", "source", "options", "result"),
    [
        ("collect-logs", "chat_log_lines", "directory quarantine", ""),
        ("backfill", "message_topic", "", ""),
        ("play-stored", "chat_messages", "directory", "key_presses"),
        ("collect-and-decide", "chat_messages", "model", "scoreboard"),
        ("learn-slang", "chat_messages", "lexicon examples", "lexicon"),
        ("score", "chat_messages", "model", ""),
        ("batch-feed", "chat_messages", "directory model", "audit"),
        ("live-feed", "chat_messages", "directory model checkpoint trigger", ""),
        ("deduplicate", "chat_messages", "checkpoint trigger", ""),
        ("follow-directory", "chat_messages", "directory checkpoint trigger", ""),
        ("decide-per-channel", "chat_messages", "model checkpoint trigger", ""),
        ("sessions", "chat_messages", "model checkpoint trigger", ""),
        ("mood-alerts", "chat_messages", "model checkpoint trigger", ""),
        ("scoreboard", "message_topic", "model checkpoint trigger", ""),
        ("correct-late-votes", "chat_messages", "model", ""),
        ("repair", "chat_messages", "quarantine", ""),
        ("train", "labelled_messages", "", "predictions"),
        ("validate", "decision_topic", "quarantine", ""),
        ("merge-channels", "directory_responses", "quarantine load", ""),
        ("merge-decisions", "decision_topic", "load", "current"),
        ("merge-tallies", "chat_messages", "model", ""),
        ("start-archive", "chat_messages", "quarantine", ""),
        ("merge-archive", "chat_log_lines", "quarantine", ""),
    ],
)
def test_command_writes_output(
    spark, run, data_dirs, tmp_path, command, source, options, result
):
    data_dir = data_dirs["awkward"]
    option_values = {
        "directory": f"{data_dir}/directory_responses.parquet",
        "model": f"lexicon:{data_dir}/sentiment_lexicon.parquet",
        "lexicon": f"{data_dir}/sentiment_lexicon.parquet",
        "examples": f"{data_dir}/labelled_messages.parquet",
        "quarantine": tmp_path / "quarantine",
        "checkpoint": tmp_path / "checkpoint",
        "trigger": "available-now",
        "load": "first",
    }
    command_options = {name: option_values[name] for name in options.split()}
    run(
        command,
        source=f"{data_dir}/{source}.parquet",
        output=tmp_path / "output",
        **command_options,
    )

    output_dir = tmp_path / "output" / result
    table = VersionedTable(spark, str(output_dir))
    assert not (
        table.read() if table.exists() else spark.read.parquet(str(output_dir))
    ).isEmpty()


def test_consumer_group_starts_at_given_offsets(spark, run, tmp_path):
    source = append_parquet_file(
        tmp_path / "topic", "message_topic", [make_record(n, 0, "x") for n in range(3)]
    )
    run(
        "consume",
        source=source,
        output=tmp_path,
        group="g",
        offsets='{"chat": {"0": 2}}',
    )
    assert collect_rows(
        ReaderGroup(spark, str(tmp_path), "g").records(), "msg_offset"
    ) == [(2,)]


def test_query_prints_or_writes_result(spark, run, data_dirs, tmp_path, capsys):
    run("query", "button_fairness", data=data_dirs["sf0.001"])
    assert "chi_square" in capsys.readouterr().out
    run(
        "query",
        "button_fairness",
        data=data_dirs["sf0.001"],
        output=tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 12


def test_unknown_model_type_exits_with_usage_hint(run, tmp_path):
    with pytest.raises(SystemExit, match="lexicon:PATH"):
        run("score", source=tmp_path, output=tmp_path / "output", model="magic:wand")
