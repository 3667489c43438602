"""Tests for stored tables under reruns, replays and failures, using synthetic chat data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatpulse.plans import archive, collector, decider, tallies, upserts, validation
from chatpulse.queries import audits_sql, directory_sql, inputs
from chatpulse.sources.filesystem import SharedPath
from chatpulse.sources.tables import read_table
from chatpulse.sources.topics import FolderTopic
from chatpulse.sources.versioned import LoadId, VersionedTable
from chatpulse.streaming.replay import split_by_time
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    make_table_df,
    collect_rows,
    run_sql,
)
from tests.made_up import (
    at,
    append_parquet_file,
    log_line,
    message,
    make_record,
    make_response,
)

NEXT_DAY = 3600


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), "day INT, key STRING, total BIGINT")


def count_written_rows(path):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )


def test_merge_rewrites_only_affected_partitions(spark, output):
    table = VersionedTable(spark, output, partition_by="day")
    table.accumulate(
        counts(spark, (1, "a", 1), (2, "a", 1)), ["day", "key"], LoadId("first")
    )
    before_df = table.read()
    for _ in range(2):
        table.accumulate(
            counts(spark, (2, "a", 5), (2, "b", 1)), ["day", "key"], LoadId("second")
        )

    after_df = VersionedTable(spark, output).read()
    assert_rows_equal(collect_rows(after_df), [(1, "a", 1), (2, "a", 6), (2, "b", 1)])
    assert_rows_equal(collect_rows(before_df), [(1, "a", 1), (2, "a", 1)])
    (shared_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "day=1" in shared_file


def test_failed_merge_leaves_table_unchanged(spark, output):
    table = VersionedTable(spark, output, bucket_by=["key"])
    table.replace_all(counts(spark, (1, "a", 1)))

    def merge_with_error(existing_df, updates_df):
        return updates_df.withColumn(
            "total", F.raise_error(F.lit("made-up failure")).cast("bigint")
        )

    with pytest.raises(Exception, match="made-up failure"):
        table.merge(counts(spark, (1, "a", 2)), merge_with_error, LoadId("retried"))
    assert collect_rows(table.read()) == [(1, "a", 1)]
    table.upsert(counts(spark, (1, "a", 2)), ["key"], LoadId("retried"))
    assert collect_rows(table.read()) == [(1, "a", 2)]


def test_conflicting_merge_fails_without_overwriting_concurrent_commit(spark, output):
    table = VersionedTable(spark, output)
    table.replace_all(counts(spark, (1, "a", 1)))

    def merge_with_concurrent_write(existing_df, updates_df):
        VersionedTable(spark, output).replace_all(counts(spark, (1, "a", 2)))
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(counts(spark, (1, "a", 3)), merge_with_concurrent_write)
    assert collect_rows(table.read()) == [(1, "a", 2)]


def test_writer_expires_only_its_own_superseded_versions(spark, output):
    VersionedTable(spark, output, partition_by="day").replace_all(
        counts(spark, (1, "earlier", 0))
    )
    table = VersionedTable(spark, output, keep_versions=2)
    table.replace_partitions(counts(spark, (2, "still current", 0)))
    for total in range(4):
        table.replace_partitions(counts(spark, (1, "a", total)))

    assert_rows_equal(
        collect_rows(table.read()), [(1, "a", 3), (2, "still current", 0)]
    )
    data_dir_names = SharedPath(spark, f"{output}/data").child_names()
    assert {name.split("-")[0] for name in data_dir_names} == {
        f"write_id=v{n}" for n in (1, 2, 5, 6)
    }


def test_backfill_overwrites_only_dates_in_its_input(spark, tmp_path, output, model):
    def run_backfill(name, *records):
        source = FolderTopic(
            append_parquet_file(tmp_path / name, "message_topic", list(records))
        )
        table = decider.backfill_decisions(spark, source, output, model)
        return sorted(collect_rows(table.read(), "window_start", "avg_sentiment"))

    run_backfill(
        "first",
        make_record(0, 0, "good"),
        make_record(1, 60, "good"),
        make_record(2, NEXT_DAY, "good"),
    )
    stored_rows = run_backfill("rerun", make_record(0, 0, "bad"))
    assert stored_rows == [(at(0), "negative"), (at(NEXT_DAY), "positive")]


def test_log_collection_is_idempotent(spark, tmp_path, output, quarantine):
    lines = [
        log_line(1, 0),
        log_line(2, NEXT_DAY),
        log_line(3, 0, echo=True, channel=None),
    ]
    lines += [log_line(4, 0, timestamp="soon"), log_line(5, 0) | {"line_text": '{"cut'}]
    source = append_parquet_file(tmp_path / "lines", "chat_log_lines", lines)
    directory = append_parquet_file(
        tmp_path / "directory", "directory_responses", [make_response(1, 0, "Alpha")]
    )
    for _ in range(2):
        table = collector.collect_logs(spark, source, directory, output, quarantine)

    expected_dates = [(1, at(0).date()), (2, at(NEXT_DAY).date())]
    assert_rows_equal(
        collect_rows(table.read(), "line_id", "event_date"), expected_dates
    )
    assert_rows_equal(
        collect_rows(VersionedTable(spark, quarantine).read(), "line_text", "reason"),
        [(lines[3]["line_text"], "missing_timestamp"), ('{"cut', "corrupt")],
    )


def test_channel_upsert_handles_out_of_order_and_replayed_loads(
    spark, data_dirs, output, quarantine
):
    responses_df = read_table(spark, data_dirs["awkward"], "directory_responses")
    batches = split_by_time(responses_df, "fetched_at", 3)
    for index in (2, 0, 2, 1):
        table = upserts.upsert_channels(
            batches[index], output, quarantine, f"part-{index}"
        )

    expected = run_sql(data_dirs["awkward"], directory_sql.UPSERT_CHANNEL_DIRECTORY)
    assert_rows_equal(
        collect_rows(table.read(), *expected.column_names), collect_rows(expected)
    )
    quarantined_ids = collect_rows(
        VersionedTable(spark, quarantine).read(), "response_id"
    )
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


def test_decision_compaction_handles_out_of_order_and_replayed_loads(
    spark, data_dirs, output
):
    batches = split_by_time(
        read_table(spark, data_dirs["awkward"], "decision_topic"), "msg_time", 3
    )
    for index in (2, 0, 2, 1):
        table = upserts.compact_decisions(batches[index], output, f"part-{index}")
    stored_df = table.read().drop("key_hour")
    assert_matches_sql(stored_df, data_dirs["awkward"], audits_sql.COMPACT_DECISIONS)


def test_archive_ignores_duplicate_and_stale_lines(spark, output, quarantine):
    chat_df = make_table_df(
        spark, "chat_messages", [message(0, "sent", message_id="m"), message(0)]
    )
    archive.start_archive(chat_df, output, quarantine)
    newer_lines = [
        log_line(5, 60, id="m", content="edited"),
        log_line(6, 60, id="n"),
        log_line(7, 60),
    ]
    for lines in (newer_lines, newer_lines, [log_line(9, 0, id="m", content="stale")]):
        lines_df = make_table_df(spark, "chat_log_lines", lines)
        table = archive.merge_into_archive(lines_df, output, quarantine)
        assert_rows_equal(
            collect_rows(table.read(), "message_id", "content", "merge_action"),
            [("m", "edited", "updated"), ("n", None, "inserted")],
        )
    for source_name in ("chat", "lines"):
        quarantined_df = VersionedTable(spark, f"{quarantine}/{source_name}").read()
        assert collect_rows(quarantined_df, "reason") == [("missing_id",)]
    with pytest.raises(FileExistsError):
        archive.start_archive(chat_df, output, quarantine)


def test_archive_merge_writes_only_changed_rows_until_compaction(
    spark, output, quarantine
):
    chat_df = make_table_df(
        spark, "chat_messages", [message(0, message_id=f"m{n}") for n in range(500)]
    )
    archive.start_archive(chat_df, output, quarantine)
    for version in (1, 2, 2):
        lines = [
            log_line(10 * version + n, version, id=f"m{n}", content=f"v{version}")
            for n in range(5)
        ]
        lines_df = make_table_df(spark, "chat_log_lines", lines)
        table = archive.merge_into_archive(lines_df, output, quarantine)
    assert count_written_rows(output) == 510

    expected = [(f"m{n}", "v2" if n < 5 else "good") for n in range(500)]
    assert_rows_equal(collect_rows(table.read(), "message_id", "content"), expected)
    table.compact()
    assert_rows_equal(collect_rows(table.read(), "message_id", "content"), expected)
    assert VersionedTable(spark, output).read().count() == 500


def test_decision_load_rewrites_only_affected_hour_partitions(spark, output):
    def make_decisions_df(*hours):
        keys = [
            f"{at(3600 * hour):%F %T}_{at(3600 * hour + 60):%F %T}".encode()
            for hour in hours
        ]
        return make_table_df(
            spark,
            "decision_topic",
            [make_record(0, 0, "{}", msg_key=key) for key in keys],
        )

    upserts.compact_decisions(make_decisions_df(*range(30)), output, "history")
    table = upserts.compact_decisions(make_decisions_df(29, 30), output, "recent")
    assert (table.read().count(), count_written_rows(f"{output}/current")) == (31, 32)
    assert count_written_rows(f"{output}/versions") == 32


def test_remerging_partial_hour_with_more_messages_raises(spark, output, model):
    def merge(rows):
        labelled_df = model.label(make_table_df(spark, "chat_messages", rows))
        return tallies.merge_hourly_tallies(labelled_df, output)

    table = merge([message(1)] * 4)
    with pytest.raises(ValueError, match="merged with 4 messages and now has 10"):
        merge([message(1)] * 10 + [message(-NEXT_DAY)])
    assert collect_rows(table.read(), "votes") == [(4,)]


def test_late_vote_correction_is_idempotent(spark, output, model):
    late_message = message(2, "bad", received_at=at(70))
    chat_df = make_table_df(
        spark,
        "chat_messages",
        [message(1, "good"), message(65, "meh"), late_message, late_message],
    )
    for _ in range(2):
        report_df = tallies.correct_late_votes(model.label(chat_df), output)
        assert collect_rows(report_df) == [
            (at(0), 2, "positive", 1, "negative", 2, True)
        ]
        assert_rows_equal(
            collect_rows(
                VersionedTable(spark, output).read(), "window_start", "avg_sentiment"
            ),
            [(at(0), "negative"), (at(60), "neutral")],
        )


def test_later_hourly_load_adds_votes_to_existing_window_once(spark, output, model):
    first_load = [message(1)]
    second_load = [message(2, received_at=at(NEXT_DAY))]
    for rows in (first_load, second_load, first_load + second_load):
        labelled_df = model.label(make_table_df(spark, "chat_messages", rows))
        table = tallies.merge_hourly_tallies(labelled_df, output)
    assert collect_rows(table.read(), "window_start", "votes") == [(at(0), 2)]


def test_each_non_echo_message_is_either_valid_or_quarantined(
    spark, data_dirs, output, quarantine
):
    chat_df = inputs.chat_source(data_dirs["awkward"]).read(spark)
    valid_df, rejected_df = collector.split_malformed(chat_df, output, quarantine)
    assert (
        valid_df.count() + rejected_df.count() + chat_df.filter("echo").count()
        == chat_df.count()
    )
    assert rejected_df.columns == [*chat_df.columns, "reason"]


def test_invalid_decisions_are_quarantined_with_raw_payload(spark, output, quarantine):
    key = b"2025-03-08 23:40:00_2025-03-08 23:41:00"
    payloads = [
        b'{"button":"B"}',
        b'{"avg_sentiment":"positive","button":"B"}',
        b"\xff{}",
    ]
    records_df = make_table_df(
        spark,
        "decision_topic",
        [make_record(0, 0, payload, msg_key=key) for payload in payloads],
    )
    validation.write_validation_results(records_df, output, quarantine)
    assert_rows_equal(
        collect_rows(spark.read.parquet(quarantine), "msg_value", "verdict"),
        [(payloads[1], "wrong_button"), (payloads[2], "corrupt")],
    )
