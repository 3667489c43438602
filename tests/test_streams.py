"""Test streaming jobs against restarts, late data and failures, using synthetic chat data."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from chatpulse.operators.messages import split_for_watermark
from chatpulse.plans import collector, decider, feed, player, tallies
from chatpulse.plans.consumer import ReaderGroup
from chatpulse.plans.live_chain import LivePipeline
from chatpulse.sources import schemas
from chatpulse.sources.chat import ChatSource
from chatpulse.sources.directory import extract_directory_listings
from chatpulse.sources.files import stream_files
from chatpulse.sources.topics import FolderTopic
from chatpulse.sources.versioned import LoadId, VersionedTable
from chatpulse.streaming import chat, mood_flips
from chatpulse.streaming.recently_listed import start_listed_channel_filter
from chatpulse.streaming.reorder import ReorderBuffer
from chatpulse.streaming.sinks import (
    append_batch_once,
    start_parquet_sink,
    start_foreach_batch,
    await_queries,
)
from tests.compare import assert_rows_equal, make_table_df, collect_rows
from tests.made_up import at, append_parquet_file, message, make_record, make_response


class StreamingJobHarness:
    """Manage the directories of a streaming job that is restarted for each batch of input rows."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.source, self.output, self.checkpoint = (
            str(root / name) for name in ("source", "output", "checkpoint")
        )

    def chat(self):
        return ChatSource(self.source).read_stream(self.spark)

    def deliver(self, start_query, rows, table="chat_messages"):
        append_parquet_file(self.root / "source", table, rows)
        await_queries(start_query())

    def written(self, *columns):
        return sorted(collect_rows(self.spark.read.parquet(self.output), *columns))


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def directory(tmp_path):
    return append_parquet_file(
        tmp_path / "directory",
        "directory_responses",
        [make_response(1, 0, "Alpha", "BETA")],
    )


def fail_once(monkeypatch, method_name, after=False):
    """Make the next call to a VersionedTable method raise, before or after the method runs."""
    original_method = getattr(VersionedTable, method_name)

    def inject_failure(*args):
        monkeypatch.setattr(VersionedTable, method_name, original_method)
        if after:
            original_method(*args)
        raise OSError("made-up failure")

    monkeypatch.setattr(VersionedTable, method_name, inject_failure)


def test_late_vote_counts_only_while_window_is_open(spark, rig, model):
    def start_query():
        source = FolderTopic(rig.source)
        output = FolderTopic(rig.output)
        return decider.start_decider(spark, source, output, rig.checkpoint, model)

    def process_votes(*votes):
        rig.deliver(
            start_query, [make_record(0, *vote) for vote in votes], "message_topic"
        )
        return rig.written("window_start", "avg_sentiment", "votes")

    first_decision = (at(0), "negative", 2)
    assert process_votes((10, "good"), (20, "bad"), (64.999, "meh")) == []
    assert process_votes((30, "bad"), (65, "meh")) == [first_decision]
    assert process_votes((40, "good"), (50, "good")) == [first_decision]
    assert process_votes((125, "good")) == [first_decision, (at(60), "neutral", 2)]
    await_queries(start_query())
    assert len(rig.written("msg_key")) == 2


def test_window_accepts_votes_in_its_closing_micro_batch(spark, rig, model):
    vote_batches = [
        [(10, "good"), (20, "bad")],
        [(64, "meh")],
        [(30, "bad"), (65, "meh")],
    ]
    vote_batches += [[(40, "bad")], [(50, "good")], [(125, "good")]]
    for file_index, votes in enumerate(vote_batches):
        append_parquet_file(
            rig.root / "source",
            "message_topic",
            [make_record(0, *vote) for vote in votes],
        )
        os.utime(
            rig.root / "source" / f"part-{file_index}.parquet",
            (file_index + 1, file_index + 1),
        )
    source = FolderTopic(rig.source, files_per_batch=1)
    output = FolderTopic(rig.output)
    await_queries(decider.start_decider(spark, source, output, rig.checkpoint, model))
    expected = [(at(0), "negative", 3), (at(60), "neutral", 2)]
    assert rig.written("window_start", "avg_sentiment", "votes") == expected


def test_running_query_publishes_as_new_files_arrive(spark, rig, model):
    append_parquet_file(
        rig.root / "source", "message_topic", [make_record(0, 1, "good")]
    )
    source = FolderTopic(rig.source)
    output = FolderTopic(rig.output)
    rules = decider.VoteRules(window="10 seconds", lateness="0 seconds")
    query = decider.start_decider(
        spark, source, output, rig.checkpoint, model, rules, "0 seconds"
    )
    try:
        query.processAllAvailable()
        assert rig.written("window_end") == []
        append_parquet_file(
            rig.root / "next", "message_topic", [make_record(1, 10, "bad")]
        )
        (rig.root / "next" / "part-0.parquet").rename(
            rig.root / "source" / "later.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rig.written("window_end", "avg_sentiment") == [(at(10), "positive")]


def test_starting_from_latest_skips_only_initial_backlog(spark, rig, model):
    def start_query():
        source = FolderTopic(rig.source).from_latest(spark, rig.checkpoint)
        return decider.start_decider(
            spark, source, FolderTopic(rig.output), rig.checkpoint, model
        )

    rig.deliver(
        start_query,
        [make_record(0, 1, "bad"), make_record(1, 9000, "bad")],
        "message_topic",
    )
    rig.deliver(
        start_query,
        [make_record(50, 2, "good"), make_record(90, 65, "good")],
        "message_topic",
    )
    assert rig.written("avg_sentiment", "messages") == [("positive", 1)]


def test_topic_reader_ignores_file_deleted_by_retention_mid_batch(spark, rig):
    for offset in (0, 1):
        append_parquet_file(
            rig.root / "source", "message_topic", [make_record(offset, 0, "good")]
        )
    offsets = []

    def delete_file_and_read(batch_df, _):
        (rig.root / "source" / "part-0.parquet").unlink()
        offsets.extend(collect_rows(batch_df, "msg_offset"))

    records_df = FolderTopic(rig.source).read_stream(spark)
    await_queries(start_foreach_batch(records_df, delete_file_and_read, rig.checkpoint))
    assert offsets == [(1,)]


def test_collector_resumes_without_losing_or_duplicating_rows(spark, rig, directory):
    quarantine_path = str(rig.root / "quarantine")
    rows = [
        message(1, "!up"),
        message(1, "!up"),
        message(2, echo=True),
        message(3, channel="gone"),
    ]
    rows += [message(None), message(4, channel=None)]
    for batch_rows in (rows, [message(-9000, "very late", channel="Beta")], []):
        source = ChatSource(
            append_parquet_file(rig.root / "source", "chat_messages", batch_rows)
        )
        topic = FolderTopic(rig.output)
        await_queries(
            *collector.start_collector(
                spark, source, directory, topic, quarantine_path, rig.checkpoint
            )
        )

    assert rig.written("msg_value") == [(b"!up",), (b"!up",), (b"very late",)]
    assert len(set(collect_rows(topic.read(spark), *schemas.RECORD_ID))) == 3
    with pytest.raises(ValueError, match="A stream writes"):
        topic.write(topic.read(spark))
    reasons = collect_rows(spark.read.parquet(quarantine_path), "reason")
    assert_rows_equal(reasons, [("missing_channel",), ("missing_timestamp",)])


def test_player_tolerates_corrupt_payloads_and_restarts(spark, rig):
    def start_query():
        return player.start_player(
            spark, FolderTopic(rig.source), rig.output, rig.checkpoint
        )

    rig.deliver(
        start_query,
        [make_record(0, 0, '{"button":"A"}'), make_record(1, 0, "{oops")],
        "decision_topic",
    )
    rig.deliver(
        start_query,
        [make_record(7, 0, '{"button":"L"}'), make_record(8, 0, "{}")],
        "decision_topic",
    )
    expected = [(0, False, "x"), (1, True, None), (7, False, None), (8, False, None)]
    assert rig.written("msg_offset", "corrupt", "pressed_key") == expected


@pytest.mark.parametrize("failure", [None, "before saving", "after saving"])
def test_feed_preserves_buffer_positions_and_audit_log_across_restarts(
    spark, rig, directory, model, monkeypatch, failure
):
    side_output_paths = {name: str(rig.root / name) for name in ("audit", "quarantine")}

    def start_query():
        feed_args = ChatSource(rig.source), directory, model, rig.output, rig.checkpoint
        return feed.start_feed(
            spark, *feed_args, processed_at=at(99), **side_output_paths
        )

    def read_audit_log():
        return sorted(
            collect_rows(
                spark.read.parquet(side_output_paths["audit"]), "direction", "sent_at"
            )
        )

    idle_channel_message = message(7, "quiet", channel="beta")
    rig.deliver(
        start_query, [message(10, "fourth"), message(5, "first"), idle_channel_message]
    )
    assert rig.written("content") == [("first",)]
    assert read_audit_log() == [
        ("IN", at(5)),
        ("IN", at(7)),
        ("IN", at(10)),
        ("OUT", at(5)),
    ]

    next_batch = [message(8, "third"), message(1, "late"), message(20, "held")]
    next_batch += [
        message(None),
        message(900, channel=None),
        message(900, channel="unlisted"),
    ]
    if failure:
        fail_once(monkeypatch, "replace_all", after=failure == "after saving")
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            rig.deliver(start_query, next_batch)
        next_batch = []
    rig.deliver(start_query, next_batch)
    assert rig.written("channel", "feed_position", "content") == [
        ("alpha", 1, "first"),
        ("alpha", 2, "late"),
        ("alpha", 3, "third"),
        ("alpha", 4, "fourth"),
        ("beta", 1, "quiet"),
    ]
    audit_rows = [
        (direction, at(seconds))
        for direction in ("IN", "OUT")
        for seconds in (1, 5, 7, 8, 10, 20)
    ]
    assert read_audit_log() == audit_rows[:-1]
    reasons = collect_rows(
        spark.read.parquet(side_output_paths["quarantine"]), "reason"
    )
    assert_rows_equal(reasons, [("missing_channel",), ("missing_timestamp",)])


def test_reorder_micro_batch_runs_at_most_eleven_spark_jobs(spark, rig):
    reorder_buffer = ReorderBuffer(spark, rig.checkpoint, 5)
    sc = spark.sparkContext
    for batch_id in range(2):
        rows = [
            message(20 * batch_id + second, channel=f"c{second % 3}")
            for second in range(20)
        ]
        batch_df = ChatSource(
            append_parquet_file(rig.root / f"batch-{batch_id}", "chat_messages", rows)
        ).read(spark)
        sc.setLocalProperty("spark.jobGroup.id", f"reorder-{batch_id}")
        with reorder_buffer.release(
            batch_df, LoadId("stream", batch_id)
        ) as released_df:
            append_batch_once(released_df, rig.output, LoadId("stream", batch_id))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("reorder-1")) <= 11


def test_votes_use_event_time_and_invalid_keys_do_not_close_windows(spark, rig, model):
    pipeline = LivePipeline(spark, rig.output)

    def process_messages(*rows):
        pipeline.catch_up(
            ChatSource(
                append_parquet_file(rig.root / "source", "chat_messages", list(rows))
            ),
            model,
        )
        decisions_df = spark.read.parquet(pipeline.decisions.path)
        return sorted(
            collect_rows(decisions_df, "window_start", "avg_sentiment", "votes")
        )

    epoch = -at(0).timestamp()
    invalid_messages = [
        message(sent_seconds, received_at=at(0))
        for sent_seconds in (5.001, 2e11, epoch, epoch - 60)
    ]
    assert (
        process_messages(
            message(5, received_at=at(0)), message(None), *invalid_messages
        )
        == []
    )
    delayed_message = message(59, "bad", received_at=at(61))
    assert process_messages(delayed_message, delayed_message, message(65)) == [
        (at(0), "negative", 2)
    ]
    assert process_messages(message(125)) == [
        (at(0), "negative", 2),
        (at(60), "positive", 1),
    ]

    vote_counts = collect_rows(
        pipeline.scoreboard(), "window_start", "votes", "restored_votes"
    )
    assert_rows_equal(vote_counts, [(at(0), 2, 2), (at(60), 1, 0), (at(120), 1, 0)])
    reasons = collect_rows(
        spark.read.parquet(f"{rig.output}/quarantine/records"), "reason"
    )
    assert_rows_equal(
        reasons, [("time_ahead_of_stamp",), ("time_not_after_epoch",)] * 2
    )


def test_rows_at_or_before_epoch_are_deduplicated_or_rejected_without_loss(spark, rig):
    epoch = -at(0).timestamp()
    rows = [message(epoch + seconds, message_id="m") for seconds in (-2, -1, 0, 1)]

    def start_query():
        return start_parquet_sink(
            chat.deduplicate_messages(rig.chat()), rig.output, rig.checkpoint
        )

    rig.deliver(start_query, rows * 2)
    assert rig.written("sent_at") == [(row["sent_at"],) for row in rows]
    valid_df, rejected_df = split_for_watermark(
        make_table_df(spark, "chat_messages", rows)
    )
    assert (
        valid_df.count() == 1
        and collect_rows(rejected_df, "reason") == [("time_not_after_epoch",)] * 3
    )


def test_batch_pipeline_is_deterministic_and_labels_duplicates_independently(
    spark, rig, directory
):
    rows = [message(60 * minute, "pasted") for minute in range(30)] * 40
    run_results = []
    for num_files in (1, 3):
        for file_index in range(num_files):
            source = append_parquet_file(
                rig.root / f"chat-{num_files}",
                "chat_messages",
                rows[file_index::num_files],
            )
        output = f"{rig.output}/{num_files}"
        key_presses_df = player.run_batch_pipeline(
            spark, ChatSource(source), directory, output
        )
        run_results.append(
            collect_rows(key_presses_df, "decision_key", "avg_sentiment", "pressed_key")
        )
    assert_rows_equal(*run_results)
    assert max(collect_rows(spark.read.parquet(f"{output}/decisions"), "votes")) < (30,)


def test_consumer_group_resumes_using_only_committed_offsets(spark, rig, monkeypatch):
    def consume(offsets, starting_offsets=None):
        rows = [
            make_record(offset, 0, None, partition_no=partition_no)
            for partition_no, offset in offsets
        ]
        group = ReaderGroup(spark, rig.output, "../any name")
        group.consume(
            FolderTopic(
                append_parquet_file(rig.root / "source", "message_topic", rows)
            ),
            starting_offsets,
        )
        return group, sorted(row[2:] for row in collect_rows(group.positions()))

    _, positions = consume(
        [(0, 1), (0, 4), (0, 6), (1, 9)], {("chat", 0): 3, ("chat", 2): 50}
    )
    assert positions == [(0, 3, 2, 2, 7), (1, -1, 0, 0, 10), (2, 50, 0, 0, 50)]

    original_commit = ReaderGroup._commit

    def fail_commit_after_write(group, progress):
        if any(partition.records_read for partition in progress.values()):
            raise OSError("made-up failure")
        original_commit(group, progress)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(ReaderGroup, "_commit", fail_commit_after_write)
        consume([(0, 7)])
    group, positions = consume([(1, 11), (2, 49)])
    assert positions == [(0, 7, 1, 0, 8), (1, 10, 1, 1, 12), (2, 50, 0, 0, 50)]
    stored_offsets = collect_rows(group.records(), "partition_no", "msg_offset")
    assert_rows_equal(stored_offsets, [(0, 4), (0, 6), (0, 7), (1, 11)])


def test_redelivered_messages_are_deduplicated_across_restarts(rig):
    def start_query():
        return start_parquet_sink(
            chat.deduplicate_messages(rig.chat(), "1 minute"),
            rig.output,
            rig.checkpoint,
        )

    original = message(1, "once", message_id="m")
    without_id = message(1, "no id")
    rig.deliver(start_query, [original, original, without_id])
    redelivered = original | {"received_at": at(30)}
    edited = original | {"content": "edited"}
    rig.deliver(start_query, [redelivered, edited, message(500, "new", message_id="n")])
    rig.deliver(start_query, [original, without_id])
    assert rig.written("content") == [
        ("edited",),
        ("new",),
        ("no id",),
        ("no id",),
        ("once",),
    ]


def test_open_session_continues_after_restart(rig, model):
    def start_query():
        return start_parquet_sink(
            chat.aggregate_chatter_sessions(model.label(rig.chat())),
            rig.output,
            rig.checkpoint,
        )

    rig.deliver(start_query, [message(0, "good"), message(10, None)])
    rig.deliver(start_query, [message(310, "great"), message(614.999, author="bob")])
    assert rig.written("author") == []
    rig.deliver(start_query, [message(615, author="bob")])
    columns = ("author", "first_at", "last_at", "messages", "net_sentiment")
    assert rig.written(*columns) == [("ann", at(0), at(310), 3, 2)]


def test_mood_state_does_not_expire_and_flip_alert_is_emitted_once(
    rig, model, monkeypatch
):
    def start_query():
        return mood_flips.start_mood_alerts(
            model.label(rig.chat()), rig.output, rig.checkpoint
        )

    rig.deliver(
        start_query, [message(0, "good"), message(60, "good"), message(9000, "meh")]
    )
    fail_once(monkeypatch, "upsert", after=True)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        rig.deliver(start_query, [message(90_000, "bad"), message(90_065, "good")])
    await_queries(start_query())
    columns = ("window_start", "avg_sentiment", "previous_start")
    assert rig.written(*columns) == [(at(90_000), "negative", at(60))]


@pytest.mark.parametrize("chat_first", [True, False])
def test_channel_filter_accepts_chat_and_directory_in_either_order(
    spark, rig, chat_first
):
    polls_path = append_parquet_file(rig.root / "polls", "directory_responses", [])

    def start_query():
        listings_df = extract_directory_listings(
            stream_files(spark, polls_path, schemas.DIRECTORY_RESPONSES)
        )
        return start_listed_channel_filter(
            rig.chat(), listings_df, rig.output, rig.checkpoint
        )

    def process_batch(messages, responses):
        append_parquet_file(rig.root / "polls", "directory_responses", responses)
        rig.deliver(start_query, messages)

    messages = [message(seconds) for seconds in (99, 100, 100, 800, 800.001, 9000)]
    responses = [
        make_response(1, 100, "Alpha", "alpha"),
        make_response(2, 200, "ALPHA"),
    ]
    batches = [(messages, []), ([], responses)]
    for batch in batches if chat_first else reversed(batches):
        process_batch(*batch)
    assert rig.written("sent_at") == [(at(100),), (at(100),), (at(800),)]

    process_batch([message(20_000)], [make_response(3, 20_000, "other")])
    pending_table = VersionedTable(spark, f"{rig.checkpoint}/waiting")
    coverage_table = VersionedTable(spark, f"{rig.checkpoint}/covers")
    assert collect_rows(pending_table.read(), "sent_at") == [(at(20_000),)]
    assert set(collect_rows(coverage_table.read(), "listed_channel")) == {("other",)}


def test_pending_messages_are_stored_once_emitted_once_and_evicted_by_saved_watermarks(
    spark, rig
):
    polls_path = append_parquet_file(rig.root / "polls", "directory_responses", [])

    def start_query():
        listings_df = extract_directory_listings(
            stream_files(spark, polls_path, schemas.DIRECTORY_RESPONSES)
        )
        return start_listed_channel_filter(
            rig.chat(), listings_df, rig.output, rig.checkpoint
        )

    def run_and_read_state(messages, responses, table):
        append_parquet_file(rig.root / "polls", "directory_responses", responses)
        rig.deliver(start_query, messages)
        return VersionedTable(spark, f"{rig.checkpoint}/{table}").read()

    initial_files = run_and_read_state(
        [message(100), message(650), message(20_000)], [], "waiting"
    ).inputFiles()
    for poll_seconds, expected_seconds in ((200, [650]), (90, [100, 650])):
        pending_df = run_and_read_state(
            [], [make_response(poll_seconds, poll_seconds, "alpha")], "waiting"
        )
        assert sorted(pending_df.inputFiles()) == sorted(initial_files)
        assert rig.written("sent_at") == [
            (at(sent_seconds),) for sent_seconds in expected_seconds
        ]

    coverage_df = run_and_read_state(
        [], [make_response(1, 20_000, "other"), make_response(2, 0, "old")], "covers"
    )
    assert set(collect_rows(coverage_df, "listed_channel")) == {("other",)}
    pending_df = run_and_read_state([message(0), message(5000)], [], "waiting")
    assert collect_rows(pending_df, "sent_at") == [(at(20_000),)]


def test_dropped_votes_are_reported_individually(spark, rig):
    def start_query():
        return tallies.start_vote_count(rig.chat(), rig.output, rig.checkpoint)

    rig.deliver(start_query, [message(1), message(130)])
    rig.deliver(start_query, [message(seconds) for seconds in (2, 2, 3, 70, 121, 185)])
    assert rig.written("window_start", "votes") == [(at(0), 1), (at(120), 2)]
    messages_df = ChatSource(rig.source).read(spark)
    vote_counts_df = spark.read.parquet(rig.output)
    assert (
        tallies.report_dropped(messages_df, vote_counts_df, str(rig.root / "report"))
        == 4
    )


def test_scoreboard_accepts_late_records_and_ignores_replayed_batch(
    spark, rig, model, monkeypatch
):
    def start_query():
        topic = FolderTopic(rig.source)
        labelled_df = model.label(decider.voters(topic.read_stream(spark), topic))
        return tallies.start_scoreboard(labelled_df, rig.output, rig.checkpoint)

    def read_scoreboard():
        scoreboard_df = VersionedTable(spark, rig.output).read()
        return sorted(
            collect_rows(
                scoreboard_df, "window_start", "avg_sentiment", "positive", "negative"
            )
        )

    rig.deliver(
        start_query,
        [make_record(0, 1, "good"), make_record(1, 90_000, "bad")],
        "message_topic",
    )
    assert read_scoreboard() == [
        (at(0), "positive", 1, 0),
        (at(90_000), "negative", 0, 1),
    ]
    fail_once(monkeypatch, "merge", after=True)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        rig.deliver(
            start_query,
            [make_record(2, 2, "bad"), make_record(3, 3, "bad")],
            "message_topic",
        )
    await_queries(start_query())
    assert read_scoreboard() == [
        (at(0), "negative", 1, 2),
        (at(90_000), "negative", 0, 1),
    ]
