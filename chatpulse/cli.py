"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries."""

import json
import logging
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatpulse.models import (
    LearnedModel,
    LexiconModel,
    PythonModel,
    SentimentModel,
    onnx_model,
)
from chatpulse.operators.messages import (
    rejected_messages,
    split_for_watermark,
    valid_messages,
)
from chatpulse.plans import (
    archive,
    collector,
    decider,
    feed,
    player,
    tallies,
    training,
    upserts,
    validation,
)
from chatpulse.plans.consumer import ReaderGroup
from chatpulse.plans.decider import DEFAULT_RULES, VoteRules
from chatpulse.plans.live_chain import LivePipeline
from chatpulse.queries.catalog import all_queries
from chatpulse.session import build_session
from chatpulse.sources import schemas
from chatpulse.sources.chat import ChatSource
from chatpulse.sources.directory import extract_directory_listings, read_responses
from chatpulse.sources.files import read_files, stream_files, write_table
from chatpulse.sources.topics import Broker, FolderTopic, KafkaTopic, Offsets, Topic
from chatpulse.streaming.chat import aggregate_chatter_sessions, deduplicate_messages
from chatpulse.streaming.mood_flips import start_mood_alerts
from chatpulse.streaming.recently_listed import start_listed_channel_filter
from chatpulse.streaming.sinks import AVAILABLE_NOW, start_parquet_sink, await_queries

CommandHandler = Callable[[SparkSession, Namespace], None]

_TOPIC_HELP = "a folder, or kafka:NAME"
_MODEL_HELP = "lexicon:PATH, learned:PATH, onnx:PATH or python:MODULE.FACTORY"

# Reusable option groups that commands reference by name.
_OPTIONS = {
    "chat": {
        "--source": {"required": True, "help": "landed chat"},
        "--format": {"choices": ["parquet", "json"], "default": "parquet"},
    },
    "table": {"--source": {"required": True, "help": "a Parquet table"}},
    "topic": {"--source": {"required": True, "help": _TOPIC_HELP}},
    "directory": {
        "--directory": {"required": True, "help": "stored directory responses"}
    },
    "output": {"--output": {"required": True, "help": "a folder"}},
    "output topic": {"--output": {"required": True, "help": _TOPIC_HELP}},
    "quarantine": {
        "--quarantine": {"required": True, "help": "a folder for rejected rows"}
    },
    "load": {
        "--load": {
            "required": True,
            "help": "names this input, so that a rerun is harmless",
        }
    },
    "model": {"--model": {"required": True, "help": _MODEL_HELP}},
    "vote": {
        "--model": {"help": f"{_MODEL_HELP}; random labels if left out"},
        "--window": {"default": DEFAULT_RULES.window, "help": "default: %(default)s"},
        "--lateness": {
            "default": DEFAULT_RULES.lateness,
            "help": "default: %(default)s",
        },
        "--seed": {"default": DEFAULT_RULES.seed, "type": int},
    },
    "time": {
        "--time-from-key": {
            "action": BooleanOptionalAction,
            "help": "vote by the time in a record's key; default: yes on a broker, no in a folder",
        }
    },
    "refused": {
        "--quarantine": {"help": "for rejected rows; default: inside --checkpoint"}
    },
    "audit": {
        "--audit": {"help": "a folder for a line on each arrival and each release"}
    },
    "reader": {
        "--group": {"required": True, "help": "the reader group's name"},
        "--offsets": {
            "default": "{}",
            "help": '{"TOPIC": {"PARTITION": OFFSET}}; -1 is latest',
        },
        "--trigger": {"default": AVAILABLE_NOW, "help": "an interval, or %(default)s"},
    },
    "stream": {
        "--checkpoint": {
            "required": True,
            "help": "where the stream saves its progress",
        },
        "--trigger": {
            "default": "1 second",
            "help": f"an interval, or {AVAILABLE_NOW}",
        },
        "--batch-limit": {
            "type": int,
            "help": "files, or broker records, per micro-batch",
        },
    },
    "start": {
        "--start": {
            "choices": ["earliest", "latest"],
            "help": "where a new stream begins; default: latest on a broker, earliest in a folder",
        },
        "--offsets": {
            "help": 'read only these: {"TOPIC": {"PARTITION": FIRST_OFFSET}}'
        },
        "--group": {"help": "the reader group to join on a broker"},
    },
    "slang": {
        "--lexicon": {"required": True, "help": "the lexicon to extend"},
        "--examples": {
            "required": True,
            "help": "hand-labelled chat, to judge the result by",
        },
    },
    "hold": {"--hold-seconds": {"default": 5, "type": int}},
    "query": {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--data": {"required": True, "help": "a folder of <table>.parquet"},
        "--output": {
            "help": "a new folder for the result; without it the first rows are shown"
        },
    },
}

_COMMANDS: list[tuple[CommandHandler, tuple[str, ...]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    args.job(build_session(args.master, spark_conf), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="chatpulse", description="Chat sentiment and voting jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, groups in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        for group in groups:
            for flag, kwargs in _OPTIONS[group].items():
                subparser.add_argument(flag, **kwargs)
    return parser


def open_topic(
    location: str, batch_limit: int | None = None, group: str | None = None
) -> Topic:
    """Open a folder topic, or ``kafka:NAME`` on the broker configured in the environment."""
    if not location.startswith("kafka:"):
        return FolderTopic(location, files_per_batch=batch_limit)
    if "CHATPULSE_KAFKA_SERVERS" not in os.environ:
        raise SystemExit(f"Set CHATPULSE_KAFKA_SERVERS to use {location}")
    broker = Broker(
        os.environ["CHATPULSE_KAFKA_SERVERS"],
        os.environ.get("CHATPULSE_KAFKA_USERNAME"),
        os.environ.get("CHATPULSE_KAFKA_PASSWORD", ""),
    )
    name = location.removeprefix("kafka:")
    return KafkaTopic(broker, name, records_per_batch=batch_limit, group=group)


def open_model(spark: SparkSession, description: str | None) -> SentimentModel | None:
    """Load the sentiment model specified as ``KIND:LOCATION``, if one is given."""
    if description is None:
        return None
    kind, _, location = description.partition(":")
    match kind:
        case "lexicon":
            return LexiconModel(read_files(spark, location, schemas.LEXICON))
        case "learned":
            return LearnedModel.load(location)
        case "onnx":
            return onnx_model(spark, location)
        case "python":
            return PythonModel(resolve_name(location))
    raise SystemExit(f"Unknown model {description}: expected {_MODEL_HELP}")


def _register_command(*groups: str) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS.append((handler, groups))
        return handler

    return register


def _chat_source(args: Namespace) -> ChatSource:
    return ChatSource(args.source, args.format, getattr(args, "batch_limit", None))


def _message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return valid_messages(_chat_source(args).read_stream(spark))


def _prepare_watermark_streams(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, StreamingQuery]:
    """Return the messages safe to watermark and a running query that quarantines the rest."""
    messages, rejected = split_for_watermark(_chat_source(args).read_stream(spark))
    return messages, start_parquet_sink(
        rejected,
        _quarantine_path(args),
        _quarantine_checkpoint_path(args),
        args.trigger,
    )


def _quarantine_path(args: Namespace) -> str:
    return args.quarantine or f"{args.checkpoint}/quarantine"


def _quarantine_checkpoint_path(args: Namespace) -> str:
    return f"{args.checkpoint}/quarantine-progress"


def _start_time_quarantine(
    spark: SparkSession, source: Topic, rules: VoteRules, args: Namespace
) -> StreamingQuery:
    paths = _quarantine_path(args), _quarantine_checkpoint_path(args)
    return decider.start_time_quarantine(spark, source, *paths, rules, args.trigger)


def _open_source_topic(spark: SparkSession, args: Namespace) -> Topic:
    topic = open_topic(args.source, args.batch_limit, args.group)
    if args.offsets:
        return topic.starting_at(_parse_offsets(args.offsets))
    if isinstance(topic, KafkaTopic):
        return replace(topic, starting_offsets=args.start or topic.starting_offsets)
    return (
        topic.from_latest(spark, args.checkpoint) if args.start == "latest" else topic
    )


def _parse_offsets(text: str) -> Offsets:
    by_topic = json.loads(text).items()
    return {
        (topic, int(partition)): offsets[partition]
        for topic, offsets in by_topic
        for partition in offsets
    }


def _build_vote_rules(args: Namespace) -> VoteRules:
    return VoteRules(args.window, args.lateness, args.seed, args.time_from_key)


@_register_command("chat", "directory", "output topic", "quarantine", "stream")
def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish messages from live channels to the message topic."""
    output = open_topic(args.output)
    streams = collector.start_collector(
        spark,
        _chat_source(args),
        args.directory,
        output,
        args.quarantine,
        args.checkpoint,
        args.trigger,
    )
    await_queries(*streams)


@_register_command("table", "directory", "output", "quarantine")
def collect_logs(spark: SparkSession, args: Namespace) -> None:
    """Convert a table of log lines to topic records partitioned by date."""
    collector.collect_logs(
        spark, args.source, args.directory, args.output, args.quarantine
    )


@_register_command(
    "topic", "start", "output topic", "vote", "time", "refused", "stream"
)
def decide(spark: SparkSession, args: Namespace) -> None:
    """Publish a decision for each window of the message topic."""
    source = _open_source_topic(spark, args)
    output = open_topic(args.output)
    model = open_model(spark, args.model)
    stream = decider.start_decider(
        spark,
        source,
        output,
        args.checkpoint,
        model,
        _build_vote_rules(args),
        args.trigger,
    )
    await_queries(
        stream, _start_time_quarantine(spark, source, _build_vote_rules(args), args)
    )


@_register_command("chat", "model", "output")
def collect_and_decide(spark: SparkSession, args: Namespace) -> None:
    """Run the collector, decision job and scoreboard on newly landed messages."""
    LivePipeline(spark, args.output).catch_up(
        _chat_source(args), open_model(spark, args.model)
    )


@_register_command("topic", "reader", "output")
def consume(spark: SparkSession, args: Namespace) -> None:
    """Write a consumer group's unread records and commit its offsets."""
    source = open_topic(args.source, group=args.group)
    starting_offsets = _parse_offsets(args.offsets)
    ReaderGroup(spark, args.output, args.group).consume(
        source, starting_offsets, args.trigger
    )


@_register_command("topic", "output", "vote", "time")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute decisions from a stored topic and overwrite the affected dates in a table."""
    model = open_model(spark, args.model)
    decider.backfill_decisions(
        spark, open_topic(args.source), args.output, model, _build_vote_rules(args)
    )


@_register_command("topic", "start", "output", "stream")
def play(spark: SparkSession, args: Namespace) -> None:
    """Convert published decisions to key presses."""
    source = _open_source_topic(spark, args)
    await_queries(
        player.start_player(spark, source, args.output, args.checkpoint, args.trigger)
    )


@_register_command("chat", "directory", "output", "vote", "time")
def play_stored(spark: SparkSession, args: Namespace) -> None:
    """Run the collector, decision job and player on stored messages."""
    model = open_model(spark, args.model)
    player.run_batch_pipeline(
        spark,
        _chat_source(args),
        args.directory,
        args.output,
        model,
        _build_vote_rules(args),
    )


@_register_command("chat", "model", "output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Write all messages with their predicted label and confidence."""
    feed.write_scores(
        spark, _chat_source(args), open_model(spark, args.model), args.output
    )


@_register_command("chat", "directory", "model", "output")
def batch_feed(spark: SparkSession, args: Namespace) -> None:
    """Write scored messages from live channels, globally sorted, with an audit log."""
    feed.write_feed(
        spark,
        _chat_source(args),
        args.directory,
        open_model(spark, args.model),
        args.output,
    )


@_register_command(
    "chat", "directory", "model", "output", "hold", "audit", "refused", "stream"
)
def live_feed(spark: SparkSession, args: Namespace) -> None:
    """Append scored messages from live channels in event-time order per channel."""
    stream = feed.start_feed(
        spark,
        _chat_source(args),
        args.directory,
        open_model(spark, args.model),
        args.output,
        args.checkpoint,
        args.hold_seconds,
        args.trigger,
        args.audit,
        _quarantine_path(args),
    )
    await_queries(stream)


@_register_command("chat", "output", "stream")
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate redelivered messages and append the result."""
    deduplicated = deduplicate_messages(_message_stream(spark, args))
    await_queries(
        start_parquet_sink(deduplicated, args.output, args.checkpoint, args.trigger)
    )


@_register_command("chat", "directory", "output", "stream")
def follow_directory(spark: SparkSession, args: Namespace) -> None:
    """Append messages from channels listed in newly landed directory responses."""
    responses = stream_files(spark, args.directory, schemas.DIRECTORY_RESPONSES)
    messages = _message_stream(spark, args)
    listings = extract_directory_listings(responses)
    await_queries(
        start_listed_channel_filter(
            messages, listings, args.output, args.checkpoint, trigger=args.trigger
        )
    )


@_register_command("chat", "model", "output", "refused", "stream")
def decide_per_channel(spark: SparkSession, args: Namespace) -> None:
    """Append a decision for each channel and minute."""
    messages, quarantine_query = _prepare_watermark_streams(spark, args)
    decisions = decider.decide(messages, open_model(spark, args.model), by=["channel"])
    await_queries(
        quarantine_query,
        start_parquet_sink(decisions, args.output, args.checkpoint, args.trigger),
    )


@_register_command("chat", "model", "output", "refused", "stream")
def sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize messages by user and channel, appending each session when it closes."""
    messages, quarantine_query = _prepare_watermark_streams(spark, args)
    closed_sessions = aggregate_chatter_sessions(
        open_model(spark, args.model).label(messages)
    )
    await_queries(
        quarantine_query,
        start_parquet_sink(closed_sessions, args.output, args.checkpoint, args.trigger),
    )


@_register_command("chat", "model", "output", "refused", "stream")
def mood_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert whenever a channel's sentiment flips."""
    messages, quarantine_query = _prepare_watermark_streams(spark, args)
    labelled = open_model(spark, args.model).label(messages)
    alerts_query = start_mood_alerts(
        labelled, args.output, args.checkpoint, trigger=args.trigger
    )
    await_queries(quarantine_query, alerts_query)


@_register_command("topic", "start", "model", "output", "time", "refused", "stream")
def scoreboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the leading sentiment per minute, including open windows."""
    source = _open_source_topic(spark, args)
    rules = VoteRules(time_from_key=args.time_from_key)
    messages = decider.voters(source.read_stream(spark), source, rules)
    labelled = open_model(spark, args.model).label(messages)
    stream = tallies.start_scoreboard(
        labelled, args.output, args.checkpoint, trigger=args.trigger
    )
    await_queries(stream, _start_time_quarantine(spark, source, rules, args))


@_register_command("chat", "model", "output")
def correct_late_votes(spark: SparkSession, args: Namespace) -> None:
    """Recompute and write each minute's winning label, including late-arriving votes."""
    messages = valid_messages(_chat_source(args).read(spark))
    tallies.correct_late_votes(
        open_model(spark, args.model).label(messages), args.output
    )


@_register_command("chat", "output", "quarantine")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined messages whose channel or timestamp can be recovered."""
    rejected = rejected_messages(_chat_source(args).read(spark))
    collector.repair_quarantine(rejected, args.output, args.quarantine)


@_register_command("table", "output")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on hand-labelled messages and report its held-out accuracy."""
    training.train_model(read_files(spark, args.source, schemas.EXAMPLES), args.output)


@_register_command("chat", "slang", "output")
def learn_slang(spark: SparkSession, args: Namespace) -> None:
    """Extend a lexicon with words from unlabelled messages and report accuracy before and after."""
    lexicon = read_files(spark, args.lexicon, schemas.LEXICON)
    examples = read_files(spark, args.examples, schemas.EXAMPLES)
    training.learn_slang(
        lexicon, valid_messages(_chat_source(args).read(spark)), examples, args.output
    )


@_register_command("topic", "output", "quarantine")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate published decisions and quarantine the invalid ones."""
    validation.write_validation_results(
        open_topic(args.source).read(spark), args.output, args.quarantine
    )


@_register_command("table", "output", "quarantine", "load")
def merge_channels(spark: SparkSession, args: Namespace) -> None:
    """Upsert directory responses into the channel table."""
    responses = read_responses(spark, args.source)
    upserts.upsert_channels(responses, args.output, args.quarantine, args.load)


@_register_command("topic", "output", "load")
def merge_decisions(spark: SparkSession, args: Namespace) -> None:
    """Upsert published decisions into a table with one row per window."""
    upserts.compact_decisions(
        open_topic(args.source).read(spark), args.output, args.load
    )


@_register_command("chat", "model", "output")
def merge_tallies(spark: SparkSession, args: Namespace) -> None:
    """Merge complete hours of received messages into the vote counts per channel and minute."""
    messages = valid_messages(_chat_source(args).read(spark))
    tallies.merge_hourly_tallies(
        open_model(spark, args.model).label(messages), args.output
    )


@_register_command("chat", "output", "quarantine")
def start_archive(spark: SparkSession, args: Namespace) -> None:
    """Create the chat archive, with one row per message id."""
    archive.start_archive(_chat_source(args).read(spark), args.output, args.quarantine)


@_register_command("table", "output", "quarantine")
def merge_archive(spark: SparkSession, args: Namespace) -> None:
    """Upsert a table of log lines into the chat archive."""
    lines = read_files(spark, args.source, schemas.LOG_LINES)
    archive.merge_into_archive(lines, args.output, args.quarantine)


@_register_command("output")
def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the deltas from all merges into the archive's base table."""
    archive.Archive(spark, args.output).compact()


@_register_command("query")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=60)
