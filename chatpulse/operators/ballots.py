"""Windowed voting strategies other than one vote per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.buttons import ALL_BUTTONS, pressed_key
from chatpulse.functions.draws import DEFAULT_SEED
from chatpulse.functions.labels import COUNTERS, leader
from chatpulse.functions.times import MINUTE, floor_time
from chatpulse.models.base import SentimentModel
from chatpulse.operators.joins import lookup_join
from chatpulse.operators.messages import with_text
from chatpulse.operators.ordering import last_per_key
from chatpulse.operators.sampling import sample_groups
from chatpulse.operators.voting import (
    sum_tallies,
    tally_sentiment,
    compute_window_winners,
    with_winner,
)
from chatpulse.scratch import checkpoint
from chatpulse.sources.schemas import RECORD_ID

COMMAND_PREFIX = "!"


def one_vote_per_author(labelled: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Count only each author's latest message per window, so spamming adds no votes."""
    authored_messages = labelled.filter(F.col("author").isNotNull()).select(
        _window_start("sent_at", window_seconds), "author", "sent_at", "sentiment"
    )
    votes = last_per_key(
        authored_messages, ["window_start", "author"], ["sent_at", "sentiment"]
    )
    return _tally_votes(votes, "voters")


def one_vote_per_channel(
    labelled: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Count each channel's winning sentiment as one vote per window, regardless of channel size."""
    winners = with_winner(
        tally_sentiment(labelled, _window_start("sent_at", window_seconds), "channel")
    )
    votes = winners.select("window_start", F.col("avg_sentiment").alias("sentiment"))
    return _tally_votes(votes, "channels")


def command_votes(messages: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return the most requested button per window, from commands such as ``!up`` and ``!A``."""
    command = F.trim("content")
    requests = messages.filter(
        command.isin([COMMAND_PREFIX + button for button in ALL_BUTTONS])
    )
    buttons = requests.withColumn(
        "button", F.substr(command, F.lit(len(COMMAND_PREFIX) + 1))
    )
    return compute_window_winners(
        buttons, "button", "sent_at", f"{window_seconds} seconds"
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("avg_button").alias("button"),
        "votes",
        F.col("messages").alias("commands"),
        pressed_key(F.col("avg_button")).alias("pressed_key"),
    )


def decisive_channels(labelled: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Find channels whose exclusion would change a window's global winner (leave-one-out)."""
    channel_counts = checkpoint(
        tally_sentiment(labelled, _window_start("sent_at", window_seconds), "channel")
    )
    totals = sum_tallies(channel_counts, "window_start").withColumnsRenamed(
        {name: f"all_{name}" for name in ("messages", *COUNTERS)}
    )
    winner = leader(lambda name: F.col(f"all_{name}"))["label"]
    leave_one_out_winner = leader(lambda name: F.col(f"all_{name}") - F.col(name))[
        "label"
    ]
    return (
        lookup_join(channel_counts, totals, ["window_start"])
        .filter(
            (F.col("all_messages") > F.col("messages"))
            & ~winner.eqNullSafe(leave_one_out_winner)
        )
        .select(
            "window_start",
            "channel",
            winner.alias("avg_sentiment"),
            leave_one_out_winner.alias("sentiment_without"),
            F.col("messages").alias("channel_messages"),
        )
    )


def sampled_vote(
    records: DataFrame,
    model: SentimentModel,
    one_in: int = 10,
    window_seconds: int = MINUTE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each window's winner from a random sample of topic records, scoring only those."""
    messages = records.filter(F.col("msg_value").isNotNull()).select(
        "*", _window_start("msg_time", window_seconds)
    )
    sample = sample_groups(messages, "window_start", RECORD_ID, one_in, seed)
    labelled = model.label(with_text(sample), "msg_text")
    votes = with_winner(tally_sentiment(labelled, "window_start", "group_size"))
    count_cols = {"sampled": F.col("messages"), "messages": F.col("group_size")}
    return votes.withColumns(count_cols).drop("group_size")


def _window_start(time_col: str, window_seconds: int) -> Column:
    return floor_time(F.col(time_col), window_seconds).alias("window_start")


def _tally_votes(votes: DataFrame, voter_count_col: str) -> DataFrame:
    return with_winner(tally_sentiment(votes, "window_start")).select(
        "window_start",
        "avg_sentiment",
        "votes",
        F.col("messages").alias(voter_count_col),
    )
