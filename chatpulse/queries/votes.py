"""Windowed vote aggregations under different voting rules."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.functions.labels import LABELS
from chatpulse.functions.times import MINUTE
from chatpulse.operators import ballots, voting
from chatpulse.operators.messages import with_text
from chatpulse.queries import inputs
from chatpulse.queries.outputs import run_to_table
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.tables import read_table


def window_tally(
    spark: SparkSession,
    data_dir: str,
    column: str = "channel",
    length: str = voting.ONE_MINUTE,
) -> DataFrame:
    """Count chat rows by window and column value, by default per minute and channel."""
    chat = read_table(spark, data_dir, "chat_messages")
    counts = voting.window_tally(chat, column, "sent_at", length)
    return voting.with_window_bounds(counts).withColumnRenamed("count", "messages")


def window_winner(
    spark: SparkSession,
    data_dir: str,
    column: str = "record_value",
    length: str = "10 seconds",
    quarantine: str | None = None,
) -> DataFrame:
    """Return each window's mode in the export, quarantining rows with unparseable timestamps."""
    records = read_table(spark, data_dir, "message_records")
    valid_df, invalid_df = voting.split_by_parseable_time(
        records, "time_text", "sent_at"
    )
    invalid_df.write.parquet(quarantine or new_scratch_path(spark, "unreadable-times"))
    return _format_winners(
        voting.compute_window_winners(valid_df, column, "sent_at", length), column
    )


def stream_window_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each minute's most frequent message text, emitted once the window closes."""
    records = inputs.message_topic(data_dir).read_stream(spark)
    decoded = with_text(records).withWatermark("msg_time", "5 seconds")
    winners = voting.compute_window_winners(decoded, "msg_text", "msg_time")
    return run_to_table(_format_winners(winners, "msg_text"), "winners")


def sliding_window_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment vote over a one-minute window that slides every ten seconds."""
    labelled = inputs.read_labelled_records(spark, data_dir)
    votes = voting.compute_sliding_sentiment_vote(
        labelled, "msg_time", MINUTE, slide_seconds=10
    )
    return voting.with_window_bounds(
        votes.select("window", "avg_sentiment", "votes", "messages")
    )


def vote_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner, runner-up, margin and vote share for each minute."""
    votes = voting.compute_sentiment_vote(
        inputs.read_labelled_records(spark, data_dir), "msg_time"
    )
    return voting.with_window_bounds(voting.with_margins(votes)).select(
        "window_start",
        "avg_sentiment",
        "votes",
        "runner_up",
        "runner_up_votes",
        "margin",
        "vote_share",
    )


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent words in each minute."""
    top_words = voting.rank_top_words(
        inputs.read_decoded_records(spark, data_dir), "msg_text", "msg_time"
    )
    return voting.with_window_bounds(top_words).drop("window_end")


def one_vote_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's winning sentiment, counting one vote per author."""
    return ballots.one_vote_per_author(inputs.labelled_messages(spark, data_dir))


def one_vote_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's winning sentiment, counting one vote per channel."""
    return ballots.one_vote_per_channel(inputs.labelled_messages(spark, data_dir))


def command_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's key press, counting explicit '!' button commands as votes."""
    return ballots.command_votes(inputs.messages(spark, data_dir))


def decisive_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the channels whose exclusion would change a minute's global winner."""
    return ballots.decisive_channels(inputs.labelled_messages(spark, data_dir))


def sampled_window_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's winning sentiment, labelling only a 10% random sample of messages."""
    records = read_table(spark, data_dir, "message_topic")
    votes = ballots.sampled_vote(
        records, inputs.load_lexicon_model(spark, data_dir), one_in=10
    )
    return votes.select("window_start", "messages", "sampled", *LABELS, "avg_sentiment")


def _format_winners(winners: DataFrame, column: str) -> DataFrame:
    renamed = winners.withColumnRenamed(f"avg_{column}", "avg_value")
    return voting.with_window_bounds(renamed.drop("messages"))
