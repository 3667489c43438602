"""Chat sentiment reports. ``labelled`` inputs hold each message's label in ``sentiment``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatpulse.functions.labels import (
    COUNTERS,
    LABELS,
    count_labels,
    sum_columns,
    sentiment_polarity,
)
from chatpulse.functions.text import parse_digits
from chatpulse.functions.times import HOUR, MINUTE, floor_time
from chatpulse.models.base import SentimentModel
from chatpulse.operators.joins import as_of_join
from chatpulse.operators.messages import drop_echoes
from chatpulse.operators.ordering import last_per_key
from chatpulse.operators.voting import tally_sentiment, with_winner

# Grains of the channel and hour cube, indexed by Spark's grouping id.
_GRAINS = ["channel_hour", "channel", "hour", "total"]

_MAX_AMOUNT_DIGITS = 9


def sentiment_timeline(labelled: DataFrame, moving_minutes: int = 5) -> DataFrame:
    """Return mean sentiment (-1 to 1) per channel and minute, and its moving average.

    The moving average is weighted by message count.
    """
    minute_counts = _tally_by_channel_minute(
        labelled.filter(F.col("content").isNotNull())
    )
    net = F.col("positive") - F.col("negative")
    window = _minute_range_window(1 - moving_minutes, 0)
    return minute_counts.select(
        "channel",
        "window_start",
        "messages",
        (net / F.col("messages")).alias("mean_sentiment"),
        (F.sum(net).over(window) / F.sum("messages").over(window)).alias(
            "moving_sentiment"
        ),
    )


def detect_chat_bursts(
    labelled: DataFrame, min_messages: int = 5, factor: int = 3, prior_minutes: int = 10
) -> DataFrame:
    """Return minutes where a channel's message count reached ``factor`` times its trailing mean."""
    prior = F.coalesce(
        F.sum("messages").over(_minute_range_window(-prior_minutes, -1)), F.lit(0)
    )
    is_burst = prior_minutes * F.col("messages") >= factor * F.col("prior_messages")
    return (
        with_winner(_tally_by_channel_minute(labelled))
        .withColumn("prior_messages", prior)
        .filter((F.col("messages") >= min_messages) & is_burst)
        .select(
            "channel",
            "window_start",
            "messages",
            "prior_messages",
            "avg_sentiment",
            "votes",
        )
    )


def cube_by_channel_and_hour(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate at each ``grain``: by ``channel`` and ``hour_start``, by either, and overall."""
    grain = F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain")
    cube = df.cube("channel", "hour_start").agg(*measures, grain)
    return cube.select("grain", *cube.columns[:-1])


def sentiment_rollup(labelled: DataFrame) -> DataFrame:
    """Count messages, exact distinct authors and labels by channel and hour, with all subtotals."""
    hour = floor_time(F.col("sent_at"), HOUR).alias("hour_start")
    # Pre-aggregate by author, because the cube replicates its input once per grain.
    author_counts = labelled.groupBy("channel", hour, "author").agg(
        F.count("*").alias("messages"),
        F.count_if("is_first").alias("first_messages"),
        *count_labels(),
    )
    return cube_by_channel_and_hour(
        author_counts,
        *sum_columns("messages"),
        F.count_distinct("author").alias("authors"),
        *sum_columns("first_messages", *COUNTERS),
    )


def sentiment_by_badge(labelled: DataFrame) -> DataFrame:
    """Count labels per channel and badge. A message counts under each of its badges, or 'none'."""
    badges = F.split(F.col("tags")["badges"], ",")
    names = F.transform(badges, lambda badge: F.substring_index(badge, "/", 1))
    return (
        labelled.withColumn(
            "badge", F.explode_outer(F.array_distinct(F.array_remove(names, "")))
        )
        .groupBy("channel", F.coalesce("badge", F.lit("none")).alias("badge"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("author").alias("authors"),
            *count_labels(LABELS),
        )
    )


def sentiment_by_game(labelled: DataFrame, listings: DataFrame) -> DataFrame:
    """Count labels per game, using the channel's directory listing as of each message's time."""
    sentiment_counts = tally_sentiment(
        labelled, F.lower("channel").alias("channel"), "sent_at"
    )
    deduped_listings = last_per_key(
        listings.select(
            "channel", "fetched_at", "response_id", "list_position", "game_name"
        ),
        ["channel", "fetched_at"],
        ["response_id", "list_position"],
    )
    games = deduped_listings.select(
        "channel", F.col("fetched_at").alias("sent_at"), "game_name"
    )
    return (
        as_of_join(sentiment_counts, games, "channel", "sent_at")
        .groupBy("game_name")
        .agg(
            *sum_columns("messages"),
            F.count_distinct("channel").alias("channels"),
            *sum_columns(*LABELS),
        )
    )


def mood_viewer_correlation(labelled: DataFrame, listings: DataFrame) -> DataFrame:
    """Correlate mean sentiment with viewer growth between polls, per lower-cased channel.

    An interval spans two consecutive viewer counts and is included if it has a labelled message.
    ``correlation`` is Pearson's r over those ``intervals``, or null if either variable is constant.
    """
    polls = listings.filter(F.col("viewer_count").isNotNull())
    viewers = F.max("viewer_count").cast("decimal(20)").alias("viewers")
    snapshots = polls.groupBy("channel", F.col("fetched_at").alias("sent_at")).agg(
        viewers
    )
    next_viewers = F.lead("viewers").over(
        Window.partitionBy("channel").orderBy("sent_at")
    )
    growth = (next_viewers - F.col("viewers")).cast("double").alias("growth")
    intervals = snapshots.select(
        "channel", "sent_at", F.col("sent_at").alias("began"), growth
    )

    net_sentiment = (
        labelled.filter(F.col("content").isNotNull())
        .groupBy(F.lower("channel").alias("channel"), "sent_at")
        .agg(
            F.sum(sentiment_polarity(F.col("sentiment"))).alias("net"),
            F.count("*").alias("messages"),
        )
    )
    both_vary = (F.min("mood") < F.max("mood")) & (F.min("growth") < F.max("growth"))
    stddev_product = F.stddev_pop("mood") * F.stddev_pop("growth")
    corr = F.when(
        both_vary,
        F.round(F.try_divide(F.covar_pop("mood", "growth"), stddev_product), 9),
    )
    return (
        as_of_join(net_sentiment, intervals, "channel", "sent_at")
        .filter(F.col("growth").isNotNull())
        .groupBy("channel", "began", "growth")
        .agg((F.sum("net") / F.sum("messages")).alias("mood"))
        .groupBy("channel")
        .agg(F.count("*").alias("intervals"), corr.alias("correlation"))
    )


def paid_message_sentiment(chat: DataFrame, model: SentimentModel) -> DataFrame:
    """Aggregate deduplicated payments per channel, currency and label, in minor currency units."""
    payment = F.col("hype_chat_data")
    deliveries = (
        drop_echoes(chat)
        .select(
            "message_id",
            "channel",
            "content",
            payment["currency"].alias("currency"),
            payment["amount"].alias("amount_text"),
            parse_digits(payment["amount"], _MAX_AMOUNT_DIGITS).alias("amount"),
        )
        .dropna(subset=["channel", "currency", "amount"])
    )
    # Identical rows without a message id may be separate payments, so they are not deduplicated.
    payment_count = F.when(F.col("message_id").isNull(), F.count("*")).otherwise(1)
    payments = deliveries.groupBy(*deliveries.columns).agg(
        payment_count.alias("payments")
    )
    return (
        model.label(payments)
        .groupBy("channel", "currency", "sentiment")
        .agg(
            *sum_columns("payments"),
            F.sum(F.col("payments") * F.col("amount")).alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def _tally_by_channel_minute(labelled: DataFrame) -> DataFrame:
    minute = floor_time(F.col("sent_at"), MINUTE).alias("window_start")
    return tally_sentiment(labelled, "channel", minute)


def _minute_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-channel range window over one row per minute, with offsets in minutes."""
    channel_window = Window.partitionBy("channel").orderBy(
        F.unix_seconds("window_start")
    )
    return channel_window.rangeBetween(start_offset * MINUTE, end_offset * MINUTE)
