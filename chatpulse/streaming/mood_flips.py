"""Alerts for channels whose mood flips between positive and negative."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse import scratch
from chatpulse.operators.ordering import last_per_key
from chatpulse.operators.voting import ONE_MINUTE, compute_sentiment_vote
from chatpulse.sources.versioned import LoadId, VersionedTable
from chatpulse.streaming.sinks import (
    AVAILABLE_NOW,
    append_batch_once,
    start_foreach_batch,
)


def compute_channel_moods(
    labelled_df: DataFrame, window_duration: str = ONE_MINUTE
) -> DataFrame:
    """Return the windows in which a channel's winning sentiment is positive or negative."""
    votes_df = compute_sentiment_vote(
        labelled_df, "sent_at", window_duration, by=["channel"]
    )
    return votes_df.filter(F.col("avg_sentiment").isin("positive", "negative")).select(
        "channel", F.col("window.start").alias("window_start"), "avg_sentiment", "votes"
    )


def detect_mood_flips(moods: DataFrame) -> DataFrame:
    """Return windows where a channel's mood changed, with the prior window's ``previous_start``."""
    previous_mood = F.lag(F.struct("window_start", "avg_sentiment")).over(
        Window.partitionBy("channel").orderBy("window_start")
    )
    return (
        moods.withColumn("previous", previous_mood)
        .filter(F.col("previous.avg_sentiment") != F.col("avg_sentiment"))
        .select(*moods.columns, F.col("previous.window_start").alias("previous_start"))
    )


def start_mood_alerts(
    labelled_df: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    window_duration: str = ONE_MINUTE,
    watermark_delay: str = "5 seconds",
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that appends each mood flip exactly once, when its window closes.

    Spark's state store holds the open windows. Each channel's last mood must never expire, so it
    is stored in a versioned table under the checkpoint directory.
    """
    last_moods = VersionedTable(
        labelled_df.sparkSession, f"{checkpoint_dir}/moods", bucket_by=["channel"]
    )

    def write_alerts(batch_df: DataFrame, load_id: LoadId) -> None:
        # Materializing the batch commits Spark's state, so do it first, even for a replayed batch.
        batch_df, metrics = scratch.checkpoint_with_metrics(
            batch_df, windows=F.count("*")
        )
        combined_df = (
            batch_df.unionByName(last_moods.read_near(batch_df))
            if last_moods.exists()
            else batch_df
        )
        append_batch_once(detect_mood_flips(combined_df), output_path, load_id)
        if metrics["windows"]:
            latest_df = last_per_key(batch_df, ["channel"], ["window_start"])
            last_moods.upsert(latest_df, ["channel"], load_id)

    moods = compute_channel_moods(
        labelled_df.withWatermark("sent_at", watermark_delay), window_duration
    )
    return start_foreach_batch(moods, write_alerts, checkpoint_dir, trigger)
