"""Approximate aggregates from bounded-size sketches, for when exact ones would shuffle too much."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.labels import sum_columns
from chatpulse.functions.text import lenient_text
from chatpulse.functions.times import HOUR, floor_time
from chatpulse.operators.mood import cube_by_channel_and_hour
from chatpulse.session import get_shuffle_partitions

_DELAY_PERCENTILES = (50, 95, 99)


def chatter_sketches(messages: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of authors per channel and hour (~1% error at 13 bits)."""
    hour = floor_time(F.col("sent_at"), HOUR).alias("hour_start")
    # Hash first so that empty author names are counted; the sketch skips empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), precision_bits)
    return (
        messages.filter(F.col("author").isNotNull())
        .groupBy("channel", hour)
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
    )


def estimate_chatters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct chatters at every channel and hour grain by merging the sketches."""
    chatters = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("chatters")
    return cube_by_channel_and_hour(sketches, *sum_columns("messages"), chatters)


def estimate_delay_quantiles(
    messages: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate percentile and maximum delivery delays per channel, in microseconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    fractions = [percent / 100 for percent in _DELAY_PERCENTILES]
    summary = messages.groupBy("channel").agg(
        F.count("*").alias("messages"),
        F.percentile_approx(delay, fractions, math.ceil(1 / rank_error)).alias(
            "quantiles"
        ),
        F.max(delay).alias("max_us"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(f"p{percent}_us")
        for index, percent in enumerate(_DELAY_PERCENTILES)
    ]
    return summary.select("channel", "messages", *quantiles, "max_us")


def find_frequent_messages(
    records: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find texts that make up at least ``share`` of a topic's messages in each hour.

    Uses a frequent-items sketch. There are no false negatives, no text below ``share - error`` is
    reported, and counts are accurate to within ``error`` times the hour's message count.
    """
    # Sketch error is at most 3.5 / num_counters of the stream; this keeps it under error / 2.
    num_counters = math.ceil(7 / error)
    k = math.ceil(1 / (share - error))
    sketch = F.expr(f"approx_top_k_accumulate(msg_text, {num_counters})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    # Merge each hour's sketches in two stages so that no task receives one from every other task.
    salt = F.spark_partition_id() % (
        math.isqrt(get_shuffle_partitions(records.sparkSession)) + 1
    )
    return (
        records.filter(F.col("msg_value").isNotNull())
        .withColumns({"msg_text": lenient_text(F.col("msg_value")), "lane": salt})
        .groupBy(floor_time(F.col("msg_time"), HOUR).alias("hour_start"), "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("hour_messages"))
        .groupBy("hour_start")
        .agg(top_k.alias("top"), *sum_columns("hour_messages"))
        .select(
            "hour_start",
            F.inline("top").alias("msg_text", "occurrences"),
            "hour_messages",
        )
        .filter(F.col("occurrences") >= (share - error / 2) * F.col("hour_messages"))
    )
