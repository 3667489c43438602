"""Reply threads and their sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.labels import LABELS
from chatpulse.models.base import SentimentModel
from chatpulse.operators.graphs import find_roots
from chatpulse.operators.messages import drop_echoes
from chatpulse.operators.voting import tally_sentiment
from chatpulse.scratch import stage


def aggregate_reply_threads(chat: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the size, depth and label counts of each thread, keyed by its root message id.

    Replies are pre-aggregated by parent. Only messages that have replies take part in the traversal
    to the root, so a message with millions of replies contributes a single row to it.
    """
    messages = stage(
        drop_echoes(chat)
        .filter(F.col("message_id").isNotNull())
        .groupBy(F.col("message_id").alias("node"))
        .agg(
            F.min("content").alias("content"),
            F.min(F.col("tags")["reply-parent-msg-id"]).alias("parent"),
        )
    )
    replies = model.label(messages.filter(F.col("parent").isNotNull()))
    reply_counts = tally_sentiment(replies, "parent").withColumnRenamed(
        "parent", "node"
    )
    parents = stage(model.label(messages.join(reply_counts, "node")).drop("content"))

    is_root = F.col("depth") == 0
    label_counts = [
        (F.sum(label) + F.count_if(is_root & (F.col("sentiment") == label))).alias(
            label
        )
        for label in LABELS
    ]
    return (
        parents.join(find_roots(parents), "node")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            (F.sum("messages") + 1).alias("messages"),
            (F.max("depth") + 1).alias("max_depth"),
            *label_counts,
        )
    )
