"""A lexicon-based sentiment model that sums token weights."""

import json
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chatpulse.functions.once import with_column_no_inline
from chatpulse.functions.text import words
from chatpulse.models.base import SentimentModel, result
from chatpulse.operators.joins import lookup_join
from chatpulse.scratch import new_scratch_path
from chatpulse.shipping import ship_folder, ship_library


class LexiconModel(SentimentModel):
    """Labels a text by the sign of its summed token weights ``s``, with score (|s|+1) / (|s|+3).

    ``lexicon`` has a unique ``token`` and an integer ``weight``. A lexicon of up to
    ``inline_limit`` tokens is inlined as a literal in the query plan, so scoring needs no shuffle
    or Python UDF. A larger lexicon is joined in batch queries and loaded on the executors in
    streaming queries. All strategies produce the same result.
    """

    def __init__(self, lexicon: DataFrame, inline_limit: int = 100_000):
        self._lexicon = lexicon.select("token", "weight").filter(F.col("weight") != 0)
        entries = self._lexicon.withColumn("hash", F.hash("token")).take(
            inline_limit + 1
        )
        self._inline = _InlineLexicon(entries) if len(entries) <= inline_limit else None

    def score(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        total = F.col("_total")
        label = (
            F.when(total > 0, "positive")
            .when(total < 0, "negative")
            .otherwise("neutral")
        )
        magnitude = F.abs(total)
        sentiment = F.when(
            total.isNotNull(), result(label, (magnitude + 1) / (magnitude + 3))
        )
        return (
            self._with_total(df, text_col)
            .withColumn("sentiment", sentiment)
            .drop("_total")
        )

    def _with_total(self, df: DataFrame, text_col: str) -> DataFrame:
        if self._inline:
            return df.withColumn("_total", self._inline.total(words(F.col(text_col))))
        if df.isStreaming:
            hashes = F.transform(
                words(F.col(text_col)), lambda token: F.xxhash64(token)
            )
            hashed = with_column_no_inline(df, "_total", hashes)
            return hashed.withColumn("_total", self._stored_total(F.col("_total")))
        tokens = (
            df.select(text_col)
            .distinct()
            .withColumn("token", F.explode(words(F.col(text_col))))
        )
        weighted_tokens = lookup_join(tokens, self._lexicon, ["token"])
        totals = weighted_tokens.groupBy(text_col).agg(F.sum("weight").alias("_total"))
        total = F.when(F.col(text_col).isNotNull(), F.coalesce("_total", F.lit(0)))
        return lookup_join(df, totals, [text_col], "left").withColumn("_total", total)

    @cached_property
    def _stored_total(self) -> Callable[[Column], Column]:
        """UDF that sums weights for token hash arrays, using a lexicon copy on shared storage."""
        spark = self._lexicon.sparkSession
        path = new_scratch_path(spark, "lexicon")
        self._lexicon.select(F.xxhash64("token").alias("hash"), "weight").write.parquet(
            path
        )
        ship_library(spark)
        resolve_path = ship_folder(spark, path)

        @F.arrow_udf("BIGINT")
        def sum_weights(hash_arrays: pa.Array) -> pa.Array:
            lexicon_hashes, weights = _load_weights(resolve_path())
            hashes = hash_arrays.flatten().to_numpy()
            indices = np.searchsorted(lexicon_hashes, hashes) % len(lexicon_hashes)
            token_weights = np.where(
                lexicon_hashes[indices] == hashes, weights[indices], 0
            )
            totals = np.bincount(
                hash_arrays.value_parent_indices(), token_weights, len(hash_arrays)
            ).astype(np.int64)
            return pa.array(
                totals, mask=hash_arrays.is_null().to_numpy(zero_copy_only=False)
            )

        return sum_weights


@lru_cache(maxsize=2)
def _load_weights(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Load sorted hashes and their weights (12 bytes per token), cached per Python worker."""
    table = pq.read_table(path).sort_by("hash")
    return table["hash"].to_numpy(), table["weight"].to_numpy()


class _InlineLexicon:
    """A hash table of token weights, stored as an array of small maps indexed by token hash.

    Spark map lookups are linear scans, so a single large map would be many times slower.
    """

    def __init__(self, entries: list[Row]):
        self._size = len(entries) + 1
        buckets = [{} for _ in range(self._size)]
        for entry in entries:
            buckets[entry.hash % self._size][entry.token] = entry.weight
        self._buckets = F.from_json(
            F.lit(json.dumps(buckets)), "ARRAY<MAP<STRING, BIGINT>>"
        )

    def total(self, tokens: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(tokens, zero, lambda acc, token: acc + self._weight(token))

    def _weight(self, token: Column) -> Column:
        bucket = F.get(self._buckets, F.pmod(F.hash(token), F.lit(self._size)))
        return F.coalesce(F.try_element_at(bucket, token), F.lit(0))
