"""Group exact and near duplicates with MinHash, so that statistics can count each group once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatpulse.llm.arrays import hash_words, mix64, batch_slices
from chatpulse.llm.documents import sanitized_text
from chatpulse.operators.graphs import connected_components
from chatpulse.operators.joins import lookup_join
from chatpulse.scratch import stage
from chatpulse.shipping import ship_library

_SHINGLE_WORDS = 3
# 20 bands of 6 hashes match 99% of pairs with a Jaccard similarity of 0.8.
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, 121, dtype=np.uint64)).astype(np.uint32).reshape(20, 6) | 1
)


def with_duplicate_groups(df: DataFrame) -> DataFrame:
    """Add a duplicate group id, ``copy_group``, and a ``has_copies`` flag based on ``text``.

    Texts are linked if they share most of their word trigrams; groups are the connected components.
    Unlike a SimHash distance threshold, this also works for short texts with a few words changed.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf("array<long>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        hashes = [
            row
            for batch in batch_slices(texts)
            for row in _compute_band_hashes(texts[batch])
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    text_hash = F.xxhash64(sanitized_text())
    signatures = stage(
        df.select(
            text_hash.alias("node"), compute_bands(sanitized_text()).alias("bands")
        )
    )
    node_bands = signatures.select("node", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    edges = lookup_join(node_bands, buckets.filter("low < high").drop("high"), ["band"])
    edges = edges.selectExpr("low", "node AS high").filter("low < high").distinct()
    groups = (
        signatures.groupBy("node")
        .count()
        .join(connected_components(edges), "node", "left")
        .filter("count > 1 OR component IS NOT NULL")
        .selectExpr("node AS copy_group", "nvl(component, node) AS has_copies")
    )
    joined = lookup_join(
        df.withColumn("copy_group", text_hash), groups, ["copy_group"], "left"
    )
    return joined.withColumns(
        {
            "copy_group": F.nvl("has_copies", "copy_group"),
            "has_copies": F.isnotnull("has_copies"),
        }
    )


def _compute_band_hashes(texts: pa.Array) -> np.ndarray:
    """Return one row of band hashes per text. Texts without words match only exact duplicates."""
    words = hash_words(texts)
    shingles = words.values
    next_words = words.values
    has_words = words.lengths() > 0
    for _ in range(1, _SHINGLE_WORDS):
        next_words = np.roll(next_words, -1)
        next_words[words.offsets[1:][has_words] - 1] = 0
        shingles = mix64(shingles) + next_words
    shingles = mix64(shingles).astype(np.uint32)
    starts = words.offsets[:-1][has_words]
    bands = np.empty((len(texts), len(_MINHASH_MULTIPLIERS)), np.uint64)
    for band, multipliers in enumerate(_MINHASH_MULTIPLIERS):
        hashes = np.full(len(starts), band, np.uint64)
        for multiplier in multipliers:
            hashes = mix64(hashes) + np.minimum.reduceat(shingles * multiplier, starts)
        bands[has_words, band] = hashes
    for row in np.flatnonzero(~has_words).tolist():
        bands[row] = xxh64_intdigest(texts[row].as_py().encode())
    return bands.view(np.int64)
