"""Compute per-document perplexity with an n-gram model too large for a single machine.

The model is sharded by the last two tokens of each n-gram (Brants et al., 2007), so back-off is
local to a shard. Documents are not shuffled: each block of documents sends one compressed request
per shard and receives one partial sum per document. Unigrams and a fixed number of the most
frequent n-grams are broadcast, which keeps the hot keys out of the join.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatpulse.llm.arrays import (
    RaggedArray,
    compress,
    group_indices,
    decompress,
    find_sorted_matches,
    concat_ranges,
    batch_slices,
    utf8_bytes,
)
from chatpulse.llm.documents import sanitized_text
from chatpulse.llm.kneser_ney import (
    ORDER,
    WEIGHT_SCALE,
    NgramModel,
    suffix_mask,
    shard_of,
    text_ngrams,
)
from chatpulse.session import get_shuffle_partitions

_BLOCK_BYTES = 8 << 20
_ROW_BITS = 16
_NGRAMS_PER_SHARD = 4_000_000
_BATCHES_PER_PART = 100

# Request: ``ngrams``, the block ``rows`` they occur in, and the rows per n-gram in ``runs``.
# Response: ``rows`` and their ``sums``. A block's local response also has ``keys`` and ``tokens``.
# Model part: ``block`` is null, and ``sums`` holds the weights of ``ngrams``.
_MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.string(), "keys": pa.list_(pa.string())}
    | dict.fromkeys(("tokens", "ngrams", "runs", "rows", "sums"), pa.binary())
)

_Weights = tuple[np.ndarray, np.ndarray]


def compute_perplexities(
    docs: DataFrame, model: NgramModel, max_broadcast_ngrams: int = 1 << 18
) -> DataFrame:
    """Return ``n_tokens`` and ``perplexity`` per distinct ``key``, a string id for one ``text``.

    The end-of-text marker counts as a token, so an empty or null text has one token.
    """
    spark = docs.sparkSession
    num_shards = max(
        get_shuffle_partitions(spark), model.weights.count() // _NGRAMS_PER_SHARD
    )
    broadcast_weights = spark.sparkContext.broadcast(
        _collect_broadcast_weights(model.weights, max_broadcast_ngrams)
    )
    encoder = model.encoder
    start_weight = model.start_weight
    unknown_weight = model.unknown_weight

    def build_block_requests(block: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = text_ngrams(encoder(), block["text"])
        messages = _build_lookup_requests(
            block, ngrams, broadcast_weights.value, start_weight, num_shards
        )
        return pa.RecordBatch.from_pylist(list(messages), _MESSAGE_SCHEMA)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch["text"], _BLOCK_BYTES, 1 << _ROW_BITS):
                yield build_block_requests(batch[chunk])

    # Sort so that a retried task produces the same blocks.
    requests = (
        docs.select("key", sanitized_text().alias("text"))
        .sortWithinPartitions("key")
        .withColumn("place", F.monotonically_increasing_id())
        .mapInArrow(build_requests, from_arrow_schema(_MESSAGE_SCHEMA))
    )
    higher_order = model.weights.where(F.col("ngram") > suffix_mask(1)).select(
        "ngram", "weight"
    )
    responses = (
        requests.unionByName(
            higher_order.mapInArrow(
                lambda batches: _parts(batches, num_shards), requests.schema
            )
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(F.asc_nulls_first("block"))
        .mapInArrow(
            lambda batches: _serve_lookup_requests(
                batches, broadcast_weights.value, unknown_weight
            ),
            requests.schema,
        )
    )
    output_schema = "key string, n_tokens long, perplexity double"
    return (
        responses.groupBy("block")
        .applyInArrow(_aggregate_responses, output_schema)
        .distinct()
    )


def _parts(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, _BATCHES_PER_PART)):
        table = pa.Table.from_batches(buffered).sort_by("ngram")
        ngrams = table["ngram"].to_numpy()
        weights = table["weight"].to_numpy()
        for shard, indices in group_indices(shard_of(ngrams, num_shards)):
            deltas = compress(np.diff(ngrams[indices], prepend=0))
            part_weights = compress(weights[indices])
            part = {"shard": shard, "ngrams": deltas, "sums": part_weights}
            yield pa.RecordBatch.from_pylist([part], _MESSAGE_SCHEMA)


def _collect_broadcast_weights(weights: DataFrame, max_ngrams: int) -> _Weights:
    full_order = weights.where(F.col("ngram") > suffix_mask(ORDER - 1))
    # Derive the cut-off from a histogram to avoid collecting the top n-grams from every task.
    rank = F.sum("ngrams").over(Window.orderBy(F.desc("count")))
    histogram = full_order.groupBy("count").agg(F.count("*").alias("ngrams"))
    over_limit = histogram.withColumn("rank", rank).where(F.col("rank") > max_ngrams)
    frequent = full_order.where(
        F.col("count") > (over_limit.agg(F.max("count")).first()[0] or 0)
    )
    unigrams = weights.where(F.col("ngram") <= suffix_mask(1))
    table = (
        frequent.unionByName(unigrams)
        .select("ngram", "weight")
        .toArrow()
        .sort_by("ngram")
    )
    return table["ngram"].to_numpy(), table["weight"].to_numpy()


def _build_lookup_requests(
    block: pa.RecordBatch,
    ngrams: RaggedArray,
    broadcast_weights: _Weights,
    start_weight: int,
    num_shards: int,
) -> Iterator[dict]:
    unique_ngrams, postings = _build_inverted_index(ngrams)
    rows = postings.values
    offsets = postings.offsets
    counts = postings.lengths()

    weight_indices, hits = find_sorted_matches(unique_ngrams, broadcast_weights[0])
    weights = broadcast_weights[1][weight_indices].astype(float)
    sums = np.bincount(
        rows[concat_ranges(offsets[hits], counts[hits])],
        weights.repeat(counts[hits]),
        len(block),
    )
    digest = xxhash.xxh64_intdigest(utf8_bytes(block["key"]).values)
    block_id = f"{block['place'][0]}:{digest}"
    yield {
        "shard": digest % num_shards,
        "block": block_id,
        "keys": block["key"].to_pylist(),
        "tokens": compress(ngrams.lengths()),
        "rows": compress(np.arange(len(block))),
        "sums": compress(sums + start_weight),
    }

    misses = np.delete(np.arange(len(unique_ngrams)), hits)
    for shard, indices in group_indices(shard_of(unique_ngrams[misses], num_shards)):
        requested = misses[indices]
        yield {
            "shard": shard,
            "block": block_id,
            "ngrams": compress(np.diff(unique_ngrams[requested], prepend=0)),
            "runs": compress(counts[requested]),
            "rows": compress(
                rows[concat_ranges(offsets[requested], counts[requested])]
            ),
        }


def _build_inverted_index(ngrams: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct n-grams and, for each, the row index of every occurrence."""
    # These are the task's largest arrays, so update them in place to save memory.
    keys = ngrams.values.view(np.uint64) << _ROW_BITS
    lengths = ngrams.lengths()
    keys |= np.arange(len(lengths)).astype(np.uint16).repeat(lengths)
    keys.sort()
    rows = keys.astype(np.uint16)
    keys >>= _ROW_BITS
    offsets = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    return keys[offsets[:-1]].view(np.int64), RaggedArray(rows, offsets)


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], broadcast_weights: _Weights, unknown_weight: int
) -> Iterator[pa.RecordBatch]:
    """Load one shard from its model parts, which arrive first, then stream the responses."""
    parts = [np.stack(broadcast_weights)[:, broadcast_weights[0] <= suffix_mask(1)]]
    shard = None
    for message in (row for batch in batches for row in batch.to_pylist()):
        if message["block"] is None:
            parts.append(
                [np.cumsum(decompress(message["ngrams"])), decompress(message["sums"])]
            )
            continue
        if shard is None:
            shard = np.concatenate(parts, axis=1)
            shard = shard.take(np.argsort(shard[0]), axis=1)
        yield pa.RecordBatch.from_pylist(
            [_build_lookup_response(shard, unknown_weight, message)], _MESSAGE_SCHEMA
        )


def _build_lookup_response(shard: _Weights, unknown_weight: int, message: dict) -> dict:
    if message["ngrams"] is None:
        return message
    ngrams = np.cumsum(decompress(message["ngrams"]))
    weights = np.full(len(ngrams), unknown_weight)
    misses = np.arange(len(ngrams))
    for order in range(ORDER, 0, -1):
        hits, weight_indices = find_sorted_matches(
            shard[0], ngrams[misses] & suffix_mask(order)
        )
        weights[misses[hits]] = shard[1][weight_indices]
        misses = np.delete(misses, hits)
    sums = np.bincount(
        decompress(message["rows"]), np.repeat(weights, decompress(message["runs"]))
    )
    rows = np.flatnonzero(sums)
    return {
        "block": message["block"],
        "rows": compress(rows),
        "sums": compress(sums[rows]),
    }


def _aggregate_responses(responses: pa.Table) -> pa.Table:
    (local_response,) = responses.filter(pc.is_valid(responses["keys"])).to_pylist()
    n_tokens = decompress(local_response["tokens"])
    total = np.zeros(len(n_tokens), np.int64)
    for rows, sums in zip(responses["rows"].to_pylist(), responses["sums"].to_pylist()):
        total[decompress(rows)] += decompress(sums)
    perplexity = np.exp(-total / WEIGHT_SCALE / n_tokens)
    return pa.table(
        {"key": local_response["keys"], "n_tokens": n_tokens, "perplexity": perplexity}
    )
