"""Train an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Tokens are subword ids, so each n-gram is packed losslessly into one integer, 16 bits per token with
the last token in the low bits. There is no pruning, so the model table grows with the corpus.

The full model and the leave-one-fold-out models are estimated together as variants. Each variant
has its own numbered columns, which are null for n-grams absent from its training data.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.arrays import (
    RaggedArray,
    compress,
    group_indices,
    decompress,
    batch_slices,
)
from chatpulse.llm.bpe import BpeEncoder, shared_encoder
from chatpulse.llm.documents import sanitized_text
from chatpulse.scratch import stage, stage_with_metrics, temporary_folder
from chatpulse.session import (
    fallback_settings,
    limit_arrow_batches,
    get_shuffle_partitions,
)

ORDER = 3
TOKEN_BITS = 16
#: Weights are fixed-point, in units of 1 / WEIGHT_SCALE nats, so sums are order-independent.
WEIGHT_SCALE = 1 << 20
FOLDS = 2
#: For steps that are staged as a table, after which their shuffle files can be deleted.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Token id 0 is unused, so packed n-grams of different orders never collide.
_START, _END, _FIRST_TOKEN = 1, 2, 3
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_LOW_DISK_CONF = SHUFFLE_CLEANUP_CONF | {"spark.sql.parquet.compression.codec": "zstd"}
_COUNT_COLUMNS = ["ngram", *(f"count{v}" for v in range(1 + FOLDS))]

# The three discounts of each variant, for a single n-gram order.
_Discounts = list[tuple[float, ...]]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model. A text's log probability is ``start_weight`` plus, per token, the ``weight``
    of the longest ``ngram`` in ``weights`` ending there, or ``unknown_weight`` if none matches.

    Back-off factors are collapsed into the weights (Heafield, Koehn and Lavie, 2012): each weight
    includes the next token's back-off penalty, which is cancelled if that token does not back off.
    One lookup per token then gives the exact total. ``count`` is the frequency of a full-order
    n-gram across all folds. ``trusted`` holds the training rows. If they have a ``copy_group``
    column, ``without_fold`` holds one model per fold, trained with that fold held out.
    """

    encoder: Callable[[], BpeEncoder]
    weights: DataFrame
    start_weight: int
    unknown_weight: int
    trusted: DataFrame
    without_fold: tuple["NgramModel", ...] = ()


def group_fold() -> Column:
    """Return the fold id, which is the same for all rows of a ``copy_group``."""
    return F.pmod("copy_group", F.lit(FOLDS))


def suffix_mask(order: int) -> int:
    """Return the bit mask that selects the last ``order`` tokens of an n-gram."""
    return (1 << TOKEN_BITS * order) - 1


def shard_of(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash-partition n-grams by their last two tokens and return the shard ids."""
    return (ngrams & suffix_mask(2)) * 48_271 % 2_147_483_647 % num_shards


def text_ngrams(encoder: BpeEncoder, texts: pa.Array) -> RaggedArray:
    """Return each text's n-grams: one ending at each token and one at the end-of-text marker."""
    ids, offsets = encoder.encode(texts)
    tokens = np.insert(ids + _FIRST_TOKEN, offsets[1:], _END).astype(np.uint16)
    offsets = offsets + np.arange(len(offsets))
    ngrams = tokens.astype(np.int64)
    for lag in range(1, ORDER):
        tokens = np.roll(tokens, 1)
        tokens[offsets[:-1]] = _START
        ngrams |= tokens.astype(np.int64) << TOKEN_BITS * lag
    return RaggedArray(ngrams, offsets)


def train_ngram_model(trusted: DataFrame, tokenizer: str | None = None) -> NgramModel:
    """Train a model on the ``text`` column of ``trusted``. Empty input gives a uniform model.

    If the rows come from ``with_duplicate_groups``, each group counts once: an n-gram's count is
    its maximum count in any single text of the group.
    """
    encoder = shared_encoder(trusted.sparkSession, tokenizer)
    if encoder().vocabulary_size + _FIRST_TOKEN > 1 << TOKEN_BITS:
        raise ValueError(f"The tokenizer's ids do not fit {TOKEN_BITS} bits")
    spark = trusted.sparkSession
    limit_arrow_batches(spark)
    with fallback_settings(spark, _LOW_DISK_CONF), temporary_folder(
        spark
    ) as staging_dir:
        return _estimate_model(trusted, encoder, staging_dir)


def _estimate_model(
    trusted: DataFrame, encoder: Callable[[], BpeEncoder], staging_dir: str
) -> NgramModel:
    """Estimate all variants. The result does not depend on the intermediates in ``staging_dir``."""
    fold, training_sets = F.lit(0), [trusted]
    if "copy_group" in trusted.columns:
        fold = group_fold()
        training_sets += [trusted.filter(fold != held_out) for held_out in range(FOLDS)]
    variants = range(len(training_sets))

    counts = _count_ngrams(trusted, fold, encoder).select(
        "ngram", *_variant_column_names(variants, "count")
    )
    counts_by_order, discounts = [], []
    for order in range(ORDER, 0, -1):
        counts, order_discounts = _stage_counts(
            counts, variants, f"{staging_dir}/counts{order}"
        )
        counts_by_order.insert(
            0, counts.withColumn("context", F.shiftright("ngram", TOKEN_BITS))
        )
        discounts.insert(0, order_discounts)
        counts = _continuation_counts(counts, variants, order - 1)
    contexts = stage(
        _compute_context_stats(counts_by_order, discounts), f"{staging_dir}/contexts"
    )

    uniform_prob = 1 / (encoder().vocabulary_size + 1)
    start_contexts = [
        sum(_START << TOKEN_BITS * i for i in range(n)) for n in range(ORDER)
    ]
    start_rows = contexts.filter(F.col("context").isin(start_contexts)).collect()
    start_weights, unknown_weights = [], []
    for backoff_col in _variant_column_names(variants, "backoff"):
        backoffs = {
            row["context"]: row[backoff_col]
            for row in start_rows
            if row[backoff_col] is not None
        }
        unknown_weights.append(math.log(backoffs.pop(0, 1.0) * uniform_prob))
        start_weights.append(sum(map(math.log, backoffs.values())))
    weights = _interpolate(
        counts_by_order, discounts, contexts, uniform_prob, unknown_weights, staging_dir
    )

    full_model, *fold_models = (
        NgramModel(
            encoder,
            weights.selectExpr("ngram", "count0 count", f"weight{v} weight").dropna(),
            round(WEIGHT_SCALE * start_weights[v]),
            round(WEIGHT_SCALE * unknown_weights[v]),
            training_sets[v],
        )
        for v in variants
    )
    return replace(full_model, without_fold=tuple(fold_models))


def _variant_column_names(variants: range, *prefixes: str) -> list[str]:
    return [f"{prefix}{v}" for prefix in prefixes for v in variants]


def _count_ngrams(
    trusted: DataFrame, fold: Column, encoder: Callable[[], BpeEncoder]
) -> DataFrame:
    """Pre-aggregate n-gram counts per text block, then shuffle them compressed and merge by shard.

    The aggregation key (the ``use`` column) is ``ngram * FOLDS + fold``.
    """
    num_shards = get_shuffle_partitions(trusted.sparkSession)

    def serialize_counts(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        rows = [
            (
                shard,
                compress(np.diff(keys[indices], prepend=0)),
                compress(counts[indices]),
            )
            for shard, indices in group_indices(shard_of(keys // FOLDS, num_shards))
        ]
        return pa.record_batch(list(zip(*rows)), ["shard", "steps", "counts"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch["text"], 8 << 20):
                keys, offsets = text_ngrams(encoder(), batch["text"][chunk])
                keys *= FOLDS
                keys += batch["fold"][chunk].to_numpy().repeat(np.diff(offsets))
                yield serialize_counts(*np.unique(keys, return_counts=True))

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, 100)):
            if table := pa.Table.from_batches(buffered).sort_by("use"):
                yield serialize_counts(
                    table["use"].to_numpy(), table["count"].to_numpy()
                )

    schema = "shard long, steps binary, counts binary"
    texts = trusted.withColumns({"text": sanitized_text(), "fold": fold.cast("byte")})
    if "has_copies" in trusted.columns:
        partial_counts = (
            texts.filter("NOT has_copies")
            .select("text", "fold")
            .mapInArrow(count_partition, schema)
        )
        group_counts = _count_per_group(texts.filter("has_copies"), encoder)
        group_counts = group_counts.select(
            (F.col("ngram") * FOLDS + fold).alias("use"), "count"
        )
        partial_counts = partial_counts.unionByName(
            group_counts.mapInArrow(serialize_partition, schema)
        )
    else:
        partial_counts = texts.select("text", "fold").mapInArrow(
            count_partition, schema
        )
    partitioned = partial_counts.repartitionById(num_shards, F.col("shard").cast("int"))
    return partitioned.mapInArrow(
        _merge_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )


def _count_per_group(
    duplicates: DataFrame, encoder: Callable[[], BpeEncoder]
) -> DataFrame:
    """Return the maximum per-text ``count`` for each ``copy_group`` and ``ngram``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch["text"]):
                doc_ngrams = text_ngrams(encoder(), batch["text"][chunk])
                groups = batch["copy_group"][chunk].to_numpy()
                doc_counts = (
                    np.unique(doc_ngrams.row(row), return_counts=True)
                    for row in range(len(groups))
                )
                ngrams, counts = zip(*doc_counts)
                groups = groups.repeat(list(map(len, ngrams)))
                columns = [groups, np.concatenate(ngrams), np.concatenate(counts)]
                yield pa.record_batch(columns, ["copy_group", "ngram", "count"])

    return (
        duplicates.select("copy_group", "text")
        .mapInArrow(count_partition, "copy_group long, ngram long, count long")
        .groupBy("copy_group", "ngram")
        .agg(F.max("count").alias("count"))
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts into each n-gram's total and leave-one-fold-out counts."""
    keys = counts = np.zeros(0, np.int64)
    for batch in batches:
        for chunk in batch_slices(batch["steps"], 4 << 20):
            new_keys = [
                np.cumsum(decompress(deltas))
                for deltas in batch["steps"][chunk].to_pylist()
            ]
            keys, inverse = np.unique(
                np.concatenate([keys, *new_keys]), return_inverse=True
            )
            counts = np.concatenate(
                [counts, *map(decompress, batch["counts"][chunk].to_pylist())]
            )
            counts = np.bincount(inverse, counts).astype(np.int64)
    ngrams, inverse = np.unique(keys // FOLDS, return_inverse=True)
    by_fold = np.zeros((FOLDS, len(ngrams)), np.int64)
    by_fold[keys % FOLDS, inverse] = counts
    total = by_fold.sum(axis=0)
    columns = [
        pa.array(values, mask=values == 0) for values in (total, *(total - by_fold))
    ]
    yield pa.record_batch([pa.array(ngrams), *columns], _COUNT_COLUMNS)


def _continuation_counts(
    higher_order: DataFrame, variants: range, order: int
) -> DataFrame:
    """Count the distinct tokens preceding each n-gram. Start-of-text n-grams keep raw counts."""
    is_text_start = (
        F.shiftright(_ngram_suffix(order), TOKEN_BITS * (order - 1)) == _START
    )
    agg_exprs = [
        F.sum(
            F.when(is_text_start, F.col(count_col)).when(F.isnotnull(count_col), 1)
        ).alias(count_col)
        for count_col in _variant_column_names(variants, "count")
    ]
    return higher_order.groupBy(_ngram_suffix(order).alias("ngram")).agg(*agg_exprs)


def _stage_counts(
    counts: DataFrame, variants: range, path: str
) -> tuple[DataFrame, _Discounts]:
    freqs = range(1, 5)
    metric_exprs = {
        f"{v}_{k}": F.count_if(F.col(f"count{v}") == k) for v in variants for k in freqs
    }
    counts, metrics = stage_with_metrics(counts, path, **metric_exprs)
    return counts, [
        _estimate_discounts(*(metrics[f"{v}_{k}"] for k in freqs)) for v in variants
    ]


def _estimate_discounts(*count_of_counts: int) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _compute_context_stats(
    counts_by_order: list[DataFrame], discounts: list[_Discounts]
) -> DataFrame:
    """Compute each variant's ``total`` count and ``backoff`` factor for contexts of all orders."""
    agg_exprs = []
    for v, variant_discounts in enumerate(zip(*discounts)):
        count = F.col(f"count{v}")
        count_of_counts = (
            F.count_if(count == 1),
            F.count_if(count == 2),
            F.count_if(count > 2),
        )
        discount_mass = [
            F.when(
                _is_context_of(order),
                sum(d * n for d, n in zip(order_discounts, count_of_counts)),
            )
            for order, order_discounts in enumerate(variant_discounts, 1)
        ]
        total = F.sum(count)
        agg_exprs += [
            total.alias(f"total{v}"),
            (F.coalesce(*discount_mass) / total).alias(f"backoff{v}"),
        ]
    return (
        reduce(DataFrame.unionByName, counts_by_order)
        .groupBy("context")
        .agg(*agg_exprs)
    )


def _interpolate(
    counts_by_order: list[DataFrame],
    discounts: list[_Discounts],
    contexts: DataFrame,
    uniform_prob: float,
    unknown_weights: list[float],
    staging_dir: str,
) -> DataFrame:
    """Interpolate each order with the one below. The vocabulary size bounds rows per join key."""
    variants = range(len(unknown_weights))
    prob_cols = _variant_column_names(variants, "chance", "nats")
    probs = contexts.sparkSession.range(1).select(
        F.col("id").alias("ngram"),
        *(F.lit(uniform_prob).alias(f"chance{v}") for v in variants),
        *(F.lit(unknown_weights[v]).alias(f"nats{v}") for v in variants),
    )
    # ``own`` is an n-gram's discounted probability divided by its context's back-off factor.
    interpolation_exprs = {}
    backoff_exprs = {}
    weight_exprs = []
    for v in variants:
        interpolation_exprs[f"chance{v}"] = F.expr(f"backoff{v} * (own{v} + chance{v})")
        interpolation_exprs[f"nats{v}"] = F.expr(f"nats{v} + log1p(own{v} / chance{v})")
        backoff_exprs[f"nats{v}"] = F.expr(f"nats{v} + nvl(ln(backoff{v}), 0)")
        weight_exprs.append(
            F.round(F.col(f"nats{v}") * WEIGHT_SCALE).cast("long").alias(f"weight{v}")
        )

    weights_by_order = []
    for order, (counts, order_discounts) in enumerate(
        zip(counts_by_order, discounts), 1
    ):
        discounted = [
            _discounted_probability(v, order_discounts[v]).alias(f"own{v}")
            for v in variants
        ]
        suffixes = probs.select(F.col("ngram").alias("suffix"), *prob_cols)
        probs = (
            counts.join(contexts.filter(_is_context_of(order)), "context")
            .select(
                "ngram",
                "count0",
                *discounted,
                *_variant_column_names(variants, "backoff"),
            )
            .join(suffixes, _ngram_suffix(order - 1) == F.col("suffix"))
            .withColumns(interpolation_exprs)
            .select("ngram", "count0", *prob_cols)
        )
        if order < ORDER:
            backoffs = contexts.filter(_is_context_of(order + 1))
            backoffs = backoffs.select(
                F.col("context").alias("ngram"),
                *_variant_column_names(variants, "backoff"),
            )
            probs = probs.join(backoffs, "ngram", "left").withColumns(backoff_exprs)
            probs = stage(
                probs.select("ngram", "count0", *prob_cols),
                f"{staging_dir}/chances{order}",
            )
        weights_by_order.append(probs.select("ngram", "count0", *weight_exprs))
    return stage(reduce(DataFrame.unionByName, weights_by_order))


def _discounted_probability(variant: int, discounts: tuple[float, ...]) -> Column:
    count, total, backoff = (
        F.col(f"{name}{variant}") for name in ("count", "total", "backoff")
    )
    discounted_count = count - F.element_at(
        F.lit(list(discounts)), F.least(count, F.lit(3)).cast("int")
    )
    return discounted_count / total / backoff


def _is_context_of(order: int) -> Column:
    lower_bound = suffix_mask(order - 2) + 1 if order > 1 else 0
    return F.col("context").between(lower_bound, suffix_mask(order - 1))


def _ngram_suffix(order: int) -> Column:
    return F.col("ngram").bitwiseAND(suffix_mask(order))
