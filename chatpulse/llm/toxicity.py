"""Toxicity scoring by k-nearest neighbours, with the nearest labelled examples as evidence.

Texts are TF-IDF vectors over all words and stems in the examples. Each term is also weighted by the
probability that it is a toxicity marker, estimated from the labels. Without these weights, a few
insults would be diluted by hundreds of other words and neighbours would match only on topic.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chatpulse.llm.arrays import (
    compress,
    decompress,
    find_sorted_matches,
    hash_words,
    batch_slices,
)
from chatpulse.llm.block_max import BlockMaxIndex, SparseVector
from chatpulse.llm.copies import with_duplicate_groups
from chatpulse.llm.documents import row_struct, sanitized_text
from chatpulse.operators.joins import lookup_join
from chatpulse.scratch import stage
from chatpulse.session import limit_arrow_batches
from chatpulse.shipping import ship_library

# Stemming by truncation lets inflected forms match in any language.
_STEM_BYTES = 6
# Prior odds that a term is a toxicity marker.
_MARKER_PRIOR_ODDS = 1e-3
# Probability that a marker makes an otherwise non-toxic text toxic.
_MARKER_TOXIC_RATE = 0.9
# Baseline weight of every term. Its marker probability, from 0 to 1, is added to this.
_BASE_WEIGHT = 0.01
# Non-toxic prior weight added to every vote, so that distant neighbours have little effect.
_PRIOR_WEIGHT = 0.5
_EXAMPLES_PER_PACK = 200

_INT_LIST_TYPE = pa.list_(pa.int32())
_TERM_COUNTS_TYPE = pa.struct(
    {"terms": _INT_LIST_TYPE, "counts": _INT_LIST_TYPE, "length": pa.int64()}
)
_ID_LIST_TYPE = pa.list_(pa.int64())
_PACK_TYPE = pa.struct(
    {
        "doc_id": _ID_LIST_TYPE,
        "toxic": _INT_LIST_TYPE,
        "copy_group": _ID_LIST_TYPE,
        "counted": pa.list_(pa.binary()),
    }
)
_NEIGHBOUR_TYPE = pa.struct(
    {"example_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_NEIGHBOUR_TYPE)}
)


class TermCounts(NamedTuple):
    """Sparse term frequencies of a text. ``length`` is its total number of words and stems."""

    terms: np.ndarray
    counts: np.ndarray
    length: int

    def vector(self, idf: np.ndarray, marker_probs: np.ndarray) -> SparseVector:
        weights = (
            (1 + np.log(self.counts))
            * idf[self.terms]
            * (_BASE_WEIGHT + marker_probs[self.terms])
        )
        return self.terms, weights / math.sqrt(weights @ weights)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with logistic calibration coefficients in ``curve``.

    ``marking`` holds the probability that each of the ``terms`` is a toxicity marker. ``groups``
    holds each example's duplicate group index.
    """

    terms: np.ndarray
    idf: np.ndarray
    marking: np.ndarray
    packed_examples: list[tuple[bytes, ...]]
    groups: np.ndarray
    example_ids: list[int]
    labels: list[int]
    neighbours: int
    curve: tuple[float, ...] = (-math.inf, 0.0, 0.0)

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The search index, built lazily because packed examples are much cheaper to broadcast."""
        return BlockMaxIndex(_ExampleVectors(self), len(self.terms), groups=self.groups)

    def judge(self, docs: list[TermCounts]) -> Iterator[tuple[float, list[tuple]]]:
        """Yield each document's score and its neighbours as (id, label, cosine similarity)."""
        for doc, neighbours in zip(docs, self.nearest(docs, self.neighbours)):
            score = _logistic(np.dot(self.curve, self.ballot(doc, neighbours)))
            yield score, [
                (self.example_ids[i], self.labels[i], cosine)
                for i, cosine in neighbours
            ]

    def nearest(
        self, docs: list[TermCounts], k: int
    ) -> Iterator[list[tuple[int, float]]]:
        return self.index.nearest_to_each(
            (doc.vector(self.idf, self.marking) for doc in docs), k
        )

    def ballot(
        self, doc: TermCounts, neighbours: list[tuple[int, float]]
    ) -> tuple[float, ...]:
        """Return the calibration features: intercept, toxic vote fraction, and vote times support.

        Neighbours are weighted by squared cosine similarity. Support measures marker density, which
        distinguishes a single toxic word in a long text from a text full of them.
        """
        toxic_weight = sum(cosine**2 for i, cosine in neighbours if self.labels[i])
        vote = toxic_weight / (
            _PRIOR_WEIGHT + sum(cosine**2 for _, cosine in neighbours)
        )
        marker_weight = _BASE_WEIGHT + doc.counts @ self.marking[doc.terms]
        support = math.log(marker_weight / math.sqrt(doc.length)) if vote else 0.0
        return 1.0, vote, vote * support


@dataclass(frozen=True)
class _ExampleVectors:
    """Example vectors, unpacked on each pass because together they are larger than the index."""

    model: ToxicityModel

    def __len__(self) -> int:
        return len(self.model.labels)

    def __iter__(self) -> Iterator[SparseVector]:
        examples = _unpack_term_counts(self.model.packed_examples)
        return (
            example.vector(self.model.idf, self.model.marking) for example in examples
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The training examples are a hash-based sample of at most ``max_examples`` documents,
    deduplicated by text. An example is toxic if any of its labels is. All terms are indexed, so the
    model, which is broadcast to every executor, grows with the amount of example text. Near
    duplicates with the same label count once in term weighting, neighbour search and calibration.
    Document frequencies are computed over all of ``docs``. With no toxic examples, every score is 0.
    """
    ship_library(docs.sparkSession)
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    examples = _sample_examples(texts, labels, max_examples)
    vocabulary = _build_vocabulary(examples)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    idf = _inverse_document_frequencies(texts, broadcast_vocabulary, len(vocabulary))

    @F.arrow_udf(from_arrow_type(_TERM_COUNTS_TYPE))
    def count_terms_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(tuple, count_terms(batch, broadcast_vocabulary.value)),
            _TERM_COUNTS_TYPE,
        )

    grouped_examples = stage(
        with_duplicate_groups(examples)
        .withColumn("counted", count_terms_udf("text"))
        .drop("text")
    )
    broadcast_vocabulary.destroy()
    packs = []
    example_ids = []
    example_labels = []
    duplicate_groups = []
    for pack in _pack_examples(grouped_examples).collect():
        packs.append(tuple(pack.counted))
        example_ids += pack.doc_id
        example_labels += pack.toxic
        duplicate_groups += pack.copy_group
    group_keys = np.array([example_labels, duplicate_groups], np.int64).T
    _, groups, group_sizes = np.unique(
        group_keys, return_inverse=True, return_counts=True, axis=0
    )
    marker_probs = _estimate_marker_probabilities(
        _unpack_term_counts(packs),
        example_labels,
        1 / group_sizes[groups],
        len(vocabulary),
    )
    model = ToxicityModel(
        vocabulary,
        idf,
        marker_probs,
        packs,
        groups,
        example_ids,
        example_labels,
        n_neighbours,
    )
    if not any(example_labels):
        return model
    return replace(
        model,
        curve=_calibrate(
            _leave_group_out_votes(grouped_examples, model, group_keys[:, 1])
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and neighbours (``evidence``).

    A text that shares no term with any example, such as null or empty text, has no neighbours and
    is scored as having no toxic votes. Ties between examples are broken deterministically.
    """
    return _predict_toxicity(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "judgement.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return (
        _predict_toxicity(docs, model)
        .where(F.col("judgement.score") < threshold)
        .select("row.*")
    )


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[TermCounts]:
    """Count the ``vocabulary`` terms, given as sorted hashes, in each non-null text."""
    for chunk in batch_slices(texts):
        words = hash_words(texts[chunk], _STEM_BYTES)
        encoded = pa.array(words.values).dictionary_encode()
        term_ids = np.full(len(encoded.dictionary), -1)
        matches, vocabulary_indices = find_sorted_matches(
            vocabulary, encoded.dictionary.to_numpy()
        )
        term_ids[matches] = vocabulary_indices
        term_ids = term_ids[encoded.indices.to_numpy()]
        doc_term_keys = (words.owners() << 32 | term_ids)[term_ids >= 0]
        unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
        doc_offsets = np.searchsorted(
            unique_keys >> 32, np.arange(1, chunk.stop - chunk.start)
        )
        doc_terms = np.split(unique_keys & 0xFFFFFFFF, doc_offsets)
        counts = np.split(counts, doc_offsets)
        yield from map(TermCounts, doc_terms, counts, words.lengths().tolist())


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    ship_library(docs.sparkSession)
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_udf(texts: pa.Array) -> pa.Array:
        chunk_counts = (
            list(count_terms(texts[chunk], broadcast_model.value.terms))
            for chunk in batch_slices(texts)
        )
        return pa.array(
            (
                prediction
                for counts in chunk_counts
                for prediction in broadcast_model.value.judge(counts)
            ),
            _PREDICTION_TYPE,
        )

    return docs.select(
        row_struct(docs), predict_udf(sanitized_text()).alias("judgement")
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    any_toxic = F.max("toxic").cast("int").alias("toxic")
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(any_toxic)
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Prefilter to about twice the sample size so that the top-k step collects few rows.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(matched_labels.count(), 1)))
    sample = (
        matched_labels.where(sample_key < 2 * max_examples + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    grouped_by_text = lookup_join(texts, sample, ["doc_id"]).groupBy("text")
    return stage(grouped_by_text.agg(F.min("doc_id").alias("doc_id"), any_toxic))


def _build_vocabulary(examples: DataFrame) -> np.ndarray:
    """Return the sorted, distinct hashes of all words and stems in the examples."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch["text"], 4 << 20):
                words = hash_words(batch["text"][chunk], _STEM_BYTES)
                yield pa.record_batch(
                    {"term": pa.array(words.values.view(np.int64)).unique()}
                )

    terms = examples.select("text").mapInArrow(extract_terms, "term long").distinct()
    return np.sort(terms.toArrow()["term"].to_numpy().view(np.uint64))


def _estimate_marker_probabilities(
    examples: Iterable[TermCounts],
    labels: list[int],
    sample_weights: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Estimate the posterior probability that each term is a toxicity marker, using Bayes' rule.

    Each example is weighted by the inverse of its duplicate group's size.
    """
    non_toxic_freqs, toxic_freqs = doc_freqs = np.zeros((2, n_terms))
    for example, label, weight in zip(examples, labels, sample_weights):
        doc_freqs[label, example.terms] += weight
    base_rate = (toxic_freqs.sum() + 1) / (doc_freqs.sum() + 2)
    marker_rate = base_rate + (1 - base_rate) * _MARKER_TOXIC_RATE
    log_likelihood_ratio = toxic_freqs * math.log(
        marker_rate / base_rate
    ) + non_toxic_freqs * math.log(1 - _MARKER_TOXIC_RATE)
    return _logistic(math.log(_MARKER_PRIOR_ODDS) + log_likelihood_ratio)


def _inverse_document_frequencies(
    texts: DataFrame, broadcast_vocabulary: Broadcast, n_terms: int
) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for doc in count_terms(batch["text"], broadcast_vocabulary.value):
                doc_freqs[doc.terms] += 1
        term_ids = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": term_ids, "holders": doc_freqs[term_ids]})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(n_terms + 1, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _term_counts_from_arrow(term_counts: pa.Array) -> list[TermCounts]:
    return [
        TermCounts(row[0].values.to_numpy(), row[1].values.to_numpy(), row[2].as_py())
        for row in term_counts
    ]


def _pack_examples(examples: DataFrame) -> DataFrame:
    """Sort the examples into index order and pack many per row, with compressed term counts."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _EXAMPLES_PER_PACK):
                chunk = batch.slice(start, _EXAMPLES_PER_PACK)
                row = chunk.drop_columns("counted").to_pydict()
                row["counted"] = _pack_term_counts(
                    _term_counts_from_arrow(chunk["counted"])
                )
                yield pa.RecordBatch.from_pylist([row], pa.schema(_PACK_TYPE))

    # The most frequent term is a proxy for language, so sorting by it tightens block-max bounds.
    most_frequent_term = F.array_max(F.arrays_zip("counted.counts", "counted.terms"))[
        "terms"
    ]
    sort_keys = (
        "toxic",
        most_frequent_term.asc_nulls_last(),
        "doc_id",
        F.xxhash64("counted"),
    )
    return (
        examples.orderBy(*sort_keys)
        .select(*_PACK_TYPE.names)
        .mapInArrow(pack_batches, from_arrow_type(_PACK_TYPE))
    )


def _pack_term_counts(docs: list[TermCounts]) -> tuple[bytes, ...]:
    terms, counts, lengths = zip(*docs)
    term_deltas = np.diff(np.concatenate(terms), prepend=0)
    end_offsets = np.cumsum(list(map(len, terms)))
    return tuple(
        map(
            compress,
            (term_deltas, np.concatenate(counts), np.array(lengths), end_offsets),
        )
    )


def _unpack_term_counts(packs: Iterable[tuple[bytes, ...]]) -> Iterator[TermCounts]:
    for pack in packs:
        term_deltas, counts, lengths, end_offsets = map(decompress, pack)
        terms = term_deltas.cumsum().astype(np.int32)
        yield from map(
            TermCounts,
            np.split(terms, end_offsets),
            np.split(counts, end_offsets),
            lengths.tolist(),
        )


def _leave_group_out_votes(
    examples: DataFrame, model: ToxicityModel, duplicate_groups: np.ndarray
) -> list[tuple]:
    """Return each example's label, duplicate group and leave-one-group-out calibration features."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        k = broadcast_model.value.neighbours
        group_keys = list(zip(local_model.labels, duplicate_groups.tolist()))
        for batch in batches:
            docs = _term_counts_from_arrow(batch["counted"])
            features = []
            batch_keys = zip(
                batch["toxic"].to_pylist(), batch["copy_group"].to_pylist()
            )
            for held_out_key, doc, neighbours in zip(
                batch_keys, docs, local_model.nearest(docs, k + 1)
            ):
                out_of_group = [
                    neighbour
                    for neighbour in neighbours
                    if group_keys[neighbour[0]] != held_out_key
                ]
                features.append(local_model.ballot(doc, out_of_group[:k]))
            yield batch.select(["toxic", "copy_group"]).append_column(
                "ballot", pa.array(features)
            )

    repartitioned_df = examples.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    calibration_rows = repartitioned_df.mapInArrow(
        compute_features, "toxic int, copy_group long, ballot array<double>"
    ).collect()
    broadcast_model.destroy()
    return sorted(calibration_rows)


def _calibrate(calibration_rows: list[tuple]) -> tuple[float, ...]:
    """Fit Platt scaling coefficients, weighting examples so each duplicate group counts once."""
    labels, duplicate_groups, feature_rows = zip(*calibration_rows)
    group_sizes = Counter(zip(labels, duplicate_groups))
    sample_weights = np.array(
        [1 / group_sizes[group] for group in zip(labels, duplicate_groups)]
    )
    n_non_toxic, n_toxic = np.bincount(labels, sample_weights, 2)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features = np.array(feature_rows).T
    weighted_features = features * sample_weights
    coefs = np.zeros(len(features))
    # Damped Newton's method (half steps), with light L2 regularization for near-constant features.
    for _ in range(100):
        probs = _logistic(coefs @ features)
        hessian = (
            weighted_features * probs * (1 - probs)
        ) @ features.T + 1e-3 * np.eye(len(coefs))
        coefs += (
            np.linalg.solve(
                hessian, weighted_features @ (targets - probs) - 1e-3 * coefs
            )
            / 2
        )
    return tuple(coefs.tolist())


def _logistic(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
