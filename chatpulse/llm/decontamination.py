"""Detect benchmark contamination by finding exact and fuzzy matches of items in documents.

Every item-sized window of a document is a candidate. A lossless n-gram count filter prunes the
candidates, the rest are hashed as described in ``cgk``, and each collision with an item is
verified by its exact edit distance. Documents are neither shuffled nor truncated.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chatpulse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    find_sorted_matches,
    hash_words,
    concat_ranges,
    batch_slices,
)
from chatpulse.llm.cgk import PADDING, hasher_for_recall
from chatpulse.llm.documents import (
    document_key,
    drop_documents,
    total_text_bytes,
    sanitized_text,
)
from chatpulse.operators.joins import lookup_join
from chatpulse.scratch import stage
from chatpulse.shipping import ship_library

# CGK walks over longer sequences rarely resynchronize, so longer items are hashed in equal chunks.
# At least one chunk has at most its proportion of the edits, and the whole item is then verified.
_MAX_WINDOW_WORDS = 64
_WINDOW_BATCH_SIZE = 256

_MATCH_TYPE = pa.struct(
    dict.fromkeys(("item_id", "edits", "first_word", "end_word"), pa.int64())
)


class SearchConfig(NamedTuple):
    """Match threshold, target recall and index size for the contamination search."""

    #: Maximum word insertions, deletions and substitutions, as a fraction of the item's word count.
    edit_rate: float = 0.2
    #: Target recall for matches at the maximum edit distance. Exact matches are always found.
    recall: float = 0.99
    #: Approximate bytes of item text indexed per pass. A larger benchmark takes several passes.
    index_bytes: int = 2 << 20
    seed: int = 42

    def edits(self, num_words: int) -> int:
        return int(num_words * self.edit_rate + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``edits`` is the word edit distance of the closest match found, which spans the zero-based range
    ``[first_word, end_word)``. Case, spacing and punctuation are ignored. Items without words match
    nothing, and duplicate rows in either table are reported once.
    """
    return _match_benchmark(docs, benchmark, config).drop("key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and ``min_edits`` for each row."""
    matches = _match_benchmark(docs, benchmark, config).groupBy("key")
    matches = matches.agg(
        F.count("*").alias("n_items"), F.min("edits").alias("min_edits")
    )
    keyed_docs = docs.select("doc_id", document_key().alias("key"))
    return lookup_join(keyed_docs, matches, ["key"], "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` matches, leaving the rest unchanged."""
    return drop_documents(
        docs, document_key(), _match_benchmark(docs, benchmark, config)
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    if not (0 <= config.edit_rate <= 0.3 and 0 < config.recall < 1):
        raise ValueError("edit_rate must be from 0 to 0.3, and recall between 0 and 1")
    ship_library(docs.sparkSession)
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    num_shards = total_text_bytes(items) // config.index_bytes + 1
    leaks = None
    for shard_id in range(num_shards):
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        matches = F.inline(_match_items(shard, config))
        shard_leaks = stage(
            docs.select("doc_id", document_key().alias("key"), matches).distinct()
        )
        leaks = shard_leaks if leaks is None else leaks.unionByName(shard_leaks)
    return leaks


def _match_items(items: DataFrame, config: SearchConfig) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), config)
    )

    @F.arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def find_matches(texts: pa.Array) -> pa.Array:
        batches = (hash_words(texts[batch]) for batch in batch_slices(texts, 4 << 20))
        results = [
            matches
            for words in batches
            for matches in broadcast_index.value.match(words)
        ]
        return pa.array(results, pa.list_(_MATCH_TYPE))

    return find_matches(sanitized_text())


class _FixedLengthHashTable:
    """An LSH table of all items, or item chunks, with the same word count."""

    def __init__(
        self,
        items: RaggedArray,
        chunks: list[tuple[int, int]],
        size: int,
        config: SearchConfig,
    ):
        self.size = size
        self.edits = config.edits(size)
        self._parts = chunks
        self._hasher = hasher_for_recall(size, self.edits, config.recall, config.seed)
        starts = np.array(
            [items.offsets[item] + chunk_offset for item, chunk_offset in chunks]
        )
        self.width = min(size, 2)
        self.grams = np.unique(
            [
                _hash_ngrams(items.values[start : start + size], self.width)
                for start in starts
            ]
        )
        keys = np.concatenate([keys for _, keys in self._hash(items, starts)])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)
        self._may_be_key = np.zeros(1 << 16, bool)
        self._may_be_key[self._keys >> 16] = True

    def collisions(
        self, words: RaggedArray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the window start, item index and chunk offset in the item for each collision."""
        for batch_starts, keys in self._hash(words, starts):
            windows, columns = np.nonzero(self._may_be_key[keys >> 16])
            bucket_starts = self._keys.searchsorted(keys[windows, columns])
            counts = (
                self._keys.searchsorted(keys[windows, columns], "right") - bucket_starts
            )
            pairs = (
                np.repeat(batch_starts[windows], counts) << 32
                | self._owners[concat_ranges(bucket_starts, counts)]
            )
            for pair in np.unique(pairs).tolist():
                yield pair >> 32, *self._parts[pair & 0xFFFFFFFF]

    def _hash(
        self, words: RaggedArray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            positions = batch_starts[:, None] + np.arange(self.size)
            text_ends = words.offsets[
                np.searchsorted(words.offsets, batch_starts, "right"), None
            ]
            windows = np.where(
                positions < text_ends,
                words.values.take(positions, mode="clip"),
                PADDING,
            )
            yield batch_starts, self._hasher.keys(windows)


class _BenchmarkIndex:
    """An index over one size-bounded benchmark shard, for matching batches of documents."""

    def __init__(self, items: pa.Table, config: SearchConfig):
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._items = hash_words(items["text"].combine_chunks())
        # For each bigram hash, a bitmask of the window sizes whose items contain it.
        self._slot_bits = (8 * len(self._items.values) + 1).bit_length()
        self._sizes_with = np.zeros(1 << self._slot_bits, np.uint64)
        chunks_by_size = defaultdict(list)
        for item, length in enumerate(self._items.lengths().tolist()):
            bounds = (
                np.linspace(0, length, -(-length // _MAX_WINDOW_WORDS) + 1)
                .round()
                .astype(int)
            )
            for start, size in zip(bounds.tolist(), np.diff(bounds).tolist()):
                chunks_by_size[size].append((item, start))
        self._tables = [
            _FixedLengthHashTable(self._items, chunks_by_size[size], size, config)
            for size in chunks_by_size
        ]
        for table in self._tables:
            self._sizes_with[self._slots(table.grams)] |= np.uint64(1 << table.size - 1)

    def match(self, words: RaggedArray) -> list[list[tuple[int | None, int, int, int]]]:
        """Return the verified matches for each text."""
        candidates = defaultdict(set)
        for table, starts in self._possible_starts(words.values):
            for start, item, chunk_offset in table.collisions(words, starts):
                row = int(words.offsets.searchsorted(start, "right")) - 1
                candidates[row, item].add(
                    start - chunk_offset - int(words.offsets[row])
                )
        matches = [[] for _ in words.lengths()]
        for (row, item), starts in candidates.items():
            item_words = self._items.row(item)
            max_edits = self._search.edits(len(item_words))
            regions = _merge_candidate_regions(
                sorted(starts), len(item_words), 2 * max_edits
            )
            best = min(
                _closest_span(item_words, words.row(row), *region) for region in regions
            )
            if best[0] <= max_edits:
                matches[row].append((self._ids[item], *best))
        return matches

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams >> 64 - self._slot_bits).view(np.int64)

    def _possible_starts(
        self, words: np.ndarray
    ) -> Iterator[tuple[_FixedLengthHashTable, np.ndarray]]:
        """Filter window starts by shared n-gram count, as an edit changes at most two bigrams."""
        cache = {}
        for table in self._tables:
            if (width := table.width) not in cache:
                size_masks = self._sizes_with[
                    self._slots(ngrams := _hash_ngrams(words, width))
                ]
                cache[width] = (
                    ngrams,
                    (positions := np.flatnonzero(size_masks)),
                    size_masks[positions],
                )
            ngrams, positions, size_masks = cache[width]
            hits = positions[size_masks & np.uint64(1 << table.size - 1) != 0]
            hits = hits[find_sorted_matches(table.grams, ngrams[hits])[0]]
            min_hits = table.size - width + 1 - width * table.edits
            min_starts = np.maximum(
                hits[min_hits - 1 :] + width - table.size - table.edits, 0
            )
            counts = hits[: len(min_starts)] - min_starts + 1
            yield table, np.unique(
                concat_ranges(min_starts[counts > 0], counts[counts > 0])
            )


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Return unigram hashes if ``width`` is 1, and bigram hashes otherwise."""
    return words if width == 1 else words[:-1] * GOLDEN_GAMMA + words[1:]


def _merge_candidate_regions(
    starts: list[int], length: int, margin: int
) -> list[list[int]]:
    """Return the text regions around sorted candidate starts, merging any that overlap."""
    regions = []
    for start in starts:
        if not regions or start - margin > regions[-1][1]:
            regions.append([max(start - margin, 0), 0])
        regions[-1][1] = start + length + margin
    return regions


def _closest_span(
    item: np.ndarray, text: np.ndarray, start: int, end: int
) -> tuple[int, int, int]:
    """Return the edit distance and bounds of the span of ``text[start:end]`` closest to ``item``.

    Uses Sellers' algorithm, one row at a time. Each cell stores its edit count times ``edit_cost``
    plus the start offset of its span.
    """
    region = text[start:end]
    edit_cost = len(region) + 1
    cells = np.arange(len(region) + 1)
    insertion_costs = cells * edit_cost
    for word in item:
        diagonal = cells[:-1] + edit_cost * (region != word)
        cells += edit_cost
        cells[1:] = np.minimum(cells[1:], diagonal)
        cells = np.minimum.accumulate(cells - insertion_costs) + insertion_costs
    span_end = int(cells.argmin())
    edits, span_start = divmod(int(cells[span_end]), edit_cost)
    return edits, start + span_start, start + span_end
