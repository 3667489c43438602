"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer, here ``k`` consecutive UTF-8 bytes, is a closed syncmer (an anchor) if its eight-byte
substring (s-mer) with the minimum hash is its first or last. Selection is context-independent, so a
passage has the same anchors in every text that contains it. Any ``k - 8`` consecutive k-mers
include an anchor, so texts that share a passage of ``2k - 9`` bytes share at least one anchor.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh32_intdigest

from chatpulse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    batch_slices,
    utf8_bytes,
)
from chatpulse.llm.documents import sanitized_text
from chatpulse.shipping import ship_library

DEFAULT_K = 32
_SMER_LENGTH = 8

# An anchor is stored as its delta-encoded byte position and the hash of its k-mer.
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "other_start", "length", "anchors"), pa.int64())
)


def fingerprint(text: Column | str, k: int = DEFAULT_K) -> Column:
    """Encode a text's anchors and their positions as base64. Equal texts give equal fingerprints.

    A text too short to have an anchor, including null or empty text, is hashed whole as one anchor.
    """
    if not 2 * _SMER_LENGTH <= k <= 256:
        raise ValueError("k must be from 16 to 256")
    ship_library(SparkSession.active())

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        chunks = batch_slices(texts, 1 << 17)
        return pa.array(
            [
                encoded
                for chunk in chunks
                for encoded in _encode_fingerprints(texts[chunk], k)
            ],
            pa.string(),
        )

    return fingerprint_udf(sanitized_text(text))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchors, or null if either is null.

    Anchors match if their hashes are equal, so texts that share a passage of ``2k - 9`` bytes
    always score above 0. Identical fingerprints score 1.
    """
    ship_library(SparkSession.active())

    @F.arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_jaccard_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return similarity_udf(one, other)


def shared_spans(one: Column | str, other: Column | str, k: int = DEFAULT_K) -> Column:
    """Return the byte spans covered by matching anchors, or null if either fingerprint is null.

    A fingerprint does not store the text length, so two identical texts that are too short to have
    an anchor are reported as sharing a span of ``k`` bytes.
    """
    ship_library(SparkSession.active())

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def shared_spans_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_find_shared_spans(a, b, k) if a and b else None for a, b in pairs],
            pa.list_(_SPAN_TYPE),
        )

    return shared_spans_udf(one, other)


def decode_anchors(encoded: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into its anchors' byte positions (ascending) and hashes."""
    anchors = np.frombuffer(b64decode(encoded), _ANCHOR_DTYPE)
    return anchors["gap"].cumsum(dtype=np.int64), anchors["hash"]


def _encode_fingerprints(texts: pa.Array, k: int) -> Iterator[bytes]:
    text_bytes = utf8_bytes(texts)
    smers = sliding_uint64(text_bytes.values)
    positions = _closed_syncmers(smers, k)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, k - _SMER_LENGTH, _SMER_LENGTH), k - _SMER_LENGTH):
        hashes = mix64(hashes + smers[positions + offset])
    anchors = np.empty(len(positions), _ANCHOR_DTYPE)
    anchors["gap"], anchors["hash"] = np.diff(positions, prepend=0), hashes >> 32

    # Exclude k-mers that cross the boundary between two texts.
    starts = np.searchsorted(positions, text_bytes.offsets[:-1])
    ends = np.searchsorted(positions, text_bytes.offsets[1:] - k, "right")
    for row, (start, end) in enumerate(zip(starts, ends)):
        if start < end:
            anchors["gap"][start] = positions[start] - text_bytes.offsets[row]
            yield b64encode(anchors[start:end].tobytes())
        else:
            yield b64encode(
                np.array(
                    (0, xxh32_intdigest(text_bytes.row(row))), _ANCHOR_DTYPE
                ).tobytes()
            )


def _closed_syncmers(smers: np.ndarray, k: int) -> np.ndarray:
    n_kmers = max(len(smers) - k + 1, 0)
    smers_per_kmer = k - _SMER_LENGTH + 1
    hashes = (smers * GOLDEN_GAMMA >> 32).astype(np.uint32)
    window_min, window_size = hashes, 1
    while window_size < smers_per_kmer:
        step = min(window_size, smers_per_kmer - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    return np.flatnonzero(
        window_min[:n_kmers]
        == np.minimum(hashes[:n_kmers], hashes[smers_per_kmer - 1 :][:n_kmers])
    )


def _match_anchors(one: str, other: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the match positions in ``one``, their shifts in ``other``, and the total anchor count.

    The n-th occurrence of a hash is paired with its n-th occurrence in the other text, so repeated
    hashes match one-to-one.
    """
    (positions, hashes), (other_positions, other_hashes) = _anchors_sorted_by_hash(
        one
    ), _anchors_sorted_by_hash(other)
    match_indices = other_hashes.searchsorted(hashes) + np.arange(len(hashes))
    match_indices -= hashes.searchsorted(hashes)
    is_matched = match_indices < other_hashes.searchsorted(hashes, "right")
    positions = positions[is_matched]
    shifts = other_positions[match_indices[is_matched]] - positions
    return positions, shifts, len(hashes) + len(other_hashes)


def _anchors_sorted_by_hash(encoded: str) -> tuple[np.ndarray, np.ndarray]:
    positions, hashes = decode_anchors(encoded)
    order = hashes.argsort(kind="stable")
    return positions[order], hashes[order]


def _jaccard_similarity(one: str, other: str) -> float:
    if one == other:
        return 1.0
    positions, _, n_anchors = _match_anchors(one, other)
    return len(positions) / (n_anchors - len(positions))


def _find_shared_spans(one: str, other: str, k: int) -> list[tuple[int, int, int, int]]:
    positions, shifts, _ = _match_anchors(one, other)
    spans = []
    for shift, position in sorted(zip(shifts.tolist(), positions.tolist())):
        start, other_start, length, n_anchors = spans[-1] if spans else (0, 0, -1, 0)
        if other_start - start == shift and position <= start + length:
            spans[-1] = start, other_start, position + k - start, n_anchors + 1
        else:
            spans.append((position, position + shift, k, 1))
    return sorted(spans)
