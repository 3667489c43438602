"""Near-duplicate detection using SimHash and pivot tables (distances to reference fingerprints).

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. Pairs for which that difference exceeds the search radius are
pruned, and the remaining candidates are verified. The pivot tables also provide the blocking keys
that determine which fingerprints are compared in the same task.
"""

import math
from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatpulse.llm.documents import document_key, row_struct, sanitized_text
from chatpulse.operators.graphs import connected_components
from chatpulse.operators.joins import lookup_join
from chatpulse.scratch import stage, stage_with_metrics
from chatpulse.shipping import ship_library

_HASH_SEED = 42

# Pivot 0 is the origin. Each probe differs from it in a disjoint pair of bits. The remaining
# pivots are pseudorandom.
_PROBES = np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64)
_RANDOM_PIVOTS = np.array(
    [xxh64_intdigest(b"pivot", seed) for seed in range(15)], np.uint64
)
_PIVOTS = [0, *np.concatenate([_PROBES, _RANDOM_PIVOTS]).view(np.int64).tolist()]
# Probability that two random fingerprints agree on (distance to a probe - distance to the origin).
_CHANCE_AGREEMENT = 3 / 8


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: a bit is set if more than half of the shingle hashes set it.

    The text is split on ASCII whitespace, with A to Z lowercased. A shingle is consecutive words
    joined by spaces, or all the words if there are too few, and is hashed with XXH64. A text with
    no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(value.as_buffer().to_pybytes(), shingle_words)
            for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(sanitized_text(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components of fingerprints within a Hamming distance of
    ``max_distance``. Texts with no words are grouped like any others. A null id is used as the
    ``component_id`` only if the group has no non-null id.
    """
    groups = _groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("leader_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the minimum id from each of the ``near_duplicate_groups``, unchanged."""
    groups = _groups(docs, shingle_words, max_distance)
    is_canonical = F.bool_or(F.col("key") == F.col("leader_key"))
    duplicate_keys = groups.groupBy("key").agg(
        is_canonical.alias("leads"), F.count("*").alias("rows")
    )
    duplicate_keys, metrics = stage_with_metrics(
        duplicate_keys.filter("NOT leads OR rows > 1").drop("rows"),
        repeated=F.count_if("leads"),
    )
    keyed_docs = docs.select(row_struct(docs), document_key().alias("key"))
    flagged_docs = lookup_join(keyed_docs, duplicate_keys, ["key"], "left")
    deduplicated_docs = flagged_docs.filter(F.isnull("leads"))
    if metrics["repeated"]:
        deduplicated_docs = deduplicated_docs.unionByName(
            flagged_docs.filter("leads").dropDuplicates(["key"])
        )
    return deduplicated_docs.select("row.*")


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, tile_size: int = 128
) -> DataFrame:
    """Find pairs ``low`` < ``high`` of distinct ``fingerprint`` rows within ``max_distance`` bits.

    Only fingerprints that share a cell are compared. To limit skew, large cells are split into
    tiles of about ``tile_size`` rows and each pair of tiles is compared separately, so no task has
    to process a whole cell.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    pivot_tables = fingerprints.select("fingerprint", _pivot_table().alias("distances"))
    cells = F.explode(_pivot_cells(max_distance, fingerprints.count()))
    cell_entries = stage(pivot_tables.select("fingerprint", cells.alias("cell")))
    shared_cells = cell_entries.groupBy("cell").count().filter("count > 1")
    shared_cells = shared_cells.select(
        "cell", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    candidates = lookup_join(cell_entries, shared_cells, ["cell"]).withColumn(
        "distances", _pivot_table()
    )

    assigned_tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    low_df = candidates.select(
        "*", assigned_tile.alias("low_tile"), all_tiles.alias("high_tile")
    )
    high_df = candidates.select(
        "*", all_tiles.alias("low_tile"), assigned_tile.alias("high_tile")
    )
    join_keys = ("cell", "low_tile", "high_tile")
    key_conditions = [
        F.col(f"low.{name}") == F.col(f"high.{name}") for name in join_keys
    ]
    a = F.col("low.fingerprint")
    b = F.col("high.fingerprint")
    lower_bounds = (
        f"abs(low.distances[{i}] - high.distances[{i}])" for i in range(len(_PIVOTS))
    )
    passes_pivot_filter = F.expr(_sql_call("greatest", lower_bounds)) <= max_distance
    is_within_distance = F.bit_count(a.bitwiseXOR(b)) <= max_distance
    pairs = low_df.alias("low").join(
        high_df.alias("high"),
        [*key_conditions, a < b, passes_pivot_filter, is_within_distance],
    )
    return pairs.select(a.alias("low"), b.alias("high")).distinct()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _sql_call(function: str, arguments: Iterable[str]) -> str:
    """Format a SQL function call. A wide expression in SQL takes one JVM call, not hundreds."""
    return f"{function}({', '.join(arguments)})"


def _pivot_table() -> Column:
    distances = (f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in _PIVOTS)
    return F.expr(_sql_call("array", distances))


def _pivot_cells(max_distance: int, n_fingerprints: int) -> Column:
    """Build blocking keys (cells of the pivot space) such that near duplicates share at least one.

    Flipping a bit changes (distance to a probe - distance to the origin) for exactly one probe.
    With the probes split into bands, a near-duplicate pair therefore differs in at most
    ``max_distance`` bands. The number of bands is chosen to keep chance collisions rare.
    """
    for n_bands in range(max_distance + 1, len(_PROBES) + 1):
        probes_per_cell = len(_PROBES) * (n_bands - max_distance) / n_bands
        is_sparse = n_fingerprints * _CHANCE_AGREEMENT**probes_per_cell <= 1
        if is_sparse or math.comb(n_bands + 1, max_distance) > 64:
            break
    probe_deltas = [
        f"distances[{1 + probe}] - distances[0]" for probe in range(len(_PROBES))
    ]
    signatures = [
        _sql_call("xxhash64", [str(band), *probe_deltas[band::n_bands]])
        for band in range(n_bands)
    ]
    signature_subsets = combinations(signatures, n_bands - max_distance)
    return F.expr(
        _sql_call(
            "array", (_sql_call("xxhash64", subset) for subset in signature_subsets)
        )
    )


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Map each row to its group's canonical document, searching each distinct fingerprint once."""
    ship_library(docs.sparkSession)
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = stage(
        docs.select("doc_id", document_key().alias("key"), fingerprint)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("n")
    )
    distinct_fingerprints = stage(distinct_fingerprints)

    components = connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance)
    )
    members = distinct_fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    # Most documents are singletons. They are their own canonical document and need no lookup row.
    canonical_docs = (
        members.groupBy("component")
        .agg(F.min("leader").alias("leader"), F.sum("n").alias("n"))
        .filter("n > 1")
        .selectExpr(
            "component", "leader.doc_id AS leader_id", "leader.key AS leader_key"
        )
    )
    canonical_lookup = lookup_join(
        members.select("fingerprint", "component"), canonical_docs, ["component"]
    )
    return lookup_join(
        doc_fingerprints, canonical_lookup.drop("component"), ["fingerprint"], "left"
    ).withColumns(
        {
            "leader_id": F.nvl("leader_id", "doc_id"),
            "leader_key": F.nvl("leader_key", "key"),
        }
    )
