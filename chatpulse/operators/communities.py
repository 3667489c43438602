"""Community detection for channels with overlapping authors.

Two channels are linked if their author sets have a Jaccard similarity of at least ``1 / one_in``.
A self-join on author would be quadratic for *hubs*, the high-degree bots that post almost
everywhere, so the exact result is computed in two parts:

* Channels with the same hubs and the same author count form an *equivalence class*. All members
  have the same hub-only links, so each class is reduced to one *representative* and its links are
  counted rather than enumerated. Representatives are joined only on a hub that leaves enough
  possible overlap to reach the threshold (the prefix and position filters of Xiao et al.,
  "Efficient Similarity Joins for Near Duplicate Detection", 2008).
* Every other link requires a shared non-hub author, who appears in few channels.

Hub sets are never collected into a single row: classes are identified by sums of hub hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.graphs import connected_components
from chatpulse.operators.joins import lookup_join, materialize_with_size
from chatpulse.operators.messages import drop_echoes
from chatpulse.operators.ordering import number_rows
from chatpulse.scratch import checkpoint, stage
from chatpulse.session import get_shuffle_partitions

_EQUIVALENCE_KEY = ("authors", "hubs", "hub_digest")


def channel_communities(
    chat: DataFrame, one_in: int = 10, hub_channels: int = 64
) -> DataFrame:
    """Return each channel's author count, link count, community and community size.

    A community is identified by its minimum channel name. Hubs are authors in more than
    ``hub_channels`` channels. That threshold only shifts work between the two parts of the
    algorithm and never changes the result.
    """
    memberships = _channel_memberships(chat, hub_channels)
    is_hub = F.col("reach").isNotNull()
    hashes = [F.xxhash64(F.lit(seed), "author").cast("decimal(20)") for seed in (0, 1)]
    digest = F.concat_ws(
        ",", *(F.sum(F.when(is_hub, author_hash)) for author_hash in hashes)
    )
    profiles, profile_bytes = materialize_with_size(
        memberships.groupBy("channel").agg(
            F.count("*").alias("authors"),
            F.count_if(is_hub).alias("hubs"),
            digest.alias("hub_digest"),
        )
    )
    counts = profiles.drop("hub_digest")
    memberships = stage(
        lookup_join(memberships, counts, ["channel"], table_bytes=profile_bytes)
    )
    representatives = (
        profiles.filter(one_in * F.col("hubs") >= F.col("authors"))
        .groupBy(*_EQUIVALENCE_KEY)
        .agg(F.min("channel").alias("channel"), F.count("*").alias("twins"))
    )
    hubs = memberships.filter(is_hub)
    non_hubs = memberships.filter(~is_hub)
    hub_links = stage(_hub_only_links(hubs, representatives, one_in))
    mixed_links = stage(_mixed_author_links(non_hubs, hubs, one_in))
    channels = checkpoint(
        _count_links(profiles, representatives, hub_links, mixed_links)
    )

    representative_links = channels.select(
        F.col("delegate").alias("low"), F.col("channel").alias("high")
    )
    edges = (
        hub_links.select("low", "high")
        .unionByName(mixed_links)
        .unionByName(representative_links)
    )
    components = connected_components(edges.filter(F.col("low") < F.col("high")))
    sizes = components.groupBy(F.col("component").alias("community")).count()
    channel_components = channels.join(
        components.withColumnRenamed("node", "channel"), "channel", "left"
    )
    assignments = channel_components.withColumn(
        "community", F.coalesce("component", "channel")
    )
    return lookup_join(
        assignments, sizes, ["community"], "left", table_bytes=profile_bytes
    ).select(
        "channel",
        "authors",
        "links",
        "community",
        (F.coalesce("count", F.lit(0)) + 1).alias("community_size"),
    )


def _channel_memberships(chat: DataFrame, hub_channels: int) -> DataFrame:
    """Return distinct (channel, author) pairs, with the channel count as ``reach`` for hubs."""
    memberships = checkpoint(
        drop_echoes(chat).select("channel", "author").dropna().distinct()
    )
    degrees = memberships.groupBy("author").agg(F.count("*").alias("reach"))
    return lookup_join(
        memberships, degrees.filter(F.col("reach") > hub_channels), ["author"], "left"
    )


def _hub_only_links(
    hubs: DataFrame, representatives: DataFrame, one_in: int
) -> DataFrame:
    """Find representatives linked by hubs alone. A self-loop denotes links within a class."""
    representative_hubs = lookup_join(
        hubs, representatives.select("channel", "twins"), ["channel"]
    )
    negated_reach_df = representative_hubs.withColumn("reach", -F.col("reach"))
    ranked = number_rows(
        negated_reach_df, ["reach", "author"], by=["channel"], name="rank"
    )
    # Prefix filter: two channels' overlap is at most the rank of their rarest shared hub in either.
    prefix_hubs = ranked.filter(one_in * F.col("rank") >= F.col("authors"))
    low, high = (
        _alias_pair_side(prefix_hubs, side, shared="author") for side in ("low", "high")
    )
    candidates = (
        lookup_join(_repartition_for_join(low, "low"), high, ["author"])
        .filter(
            (F.col("low") <= F.col("high"))
            & _meets_jaccard_threshold(F.least("low_rank", "high_rank"), one_in)
        )
        .select("low", "high", "low_authors", "high_authors", "low_twins", "high_twins")
        .distinct()
    )
    links = _with_shared_hubs(candidates, hubs).filter(
        _meets_jaccard_threshold(F.col("shared_hubs"), one_in)
    )
    return links.select("low", "high", "low_twins", "high_twins")


def _mixed_author_links(non_hubs: DataFrame, hubs: DataFrame, one_in: int) -> DataFrame:
    """Find channel pairs that meet the threshold only when non-hub authors are also counted."""
    low, high = (
        _alias_pair_side(_repartition_for_join(non_hubs, "author"), side, "author")
        for side in ("low", "high")
    )
    size_filter = _meets_jaccard_threshold(
        F.least("low_authors", "high_authors"), one_in
    )
    candidates = (
        low.join(high.hint("merge"), "author")
        .filter((F.col("low") < F.col("high")) & size_filter)
        .groupBy("low", "high", "low_authors", "high_authors", "low_hubs", "high_hubs")
        .count()
        .filter(
            _meets_jaccard_threshold(
                F.col("count") + F.least("low_hubs", "high_hubs"), one_in
            )
        )
    )
    shared_hubs = F.col("shared_hubs")
    is_mixed_link = _meets_jaccard_threshold(
        shared_hubs + F.col("count"), one_in
    ) & ~_meets_jaccard_threshold(shared_hubs, one_in)
    return (
        _with_shared_hubs(candidates, hubs).filter(is_mixed_link).select("low", "high")
    )


def _with_shared_hubs(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    pairs = stage(pairs)
    low, high = (
        hubs.select(F.col("channel").alias(side), "author") for side in ("low", "high")
    )
    overlap_counts = (
        lookup_join(
            _repartition_for_join(pairs.select("low", "high"), "high"), low, ["low"]
        )
        .join(high, ["high", "author"], "left_semi")
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_hubs"))
    )
    return pairs.join(overlap_counts, ["low", "high"], "left").fillna(
        0, ["shared_hubs"]
    )


def _count_links(
    profiles: DataFrame,
    representatives: DataFrame,
    hub_links: DataFrame,
    mixed_links: DataFrame,
) -> DataFrame:
    """Return ``authors`` and ``links`` per channel, plus its ``delegate`` if it has hub-only links."""
    is_self_loop = F.col("low") == F.col("high")
    forward = hub_links.select("low", F.col("high_twins") - is_self_loop.cast("int"))
    backward = hub_links.filter(~is_self_loop).select("high", "low_twins")
    hub_link_counts = (
        forward.union(backward)
        .toDF("channel", "partners")
        .groupBy("channel")
        .agg(F.sum("partners").alias("by_hubs"))
        .join(representatives, "channel")
        .withColumnRenamed("channel", "delegate")
    )
    mixed_link_counts = (
        mixed_links.select(F.explode(F.array("low", "high")).alias("channel"))
        .groupBy("channel")
        .agg(F.count("*").alias("by_others"))
    )
    total_links = (F.col("by_hubs") + F.col("by_others")).alias("links")
    return (
        lookup_join(profiles, hub_link_counts, _EQUIVALENCE_KEY, "left")
        .join(mixed_link_counts, "channel", "left")
        .fillna(0, ["by_hubs", "by_others"])
        .select("channel", "authors", "delegate", total_links)
    )


def _repartition_for_join(df: DataFrame, key: str) -> DataFrame:
    """Repartition so that a high fan-out join runs at full parallelism, even on small input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def _alias_pair_side(channels: DataFrame, side: str, shared: str) -> DataFrame:
    """Rename ``channel`` to ``side`` and prefix all other columns except the join key ``shared``."""
    other_cols = [name for name in channels.columns if name not in ("channel", shared)]
    prefixed_names = {name: f"{side}_{name}" for name in other_cols}
    return channels.withColumnsRenamed({"channel": side, **prefixed_names})


def _meets_jaccard_threshold(shared: Column, one_in: int) -> Column:
    """Check ``one_in * shared >= union``, where ``union = low_authors + high_authors - shared``."""
    return (one_in + 1) * shared >= F.col("low_authors") + F.col("high_authors")
