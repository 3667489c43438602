"""Graph algorithms that need a logarithmic number of iterations, even on long paths."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.joins import lookup_join, materialize_with_size, total_bytes
from chatpulse.scratch import stage_with_metrics


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    A node whose parent is not in the input is a root. Nodes in or below a cycle have no root and
    are excluded. Uses pointer jumping: each iteration moves a node's pointer to its ancestor's
    ancestor, doubling the distance covered.
    """
    parents = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    is_root = F.col("known").isNull()
    paths = lookup_join(
        nodes.select("node", "parent"), parents, ["parent"], "left"
    ).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
        is_root.alias("just_arrived"),
    )
    while True:
        paths, metrics = stage_with_metrics(
            paths,
            size=total_bytes(paths),
            walking=F.count_if(~F.col("arrived")),
            just_arrived=F.count_if("just_arrived"),
        )
        # Depths are contiguous, so if an iteration resolves no new nodes, only cycles remain.
        if not metrics["walking"] or not metrics["just_arrived"]:
            return paths.filter("arrived").select(
                "node", F.col("ancestor").alias("root"), "depth"
            )
        paths = _jump_pointers(paths, metrics["size"])


def _jump_pointers(paths: DataFrame, size: int) -> DataFrame:
    next_hops = paths.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("depth").alias("next_depth"),
        F.col("arrived").alias("arrives"),
    )
    unresolved = paths.filter(~F.col("arrived"))
    advanced = lookup_join(
        unresolved, next_hops, ["ancestor"], table_bytes=size
    ).select(
        "node",
        F.col("next_ancestor").alias("ancestor"),
        (F.col("depth") + F.col("next_depth")).alias("depth"),
        F.col("arrives").alias("arrived"),
        F.col("arrives").alias("just_arrived"),
    )
    return (
        paths.filter("arrived")
        .withColumn("just_arrived", F.lit(False))
        .unionByName(advanced)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given edges ``low`` < ``high``.

    The minimum node itself is omitted. Implements the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    increases.
    """
    edges, size = materialize_with_size(edges)
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired = (
            next(steps)(edges, size)
            .groupBy("low", "high")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = stage_with_metrics(
            rewired, size=total_bytes(rewired), moved=F.count_if("moved")
        )
        size = metrics["size"]
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left", table_bytes=size).select(
        F.coalesce("least", "low").alias("low"),
        "high",
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_moved = F.col("low") != F.col("least")
    return lookup_join(
        edges, _min_neighbours(edges), ["high"], table_bytes=size
    ).select(
        F.col("least").alias("low"),
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        is_moved.alias("moved"),
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each ``high`` node.

    The result is a subset of ``edges``, so the size of ``edges`` is an upper bound on its size.
    """
    return edges.groupBy("high").agg(F.min("low").alias("least"))
