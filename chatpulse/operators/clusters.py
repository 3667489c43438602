"""K-means clustering of channels by sentiment distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.draws import DEFAULT_SEED
from chatpulse.functions.labels import LABELS
from chatpulse.operators.voting import tally_sentiment
from chatpulse.scratch import checkpoint

_SHARE_COLUMNS = [f"{label}_share" for label in LABELS]

Point = list[float]


def cluster_by_sentiment(
    labelled: DataFrame, clusters: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each channel's label shares and assign a ``cluster_no`` by k-means over them.

    No cluster is empty. Fewer than ``clusters`` are returned only if there are fewer distinct
    sentiment distributions.
    """
    label_counts = tally_sentiment(
        labelled.filter(F.col("content").isNotNull()), "channel"
    )
    shares = {
        name: F.col(label) / F.col("messages")
        for label, name in zip(LABELS, _SHARE_COLUMNS)
    }
    channels = checkpoint(
        label_counts.withColumns(shares).select("channel", *_SHARE_COLUMNS)
    )
    points = checkpoint(channels.groupBy(*_SHARE_COLUMNS).count())

    centroids = [
        list(point) for point in points.select(*_SHARE_COLUMNS).take(clusters + 1)
    ]
    if not centroids:
        return channels.withColumn("cluster_no", F.lit(0))
    if len(centroids) > clusters:
        features = points.withColumn(
            "features", array_to_vector(F.array(*_SHARE_COLUMNS))
        )
        model = KMeans(k=clusters, seed=seed, weightCol="count", maxIter=100).fit(
            features
        )
        fitted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids = reseed_empty_clusters(points, fitted_centroids, clusters)
    return channels.withColumn("cluster_no", _nearest_centroid(centroids)["cluster_no"])


def reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], clusters: int
) -> list[Point]:
    """Reseed empty clusters one at a time with the point farthest from its nearest centroid."""
    while True:
        farthest_per_cluster = (
            points.select(
                _nearest_centroid(centroids).alias("nearest"),
                F.array(*_SHARE_COLUMNS).alias("point"),
            )
            .groupBy("nearest.cluster_no")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("worst"))
            .collect()
        )
        if len(farthest_per_cluster) == clusters:
            return centroids
        farthest = max(row.worst for row in farthest_per_cluster)
        centroids = [
            centroids[row.cluster_no] for row in sorted(farthest_per_cluster)
        ] + [farthest.point]


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_SHARE_COLUMNS, centroid)
            ).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))
