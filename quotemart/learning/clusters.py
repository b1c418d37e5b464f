"""K-means clustering of tickers by return, volatility and beta."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    transform,
    when,
    zip_with,
)

from quotemart.sources.scratch import materialize

FEATURES = ("annual_return", "annual_volatility", "beta")

_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 100_000

Centroids = Sequence[Sequence[float]]


def cluster_by_risk(risk_profiles: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Assign each ticker with a non-null beta to a k-means cluster of the scaled features.

    Clusters are numbered from 1 by ascending mean volatility. No cluster is empty, so there are
    fewer than ``k`` only if there are fewer than ``k`` distinct points.
    """
    profiles = materialize(
        risk_profiles.where(isnotnull("beta")).select("ticker", *FEATURES),
        "risk-profiles",
    )
    stddev_exprs = (
        when(F.min(name) < F.max(name), stddev_samp(name)) for name in FEATURES
    )
    num_points, *stddevs = profiles.agg(count("*"), *stddev_exprs).first()
    # Round away floating-point noise from the summation order, which varies between runs.
    scaled_features = (
        F.round(col(name) / stddev, 9) if stddev else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    )
    points = profiles.withColumn("point", array(*scaled_features))

    centroids = sorted(
        row.point for row in points.select("point").distinct().take(k + 1)
    )
    if len(centroids) > k:
        centroids = _fill_empty_clusters(
            points, _fit_kmeans(points, num_points, k, seed), k
        )
    if not centroids:
        return profiles.withColumn("cluster", lit(1))

    assigned = points.withColumn("centre", _nearest_centroid(centroids)["number"])
    volatility = (
        assigned.groupBy("centre").agg(avg("annual_volatility").alias("mean")).collect()
    )
    order = [
        row.centre for row in sorted(volatility, key=lambda row: (row.mean, row.centre))
    ]
    cluster_id = array_position(lit(order), col("centre")).cast("int")
    return assigned.select(*profiles.columns, cluster_id.alias("cluster"))


def _fit_kmeans(points: DataFrame, num_points: int, k: int, seed: int) -> Centroids:
    """Fit k-means. Sampling depends on row layout, so partition and sort deterministically."""
    num_partitions = _MIN_PARTITIONS + num_points // _POINTS_PER_PARTITION
    partitioned = points.repartition(num_partitions, "ticker").sortWithinPartitions(
        "ticker"
    )
    vectors = partitioned.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=200).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _fill_empty_clusters(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Reseed each empty cluster at the farthest point, and iterate until the centroids converge.

    MLlib's k-means can return fewer than ``k`` non-empty clusters when most points coincide.
    Usually this is a no-op.
    """
    means = _compute_centroids(points, centroids)
    if len(means) == k:
        return centroids
    while len(means) < k or means != centroids:
        centroids = means
        if len(centroids) < k:
            distance_and_point = struct(
                _nearest_centroid(centroids)["distance"], "point"
            )
            centroids = [
                *centroids,
                points.agg(F.max(distance_and_point)["point"]).first()[0],
            ]
        means = _compute_centroids(points, centroids)
    return centroids


def _compute_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    mean = array(*(F.round(avg(col("point")[i]), 12) for i in range(len(FEATURES))))
    means = points.groupBy(_nearest_centroid(centroids)["number"]).agg(
        mean.alias("mean")
    )
    return sorted(row.mean for row in means.collect())


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the squared ``distance`` to a row's nearest centroid and its index (``number``)."""

    def distance_to(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.alias("number"))

    return array_min(
        transform(lit([list(centroid) for centroid in centroids]), distance_to)
    )
