"""Buyer segmentation by RFM clustering, as an alternative to fixed revenue quartiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillstar.plans.customers.lifetime import buyer_rfm_metrics
from tillstar.sources.scratch import materialize

POINTS_PER_TASK = 500_000
MIN_TASKS = 8
MAX_ITERATIONS = 100
# Centroids that move less than this many standard deviations have converged.
TOLERANCE = 0.002


def cluster_by_rfm(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buyers by k-means on standardised recency, log orders and log revenue.

    ``cluster_id`` starts at 1 for the cluster with the highest mean log revenue. There are
    fewer than ``k`` clusters only if there are fewer than ``k`` distinct feature vectors.
    """
    buyers = materialize(buyer_rfm_metrics(fact))
    buyer_features = buyers.withColumn("point", _standardise_features(buyers))
    points = materialize(
        buyer_features.groupBy("point").agg(F.count("*").alias("buyers"))
    )
    nearest = _nearest_centroid(_fit_centroids(points, k, seed))

    mean_spend = F.sum(col("point")[2] * col("buyers")) / F.sum("buyers")
    clusters = points.groupBy(nearest.alias("centre")).agg(
        F.round(mean_spend, 12).alias("spend")
    )
    ranked_clusters = [
        row.centre for row in clusters.orderBy(desc("spend"), "centre").head(k)
    ]
    cluster_id = array_position(lit(ranked_clusters).cast("array<long>"), nearest)
    return buyer_features.select(*buyers.columns, cluster_id.alias("cluster_id"))


def _standardise_features(buyers: DataFrame) -> Column:
    """Scale the three RFM features to mean 0 and variance 1; constant features become 0."""
    features = [
        col("recency_days").cast("double"),
        log1p("total_orders"),
        log1p(greatest("revenue", lit(0))),
    ]
    # Cast the moments to single precision to drop floating-point noise from summation order.
    moments = [array(avg(c), stddev_pop(c)).cast("array<float>") for c in features]
    return array(
        *[
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, buyers.agg(*moments).first())
        ]
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    count = points.count()
    if count <= k:
        return sorted(row.point for row in points.head(k)) or [[0.0, 0.0, 0.0]]
    # Initialisation samples by row position, so partition and sort the points deterministically.
    num_partitions = max(count // POINTS_PER_TASK, MIN_TASKS)
    partitioned = points.repartition(num_partitions, "point").sortWithinPartitions(
        "point"
    )
    vectors = partitioned.select(array_to_vector("point").alias("features"), "buyers")
    params = {"k": k, "seed": seed, "tol": TOLERANCE, "maxIter": MAX_ITERATIONS}
    model = KMeans(weightCol="buyers", **params).fit(vectors)
    if len(model.clusterCenters()) < k:
        # The default k-means|| initialisation can skip near-duplicate points; random cannot.
        model = KMeans(weightCol="buyers", initMode="random", **params).fit(vectors)
    return [centroid.round(9).tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid closest to ``point``."""
    distances = array(
        *[
            sum(
                (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
            )
            for centroid in centroids
        ]
    )
    return array_position(distances, array_min(distances))
