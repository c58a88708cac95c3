"""K-means customer clusters, for comparison with the rule-based segments."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, greatest, lit, log1p

from repeatbuyer.analytics.rfm import SEGMENTS
from repeatbuyer.models.layout import repartition_deterministically
from repeatbuyer.models.linear import Scaler
from repeatbuyer.settings import DEFAULTS, Settings

# Clustering has converged once at most this fraction of customers is closer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.005

_FEATURE_COLUMNS = ("log_recency", "log_frequency", "log_monetary")
_MEAN_DECIMALS = 12
_DISTANCE_TOLERANCE = 1e-10


def rfm_clusters(
    segments: DataFrame, settings: Settings = DEFAULTS, n_clusters: int = len(SEGMENTS)
) -> DataFrame:
    """Cluster customers with non-null recency on standardised log recency, frequency and spend.

    Clusters are numbered from 1 by descending mean spend, and ``distance`` is measured to the
    cluster mean. There are fewer than ``n_clusters`` only if there are fewer distinct points.
    """
    metrics = (greatest("recency_days", lit(0)), col("frequency"), col("monetary"))
    log_features = segments.filter("recency_days IS NOT NULL").select(
        "customer_id",
        "segment",
        "monetary",
        *(log1p(metric).alias(name) for metric, name in zip(metrics, _FEATURE_COLUMNS)),
    )
    scaler = Scaler.fit(log_features, _FEATURE_COLUMNS)
    points = repartition_deterministically(
        log_features.withColumns(scaler.standardised()), scaler.rows
    )

    centroids = [[0.0] * len(_FEATURE_COLUMNS)]
    if scaler.rows > n_clusters:
        vectors = points.select(
            array_to_vector(array(*_FEATURE_COLUMNS)).alias("features")
        )
        model = KMeans(k=n_clusters, seed=settings.seed, maxIter=100, tol=0.005).fit(
            vectors
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    refined = _refine_clusters(points, centroids, n_clusters)
    return refined.select("customer_id", "segment", "cluster_number", "distance")


def _refine_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]], n_clusters: int
) -> DataFrame:
    """Assign points, running more Lloyd iterations if MLlib stopped early or left a cluster empty.

    An empty cluster is reseeded at the point farthest from its cluster mean. Each iteration lowers
    the sum of squared distances, so the loop terminates; usually the first assignment is accepted.
    """
    mean_point = array(
        *(F.round(avg(name), _MEAN_DECIMALS) for name in _FEATURE_COLUMNS)
    )
    while True:
        assigned = points.withColumn("to_centres", _distances(centroids)).withColumn(
            "centre", F.expr("array_position(to_centres, array_min(to_centres))")
        )
        cluster_stats = assigned.groupBy("centre").agg(
            mean_point.alias("mean"), avg("monetary").alias("spend")
        )
        ranked = sorted(
            cluster_stats.collect(), key=lambda cluster: (-cluster.spend, cluster.mean)
        )
        means = [cluster.mean for cluster in ranked]
        ranking = lit([cluster.centre for cluster in ranked]).cast("array<bigint>")
        numbered = assigned.withColumns(
            {
                "cluster_number": array_position(ranking, col("centre")),
                "to_means": _distances(means),
            }
        ).withColumn("distance", F.expr("element_at(to_means, int(cluster_number))"))
        if not ranked:
            return numbered

        misassigned_fraction, (max_distance, *farthest_point) = numbered.agg(
            F.expr(f"avg(int(array_min(to_means) < distance - {_DISTANCE_TOLERANCE}))"),
            F.max(array("distance", *_FEATURE_COLUMNS)),
        ).first()
        if len(means) < n_clusters and max_distance > _DISTANCE_TOLERANCE:
            centroids = [*means, farthest_point]
        elif misassigned_fraction > MAX_MISASSIGNED_FRACTION:
            centroids = means
        else:
            return numbered


def _distances(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the Euclidean distances from a row's features to each centroid."""
    squared_distances = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return array(*(F.expr(f"sqrt({expr})") for expr in squared_distances)).cast(
        "array<double>"
    )
