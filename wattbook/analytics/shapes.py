"""K-means clustering of nodes by their daily day-ahead price profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    var_pop,
    zip_with,
)

from wattbook.feeds import DAM, NODE_KEYS
from wattbook.functions.prices import mean_price
from wattbook.operators.series import max_per_hour, filter_by_curves
from wattbook.scratch import materialize, materialize_with_metrics

_HOURS_PER_DAY = 24
_MAX_FIT_ATTEMPTS = 8
_VARIANCE_RATIO_THRESHOLD = 0.5


def compute_daily_profiles(prices: DataFrame) -> DataFrame:
    """Compute each node's 24 hour-of-day mean prices, standardised to zero mean and unit variance.

    Nodes with a missing hour of day or a constant profile are excluded.
    """
    hourly_means = (
        max_per_hour(filter_by_curves(prices, [DAM.name]))
        .groupBy(*NODE_KEYS, F.hour("hour_start").alias("hour"))
        .agg(mean_price(col("price")).alias("price"))
    )
    node_stats = hourly_means.groupBy(*NODE_KEYS).agg(
        sort_array(collect_list(struct("hour", "price")))["price"].alias("prices"),
        avg("price").alias("mean"),
        stddev_pop("price").alias("deviation"),
    )
    has_variance = array_min("prices") < array_max("prices")
    has_valid_profile = has_variance & (F.size("prices") == _HOURS_PER_DAY)
    profile = transform(
        "prices", lambda price: (price - col("mean")) / col("deviation")
    )
    return node_stats.filter(has_valid_profile).select(
        *NODE_KEYS, profile.alias("profile")
    )


def _fit_kmeans(
    features: DataFrame, n_clusters: int, total_sum_of_squares: float
) -> KMeansModel:
    """Return the best k-means restart, stopping once no cluster is empty and half the variance is explained."""

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        summary = model.summary
        return (
            n_clusters - sum(size > 0 for size in summary.clusterSizes),
            summary.trainingCost,
        )

    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        models.append(
            KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
                features
            )
        )
        n_empty_clusters, cost = evaluate_model(models[-1])
        if (
            not n_empty_clusters
            and cost <= _VARIANCE_RATIO_THRESHOLD * total_sum_of_squares
        ):
            break
    return min(models, key=evaluate_model)


def cluster_daily_profiles(prices: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster `compute_daily_profiles` and return each node's ``cluster`` and centroid ``distance``."""
    hour_cols = [col("profile")[hour] for hour in range(_HOURS_PER_DAY)]
    profiles, metrics = materialize_with_metrics(
        compute_daily_profiles(prices),
        count=count("*"),
        variance=sum(map(var_pop, hour_cols)),
    )
    if not metrics["count"]:
        return profiles.select(
            *NODE_KEYS, lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    features = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_kmeans(features, n_clusters, metrics["count"] * metrics["variance"])
    assignments = materialize(model.transform(features).drop("features"))
    centroids = assignments.groupBy("cluster").agg(
        array(*map(avg, hour_cols)).alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda value, centre: (value - centre) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "cluster").select(
        *NODE_KEYS, "cluster", distance.alias("distance")
    )
