"""Cluster warehouses by the shape of their daily temperature cycle."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import hour_of_day
from depotwatch.functions.status import is_from_sensor
from depotwatch.operators.readings import filter_plausible_readings
from depotwatch.scratch import cached, materialize
from depotwatch.sources.tables import READINGS

_PROFILES_PER_TASK = 20_000


def build_daily_profiles(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a mean-centred 24-hour temperature profile for each warehouse with readings at every hour of the day."""
    means = F.transform(
        F.sort_array(F.collect_list(F.struct("of_day", "mean"))),
        lambda hour: hour["mean"],
    )
    return (
        filter_plausible_readings(readings)
        .filter(is_from_sensor(rules.temperature))
        .groupBy("warehouse_id", hour_of_day("event_time").alias("of_day"))
        .agg(F.avg("reading").alias("mean"))
        .groupBy("warehouse_id")
        .agg(means.alias("means"))
        .filter(F.size("means") == 24)
        .withColumn(
            "level", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x) / 24
        )
        .select(
            "warehouse_id",
            F.transform("means", lambda mean: mean - F.col("level")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, starts: int = 5
) -> DataFrame:
    """Return each warehouse's cluster and its distance from that cluster's centroid.

    K-means runs to convergence from several seeded ``starts`` and the lowest-cost model is kept. Its sampling depends
    on partitioning and row order, so rows are partitioned and sorted by warehouse ID to make results reproducible.
    """
    profiles = materialize(profiles)
    num_profiles = profiles.count()
    centroids = (
        _fit_best_centroids(profiles, num_profiles, num_clusters, starts)
        if num_profiles
        else [[0.0]]
    )
    candidates = [
        F.struct(
            _euclidean_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    assigned = profiles.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assigned.select("warehouse_id", "nearest.cluster_id", "nearest.distance")


def _fit_best_centroids(
    profiles: DataFrame, num_profiles: int, num_clusters: int, starts: int
) -> list[list[float]]:
    num_partitions = math.ceil(num_profiles / _PROFILES_PER_TASK)
    partitioned = profiles.repartition(
        num_partitions, "warehouse_id"
    ).sortWithinPartitions("warehouse_id")
    with cached(
        partitioned.select(array_to_vector("profile").alias("features"))
    ) as training:
        kmeans = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=500, tol=1e-9)
        models = [kmeans.setSeed(seed).fit(training) for seed in range(starts)]
    # Round costs to ignore floating-point differences from summation order. Ties go to the first seed.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _euclidean_distance(centroid: list[float]) -> Column:
    squared_diffs = F.zip_with(
        "profile", F.lit(centroid), lambda x, y: (x - y) * (x - y)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster warehouses into four groups by the shape of their daily temperature cycle."""
    return cluster_profiles(build_daily_profiles(READINGS.read(spark, data_dir), rules))
