"""Cluster cities by their daily pollution profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airshed.functions.times import hour_of
from airshed.operators.silver import filter_non_null_city, filter_valid_aqi
from airshed.sources.scratch import materialize

HOURS = 24
CITIES_PER_TASK = 50_000
MIN_TASKS = 8
SEEDS = range(20)


def build_daily_profiles(silver_df: DataFrame) -> DataFrame:
    """Build each city's ``profile`` of mean PM2.5 by UTC hour of day, normalised to a mean of 1."""
    hourly_means = array_sort(collect_list(struct("hour", "pm25")))["pm25"]
    return (
        filter_valid_aqi(filter_non_null_city(silver_df))
        .groupBy("city", hour_of("recorded_at").alias("hour"))
        .agg(avg("pm25").alias("pm25"))
        .groupBy("city")
        .agg(hourly_means.alias("means"), avg("pm25").alias("level"))
        .filter((F.size("means") == HOURS) & (col("level") > 0))
        # Round off floating-point noise from summation order so that identical profiles compare equal.
        .select("city", transform("means", lambda m: F.round(m / col("level"), 10)))
        .toDF("city", "profile")
    )


def cluster_profiles(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each city's k-means ``cluster`` and Euclidean ``distance`` to the cluster centroid."""
    clustered_df = _assign_clusters(materialize(profiles_df), num_clusters)
    centroid = array(*[avg(col("profile")[hour]) for hour in range(HOURS)])
    centroids_df = clustered_df.groupBy("cluster").agg(centroid.alias("centre"))
    diffs = zip_with("profile", "centre", lambda value, mean: value - mean)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    # Safe to broadcast: there is one centroid per cluster regardless of data volume.
    joined_df = clustered_df.join(broadcast(centroids_df), "cluster")
    return joined_df.select("city", "cluster", distance.alias("distance"))


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    num_cities, num_distinct_profiles = profiles_df.agg(
        count("*"), count_distinct("profile")
    ).first()
    k = min(num_clusters, num_distinct_profiles)
    if k < 2:
        return profiles_df.withColumn("cluster", lit(0))
    # K-means initialisation samples per partition, so fix partitioning and order for reproducibility.
    features_df = (
        profiles_df.repartition(max(MIN_TASKS, num_cities // CITIES_PER_TASK), "city")
        .sortWithinPartitions("city")
        .withColumn("features", array_to_vector("profile"))
    )
    for seed in SEEDS:
        kmeans = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-5, predictionCol="cluster")
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"no start led to {k} occupied clusters")
