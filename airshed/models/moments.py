"""Least-squares regression from mergeable summary statistics, so readings are scanned only once.

Each summary stores central moments, which are numerically stable even for tightly clustered
readings. Time is measured in hours from the summary's ``origin``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_sxx, regr_sxy, try_divide

from airshed.functions.times import HOUR, elapsed_time, floor_time
from airshed.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema

MOMENTS_SCHEMA = build_schema(
    city=STRING,
    origin=TIMESTAMP,
    reading_count=BIGINT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    mean_x=DOUBLE,
    mean_y=DOUBLE,
    sxx=DOUBLE,
    sxy=DOUBLE,
)


def compute_hourly_moments(readings_df: DataFrame) -> DataFrame:
    """Compute regression moments per city and hour. Expects readings with a non-null AQI."""
    x, y = col("x"), col("aqi_value")
    return (
        readings_df.withColumn("origin", floor_time("recorded_at", HOUR))
        .withColumn("x", elapsed_time("origin", "recorded_at", HOUR))
        .groupBy("city", "origin")
        .agg(
            count("*").alias("reading_count"),
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            regr_sxx(y, x).alias("sxx"),
            regr_sxy(y, x).alias("sxy"),
        )
    )


def shift_origin(moments_df: DataFrame, origin_col: str) -> DataFrame:
    """Shift each summary's time origin to the timestamp in ``origin_col``."""
    mean_x = col("mean_x") - elapsed_time("origin", origin_col, HOUR)
    return moments_df.withColumns({"mean_x": mean_x, "origin": col(origin_col)})


def merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge summaries into one row per city and origin. Each group is expected to be small."""
    n = col("reading_count")
    window = Window.partitionBy("city", "origin")
    pooled_means = {
        name: F.sum(n * col(f"mean_{name}")).over(window) / F.sum(n).over(window)
        for name in ("x", "y")
    }
    dx = col("mean_x") - col("x")
    dy = col("mean_y") - col("y")
    return (
        moments_df.withColumns(pooled_means)
        .groupBy("city", "origin")
        .agg(
            F.sum(n).alias("reading_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("x").alias("mean_x"),
            F.max("y").alias("mean_y"),
            F.sum(col("sxx") + n * dx * dx).alias("sxx"),
            F.sum(col("sxy") + n * dx * dy).alias("sxy"),
        )
    )


def predict_at(hours: float) -> Column:
    """Evaluate a summary's regression line at ``hours`` after its origin."""
    return col("mean_y") + try_divide("sxy", "sxx") * (hours - col("mean_x"))
