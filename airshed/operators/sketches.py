"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    unix_date,
)

from airshed.functions.times import date_of, elapsed_time
from airshed.operators.devices import MAX_DELAY
from airshed.operators.silver import filter_non_null_city, filter_valid_aqi

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Gives a worst-case rank error of about 0.15%. The sketch is exact for fewer rows than this.
KLL_SIZE = 2000


def estimate_aqi_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate AQI percentiles per city and day, plus a city rollup with a null ``report_date``.

    Each city's rollup merges its daily sketches, so the readings are scanned only once.
    """
    return (
        filter_valid_aqi(filter_non_null_city(silver))
        .groupBy("city", date_of("recorded_at").alias("day"))
        .agg(kll_sketch_agg_double("aqi_value", KLL_SIZE).alias("sketch"))
        .withColumn("report_date", explode(array("day", lit(None))))
        .groupBy("city", "report_date")
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .select(
            "city",
            "report_date",
            kll_sketch_get_n_double("sketch").alias("reading_count"),
            *[
                kll_sketch_get_quantile_double("sketch", lit(p / 100)).alias(f"p{p}")
                for p in percentiles
            ],
        )
    )


def estimate_active_devices(devices: DataFrame) -> DataFrame:
    """Count distinct devices per city and arrival date, and estimate the rolling 7-day count.

    The 7-day estimate unions the daily sketches, so the readings are scanned only once.
    """
    daily = (
        devices.select("city", date_of("received_at").alias("active_date"), "device_id")
        .distinct()
        .groupBy("city", "active_date")
        .agg(
            count("*").alias("devices_1d"),
            hll_sketch_agg("device_id", HLL_PRECISION).alias("sketch"),
        )
    )
    week_window = (
        Window.partitionBy("city").orderBy(unix_date("active_date")).rangeBetween(-6, 0)
    )
    weekly_estimate = hll_sketch_estimate(hll_union_agg("sketch").over(week_window))
    return daily.withColumn("devices_7d", greatest(weekly_estimate, "devices_1d")).drop(
        "sketch"
    )


def estimate_arrival_delays(
    bronze: DataFrame,
    devices: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate arrival delay percentiles, in seconds, per feed and arrival date."""

    def compute_delays(df: DataFrame, feed: str, arrival_col: str) -> DataFrame:
        return df.filter(col("recorded_at").isNotNull()).select(
            lit(feed).alias("feed"),
            date_of(arrival_col).alias("arrival_date"),
            elapsed_time("recorded_at", arrival_col).alias("delay"),
        )

    return (
        compute_delays(bronze, "station", "loaded_at")
        .union(compute_delays(devices, "device", "received_at"))
        .groupBy("feed", "arrival_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > MAX_DELAY.total_seconds()).alias("over_25h"),
            *_percentile_aggregates("delay", percentiles, rank_error),
        )
    )


def _percentile_aggregates(
    value_col: str, percentiles: Sequence[int], rank_error: float
) -> list[Column]:
    """Build percentile aggregates (``p50`` etc.) that Spark computes from one shared sketch."""
    estimates = percentile_approx(
        value_col, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
