"""Shared helpers for the six-hour forecasts: city eligibility and prediction timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from airshed.functions.times import HOUR, shifted
from airshed.operators.dashboard import MIN_FORECAST_READINGS
from airshed.operators.joins import lookup_join
from airshed.operators.silver import filter_non_null_city

HORIZON_HOURS = 6
MIN_READINGS_TO_FIT = 3

# Standard normal critical value for a two-sided 80% interval.
Z_SCORE_80 = 1.2816


def to_time_series(recent_df: DataFrame) -> DataFrame:
    """Return each city's readings as a time series with timestamp ``ds`` and nullable AQI ``y``."""
    return filter_non_null_city(recent_df).select(
        "city", col("recorded_at").alias("ds"), col("aqi_value").alias("y")
    )


def summarize_by_city(series_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate :func:`to_time_series` output to one row per city, including any ``extra_aggs``.

    ``fit_from`` and ``fit_to`` span the readings with a non-null AQI. ``obstacle`` is the reason a
    city cannot be fitted, or null if it can.
    """
    valid_ds = when(col("y").isNotNull(), col("ds"))
    skip_reason = (
        when(count("*") < MIN_FORECAST_READINGS, "too_few_readings")
        .when(count("y") < MIN_READINGS_TO_FIT, "too_few_indexed")
        .when(F.min(valid_ds) == F.max(valid_ds), "single_instant")
    )
    return series_df.groupBy("city").agg(
        skip_reason.alias("obstacle"),
        F.max("ds").alias("last_seen"),
        F.min(valid_ds).alias("fit_from"),
        F.max(valid_ds).alias("fit_to"),
        *extra_aggs,
    )


def filter_fittable_cities(summaries_df: DataFrame) -> DataFrame:
    """Keep the cities that have enough data to fit a model."""
    return summaries_df.filter(col("obstacle").isNull())


def build_prediction_frame(
    series_df: DataFrame, cities_df: DataFrame, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Return each city's distinct past timestamps plus ``horizon`` hourly steps after the last.

    Each row includes its city's columns from ``cities_df``.
    """
    past_df = lookup_join(series_df.select("city", "ds").distinct(), cities_df, "city")
    future_timestamps = array(
        *[shifted("last_seen", HOUR * (n + 1)) for n in range(horizon)]
    )
    future_df = cities_df.withColumn("ds", explode(future_timestamps))
    return past_df.unionByName(future_df).withColumn(
        "is_future", col("ds") > col("last_seen")
    )


def with_prediction_interval(
    df: DataFrame, estimate: Column, margin: Column
) -> DataFrame:
    """Select the forecast output columns, with bounds at ``estimate`` plus or minus ``margin``."""
    return df.withColumns({"yhat": estimate, "margin": margin}).select(
        "city",
        "ds",
        "is_future",
        "yhat",
        (col("yhat") - col("margin")).alias("yhat_lower"),
        (col("yhat") + col("margin")).alias("yhat_upper"),
    )
