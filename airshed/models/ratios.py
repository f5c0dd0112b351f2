"""Per-monitor scale factors for calibrating devices and estimating PM2.5 from PM10.

Each factor is a median of ratios, which is robust to spikes and stuck values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from airshed.functions.numbers import finite_or_null
from airshed.functions.times import timestamp_literal
from airshed.models.quantiles import log_bucket_quantile
from airshed.operators.joins import lookup_join

MIN_CALIBRATION_PAIRS = 10
MIN_SHARE_PAIRS = 3

# Fallback PM2.5/PM10 ratio, used when no station has measured both.
DEFAULT_FINE_SHARE = 0.5


def fit_gains(pairs_df: DataFrame, before: datetime) -> DataFrame:
    """Fit each device's calibration ``gain`` against its station, using pairs prior to ``before``."""
    gain = _median_ratio("station_pm25", "device_pm25")
    return (
        pairs_df.filter(col("recorded_at") < timestamp_literal(before))
        .groupBy("device_id")
        .agg(count("*").alias("training_pairs"), coalesce(gain, lit(1.0)).alias("gain"))
        .filter(col("training_pairs") >= MIN_CALIBRATION_PAIRS)
    )


def calibrate(
    readings_df: DataFrame, gains_df: DataFrame, pm25_col: str = "device_pm25"
) -> DataFrame:
    """Return readings from devices that have a gain, with ``calibrated_pm25`` added."""
    calibrated_pm25 = _safe_scale(pm25_col, col("gain")).alias("calibrated_pm25")
    return lookup_join(readings_df, gains_df, "device_id").select(
        *readings_df.columns, calibrated_pm25
    )


def fit_fine_shares(readings_df: DataFrame, before: datetime) -> DataFrame:
    """Fit each station's median PM2.5/PM10 ratio, ``usual_share``, using pairs prior to ``before``."""
    return (
        readings_df.filter(col("recorded_at") < timestamp_literal(before))
        .filter((col("pm25") > 0) & (col("pm10") > 0))
        .groupBy("location_id")
        .agg(
            count("*").alias("pairs"),
            _median_ratio("pm25", "pm10").alias("usual_share"),
        )
        .filter(col("pairs") >= MIN_SHARE_PAIRS)
    )


def estimate_pm25(readings_df: DataFrame, ratios_df: DataFrame) -> DataFrame:
    """Estimate PM2.5 for every row with PM10. Stations without a ratio use the network median."""
    network_ratio = ratios_df.agg(log_bucket_quantile(col("usual_share"))).scalar()
    ratio = coalesce("usual_share", network_ratio, lit(DEFAULT_FINE_SHARE))
    pm10_df = readings_df.filter(col("pm10").isNotNull())
    return (
        lookup_join(pm10_df, ratios_df, "location_id", "left")
        .withColumn("share", ratio)
        .withColumn("estimated_pm25", _safe_scale("pm10", col("share")))
        .select("location_id", "recorded_at", "pm10", "pm25", "estimated_pm25")
    )


def _median_ratio(numerator_col: str, denominator_col: str) -> Column:
    both_positive = (col(numerator_col) > 0) & (col(denominator_col) > 0)
    return log_bucket_quantile(
        when(both_positive, try_divide(numerator_col, denominator_col))
    )


def _safe_scale(value_col: str, factor: Column) -> Column:
    """Multiply a column by ``factor``, falling back to the original value on overflow."""
    return coalesce(finite_or_null(col(value_col) * factor), value_col)
