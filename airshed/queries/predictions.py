"""Forecast and model queries. Trained models are scored on the last days before ``as_of``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.functions.times import DAY, HOUR, timestamp_literal
from airshed.models import (
    anomalies,
    bias,
    daily_cycle,
    linear,
    page,
    piecewise,
    profiles,
    ratios,
    surface,
    warning,
)
from airshed.models.history import HORIZON_HOURS
from airshed.operators.silver import by_monitor_and_day, filter_by_city
from airshed.queries import inputs
from airshed.queries.inputs import AS_OF
from airshed.queries.monitors import device_station_pairs, pm25_pm10_pairs
from airshed.sources.scratch import materialize


def forecast_city_aqi(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, city: str | None = None
) -> DataFrame:
    """Forecast each city's AQI six hours ahead from a piecewise trend, with an 80% interval."""
    return piecewise.forecast(
        _read_recent_for_city(spark, data_dir, as_of, city)
    ).predictions


def forecast_linear(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, city: str | None = None
) -> DataFrame:
    """Forecast each city's AQI six hours ahead from a linear trend, with an 80% interval."""
    return linear.forecast(_read_recent_for_city(spark, data_dir, as_of, city), as_of)


def forecast_page(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    city: str | None = "Lahore",
) -> DataFrame:
    """Return a city's readings with its six-hour forecast and interval, or the skip reason."""
    return page.build_forecast_page(
        inputs.read_recent_silver(spark, data_dir, as_of), city
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast against a flat baseline, with errors per city and horizon."""
    return linear.backtest(inputs.silver(spark, data_dir))


def forecast_daily_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily-cycle forecasts issued every six hours over the last two days, with actuals."""
    origins = [as_of - HOUR * hours for hours in range(48, 0, -HORIZON_HOURS)]
    return daily_cycle.forecast(inputs.silver(spark, data_dir), origins)


def critical_warning_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train and save the critical warning model, then score the held-out last three days."""
    cutoff = as_of - 3 * DAY
    warehouse = inputs.create_temp_warehouse(spark)
    examples = materialize(
        warning.build_training_examples(inputs.silver(spark, data_dir))
    )
    warning.WarningModel.fit(examples, before=cutoff).save(warehouse)
    is_holdout = (col("hour_start") >= timestamp_literal(cutoff)) & col(
        "critical"
    ).isNotNull()
    return warning.WarningModel.load(warehouse).score(examples.filter(is_holdout))


def calibrate_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Calibrate the last day's device readings using stored gains fitted on earlier data."""
    cutoff = as_of - DAY
    joined_df = device_station_pairs(spark, data_dir)
    pairs = materialize(
        joined_df.select("device_id", "recorded_at", "device_pm25", "station_pm25")
    )
    gains = inputs.create_temp_warehouse(spark).store(
        "device_gains", ratios.fit_gains(pairs, cutoff)
    )
    return ratios.calibrate(
        pairs.filter(col("recorded_at") >= timestamp_literal(cutoff)), gains.read()
    )


def estimate_pm25_from_pm10(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate PM2.5 from each PM10 reading, using ratios fitted before the last three days."""
    pm_pairs = materialize(pm25_pm10_pairs(spark, data_dir).drop("fine_share"))
    fine_shares = materialize(ratios.fit_fine_shares(pm_pairs, before=as_of - 3 * DAY))
    return ratios.estimate_pm25(pm_pairs, fine_shares)


def device_bias_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's bias relative to the other devices in its city."""
    return bias.estimate_bias_factors(inputs.read_devices(spark, data_dir))


def city_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by the shape of their daily pollution profile."""
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(inputs.silver(spark, data_dir))
    )


def pollution_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly PM2.5 with an 80% interval for grid cells at and between monitors."""
    return surface.estimate_pollution_surface(inputs.silver(spark, data_dir))


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, drift, noise, other fault metrics and a maintenance score per device-day."""
    return anomalies.compute_anomaly_scores(
        inputs.silver(spark, data_dir, layout=by_monitor_and_day)
    )


def _read_recent_for_city(
    spark: SparkSession, data_dir: str, as_of: datetime, city: str | None
) -> DataFrame:
    recent_df = inputs.read_recent_silver(spark, data_dir, as_of)
    return recent_df if city is None else filter_by_city(recent_df, city)
