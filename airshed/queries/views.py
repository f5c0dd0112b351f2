"""Dashboard views computed on demand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import dashboard
from airshed.queries import inputs
from airshed.queries.inputs import AS_OF


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard KPIs and their display labels."""
    return dashboard.compute_kpis(inputs.gold(spark, data_dir))


def critical_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-days whose dominant health risk is critical."""
    critical_days = inputs.gold(spark, data_dir).filter(dashboard.is_critical_day())
    return critical_days.select(
        "city", "report_date", "avg_aqi", "max_aqi", "avg_pm25", "reading_count"
    )


def aqi_trend_10min(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each city's mean AQI per ten-minute bucket over the last six hours."""
    return dashboard.compute_aqi_trend(
        inputs.read_recent_silver(spark, data_dir, as_of)
    )


def alert_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 20 latest readings with their health risk colour."""
    return dashboard.alert_feed(inputs.read_recent_silver(spark, data_dir, as_of))


def latest_per_city(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the full latest record for each city within the last six hours."""
    recent_df = inputs.read_recent_silver(spark, data_dir, as_of, copies_matter=False)
    return dashboard.get_latest_per_city(recent_df)


def map_markers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the live map markers with position, colour, popup and tooltip."""
    recent_df = inputs.read_recent_silver(spark, data_dir, as_of, copies_matter=False)
    return dashboard.map_markers(recent_df)


def forecast_readiness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each recently active city has enough readings for a forecast."""
    return dashboard.compute_forecast_readiness(
        inputs.read_recent_silver(spark, data_dir, as_of)
    )


def city_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    city: str | None = "Lahore",
) -> DataFrame:
    """Return one city's recent AQI time series in chronological order."""
    return dashboard.city_series(
        inputs.read_recent_silver(spark, data_dir, as_of), city
    )
