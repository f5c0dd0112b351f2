"""Individual dashboard metrics, columns and lists, for front ends with custom layouts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.functions import aqi
from airshed.functions.times import floor_time
from airshed.models import history
from airshed.operators import dashboard
from airshed.operators.silver import filter_non_null_city
from airshed.queries import inputs
from airshed.queries.inputs import AS_OF
from airshed.queries.monitors import classify_readings
from airshed.queries.views import dashboard_kpis

_READING_KEYS = ("device_id", "recorded_at")
_CITY_DAY_KEYS = ("city", "report_date")


def aqi_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI for each device reading."""
    return classify_readings(spark, data_dir).select(
        *_READING_KEYS, "pm25", "aqi_value"
    )


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI category for each device reading."""
    return classify_readings(spark, data_dir).select(*_READING_KEYS, "pm25", "category")


def health_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health risk for each device reading."""
    return classify_readings(spark, data_dir).select(
        *_READING_KEYS, "category", "health_risk"
    )


def risk_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert feed colour for each device reading."""
    color = aqi.risk_color("health_risk").alias("risk_color")
    return classify_readings(spark, data_dir).select(
        *_READING_KEYS, "health_risk", color
    )


def aqi_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map colour for each device reading."""
    color = aqi.aqi_color("aqi_value").alias("color")
    return classify_readings(spark, data_dir).select(*_READING_KEYS, "aqi_value", color)


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend time bucket for each device reading."""
    bucket = floor_time("recorded_at", dashboard.TREND_BUCKET).alias("time_bucket")
    return inputs.read_devices(spark, data_dir).select(*_READING_KEYS, bucket)


def dominant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent known health risk for each city-day."""
    return inputs.gold(spark, data_dir).select(*_CITY_DAY_KEYS, "dominant_risk")


def livability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the livability score for each city-day."""
    return inputs.gold(spark, data_dir).select(
        *_CITY_DAY_KEYS, "avg_aqi", "livability_score"
    )


def health_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health advisory for each city-day."""
    return inputs.gold(spark, data_dir).select(
        *_CITY_DAY_KEYS, "dominant_risk", "health_advisory"
    )


def gold_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows sorted by report date descending."""
    return dashboard.sort_newest_first(inputs.gold(spark, data_dir), "report_date")


def city_livability_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AQI and livability chart data per city-day, without writing a table."""
    return dashboard.build_livability_chart(inputs.gold(spark, data_dir))


def kpi_highest_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest daily mean AQI and its city."""
    return dashboard_kpis(spark, data_dir).select("highest_city", "highest_avg_aqi")


def kpi_total_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of readings aggregated into gold."""
    return dashboard_kpis(spark, data_dir).select("total_readings")


def kpi_pct_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of readings that belong to critical city-days."""
    return dashboard_kpis(spark, data_dir).select("pct_critical")


def kpi_data_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report date in gold."""
    return dashboard_kpis(spark, data_dir).select("data_as_of")


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display labels for the four KPIs."""
    labels = ("highest_label", "total_label", "critical_label", "as_of_label")
    return dashboard_kpis(spark, data_dir).select(*labels)


def recent_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the readings from the last six hours, unsorted."""
    return inputs.read_recent_silver(spark, data_dir, as_of)


def silver_newest_first(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the readings from the last six hours, newest first, without writing a table."""
    return dashboard.sort_newest_first(
        inputs.read_recent_silver(spark, data_dir, as_of), "recorded_at"
    )


def distinct_cities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the cities with recent readings, most recently seen first."""
    activity = dashboard.summarise_city_activity(
        inputs.read_recent_silver(spark, data_dir, as_of)
    )
    return dashboard.sort_newest_first(activity, "last_seen")


def city_centres(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the map coordinates of each city with recent readings."""
    cities = (
        filter_non_null_city(inputs.read_recent_silver(spark, data_dir, as_of))
        .select("city")
        .distinct()
    )
    return dashboard.with_city_centres(cities)


def city_chronological(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the recent AQI time series, sorted by city and timestamp."""
    return history.to_time_series(
        inputs.read_recent_silver(spark, data_dir, as_of)
    ).orderBy("city", "ds")


def forecast_frame(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the historical and future timestamps to predict for each city."""
    series_df = history.to_time_series(
        inputs.read_recent_silver(spark, data_dir, as_of)
    )
    cities = history.filter_fittable_cities(history.summarize_by_city(series_df))
    return history.build_prediction_frame(series_df, cities).select(
        "city", "ds", "is_future"
    )
