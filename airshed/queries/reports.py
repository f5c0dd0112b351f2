"""Reports and maps over the full history of silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import cities, maps, sketches
from airshed.queries import inputs


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name variant to its most common spelling."""
    return cities.map_spelling_variants(
        inputs.bronze(spark, data_dir), inputs.read_devices(spark, data_dir)
    )


def unclassified_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readings with no AQI by city and reason, with the share of data affected."""
    return cities.summarise_unclassified_readings(inputs.silver(spark, data_dir))


def city_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities daily, most polluted first, with the previous day's rank and a weekly mean."""
    return cities.rank_cities_daily(inputs.gold(spark, data_dir))


def city_risk_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by health risk for each city-day."""
    return cities.compute_risk_shares(inputs.silver(spark, data_dir))


def aqi_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up air quality by city and week, by city, and nationally by day, week and overall."""
    return cities.compute_rollups(inputs.silver(spark, data_dir))


def rolling_24h_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's hourly AQI from its trailing 24-hour mean PM2.5."""
    return cities.compute_rolling_24h_aqi(inputs.silver(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean and median AQI by local hour of day."""
    return cities.compute_hour_of_day_profile(inputs.silver(spark, data_dir))


def critical_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous episodes of critical air quality, with duration and peak."""
    return cities.find_critical_episodes(inputs.silver(spark, data_dir))


def trend_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's history to ten-minute intervals, filling gaps of up to an hour."""
    return cities.build_gap_filled_trend(inputs.silver(spark, data_dir))


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each city exceeded the WHO daily PM2.5 limits."""
    return cities.count_limit_exceedances(inputs.silver(spark, data_dir))


def co2_pm25_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between CO2 and PM2.5 for each city."""
    return cities.compute_co2_correlation(inputs.silver(spark, data_dir))


def approx_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each city's AQI, per day and overall."""
    return sketches.estimate_aqi_percentiles(inputs.silver(spark, data_dir))


def map_playback_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest reading and colour as of every hour boundary in the history."""
    return maps.build_hourly_playback(
        inputs.silver(spark, data_dir, copies_matter=False)
    )


def aqi_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily heatmap cells at three zoom levels."""
    return maps.build_daily_grid(inputs.silver(spark, data_dir))


def smog_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect smog events as connected regions in space and time."""
    return maps.find_smog_regions(inputs.silver(spark, data_dir))
