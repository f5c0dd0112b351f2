"""Queries on the health and location of stations and devices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import devices, sketches, spikes, stations
from airshed.plans import upkeep
from airshed.queries import inputs
from airshed.queries.ingest import station_catalog
from airshed.queries.inputs import AS_OF


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device reading with its AQI, category and health risk."""
    classified_df = devices.classify_device_readings(
        inputs.read_devices(spark, data_dir)
    )
    return classified_df.select(
        "device_id", "recorded_at", "pm25", "aqi_value", "category", "health_risk"
    )


def validate_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined device readings with the validation rules they violate."""
    readings = inputs.read_devices(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    quarantine, _ = upkeep.quarantine_invalid_readings(readings, warehouse)
    return quarantine.read().drop("co2_ppm", "latitude", "longitude")


def stuck_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a device repeatedly reported an identical PM2.5 value."""
    return devices.find_stuck_periods(inputs.read_devices(spark, data_dir))


def pm25_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PM2.5 spikes relative to the same device's surrounding readings."""
    return spikes.pm25_spikes(inputs.read_devices(spark, data_dir))


def device_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest PM2.5 station within 5 km of each device."""
    return devices.find_nearest_station(
        inputs.read_devices(spark, data_dir), inputs.bronze(spark, data_dir)
    )


def device_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each device reading to the latest measurement from its nearby station."""
    return devices.join_station_readings(
        inputs.read_devices(spark, data_dir), inputs.bronze(spark, data_dir)
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active devices in each city, per day and over the trailing week."""
    return sketches.estimate_active_devices(inputs.read_devices(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of readings per feed and day."""
    return sketches.estimate_arrival_delays(
        inputs.bronze(spark, data_dir), inputs.read_devices(spark, data_dir)
    )


def bronze_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with conflicting values in bronze."""
    return stations.find_conflicts(inputs.bronze(spark, data_dir))


def station_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest valid reading and freshness status per station and pollutant."""
    return stations.compute_freshness(inputs.bronze(spark, data_dir), as_of)


def station_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily reporting coverage, including days with no readings."""
    return stations.compute_daily_coverage(inputs.bronze(spark, data_dir))


def pm25_pm10_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each station's PM2.5 and PM10 readings and compute the fine particle share."""
    return stations.pair_pm25_pm10(inputs.bronze(spark, data_dir))


def worst_stations_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stations with the highest mean PM2.5 per city and day."""
    return stations.rank_worst_per_city(inputs.bronze(spark, data_dir))


def locate_unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a city for each station missing one, using the nearest station with a known city."""
    return stations.suggest_cities(station_catalog(spark, data_dir))


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stations into sites."""
    return stations.assign_sites(station_catalog(spark, data_dir))
