"""Data quality checks for low-cost devices, including comparison with nearby stations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    isnan,
    lit,
    pmod,
    sequence,
    trim,
    when,
    xxhash64,
)

from airshed.functions import aqi
from airshed.functions.geo import has_valid_position
from airshed.functions.numbers import is_valid_concentration
from airshed.functions.times import HOUR, shifted
from airshed.operators import stations
from airshed.operators.joins import asof_join, lookup_join
from airshed.operators.proximity import find_nearest_within
from airshed.operators.sequences import find_equal_runs, get_latest_per_key
from airshed.sources.scratch import materialize

# Each crawl has a one-day lookback, so a reading is on time if it arrives within a day and an hour.
MAX_DELAY = timedelta(hours=25)

DEVICES_PER_SALT_BUCKET = 2000
MIN_STUCK_READINGS = 6


def classify_device_readings(devices: DataFrame) -> DataFrame:
    """Add the AQI value, category and health risk to each device reading."""
    return devices.withColumns(
        {"aqi_value": aqi.aqi_value("pm25"), "category": aqi.aqi_category("pm25")}
    ).withColumn("health_risk", aqi.category_risk("category"))


def validation_rules() -> dict[str, Column]:
    """Return the failure condition of each validation rule, keyed by name in reporting order."""
    pm25 = col("pm25")
    recorded_at = col("recorded_at")
    received_at = col("received_at")
    no_position = col("latitude").isNull() | col("longitude").isNull()
    return {
        "no_city": col("city").isNull() | (trim("city") == ""),
        "no_time": recorded_at.isNull(),
        "future_time": recorded_at > received_at,
        "late": received_at > shifted(recorded_at, MAX_DELAY),
        "no_pm25": pm25.isNull() | isnan(pm25),
        "pm25_range": ~isnan(pm25) & ~pm25.between(0, aqi.MAX_PM25),
        "no_position": no_position,
        "bad_position": ~no_position & ~has_valid_position(),
    }


def with_validation_errors(devices: DataFrame) -> DataFrame:
    """Add ``problems``, a comma-separated list of failed rules that is empty for valid rows."""
    failed_rules = [
        when(condition, name) for name, condition in validation_rules().items()
    ]
    return devices.withColumn("problems", concat_ws(",", *failed_rules))


def deduplicate_device_readings(devices: DataFrame) -> DataFrame:
    """Keep the last received valid ``pm25`` per device and timestamp, or the highest if tied."""
    valid_df = devices.filter(
        col("recorded_at").isNotNull() & is_valid_concentration("pm25")
    )
    valid_df = valid_df.select("device_id", "recorded_at", "pm25", "received_at")
    return get_latest_per_key(
        valid_df, ["recorded_at", "device_id"], ["received_at", "pm25"]
    ).drop("received_at")


def find_stuck_periods(
    devices: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find periods when a device reported ``min_readings`` or more identical values in a row."""
    runs = find_equal_runs(
        deduplicate_device_readings(devices),
        "device_id",
        "recorded_at",
        ["pm25"],
        min_readings,
    )
    return runs.select(
        "device_id",
        "started_at",
        "ended_at",
        "pm25",
        col("length").alias("reading_count"),
    )


def positions(devices: DataFrame) -> DataFrame:
    """Return the last received valid position of each device."""
    valid_df = devices.filter(has_valid_position())
    valid_df = valid_df.select("device_id", "received_at", "latitude", "longitude")
    order_by = ["received_at", "latitude", "longitude"]
    return get_latest_per_key(valid_df, ["device_id"], order_by).drop("received_at")


def find_nearest_station(
    devices: DataFrame, bronze: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Find the nearest PM2.5 station for each device with a position; null if none is in range."""
    device_positions = materialize(positions(devices))
    nearest = _find_stations_within_radius(device_positions, bronze, radius_km)
    return device_positions.select("device_id").join(nearest, "device_id", "left")


def join_station_readings(
    devices: DataFrame,
    bronze: DataFrame,
    radius_km: float = 1.0,
    max_age: timedelta = HOUR,
    lane_size: int = DEVICES_PER_SALT_BUCKET,
) -> DataFrame:
    """As-of join each device reading to the latest reading from the device's nearest station.

    The join key is salted to avoid skew: each station's devices are hashed into buckets with a
    target size of ``lane_size``, and the station's readings are replicated to every bucket.
    """
    nearest = materialize(
        _find_stations_within_radius(positions(devices), bronze, radius_km)
    )
    bucket_counts = nearest.groupBy("location_id").agg(
        ceil(count("*") / lane_size).alias("lanes")
    )
    salted_devices = lookup_join(nearest, bucket_counts, "location_id").select(
        "device_id", "location_id", pmod(xxhash64("device_id"), "lanes").alias("lane")
    )
    device_readings = lookup_join(
        deduplicate_device_readings(devices), salted_devices, "device_id"
    )
    station_readings = lookup_join(
        stations.deduplicate_station_pm25(bronze), bucket_counts, "location_id"
    ).select(
        "location_id",
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        col("recorded_at").alias("station_recorded_at"),
        col("pm25").alias("station_pm25"),
    )
    join_keys = ["location_id", "lane"]
    time_cols = ("recorded_at", "station_recorded_at")
    joined = asof_join(
        device_readings, station_readings, join_keys, *time_cols, max_age
    )
    return joined.withColumnRenamed("pm25", "device_pm25").drop("lane")


def _find_stations_within_radius(
    device_positions: DataFrame, bronze: DataFrame, radius_km: float
) -> DataFrame:
    points = device_positions.withColumnRenamed("device_id", "id")
    targets = stations.get_pm25_station_positions(bronze).withColumnRenamed(
        "location_id", "id"
    )
    nearest = find_nearest_within(points, targets, radius_km)
    return nearest.withColumnsRenamed({"id": "device_id", "target_id": "location_id"})
