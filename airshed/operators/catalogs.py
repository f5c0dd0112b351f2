"""Build deduplicated station and sensor catalogs from repeated crawls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, zeroifnull

from airshed.functions import json_values as json
from airshed.operators import responses
from airshed.operators.responses import ITEM
from airshed.operators.sequences import (
    find_equal_runs,
    get_latest_per_key,
    with_sequence_number,
)
from airshed.sources.scratch import materialize

POLLUTANTS = ("pm25", "pm10")
REJECTION_REASONS = ("no_id", "no_coordinates", "other_pollutant")

# Defaults for a station with no name key, and for one with no locality or city.
UNKNOWN_STATION = "Unknown"
UNKNOWN_CITY = "Unknown City"

STATION_ATTRIBUTES = ("station_name", "city", "latitude", "longitude")

# Sort key for versions of an item. The highest is the most recently published.
PUBLICATION_ORDER = ("fetched_at", "response_id", "position")


def station_name(item: Column | str = ITEM) -> Column:
    """Extract the station name. A missing key gets the default; an explicit null stays null."""
    return json.text(item, "$.name", if_absent=UNKNOWN_STATION)


def extract_station_city(item: Column | str = ITEM) -> Column:
    """Extract the locality, falling back to the city and then the default if null or empty."""
    candidates = [
        nullif(json.text(item, path), lit("")) for path in ("$.locality", "$.city")
    ]
    return coalesce(*candidates, lit(UNKNOWN_CITY))


def extract_parameter_columns(item: Column | str = ITEM) -> list[Column]:
    """Extract the pollutant and unit. A missing unit becomes an empty string; null stays null."""
    return [
        json.text(item, "$.parameter.name").alias("pollutant_type"),
        json.text(item, "$.parameter.units", if_absent="").alias("unit"),
    ]


def is_requested_pollutant(pollutants: Sequence[str] = POLLUTANTS) -> Column:
    """Check whether ``pollutant_type`` exactly matches one of ``pollutants``. Never returns null."""
    return col("pollutant_type").isin(*pollutants).eqNullSafe(True)


def has_sensor_id() -> Column:
    """Check whether a sensor has the ID needed to fetch its history. The feed uses 0 for no ID."""
    return zeroifnull("sensor_id") != 0


def parse_stations(pages_df: DataFrame) -> DataFrame:
    """Parse station pages into typed rows, with a rejection ``reason`` for invalid items."""
    rejection_rules = {
        "no_id": col("location_id").isNull(),
        "no_coordinates": ~json.is_object(ITEM, "$.coordinates"),
    }
    return (
        responses.explode_results(responses.parse_responses(pages_df))
        .withColumn("location_id", json.integer(ITEM, "$.id"))
        .select(
            "location_id",
            station_name().alias("station_name"),
            extract_station_city().alias("city"),
            json.number(ITEM, "$.coordinates.latitude").alias("latitude"),
            json.number(ITEM, "$.coordinates.longitude").alias("longitude"),
            *PUBLICATION_ORDER,
            responses.rejection_reason(rejection_rules),
        )
    )


def get_latest_versions(versions_df: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently published version for each key."""
    return get_latest_per_key(
        versions_df, keys, [name for name in PUBLICATION_ORDER if name not in keys]
    )


def build_station_catalog(stations_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each station from :func:`parse_stations`."""
    return get_latest_versions(responses.filter_valid(stations_df), "location_id").drop(
        "response_id", "position"
    )


def build_station_history(stations_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, city and coordinates."""
    snapshots_df = get_latest_versions(
        responses.filter_valid(stations_df), "location_id", "fetched_at"
    )
    versions_df = materialize(
        find_equal_runs(snapshots_df, "location_id", "fetched_at", STATION_ATTRIBUTES)
    )
    return with_sequence_number(versions_df, "location_id", "started_at").select(
        "location_id",
        col("number").cast("int").alias("version"),
        *STATION_ATTRIBUTES,
        col("started_at").alias("valid_from"),
        col("next_time").alias("valid_to"),
    )


def parse_sensors(
    sensor_lists_df: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Parse station sensor lists into typed rows, with a rejection ``reason`` for excluded items."""
    rejection_rules = {
        "other_pollutant": ~is_requested_pollutant(pollutants),
        "no_id": ~has_sensor_id(),
    }
    parsed_df = responses.explode_results(
        responses.parse_responses(sensor_lists_df)
    ).select(
        json.integer(ITEM, "$.id").alias("sensor_id"),
        "location_id",
        *extract_parameter_columns(),
        *PUBLICATION_ORDER,
        "outcome",
    )
    return parsed_df.select("*", responses.rejection_reason(rejection_rules)).drop(
        "outcome"
    )


def build_sensor_catalog(sensors_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each sensor from :func:`parse_sensors`."""
    return get_latest_versions(responses.filter_valid(sensors_df), "sensor_id").drop(
        "response_id", "position"
    )
