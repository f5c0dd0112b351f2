"""Individual ingestion steps, for tracing where a reading was modified or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.operators import catalogs, records, responses
from airshed.operators.catalogs import PUBLICATION_ORDER
from airshed.plans import ingest
from airshed.queries import inputs
from airshed.schemas import RECORD
from airshed.sources.landing import LATEST, MEASUREMENTS, SENSORS, Landing

_READING_COLUMNS = ("pollutant_value", "recorded_at", *PUBLICATION_ORDER)


def scan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from valid station pages, with a rejection reason for invalid items."""
    return _drop_empty_responses(inputs.read_listed_stations(spark, data_dir))


def resolve_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved city for each listed station."""
    return scan_locations(spark, data_dir).select("response_id", "position", "city")


def json_field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station's name, falling back to the default when it is missing."""
    return scan_locations(spark, data_dir).select(
        "response_id", "position", "station_name"
    )


def scan_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from valid sensor list responses."""
    return _drop_empty_responses(
        catalogs.parse_sensors(Landing(spark, data_dir).read(SENSORS))
    ).drop("reason")


def filter_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sensors that have an ID."""
    return scan_sensors(spark, data_dir).filter(catalogs.has_sensor_id())


def scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from valid latest-value responses."""
    items = _drop_empty_responses(
        records.latest_items(Landing(spark, data_dir).read(LATEST))
    )
    return items.select("location_id", "pollutant_type", "unit", *_READING_COLUMNS)


def filter_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest values to PM2.5 and PM10."""
    return scan_latest(spark, data_dir).filter(catalogs.is_requested_pollutant())


def scan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from valid history responses."""
    return _read_history_items(spark, data_dir).select("sensor_id", *_READING_COLUMNS)


def history_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter historical values to their response's 24-hour request window."""
    return scan_measurements(spark, data_dir).filter(
        records.is_in_request_window(col("recorded_at"))
    )


def cap_history_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's first 50 historical values within the 24-hour request window."""
    is_requested = records.is_in_request_window(col("recorded_at")) & ~col("over_limit")
    return (
        _read_history_items(spark, data_dir)
        .filter(is_requested)
        .select("sensor_id", *_READING_COLUMNS)
    )


def join_latest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest values to their stations and return the valid records."""
    stations = catalogs.build_station_catalog(
        inputs.read_listed_stations(spark, data_dir)
    )
    enriched_df = records.enrich_latest(Landing(spark, data_dir).read(LATEST), stations)
    return records.select_valid_records(enriched_df).select(RECORD.names)


def join_history_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join historical values to their sensors and stations and return the valid records."""
    landing = Landing(spark, data_dir)
    enriched_df = records.enrich_history(
        landing.read(MEASUREMENTS), *ingest.read_catalogs(landing)
    )
    return records.select_valid_records(enriched_df).select(RECORD.names)


def union_latest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union latest and historical records, tagged by source feed, without deduplicating."""
    landing = Landing(spark, data_dir)
    latest = landing.read(LATEST)
    measurements = landing.read(MEASUREMENTS)
    enriched_df = records.validate_and_enrich(
        latest, measurements, *ingest.read_catalogs(landing).frozen()
    )
    return responses.filter_valid(enriched_df).select("feed", *RECORD.names)


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a load would append to bronze, without writing them."""
    return union_latest_history(spark, data_dir).drop("feed")


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the station readings to a new bronze table and read them back."""
    warehouse = inputs.create_temp_warehouse(spark)
    ingest.append_bronze(inputs.bronze(spark, data_dir), warehouse)
    return warehouse.bronze.read().select(RECORD.names)


def _read_history_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drop_empty_responses(
        records.history_items(Landing(spark, data_dir).read(MEASUREMENTS))
    )


def _drop_empty_responses(exploded_df: DataFrame) -> DataFrame:
    return exploded_df.filter(col("position").isNotNull())
