"""Stream responses into the bronze and stations tables, and device readings into a clean table."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from airshed.operators import catalogs, records, responses, silver
from airshed.operators.records import CrawlRules
from airshed.plans.ingest import Catalogs, read_catalogs
from airshed.schemas import (
    BIGINT,
    DEVICE_READING,
    DOUBLE,
    INT,
    SILVER,
    STRING,
    TIMESTAMP,
    build_schema,
)
from airshed.sources.landing import DEVICES, LATEST, LOCATIONS, MEASUREMENTS, Landing
from airshed.sources.scratch import briefly_cached
from airshed.sources.tables import Table
from airshed.sources.warehouse import Warehouse, with_reading_date
from airshed.streaming.lateness import first_sightings, stream_with_rejection_reason
from airshed.streaming.runs import start_update_stream

CLEAN_DEVICE_READING = build_schema(build_schema(device_id=BIGINT), SILVER)
STATION_RECORD = build_schema(
    location_id=BIGINT,
    station_name=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    fetched_at=TIMESTAMP,
    response_id=BIGINT,
    position=INT,
)


def start_bronze_stream(
    landing: Landing,
    warehouse: Warehouse,
    rules: CrawlRules = CrawlRules(),
    interval: timedelta | None = None,
    known: Catalogs | None = None,
) -> StreamingQuery:
    """Append records from latest-value and history responses to bronze as they land.

    Stations and sensors come from ``known``, which defaults to a snapshot taken at job start.
    Unmatched records are skipped, and all skips are counted in the query's observed metrics. For
    crawls that are still discovering stations, use :func:`airshed.streaming.crawl.start_crawl`.
    """
    stations, sensors = known or read_catalogs(landing, rules).frozen()
    latest = landing.stream(LATEST)
    measurements = landing.stream(MEASUREMENTS)
    validated = records.validate_and_enrich(
        latest, measurements, stations, sensors, rules
    )
    reasons = (*responses.FAILURE_OUTCOMES, *records.REJECTION_REASONS)
    skip_counts = [
        count_if(col("reason") == reason).alias(reason) for reason in reasons
    ]
    df = with_reading_date(
        records.select_valid_records(validated.observe("skipped", *skip_counts))
    )
    return start_update_stream(
        df, warehouse.bronze.append, warehouse.progress("bronze"), interval
    )


def stations_table(warehouse: Warehouse) -> Table:
    """Return the table of each station's latest version, bucketed by ``location_id``."""
    return replace(
        warehouse.table("stations", STATION_RECORD), bucket_key="location_id"
    )


def start_station_list(
    landing: Landing, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert stations as response pages land in any order, rewriting only the affected buckets."""

    def get_latest(df: DataFrame) -> DataFrame:
        return catalogs.get_latest_versions(df, "location_id")

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        stations_table(warehouse).merge(
            get_latest(batch_df), lambda old, new: get_latest(old.unionByName(new))
        )

    stations = responses.filter_valid(
        catalogs.parse_stations(landing.stream(LOCATIONS))
    )
    return start_update_stream(
        stations, upsert_batch, warehouse.progress("stations"), interval
    )


def clean_device_readings(df: DataFrame) -> DataFrame:
    """Normalize numeric values in device readings and keep the columns used for deduplication."""
    return (
        silver.normalize_device_readings(df)
        .drop("arrived_at")
        .withColumnRenamed("monitor_id", "device_id")
    )


def clean_devices(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated, classified device readings."""
    return warehouse.readings_table("devices_clean", CLEAN_DEVICE_READING)


def rejected_device_readings_table(warehouse: Warehouse) -> Table:
    """Return the table of device readings that had no event time or arrived too late or early."""
    return warehouse.table(
        "devices_untimely", build_schema(DEVICE_READING, reason=STRING)
    )


def start_device_cleaning(
    landing: Landing, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate on-time device readings into the clean table and quarantine rejected rows."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with briefly_cached(batch_df) as df:
            on_time_df = clean_device_readings(df.filter(isnull("reason")))
            with first_sightings(on_time_df, clean_devices(warehouse)):
                rejected_device_readings_table(warehouse).append(
                    df.filter(isnotnull("reason")), batch_id
                )

    checkpoint_dir = warehouse.progress("devices")
    return start_update_stream(
        stream_with_rejection_reason(landing, DEVICES),
        write_batch,
        checkpoint_dir,
        interval,
    )
