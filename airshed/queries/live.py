"""Queries that replay the stored feeds through the incremental jobs in arrival order.

Each job is restarted for every replay batch and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.silver import filter_recent
from airshed.plans.ingest import append_bronze, read_catalogs
from airshed.queries.inputs import AS_OF, create_temp_warehouse
from airshed.schemas import RECORD
from airshed.sources.landing import (
    DEVICES,
    LATEST,
    LOCATIONS,
    MEASUREMENTS,
    RESPONSE_FEEDS,
    STATIONS,
    Landing,
)
from airshed.sources.warehouse import READING_DATE
from airshed.streaming import crawl, ingest, spells, views
from airshed.streaming.refresh import refresh
from airshed.streaming.replay import DEFAULT_NUM_BATCHES, replay
from airshed.streaming.runs import await_streams


def stream_ingest_to_bronze(
    spark: SparkSession, data_dir: str, slices: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream latest-value and history responses into bronze and return its records."""
    landing = Landing(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    catalogs = read_catalogs(landing).frozen()
    for replay_zone in replay(landing, [LATEST, MEASUREMENTS], slices):
        await_streams(
            ingest.start_bronze_stream(replay_zone, warehouse, known=catalogs)
        )
    return warehouse.bronze.read_or_empty().select(RECORD.names)


def stream_live_crawl(
    spark: SparkSession, data_dir: str, slices: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream crawls into a copy of bronze, discovering stations and sensors as they are listed."""
    landing = Landing(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    append_bronze(landing.read(STATIONS), warehouse)
    for replay_zone in replay(landing, list(RESPONSE_FEEDS.values()), slices):
        await_streams(crawl.start_crawl(replay_zone, warehouse))
    return warehouse.bronze.read().select(RECORD.names)


def stream_station_catalog(
    spark: SparkSession, data_dir: str, slices: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the station catalog, updated incrementally as station pages arrive."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in replay(Landing(spark, data_dir), [LOCATIONS], slices):
        await_streams(ingest.start_station_list(replay_zone, warehouse))
    return (
        ingest.stations_table(warehouse).read_or_empty().drop("response_id", "position")
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    slices: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally refresh silver and gold for each batch of readings and return gold."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in _replay_readings(spark, data_dir, slices):
        refresh(replay_zone, warehouse, as_of)
    return warehouse.gold.read_or_empty().drop("created_at")


def stream_trend(
    spark: SparkSession, data_dir: str, slices: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return each city's ten-minute mean AQI, updated incrementally."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in _replay_readings(spark, data_dir, slices):
        await_streams(views.start_trend(replay_zone, warehouse))
    return views.trend_table(warehouse).read_or_empty().select(views.TREND.names)


def stream_latest_per_city(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    slices: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the full latest record for each recently active city, updated incrementally."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in _replay_readings(spark, data_dir, slices):
        await_streams(views.start_latest(replay_zone, warehouse))
    return filter_recent(views.latest_table(warehouse).read_or_empty(), as_of)


def stream_alert_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    slices: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the alert feed of the 20 latest readings, updated incrementally."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in _replay_readings(spark, data_dir, slices):
        await_streams(views.start_feed(replay_zone, warehouse, as_of))
    return views.feed_table(warehouse).read_or_empty().select(views.FEED.names)


def stream_classify_devices(
    spark: SparkSession, data_dir: str, slices: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return on-time device readings, cleaned, classified and appended exactly once on arrival."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in replay(Landing(spark, data_dir), [DEVICES], slices):
        await_streams(ingest.start_device_cleaning(replay_zone, warehouse))
    return ingest.clean_devices(warehouse).read_or_empty().drop(READING_DATE)


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, slices: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return one alert per device and critical episode, extended as readings arrive."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in replay(Landing(spark, data_dir), [DEVICES], slices):
        await_streams(spells.start_critical_alerts(replay_zone, warehouse))
    return spells.read_alerts(warehouse)


def stream_device_outages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    slices: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Detect device outages, closing each one when the device resumes reporting."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in replay(Landing(spark, data_dir), [DEVICES], slices):
        await_streams(spells.start_outages(replay_zone, warehouse))
    return spells.read_outages(warehouse, as_of)


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, slices: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return each city's hourly linear forecast, refreshed as device readings arrive."""
    warehouse = create_temp_warehouse(spark)
    for replay_zone in replay(Landing(spark, data_dir), [DEVICES], slices):
        await_streams(views.start_forecast(replay_zone, warehouse))
    return views.forecast_table(warehouse).read_or_empty().drop(READING_DATE)


def _replay_readings(
    spark: SparkSession, data_dir: str, slices: int
) -> Iterator[Landing]:
    landing = Landing(spark, data_dir)
    return replay(
        landing, [STATIONS, DEVICES] if landing.has(DEVICES) else [STATIONS], slices
    )
