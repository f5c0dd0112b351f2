"""Helpers that load query inputs from a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import catalogs
from airshed.operators.gold import aggregate_city_daily
from airshed.operators.silver import Layout, union_feeds, build, classify, filter_recent
from airshed.schemas import SILVER
from airshed.sources.database import URL_SETTING, Database
from airshed.sources.landing import DEVICES, LOCATIONS, STATIONS, Landing
from airshed.sources.scratch import create_scratch_dir
from airshed.sources.warehouse import Warehouse

# Default reference time for queries, which never read the system clock.
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station readings loaded by previous crawls."""
    return Landing(spark, data_dir).read(STATIONS)


def read_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw device feed."""
    return Landing(spark, data_dir).read(DEVICES)


def read_listed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the items from all station pages."""
    return catalogs.parse_stations(Landing(spark, data_dir).read(LOCATIONS))


def silver(
    spark: SparkSession,
    data_dir: str,
    copies_matter: bool = True,
    layout: Layout | None = None,
) -> DataFrame:
    """Read the silver table if it exists in ``data_dir``, otherwise build it from the feeds.

    Queries that only select the latest readings are unaffected by duplicates and can pass
    ``copies_matter=False`` to skip the deduplication shuffle.
    """
    warehouse = Warehouse(spark, data_dir)
    landing = Landing(spark, data_dir)
    if warehouse.silver.exists():
        return warehouse.read_silver()
    feeds = landing.read(STATIONS), landing.read_optional(DEVICES)
    return build(*feeds, layout) if copies_matter else classify(union_feeds(*feeds))


def read_recent_silver(
    spark: SparkSession, data_dir: str, as_of: datetime, copies_matter: bool = True
) -> DataFrame:
    """Return the recent readings shown in the live views, projected to the silver schema."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.silver.exists():
        return warehouse.read_recent_silver(as_of)
    return filter_recent(silver(spark, data_dir, copies_matter), as_of).select(
        SILVER.names
    )


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold table if it exists in ``data_dir``, otherwise aggregate it from silver."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.gold.exists():
        return warehouse.read_gold()
    return aggregate_city_daily(silver(spark, data_dir), AS_OF)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the application."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def get_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to an embedded one in a local session."""
    if spark.conf.get(URL_SETTING, None):
        return Database.from_settings(spark)
    return Database.embedded(spark, create_scratch_dir(spark, "database"))


def get_table_name(spark: SparkSession, layer: str) -> str:
    """Return the database table name for the bronze, silver or gold layer."""
    return spark.conf.get(f"spark.airshed.database.table.{layer}", layer)
