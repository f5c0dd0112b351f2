"""Readers for the six raw Parquet feeds in the landing zone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airshed import schemas
from airshed.functions.times import timestamp_literal
from airshed.sources.files import Location
from airshed.sources.parquet import read_with_schema, stream_with_schema


class Feed(NamedTuple):
    """A raw table's name, schema and ingestion timestamp column."""

    table: str
    schema: StructType
    arrival: str


LOCATIONS = Feed("api_locations", schemas.PAGE_RESPONSE, "fetched_at")
LATEST = Feed("api_latest", schemas.STATION_RESPONSE, "fetched_at")
SENSORS = Feed("api_sensors", schemas.STATION_RESPONSE, "fetched_at")
MEASUREMENTS = Feed("api_measurements", schemas.SENSOR_RESPONSE, "fetched_at")
STATIONS = Feed("station_readings", schemas.BRONZE, "loaded_at")
DEVICES = Feed("device_readings", schemas.DEVICE_READING, "received_at")

RESPONSE_FEEDS = {
    "locations": LOCATIONS,
    "latest": LATEST,
    "sensors": SENSORS,
    "measurements": MEASUREMENTS,
}
FEEDS = (*RESPONSE_FEEDS.values(), STATIONS, DEVICES)


@dataclass(frozen=True)
class Landing:
    """A root directory with one ``<table>.parquet`` file or directory per feed.

    ``paths`` overrides individual table paths, for example to read ``station_readings`` from a
    warehouse's bronze table. ``files_per_batch`` spreads a streaming backlog across micro-batches.
    """

    spark: SparkSession
    root: str
    paths: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int | None = None

    def path(self, feed: Feed) -> str:
        return self.paths.get(feed.table, f"{self.root}/{feed.table}.parquet")

    def has(self, feed: Feed) -> bool:
        """Return whether the feed exists. Feeds with a path override are assumed to exist."""
        return (
            feed.table in self.paths or Location(self.spark, self.path(feed)).exists()
        )

    def read(self, feed: Feed, arrived_from: datetime | None = None) -> DataFrame:
        """Read a feed, optionally keeping only rows ingested at or after ``arrived_from``.

        Raises if the table or a column is missing.

        JSON compresses so well that a file of a few megabytes can take many seconds to parse, so API
        responses are repartitioned across all cores when there are too few input partitions.
        """
        df = read_with_schema(self.spark, self.path(feed), feed.schema)
        if arrived_from is not None:
            df = df.filter(col(feed.arrival) >= timestamp_literal(arrived_from))
        parallelism = self.spark.sparkContext.defaultParallelism
        if "body" in feed.schema.names and df.rdd.getNumPartitions() < parallelism / 2:
            return df.repartition(parallelism)
        return df

    def read_optional(self, feed: Feed) -> DataFrame | None:
        """Like :meth:`read`, but return None if the feed does not exist."""
        return self.read(feed) if self.has(feed) else None

    def stream(self, feed: Feed) -> DataFrame:
        """Read the feed as a file stream, validating it at startup like :meth:`read`."""
        return stream_with_schema(
            self.spark, self.path(feed), feed.schema, self.files_per_batch
        )

    def stream_optional(self, feed: Feed) -> DataFrame | None:
        """Like :meth:`stream`, but return None if the feed does not exist."""
        return self.stream(feed) if self.has(feed) else None
