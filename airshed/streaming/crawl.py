"""Stream in-progress crawls into bronze, tracking stations and sensors as they are discovered.

Stations and sensors are slowly changing dimensions. Each reading is joined to the versions valid
at its fetch time, so a later relocation or rename does not affect earlier records. A reading that
arrives before its station or sensor is held in a pending table, then joined to the first version.
Dimension records are expected to land no later than the readings fetched after them; late-arriving
records still apply, but only to readings processed from then on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airshed.operators import catalogs, records, responses
from airshed.operators.joins import lookup_join, apply_bloom_filter
from airshed.operators.records import CrawlRules
from airshed.operators.sequences import find_equal_runs
from airshed.plans.reports import StageReport
from airshed.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from airshed.session import run_concurrently
from airshed.sources.landing import LATEST, LOCATIONS, MEASUREMENTS, SENSORS, Landing
from airshed.sources.scratch import briefly_materialized
from airshed.sources.tables import Table
from airshed.sources.warehouse import Warehouse, with_reading_date
from airshed.streaming.runs import start_update_stream

# Latest-value readings include the station and pollutant. Historical ones only identify the sensor.
PENDING_READING = build_schema(
    sensor_id=BIGINT,
    location_id=BIGINT,
    pollutant_type=STRING,
    unit=STRING,
    pollutant_value=DOUBLE,
    recorded_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
)


@dataclass(frozen=True)
class _DimensionHistory:
    """The persisted change history of the station or sensor dimension."""

    feed: str
    key: str
    attributes: StructType

    def table(self, warehouse: Warehouse) -> Table:
        metadata = build_schema(fetched_at=TIMESTAMP, response_id=BIGINT, position=INT)
        schema = build_schema(
            build_schema(**{self.key: BIGINT}), self.attributes, metadata
        )
        return warehouse.table(f"crawl_{self.feed}", schema)

    def note(self, updates: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
        """Append records that differ from their previous version, so recrawls add no duplicates."""
        table = self.table(warehouse)
        version_keys = [self.key, "fetched_at"]
        table.journal.recover()
        updates = catalogs.get_latest_versions(
            updates.select(table.schema.names), *version_keys
        )
        existing = apply_bloom_filter(table.read_or_empty(), updates, [self.key])
        history = catalogs.get_latest_versions(existing.union(updates), *version_keys)
        runs = find_equal_runs(history, *version_keys, self.attributes.names)
        change_points = runs.select(self.key, col("started_at").alias("fetched_at"))
        table.append(updates.join(change_points, version_keys, "left_semi"), batch_id)

    def describe(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Add a struct of the attributes valid at each row's fetch time, or null if unmatched."""
        history = self.table(warehouse).read_or_empty()
        window = Window.partitionBy(self.key).orderBy("fetched_at")
        versions = catalogs.get_latest_versions(history, self.key, "fetched_at").select(
            self.key,
            struct(*self.attributes.names).alias(self.feed),
            when(row_number().over(window) > 1, col("fetched_at")).alias("valid_from"),
            lead("fetched_at").over(window).alias("valid_to"),
        )
        fetched_at = col("fetched_at")
        is_out_of_range = (fetched_at < col("valid_from")) | (
            fetched_at >= col("valid_to")
        )
        joined = lookup_join(df, versions, self.key, "left")
        return joined.filter(~is_out_of_range.eqNullSafe(True)).drop(
            "valid_from", "valid_to"
        )


_STATIONS = _DimensionHistory(
    "locations",
    "location_id",
    build_schema(station_name=STRING, city=STRING, latitude=DOUBLE, longitude=DOUBLE),
)
_SENSORS = _DimensionHistory(
    "sensors",
    "sensor_id",
    build_schema(location_id=BIGINT, pollutant_type=STRING, unit=STRING),
)


def pending_readings_table(warehouse: Warehouse) -> Table:
    """Return the table of valid readings whose sensor or station record has not arrived yet."""
    return warehouse.table("crawl_waiting", PENDING_READING)


def start_crawl(
    landing: Landing,
    warehouse: Warehouse,
    rules: CrawlRules = CrawlRules(),
    interval: timedelta | None = None,
    on_batch: Callable[[StageReport], object] = StageReport.logged,
) -> StreamingQuery:
    """Append records from all four response feeds to bronze, which may already contain rows.

    ``on_batch`` receives each micro-batch's counts: skipped records by ``feed.reason``, and the
    number of readings still pending afterwards as ``waiting``.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with briefly_materialized(batch_df) as df:
            on_batch(_process_batch(df, warehouse, rules, batch_id))

    feeds = {
        _STATIONS.feed: catalogs.parse_stations(landing.stream(LOCATIONS)),
        _SENSORS.feed: catalogs.parse_sensors(
            landing.stream(SENSORS), rules.pollutants
        ),
        "latest": records.validate_latest(landing.stream(LATEST), rules),
        "measurements": records.validate_history(landing.stream(MEASUREMENTS), rules),
    }
    tagged_dfs = (df.withColumn("feed", lit(feed)) for feed, df in feeds.items())
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    return start_update_stream(
        combined_df, write_batch, warehouse.progress("crawl"), interval
    )


def _process_batch(
    df: DataFrame, warehouse: Warehouse, rules: CrawlRules, batch_id: str
) -> StageReport:
    """Write one micro-batch idempotently to each table, updating the pending table last."""
    valid_df = responses.filter_valid(df)
    pending_table = pending_readings_table(warehouse)

    def update_dimension(dimension: _DimensionHistory) -> None:
        dimension.note(
            valid_df.filter(col("feed") == dimension.feed), warehouse, batch_id
        )

    run_concurrently(warehouse.spark, update_dimension, [_STATIONS, _SENSORS])
    pending_table.journal.recover()
    readings = valid_df.filter(~col("feed").isin(_STATIONS.feed, _SENSORS.feed))
    readings = readings.select(PENDING_READING.names).union(
        pending_table.read_or_empty()
    )
    with briefly_materialized(_join_dimensions(readings, warehouse)) as joined:
        matched = col(_STATIONS.feed).isNotNull()
        bronze_df = joined.filter(matched).select(
            "*",
            f"{_STATIONS.feed}.*",
            "item.pollutant_value",
            "item.recorded_at",
            col("fetched_at").alias("loaded_at"),
            lit(rules.country_code).alias("country_code"),
        )
        warehouse.bronze.append(with_reading_date(bronze_df), batch_id)
        pending_table.revise(
            lambda _: joined.filter(~matched).select("item.*"), change_id=batch_id
        )
        num_written, num_pending = joined.agg(
            count_if(matched), count_if(~matched)
        ).first()

    skip_counts = (
        df.filter(isnotnull("reason")).groupBy("feed", "reason").count().collect()
    )
    details = {f"{feed}.{reason}": count for feed, reason, count in sorted(skip_counts)}
    num_skipped = sum(details.values())
    num_read = num_written + num_skipped + num_pending
    return StageReport(
        "bronze", num_read, num_skipped, num_written, details | {"waiting": num_pending}
    )


def _join_dimensions(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join sensor and station attributes, keeping each original reading in an ``item`` struct."""
    with_sensors = _SENSORS.describe(readings, warehouse).select(
        struct(*PENDING_READING.names).alias("item"),
        "fetched_at",
        *[
            coalesce(c, f"{_SENSORS.feed}.{c}").alias(c)
            for c in _SENSORS.attributes.names
        ],
    )
    return _STATIONS.describe(with_sensors, warehouse)
