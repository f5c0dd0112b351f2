"""Maintenance jobs: table compaction, device feed validation and station change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from airshed.operators import catalogs, devices, stations
from airshed.plans.reports import StageReport, RowCounter
from airshed.session import run_concurrently
from airshed.sources.tables import Table
from airshed.sources.warehouse import READING_DATE, Warehouse, with_reading_date


def compact_bronze(bronze: DataFrame, warehouse: Warehouse) -> Table:
    """Write deduplicated bronze to a separate table and reconcile row counts with the source."""
    deduplicated_df = with_reading_date(stations.deduplicate_bronze(bronze))
    table = warehouse.store("bronze_compacted", deduplicated_df, READING_DATE)
    written_count, total_copies = (
        table.read().agg(count("*"), zeroifnull(F.sum("copies"))).first()
    )
    read_count = bronze.count()
    if total_copies != read_count:
        raise RuntimeError(
            f"{table.path} accounts for {total_copies} of bronze's {read_count} rows"
        )
    StageReport(
        "bronze_compacted", read_count, read_count - written_count, written_count
    ).logged()
    return table


def compact_silver(warehouse: Warehouse, max_writes: int = 8) -> int:
    """Compact silver date partitions fragmented by refreshes and return the number rewritten."""
    with warehouse.keeping_step():
        return warehouse.silver.compact(max_writes)


def quarantine_invalid_readings(
    readings: DataFrame, warehouse: Warehouse
) -> tuple[Table, StageReport]:
    """Split device readings into an accepted table and a quarantine table.

    Returns the quarantine table and a report with per-rule violation counts in its details.
    """
    validated_df = devices.with_validation_errors(readings)
    is_valid = col("problems") == ""
    valid_counter = RowCounter(validated_df.filter(is_valid).drop("problems"))
    invalid_counter = RowCounter(
        validated_df.filter(~is_valid), devices.validation_rules()
    )
    outputs = {
        "devices_accepted": valid_counter.rows,
        "devices_quarantined": invalid_counter.rows,
    }
    _, quarantine = run_concurrently(
        warehouse.spark, lambda name: warehouse.store(name, outputs[name]), outputs
    )
    violation_counts = invalid_counter.counts()
    rejected = violation_counts.pop("rows")
    written = valid_counter.total()
    report = StageReport(
        "devices_accepted", rejected + written, rejected, written, violation_counts
    )
    return quarantine, report.logged()


def store_station_history(pages: DataFrame, warehouse: Warehouse) -> Table:
    """Write the version history of each station, built from all crawls of the station list."""
    versions = catalogs.build_station_history(catalogs.parse_stations(pages))
    return warehouse.store("station_history", versions)
