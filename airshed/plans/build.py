"""Silver and gold build jobs: full refresh, date-range backfill and end-to-end load."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from airshed.functions.times import DAY, timestamp_literal
from airshed.operators import gold, hourly, silver
from airshed.operators.gold import GoldRules
from airshed.operators.records import CrawlRules
from airshed.plans.ingest import ingest
from airshed.plans.reports import StageReport, RowCounter
from airshed.session import enough_partitions, small_tasks
from airshed.sources.landing import DEVICES, Landing
from airshed.sources.scratch import materialize
from airshed.sources.tables import Table
from airshed.sources.warehouse import READING_DATE, Warehouse, with_reading_date


def build_silver(
    bronze: DataFrame, devices: DataFrame | None, warehouse: Warehouse
) -> StageReport:
    """Overwrite the silver table.

    Duplicates, other pollutants and rows without a timestamp are counted as rejected.
    """
    counter = RowCounter(silver.build(bronze, devices, silver.by_time))
    with enough_partitions(counter.rows):
        warehouse.silver.for_gathered_rows().overwrite(with_reading_date(counter.rows))
    input_rows = (
        bronze.select() if devices is None else bronze.select().union(devices.select())
    )
    rows_read = input_rows.count()
    rows_written = counter.total()
    return StageReport(
        "silver", rows_read, rows_read - rows_written, rows_written
    ).logged()


def build_gold(
    readings: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    rules: GoldRules = GoldRules(),
) -> StageReport:
    """Overwrite the gold table with daily city aggregates of the silver ``readings``."""
    warehouse.gold.overwrite(gold.aggregate_city_daily(readings, as_of, rules))
    warehouse.mark_in_step()
    totals = warehouse.read_gold().agg(zeroifnull(F.sum("reading_count")), count("*"))
    rows_read, rows_written = totals.first()
    return StageReport("gold", rows_read, 0, rows_written).logged()


def build_hourly_record(
    bronze: DataFrame, devices: DataFrame, warehouse: Warehouse
) -> Table:
    """Overwrite the ``validated_hourly`` and ``rejected_readings`` tables."""
    with small_tasks(devices.sparkSession):
        validation_results = materialize(hourly.validate_readings(bronze, devices))
    rejected = with_reading_date(validation_results.filter(isnotnull("reason")))
    warehouse.store("rejected_readings", rejected, READING_DATE)
    hourly_aggregates = with_reading_date(
        hourly.aggregate_hourly(validation_results), "hour_start"
    )
    return warehouse.store("validated_hourly", hourly_aggregates, READING_DATE)


def backfill_gold(
    readings: DataFrame,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    as_of: datetime,
    rules: GoldRules = GoldRules(),
) -> None:
    """Rebuild gold for ``start_date`` to ``end_date``, inclusive, from the silver ``readings``.

    Dates in the range that no longer have readings are cleared. Other dates are unchanged.
    """
    if start_date > end_date:
        raise ValueError(f"the first date, {start_date}, is after the last, {end_date}")
    # Bound the raw timestamp for predicate pushdown; a one-day margin covers every time zone.
    start_ts, end_ts = (
        timestamp_literal(datetime.combine(day, time()))
        for day in (start_date - DAY, end_date + 2 * DAY)
    )
    in_range = col("recorded_at").between(
        start_ts, end_ts
    ) & rules.report_date().between(start_date, end_date)
    daily_aggregates = gold.aggregate_city_daily(
        readings.filter(in_range), as_of, rules
    )
    with warehouse.keeping_step():
        warehouse.gold.revise(
            lambda _: daily_aggregates,
            lambda day: day is not None and start_date <= day <= end_date,
        )


def load_and_build(
    landing: Landing,
    warehouse: Warehouse,
    as_of: datetime,
    crawl_rules: CrawlRules = CrawlRules(),
    gold_rules: GoldRules = GoldRules(),
) -> list[StageReport]:
    """Append the landed responses to bronze, then rebuild silver and gold.

    If a stage fails, it raises and later stages do not run. A rerun appends duplicates to bronze,
    but silver deduplicates them, so the job is idempotent for silver and gold.
    """
    return [
        ingest(landing, warehouse, crawl_rules),
        build_silver(
            warehouse.bronze.read(), landing.read_optional(DEVICES), warehouse
        ),
        build_gold(warehouse.read_silver(), warehouse, as_of, gold_rules),
    ]
