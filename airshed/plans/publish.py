"""Publish the dashboard views as small tables that a web front end can read directly."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from airshed.functions.numbers import finite_or_null
from airshed.functions.times import timestamp_literal
from airshed.models import piecewise
from airshed.operators import dashboard
from airshed.operators.silver import RECENT_WINDOW
from airshed.schemas import GOLD, SILVER
from airshed.session import run_concurrently
from airshed.sources.database import Database
from airshed.sources.scratch import materialize
from airshed.sources.warehouse import OPTIONAL_GOLD_COLUMNS, Warehouse


def build_dashboard_views(gold: DataFrame, readings: DataFrame) -> dict[str, DataFrame]:
    """Build the home and map page views from gold and recent readings, keyed by table name."""
    return {
        "dashboard_kpis": dashboard.compute_kpis(gold),
        "city_livability_chart": dashboard.build_livability_chart(gold),
        "aqi_trend_10min": dashboard.compute_aqi_trend(readings),
        "alert_feed": dashboard.alert_feed(readings),
        "map_markers": dashboard.map_markers(readings),
    }


def publish_views(source: Warehouse, output: Warehouse, as_of: datetime) -> DataFrame:
    """Overwrite the views in ``output`` and return the row count of each written table.

    All views are materialized before any is overwritten. If a build or refresh is running or
    starts during the read, the job raises and keeps the old views to avoid an inconsistent snapshot.
    """
    with source.one_state():
        views = _materialize_views(
            build_dashboard_views(source.read_gold(), source.read_recent_silver(as_of))
        )
    return _publish(views, output, as_of)


def publish_from_database(
    database: Database,
    silver_table: str,
    gold_table: str,
    output: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Like :func:`publish_views`, but read externally managed silver and gold database tables."""
    gold = database.read(
        gold_table, GOLD, "report_date", optional=OPTIONAL_GOLD_COLUMNS
    )
    readings = database.read(
        silver_table, SILVER, "recorded_at", since=as_of - RECENT_WINDOW
    )
    readings = readings.withColumn("aqi_value", finite_or_null("aqi_value"))
    views = build_dashboard_views(materialize(gold), materialize(readings))
    return _publish(_materialize_views(views), output, as_of)


def _materialize_views(views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    spark = next(iter(views.values())).sparkSession
    return dict(zip(views, run_concurrently(spark, materialize, views.values())))


def _publish(
    views: dict[str, DataFrame], output: Warehouse, as_of: datetime
) -> DataFrame:
    def write_and_count(name: str) -> DataFrame:
        written_df = output.store(name, views[name]).read()
        return written_df.select(
            lit(name).alias("view_name"), count("*").alias("row_count")
        )

    row_counts = run_concurrently(output.spark, write_and_count, views)
    return reduce(DataFrame.union, row_counts).withColumn(
        "as_of", timestamp_literal(as_of)
    )


def publish_forecast(source: Warehouse, output: Warehouse, as_of: datetime) -> None:
    """Overwrite the forecast page tables: predictions and skipped cities."""
    forecast = piecewise.forecast(source.read_recent_silver(as_of))
    output.store("forecast", forecast.predictions)
    output.store("forecast_skipped", forecast.skipped)
