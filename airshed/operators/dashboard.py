"""Datasets for the dashboard's home, map and forecast pages.

``gold`` is the full gold table. ``recent`` is the silver table filtered to the last few hours by
:func:`airshed.operators.silver.filter_recent`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_first,
    format_number,
    format_string,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from airshed.functions import aqi
from airshed.functions.logic import translate
from airshed.functions.numbers import finite_or_null, format_fixed_point
from airshed.functions.times import floor_time
from airshed.operators.ranking import with_position
from airshed.operators.sequences import get_latest_per_key
from airshed.operators.silver import filter_non_null_city
from airshed.schemas import SILVER

TREND_BUCKET = timedelta(minutes=10)
FEED_LENGTH = 20
MIN_FORECAST_READINGS = 10

# Map marker coordinates as (latitude, longitude). Unlisted cities fall back to DEFAULT_CENTRE.
CITY_CENTRES = {
    "Karachi": (24.8607, 67.0011),
    "Lahore": (31.5204, 74.3587),
    "Islamabad": (33.6844, 73.0479),
    "Peshawar": (34.0151, 71.5249),
    "Multan": (30.1575, 71.5249),
}
DEFAULT_CENTRE = (30.0, 70.0)

# Marker text templates, formatted with the city, its rounded AQI and (popup only) its risk.
POPUP_TEMPLATE = "<b>%s</b><br>AQI: %s<br>Risk: %s"
TOOLTIP_TEMPLATE = "%s - %s"

Centres = Mapping[str, tuple[float, float]]


def sort_newest_first(df: DataFrame, time_col: str) -> DataFrame:
    """Sort by a date or timestamp column descending, with nulls first to match PostgreSQL."""
    return df.orderBy(desc_nulls_first(time_col))


def is_critical_day() -> Column:
    """Return a predicate for gold rows whose dominant risk is critical."""
    return col("dominant_risk") == aqi.CRITICAL


def compute_kpis(gold: DataFrame) -> DataFrame:
    """Return a single row with the four KPIs and their labels, even if ``gold`` is empty.

    The highest AQI is the maximum daily mean, with ties broken by latest date, then city name.
    The critical percentage counts all readings on critical city-days, not just critical readings.
    """
    avg_aqi = finite_or_null("avg_aqi")
    ranking_key = struct(
        (-avg_aqi).alias("by_index"),
        (-unix_date("report_date")).alias("by_date"),
        col("city").isNull().alias("nameless"),
        "city",
        "avg_aqi",
    )
    totals = gold.agg(
        F.min(when(avg_aqi.isNotNull(), ranking_key)).alias("highest"),
        zeroifnull(F.sum("reading_count")).alias("total_readings"),
        F.sum(when(is_critical_day(), col("reading_count"))).alias("critical"),
        F.max("report_date").alias("data_as_of"),
        count("*").alias("days"),
    )
    kpis = totals.select(
        col("highest.city").alias("highest_city"),
        col("highest.avg_aqi").alias("highest_avg_aqi"),
        "total_readings",
        zeroifnull(try_divide("critical", "total_readings") * 100).alias(
            "pct_critical"
        ),
        "data_as_of",
        "days",
    )
    city = coalesce("highest_city", lit("None"))
    highest_label = concat(
        city, lit(" ("), format_fixed_point("highest_avg_aqi"), lit(")")
    )
    critical_label = concat(format_fixed_point("pct_critical", 1), lit("%"))
    return kpis.withColumns(
        {
            "highest_label": coalesce(highest_label, lit("N/A")),
            "total_label": format_number("total_readings", 0),
            "critical_label": when(col("days") > 0, critical_label).otherwise("0%"),
            "as_of_label": coalesce(col("data_as_of").cast("string"), lit("No Data")),
        }
    ).drop("days")


def build_livability_chart(gold: DataFrame) -> DataFrame:
    """Return one row per city-day, newest first, with the score and advisory columns if present."""
    optional_cols = [
        name for name in ("livability_score", "health_advisory") if name in gold.columns
    ]
    return sort_newest_first(
        gold.select("city", "report_date", "avg_aqi", *optional_cols), "report_date"
    )


def compute_aqi_trend(
    recent: DataFrame, bucket_size: timedelta = TREND_BUCKET
) -> DataFrame:
    """Compute the mean AQI per city and ``time_bucket``. Empty buckets are omitted."""
    return (
        filter_non_null_city(recent)
        .groupBy(floor_time("recorded_at", bucket_size).alias("time_bucket"), "city")
        .agg(aqi.mean_aqi().alias("aqi_value"))
    )


def feed_sort_order() -> list[Column]:
    """Return the sort order: newest first, then city, then the other silver columns descending."""
    tiebreakers = [
        desc(name) for name in SILVER.names if name not in ("recorded_at", "city")
    ]
    return [desc("recorded_at"), asc_nulls_last("city"), *tiebreakers]


def alert_feed(recent: DataFrame, length: int = FEED_LENGTH) -> DataFrame:
    """Return the latest readings of any risk level, adding ``position`` and ``risk_color``.

    All input columns are preserved. The limit runs as a per-partition top-N, so the window only
    has to number ``length`` rows.
    """
    latest = recent.orderBy(*feed_sort_order()).limit(length)
    position = row_number().over(Window.orderBy(*feed_sort_order()))
    color = aqi.risk_color("health_risk")
    return latest.select(position.alias("position"), "*", color.alias("risk_color"))


def get_latest_per_city(recent: DataFrame) -> DataFrame:
    """Return the latest full row per city, even if its AQI is null. Supports streaming input."""
    order_by = ("recorded_at", "aqi_value", "pm25", "co2_ppm", "latitude", "longitude")
    return get_latest_per_key(
        filter_non_null_city(recent).select(SILVER.names), ["city"], order_by
    )


def with_city_centres(df: DataFrame, centres: Centres = CITY_CENTRES) -> DataFrame:
    """Set ``latitude`` and ``longitude`` to the centre of each row's city."""
    latitude, longitude = (
        translate(
            "city",
            {city: centre[i] for city, centre in centres.items()},
            DEFAULT_CENTRE[i],
        )
        for i in (0, 1)
    )
    return df.withColumns({"latitude": latitude, "longitude": longitude})


def map_markers(recent: DataFrame, centres: Centres = CITY_CENTRES) -> DataFrame:
    """Build one marker per city from its latest reading, positioned at the city centre."""
    if "health_risk" not in recent.columns:
        recent = recent.withColumn("health_risk", lit("N/A"))
    readings = filter_non_null_city(recent).select(
        "city", "recorded_at", "aqi_value", "health_risk"
    )
    latest = get_latest_per_key(readings, ["city"], ["recorded_at", "aqi_value"])
    aqi_label = coalesce(format_fixed_point("aqi_value"), lit("nan"))
    return with_city_centres(latest, centres).withColumns(
        {
            "color": aqi.aqi_color("aqi_value"),
            "popup": format_string(POPUP_TEMPLATE, "city", aqi_label, "health_risk"),
            "tooltip": format_string(TOOLTIP_TEMPLATE, "city", aqi_label),
        }
    )


def summarise_city_activity(recent: DataFrame) -> DataFrame:
    """Return the latest timestamp and reading count per city, including the null group."""
    return recent.groupBy("city").agg(
        F.max("recorded_at").alias("last_seen"), count("*").alias("reading_count")
    )


def compute_forecast_readiness(
    recent: DataFrame, min_readings: int = MIN_FORECAST_READINGS
) -> DataFrame:
    """List cities, most recently seen first, and flag those with enough readings to forecast."""
    ranked = with_position(
        summarise_city_activity(recent), desc("last_seen"), asc_nulls_last("city")
    )
    is_ready = col("city").isNotNull() & (col("reading_count") >= min_readings)
    return ranked.select(
        "city",
        col("position").cast("int"),
        "last_seen",
        "reading_count",
        is_ready.alias("ready"),
    ).orderBy("position")


def city_series(recent: DataFrame, city: str | None) -> DataFrame:
    """Return a city's time series as ``ds`` (timestamp) and ``y`` (AQI), sorted by time."""
    readings = recent.filter(col("city") == lit(city))
    return readings.select(
        col("recorded_at").alias("ds"), col("aqi_value").alias("y")
    ).sort("ds")
