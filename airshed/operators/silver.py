"""Silver layer: deduplicated, AQI-classified PM2.5 readings from stations and devices."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from airshed.functions import aqi
from airshed.functions.numbers import finite_or_null
from airshed.functions.times import DAY, timestamp_literal, slot
from airshed.schemas import ORIGIN, SILVER

# Lookback window for the live views.
RECENT_WINDOW = timedelta(hours=6)

# Rows that match on these columns are duplicates of the same reading.
DEDUP_KEYS = (
    *ORIGIN.names,
    "city",
    "recorded_at",
    "pm25",
    "co2_ppm",
    "latitude",
    "longitude",
)

# A partitioning strategy that keeps duplicates of a reading in the same partition.
Layout = Callable[[DataFrame], DataFrame]


def normalize_station_readings(bronze: DataFrame) -> DataFrame:
    """Convert bronze PM2.5 rows that have a timestamp to readings with ``arrived_at``."""
    return bronze.filter(
        (col("pollutant_type") == "pm25") & isnotnull("recorded_at")
    ).select(
        col("location_id").alias("monitor_id"),
        struct(*ORIGIN["station"].dataType.names).alias("station"),
        "city",
        "recorded_at",
        finite_or_null("pollutant_value").alias("pm25"),
        *[finite_or_null(name).alias(name) for name in ("latitude", "longitude")],
        col("loaded_at").alias("arrived_at"),
    )


def normalize_device_readings(devices: DataFrame) -> DataFrame:
    """Convert device rows that have a timestamp to readings with ``arrived_at``."""
    return devices.filter(isnotnull("recorded_at")).select(
        col("device_id").alias("monitor_id"),
        "city",
        "recorded_at",
        *[
            finite_or_null(name).alias(name)
            for name in ("pm25", "co2_ppm", "latitude", "longitude")
        ],
        col("received_at").alias("arrived_at"),
    )


def union_feeds(bronze: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """Union station and device readings, batch or streaming, without deduplicating."""
    readings = normalize_station_readings(bronze).withColumn(
        "co2_ppm", lit(None).cast("double")
    )
    if devices is None:
        return readings
    return readings.unionByName(
        normalize_device_readings(devices), allowMissingColumns=True
    )


def by_time(readings: DataFrame) -> DataFrame:
    """Range-partition readings by time. This :data:`Layout` splits skewed timestamps."""
    return readings.repartitionByRange(
        "recorded_at", *(name for name in DEDUP_KEYS if name != "recorded_at")
    )


def by_monitor_and_day(readings: DataFrame) -> DataFrame:
    """Hash-partition readings by monitor and UTC day. Usable as a :data:`Layout`."""
    return readings.repartition("monitor_id", slot("recorded_at", DAY))


def deduplicate_readings(
    readings: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Deduplicate the output of :func:`union_feeds`, keeping the earliest ``arrived_at``.

    By default, partial aggregation removes duplicates within each task before the shuffle,
    however many a reading has. With a ``layout`` they are removed just after the shuffle, and a
    downstream step that needs the same partitioning avoids a second one.
    """
    earliest_arrival = F.min("arrived_at").alias("arrived_at")
    if layout is None:
        return readings.groupBy(*DEDUP_KEYS).agg(earliest_arrival)
    # Spark preserves the partitioning only if every partition expression is a grouping key.
    day = slot("recorded_at", DAY).alias("_day")
    return layout(readings).groupBy(*DEDUP_KEYS, day).agg(earliest_arrival).drop("_day")


def classify(readings: DataFrame, pm25_col: str = "pm25") -> DataFrame:
    """Add ``aqi_value`` and ``health_risk``, derived from a PM2.5 concentration column."""
    return readings.withColumns(
        {"aqi_value": aqi.aqi_value(pm25_col), "health_risk": aqi.health_risk(pm25_col)}
    )


def build(
    bronze: DataFrame, devices: DataFrame | None = None, layout: Layout | None = None
) -> DataFrame:
    """Build the silver rows, with the origin columns and earliest ``arrived_at`` appended."""
    readings = classify(deduplicate_readings(union_feeds(bronze, devices), layout))
    return readings.select(*SILVER.names, *ORIGIN.names, "arrived_at")


def filter_recent(
    silver: DataFrame, as_of: datetime, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Keep readings at or after ``as_of - lookback``, including future ones from clock skew."""
    return silver.filter(col("recorded_at") >= timestamp_literal(as_of - lookback))


def filter_non_null_city(silver: DataFrame) -> DataFrame:
    """Keep readings with a non-null city."""
    return silver.filter(col("city").isNotNull())


def filter_by_city(silver: DataFrame, city: str | None) -> DataFrame:
    """Keep readings that match ``city`` exactly. None matches nothing."""
    return silver.filter(col("city") == lit(city))


def filter_valid_aqi(silver: DataFrame) -> DataFrame:
    """Keep readings that have an AQI value.

    Filtering on ``health_risk`` is equivalent, and the predicate remains just a few comparisons
    when Spark pushes it down to the scan of the raw feeds.
    """
    return silver.filter(col("health_risk") != aqi.UNKNOWN)
