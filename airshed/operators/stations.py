"""Station data quality checks and summaries, built from bronze and the station catalog."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lpad,
    map_from_entries,
    row_number,
    split,
    struct,
    trim,
    try_divide,
    try_element_at,
    when,
)

from airshed.functions.geo import has_valid_position
from airshed.functions.numbers import is_valid_concentration, is_finite
from airshed.functions.times import date_of, hour_of, timestamp_literal
from airshed.operators.catalogs import POLLUTANTS, UNKNOWN_CITY
from airshed.operators.joins import lookup_join
from airshed.operators.proximity import cluster_by_distance, find_nearest_within
from airshed.operators.sequences import get_latest_per_key
from airshed.operators.silver import RECENT_WINDOW
from airshed.schemas import RECORD
from airshed.sources.scratch import materialize

# Keys that identify a time series: one station's measurements of one pollutant.
SERIES_KEYS = ("location_id", "pollutant_type")


def is_valid_reading() -> Column:
    """Check whether a bronze row has a timestamp and a valid concentration."""
    return col("recorded_at").isNotNull() & is_valid_concentration("pollutant_value")


def filter_valid_pm25(bronze: DataFrame) -> DataFrame:
    """Keep the valid PM2.5 rows in bronze."""
    return bronze.filter((col("pollutant_type") == "pm25") & is_valid_reading())


def deduplicate_bronze(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze records, adding their first load time and occurrence count."""
    return bronze.groupBy(RECORD.names).agg(
        F.min("loaded_at").alias("first_loaded_at"), count("*").alias("copies")
    )


def find_conflicts(bronze: DataFrame) -> DataFrame:
    """Find observations with more than one distinct finite value in bronze."""
    observation_keys = (*SERIES_KEYS, "recorded_at")
    distinct_values = (
        bronze.filter(col("recorded_at").isNotNull() & is_finite("pollutant_value"))
        .groupBy(*observation_keys, "pollutant_value")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    return (
        distinct_values.groupBy(*observation_keys)
        .agg(
            count("*").alias("value_count"),
            F.min("pollutant_value").alias("min_value"),
            F.max("pollutant_value").alias("max_value"),
            _last_loaded_value(lit(True)).alias("newest_value"),
        )
        .filter(col("value_count") > 1)
    )


def compute_freshness(
    bronze: DataFrame, as_of: datetime, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Return each series' latest valid reading and whether the live views still include it."""
    valid_reading = when(
        is_valid_reading(), struct("recorded_at", "loaded_at", "pollutant_value")
    )
    last_reading_at = col("last.recorded_at")
    status = (
        when(last_reading_at.isNull(), "no_data")
        .when(last_reading_at >= timestamp_literal(as_of - lookback), "live")
        .otherwise("stale")
    )
    return (
        bronze.groupBy(*SERIES_KEYS)
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            F.max(valid_reading).alias("last"),
        )
        .select(
            *SERIES_KEYS,
            "last_loaded_at",
            last_reading_at.alias("last_reading_at"),
            col("last.pollutant_value").alias("last_value"),
            status.alias("status"),
        )
    )


def compute_daily_coverage(bronze: DataFrame) -> DataFrame:
    """Compute the hours covered and the longest gap for each series on each load date.

    Each day's covered hours are stored as a bitmask, in one map per series. The sizes of that
    map and the list of load dates are bounded by the number of days, not the number of readings.
    """
    day = when(is_valid_reading(), date_of("recorded_at"))
    hour_bit = call_function("shiftleft", lit(1), hour_of("recorded_at"))
    map_entry = when(col("day").isNotNull(), struct("day", "hours"))
    series = (
        bronze.groupBy(*SERIES_KEYS, day.alias("day"))
        .agg(bit_or(hour_bit).alias("hours"))
        .groupBy(*SERIES_KEYS)
        .agg(map_from_entries(collect_list(map_entry)).alias("hours_by_day"))
    )
    load_dates = bronze.select(date_of("loaded_at").alias("day")).distinct()
    report_dates = load_dates.agg(collect_list("day")).scalar()
    hour_mask = coalesce(try_element_at("hours_by_day", "report_date"), lit(0))
    gaps = split(lpad(F.bin(hour_mask), 24, "0"), "1")
    return series.withColumn("report_date", explode(report_dates)).select(
        *SERIES_KEYS,
        "report_date",
        bit_count(hour_mask).alias("hours_covered"),
        length(array_max(gaps)).alias("longest_gap_hours"),
    )


def pair_pm25_pm10(bronze: DataFrame) -> DataFrame:
    """Pivot the last loaded PM2.5 and PM10 per station and timestamp, and add their ratio."""
    pollutant = col("pollutant_type")
    return (
        bronze.filter(pollutant.isin(*POLLUTANTS) & is_valid_reading())
        .groupBy("location_id", "recorded_at")
        .agg(
            *[_last_loaded_value(pollutant == name).alias(name) for name in POLLUTANTS]
        )
        .withColumn("fine_share", try_divide("pm25", "pm10"))
    )


def deduplicate_station_pm25(bronze: DataFrame) -> DataFrame:
    """Return the last loaded valid ``pm25`` per station and timestamp."""
    grouped = filter_valid_pm25(bronze).groupBy("location_id", "recorded_at")
    return grouped.agg(_last_loaded_value(lit(True)).alias("pm25"))


def get_pm25_station_positions(bronze: DataFrame) -> DataFrame:
    """Return the last loaded valid position of each station that measures PM2.5."""
    positions = bronze.filter((col("pollutant_type") == "pm25") & has_valid_position())
    positions = positions.select("location_id", "loaded_at", "latitude", "longitude")
    return get_latest_per_key(
        positions, ["location_id"], ["loaded_at", "latitude", "longitude"]
    ).drop("loaded_at")


def rank_worst_per_city(bronze: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` stations by mean PM2.5 per city and day.

    Spark applies the limit within each task before the shuffle, so even a large city shuffles
    at most ``top_n`` rows per task for each day.
    """
    daily_means = (
        filter_valid_pm25(bronze)
        .select("location_id", "city", "recorded_at", "pollutant_value")
        .distinct()
        .groupBy("city", date_of("recorded_at").alias("report_date"), "location_id")
        .agg(
            avg("pollutant_value").alias("avg_pm25"), count("*").alias("reading_count")
        )
    )
    rank_window = Window.partitionBy("city", "report_date").orderBy(
        F.round("avg_pm25", 6).desc(), "location_id"
    )
    return (
        daily_means.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "city",
            "report_date",
            "position",
            "location_id",
            "avg_pm25",
            "reading_count",
        )
    )


def suggest_cities(catalog: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """For each station with an unknown city, suggest that of the nearest station that has one."""
    catalog = materialize(catalog.withColumnRenamed("location_id", "id"))
    without_city = catalog.filter(col("city") == UNKNOWN_CITY)
    with_city = catalog.filter((col("city") != UNKNOWN_CITY) & (trim("city") != ""))
    nearest = find_nearest_within(
        without_city.filter(has_valid_position()),
        with_city.filter(has_valid_position()),
        radius_km,
    )
    cities = with_city.select(
        col("id").alias("target_id"), col("city").alias("suggested_city")
    )
    return without_city.join(nearest.join(cities, "target_id"), "id", "left").select(
        col("id").alias("location_id"),
        "suggested_city",
        col("target_id").alias("nearest_location_id"),
        "distance_km",
    )


def assign_sites(catalog: DataFrame, link_km: float = 0.5) -> DataFrame:
    """Cluster stations into sites: connected components with edges of at most ``link_km``."""
    points = materialize(
        catalog.select(col("location_id").alias("id"), "latitude", "longitude")
    )
    clusters = cluster_by_distance(points.filter(has_valid_position()), link_km)
    without_position = points.filter(~has_valid_position().eqNullSafe(True)).select(
        "id", "id"
    )
    members = materialize(
        clusters.union(without_position).toDF("location_id", "site_id")
    )
    site_sizes = members.groupBy("site_id").agg(count("*").alias("site_size"))
    return lookup_join(members, site_sizes, "site_id").select(
        "location_id", "site_id", "site_size"
    )


def _last_loaded_value(condition: Column) -> Column:
    """Aggregate to the last loaded value matching ``condition``. Ties go to the larger value."""
    return F.max(when(condition, struct("loaded_at", "pollutant_value")))[
        "pollutant_value"
    ]
