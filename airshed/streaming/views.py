"""Streaming versions of the dashboard's trend, map, feed and forecast views."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from airshed.functions import aqi
from airshed.functions.times import HOUR, expand_with_adjacent_days, floor_time, shifted
from airshed.models import moments
from airshed.models.history import HORIZON_HOURS
from airshed.operators import dashboard, silver
from airshed.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    ORIGIN,
    SILVER,
    STRING,
    TIMESTAMP,
    build_schema,
)
from airshed.sources.landing import DEVICES, STATIONS, Landing
from airshed.sources.scratch import briefly_materialized
from airshed.sources.tables import Table
from airshed.sources.warehouse import READING_DATE, Warehouse, with_reading_date
from airshed.streaming.ingest import clean_device_readings
from airshed.streaming.lateness import first_sightings, stream_on_time_rows
from airshed.streaming.runs import start_update_stream

TREND = build_schema(
    time_bucket=TIMESTAMP, city=STRING, aqi_value=DOUBLE, reading_count=BIGINT
)
FEED = build_schema(build_schema(position=INT), SILVER, risk_color=STRING)
FORECAST = build_schema(
    city=STRING,
    issued_at=TIMESTAMP,
    reading_count=BIGINT,
    aqi_now=DOUBLE,
    aqi_in_6h=DOUBLE,
)

_TREND_SUM_COLUMNS = ("reading_count", "aqi_count", "aqi_hundredths")


def trend_table(warehouse: Warehouse) -> Table:
    """Return the table of mean AQI per city and 10-minute bucket, with the underlying sums."""
    schema = build_schema(TREND, aqi_count=BIGINT, aqi_hundredths=BIGINT)
    return warehouse.readings_table("live_trend", schema)


def start_trend(
    landing: Landing, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Aggregate on-time readings into time buckets, deduplicating within and across batches."""
    devices = stream_on_time_rows(landing, DEVICES) if landing.has(DEVICES) else None
    all_readings = silver.union_feeds(stream_on_time_rows(landing, STATIONS), devices)
    readings = silver.filter_non_null_city(all_readings).select(*silver.DEDUP_KEYS)
    dedup_table = warehouse.readings_table("live_trend_readings", readings.schema)

    def aggregate_buckets(partials: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _TREND_SUM_COLUMNS]
        mean = try_divide("aqi_hundredths", col("aqi_count") * 100)
        totals = partials.groupBy(READING_DATE, "time_bucket", "city").agg(*sums)
        return totals.withColumn("aqi_value", mean)

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        with first_sightings(batch, dedup_table) as new_readings:
            bucket_columns = {
                "time_bucket": floor_time("recorded_at", dashboard.TREND_BUCKET),
                "reading_count": lit(1),
                "aqi_count": isnotnull("aqi_value").cast("int"),
                "aqi_hundredths": aqi.aqi_hundredths(),
            }
            updates = aggregate_buckets(new_readings.withColumns(bucket_columns))
            trend_table(warehouse).merge(
                updates, lambda a, b: aggregate_buckets(a.unionByName(b)), batch_id
            )

    return start_update_stream(
        readings, write_batch, warehouse.progress("live_trend"), interval
    )


def latest_table(warehouse: Warehouse) -> Table:
    """Return the table of each city's latest reading. Rows never expire, so filter by age on read."""
    return warehouse.table("live_latest", SILVER)


def start_latest(
    landing: Landing, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert each city's latest reading. State is one row per city, and duplicates have no effect."""
    updates = dashboard.get_latest_per_city(
        silver.classify(_stream_new_readings(landing))
    )
    table = latest_table(warehouse)
    progress = warehouse.progress("live_latest")
    return start_update_stream(
        updates, lambda batch, _: table.upsert(batch, ["city"]), progress, interval
    )


def feed_table(warehouse: Warehouse) -> Table:
    """Return the table of latest readings, which retains origin columns for later deduplication."""
    return warehouse.table("live_feed", build_schema(FEED, ORIGIN))


def start_feed(
    landing: Landing,
    warehouse: Warehouse,
    as_of: datetime,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Overwrite the feed on each batch with the latest of the existing and incoming readings."""

    def write_batch(batch: DataFrame, _: str) -> None:
        def rebuild_feed(feed: DataFrame) -> DataFrame:
            recent = silver.filter_recent(feed, as_of).select(*silver.DEDUP_KEYS)
            candidates = recent.union(
                _filter_latest_timestamps(batch, dashboard.FEED_LENGTH)
            )
            return dashboard.alert_feed(silver.classify(candidates.distinct()))

        feed_table(warehouse).revise(rebuild_feed)

    readings = silver.filter_recent(_stream_new_readings(landing), as_of).select(
        *silver.DEDUP_KEYS
    )
    return start_update_stream(
        readings, write_batch, warehouse.progress("live_feed"), interval
    )


def forecast_table(warehouse: Warehouse) -> Table:
    """Return the table of linear forecasts per city and issue hour."""
    return warehouse.readings_table("live_forecast", FORECAST)


def start_forecast(
    landing: Landing, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert hourly forecasts, each a linear fit to the preceding hours of device readings.

    New readings are aggregated into statistical moments per city and hour, and only forecasts
    that depend on an updated hour are recomputed.
    """
    readings = silver.filter_non_null_city(
        clean_device_readings(stream_on_time_rows(landing, DEVICES))
    )
    valid_readings = silver.filter_valid_aqi(silver.classify(readings)).select(
        readings.columns
    )
    dedup_table = warehouse.readings_table("live_forecast_readings", readings.schema)
    moments_table = warehouse.readings_table(
        "live_forecast_hours", moments.MOMENTS_SCHEMA
    )

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        with (
            first_sightings(batch, dedup_table) as new_readings,
            briefly_materialized(
                with_reading_date(
                    moments.compute_hourly_moments(new_readings), "origin"
                )
            ) as updates,
        ):

            def merge_updates(existing: DataFrame) -> DataFrame:
                return with_reading_date(
                    moments.merge_moments(existing.unionByName(updates)), "origin"
                )

            dates = moments_table.partitions_of(updates)
            moments_table.revise(merge_updates, dates.__contains__, batch_id)
            forecasts = _compute_affected_forecasts(
                moments_table.read_dates(expand_with_adjacent_days(dates)), updates
            )
            forecast_table(warehouse).upsert(forecasts, ["city", "issued_at"])

    return start_update_stream(
        valid_readings, write_batch, warehouse.progress("live_forecast"), interval
    )


def _filter_latest_timestamps(readings: DataFrame, count: int) -> DataFrame:
    """Keep rows at the latest ``count`` timestamps, which cover the latest ``count`` distinct readings."""
    timestamps = (
        readings.select("recorded_at")
        .distinct()
        .orderBy(desc("recorded_at"))
        .limit(count)
    )
    return readings.join(broadcast(timestamps), "recorded_at", "left_semi").select(
        readings.columns
    )


def _compute_affected_forecasts(
    hourly_moments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute from hourly moments the forecasts whose lookback window includes an hour in ``updates``."""
    affected_keys = updates.select("city", _explode_issue_times())
    history = hourly_moments.select("*", _explode_issue_times()).join(
        affected_keys, ["city", "issued_at"], "left_semi"
    )
    has_min_readings = col("reading_count") >= dashboard.MIN_FORECAST_READINGS
    window_moments = moments.merge_moments(moments.shift_origin(history, "issued_at"))
    forecasts = window_moments.filter(
        has_min_readings & (col("first_at") < col("last_at"))
    ).withColumns(
        {
            "issued_at": col("origin"),
            "aqi_now": moments.predict_at(0),
            "aqi_in_6h": moments.predict_at(HORIZON_HOURS),
        }
    )
    return with_reading_date(forecasts, "issued_at")


def _explode_issue_times() -> Column:
    issue_times = [
        shifted("origin", HOUR * (n + 1)) for n in range(silver.RECENT_WINDOW // HOUR)
    ]
    return explode(array(*issue_times)).alias("issued_at")


def _stream_new_readings(landing: Landing) -> DataFrame:
    return silver.union_feeds(
        landing.stream(STATIONS), landing.stream_optional(DEVICES)
    )
