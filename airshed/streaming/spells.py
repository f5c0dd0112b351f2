"""Incrementally maintain critical alerts and device outages from streaming readings.

Both are built on sessions: runs of a device's readings separated by no more than a maximum gap.
An alert is a session of critical readings, and an outage is the gap after a session of any
readings. A late reading can extend a session or merge two. Spark's session windows cannot emit
these updates while still open, so sessions are merged in the stored table instead.

Each stored session records the start of the device's next session and is partitioned by that
date. A batch can only affect sessions with no successor, or whose successor starts at or after
the batch's earliest reading. Older partitions are left untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from airshed.functions.aqi import CRITICAL_BAND
from airshed.functions.times import HOUR, date_of, timestamp_literal, slot
from airshed.operators.sequences import merge_intervals
from airshed.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, build_schema
from airshed.sources.landing import DEVICES, Landing
from airshed.sources.scratch import briefly_materialized
from airshed.sources.tables import Table
from airshed.sources.warehouse import Warehouse
from airshed.streaming.lateness import first_sightings, stream_on_time_rows
from airshed.streaming.runs import start_update_stream

_CRITICAL_READING = build_schema(device_id=BIGINT, recorded_at=TIMESTAMP, pm25=DOUBLE)


@dataclass(frozen=True)
class SessionSpec:
    """Sessionization settings: table name, maximum gap between readings, and column names.

    ``measures`` maps each measure to its data type and the aggregate that merges partial sessions.
    """

    name: str
    max_gap: timedelta
    start: str
    end: str
    next_start: str
    measures: Mapping[str, tuple[DataType, Callable[[str], Column]]] = field(
        default_factory=dict
    )

    def table(self, warehouse: Warehouse) -> Table:
        timestamp_fields = dict.fromkeys(
            (self.start, self.end, self.next_start), TIMESTAMP
        )
        measure_fields = {
            name: data_type for name, (data_type, _) in self.measures.items()
        }
        schema = build_schema(
            device_id=BIGINT, **timestamp_fields, **measure_fields, next_date=DATE
        )
        return warehouse.table(self.name, schema, "next_date")

    def add(self, readings: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
        """Merge a micro-batch into the session table, skipping a replay of the last merged batch."""
        # Readings in the same max_gap-sized time bucket always belong to one session, so
        # pre-aggregating reduces even the busiest device to one row per bucket before the sort.
        buckets = readings.groupBy(
            "device_id", slot("recorded_at", self.max_gap).alias("slot")
        ).agg(
            F.min("recorded_at").alias(self.start),
            F.max("recorded_at").alias(self.end),
            *self._combined_measures(),
        )
        with briefly_materialized(buckets.drop("slot")) as intervals:
            min_date = intervals.agg(date_of(F.min(self.start))).first()[0]
            if min_date is not None:
                self.table(warehouse).revise(
                    lambda existing: self._merged(
                        existing.select(intervals.columns).union(intervals)
                    ),
                    covers=lambda day: day is None or day >= min_date,
                    change_id=batch_id,
                )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        measures = self._combined_measures()
        sessions = merge_intervals(
            intervals, "device_id", self.start, self.end, self.max_gap, measures
        )
        next_start = lead(self.start).over(
            Window.partitionBy("device_id").orderBy(self.start)
        )
        with_next_start = sessions.withColumn(self.next_start, next_start)
        return with_next_start.withColumn("next_date", date_of(self.next_start))

    def _combined_measures(self) -> list[Column]:
        return [
            agg_func(name).alias(name) for name, (_, agg_func) in self.measures.items()
        ]


ALERT_SESSIONS = SessionSpec(
    name="critical_alerts",
    max_gap=HOUR,
    start="first_at",
    end="last_at",
    next_start="next_alert_at",
    measures={"reading_count": (BIGINT, F.sum), "peak_pm25": (DOUBLE, F.max)},
)
ACTIVITY_SESSIONS = SessionSpec(
    name="device_outages",
    max_gap=2 * HOUR,
    start="active_from",
    end="silent_from",
    next_start="resumed_at",
)


def start_critical_alerts(
    landing: Landing, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that creates or extends one alert per device session of critical readings."""
    dedup_table = warehouse.readings_table("critical_readings", _CRITICAL_READING)

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        with first_sightings(batch, dedup_table) as new_readings:
            with_measures = new_readings.withColumns(
                {"reading_count": lit(1), "peak_pm25": col("pm25")}
            )
            ALERT_SESSIONS.add(with_measures, warehouse, batch_id)

    is_critical = col("pm25").between(CRITICAL_BAND.pm25_low, CRITICAL_BAND.pm25_high)
    critical = (
        stream_on_time_rows(landing, DEVICES)
        .filter(is_critical)
        .select(_CRITICAL_READING.names)
    )
    return start_update_stream(
        critical, write_batch, warehouse.progress(ALERT_SESSIONS.name), interval
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all stored alerts, including open ones."""
    alerts = ALERT_SESSIONS.table(warehouse).read_or_empty()
    return alerts.select(
        "device_id", "first_at", "last_at", "reading_count", "peak_pm25"
    )


def start_outages(
    landing: Landing, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that records closed outages and each device's last-seen time."""

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        ACTIVITY_SESSIONS.add(batch, warehouse, batch_id)

    readings = stream_on_time_rows(landing, DEVICES).select("device_id", "recorded_at")
    return start_update_stream(
        readings, write_batch, warehouse.progress(ACTIVITY_SESSIONS.name), interval
    )


def read_outages(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return closed outages and ongoing gaps that exceed the outage threshold at ``as_of``."""
    is_overdue = col("silent_from") < timestamp_literal(
        as_of - ACTIVITY_SESSIONS.max_gap
    )
    sessions = ACTIVITY_SESSIONS.table(warehouse).read_or_empty()
    outages = sessions.filter(col("resumed_at").isNotNull() | is_overdue)
    return outages.select("device_id", "silent_from", "resumed_at")
