"""Test row factories and DataFrame helpers. All names, coordinates and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.operators import silver
from airshed.schemas import BRONZE, DEVICE_READING
from airshed.sources.landing import FEEDS, Feed, Landing

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")

_id_counter = count(1)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to :data:`NOW`, such as ``at(hours=-2)``."""
    return NOW + timedelta(**offset)


def make_device_reading(
    recorded_at: datetime | None = NOW, pm25: float | None = 20.0, **fields: Any
) -> dict:
    return {
        "device_id": 1,
        "city": "Lahore",
        "recorded_at": recorded_at,
        "pm25": pm25,
        "latitude": 31.5,
        "longitude": 74.3,
        "received_at": recorded_at or NOW,
        **fields,
    }


def station(
    recorded_at: datetime | None = NOW, value: float | None = 20.0, **fields: Any
) -> dict:
    return {
        "location_id": 1,
        "station_name": "Mill Gate",
        "city": "Lahore",
        "country_code": "PK",
        "latitude": 31.5,
        "longitude": 74.3,
        "pollutant_type": "pm25",
        "pollutant_value": value,
        "unit": "ug/m3",
        "recorded_at": recorded_at,
        "loaded_at": recorded_at or NOW,
        **fields,
    }


def make_response(resource_id: int, content: list | str | None, **fields: Any) -> dict:
    """Build an API response row for a page, station or sensor from a result list or raw body."""
    body = json.dumps({"results": content}) if isinstance(content, list) else content
    return {
        "response_id": next(_id_counter),
        **dict.fromkeys(("page_number", "location_id", "sensor_id"), resource_id),
        "fetched_at": NOW,
        "status_code": 200,
        "body": body,
        **fields,
    }


def make_location(
    location_id: Any, latitude: Any = 31.5, longitude: Any = 74.3, **fields: Any
) -> dict:
    coordinates = {"latitude": latitude, "longitude": longitude}
    defaults = {"id": location_id, "name": "Mill Gate", "locality": "Lahore"}
    return {**defaults, "coordinates": coordinates, **fields}


def make_sensor(
    sensor_id: Any, name: str = "pm25", units: str | None = "ug/m3"
) -> dict:
    return {"id": sensor_id, "parameter": {"name": name, "units": units}}


def make_measurement(timestamp: datetime | str | None, value: Any = 20.0) -> dict:
    return {
        "value": value,
        "datetime": (
            timestamp.isoformat() if isinstance(timestamp, datetime) else timestamp
        ),
    }


def make_latest_measurement(
    timestamp: datetime | str | None, value: Any = 20.0, name: str = "pm25"
) -> dict:
    return {
        "parameter": {"name": name, "units": "ug/m3"},
        "latest": make_measurement(timestamp, value),
    }


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
):
    """Create a DataFrame from dictionaries or tuples. Missing dictionary keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_silver(
    spark: SparkSession, devices: Iterable[dict], stations: Iterable[dict] = ()
):
    return silver.build(
        make_df(spark, stations, BRONZE), make_df(spark, devices, DEVICE_READING)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps, preserving row order."""
    return df.toArrow().to_pylist()


def to_pandas(df: DataFrame):
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


class LandingZoneFixture:
    """A landing zone that starts with empty feeds and lets tests append Parquet files."""

    def __init__(self, spark: SparkSession, root_dir: Path) -> None:
        self.folder = str(root_dir)
        self.landing = Landing(spark, self.folder)
        for feed in FEEDS:
            self.land(feed, [])

    def land(self, feed: Feed, rows: Iterable[dict]) -> None:
        feed_dir = Path(self.landing.path(feed))
        feed_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(feed.schema))
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(table, feed_dir / "_unfinished")
        (feed_dir / "_unfinished").rename(feed_dir / f"{next(_id_counter)}.parquet")
