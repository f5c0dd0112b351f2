"""Schema definitions for the landing feeds and the bronze, silver and gold tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_columns(actual: Iterable[str], required: Iterable[str], table: str) -> None:
    """Raise if any required column is missing, ignoring the case of the names in ``actual``."""
    actual_lower = {name.lower() for name in actual}
    missing = [name for name in required if name not in actual_lower]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )


def _build_response_schema(**request_columns: DataType) -> StructType:
    return build_schema(
        response_id=BIGINT,
        **request_columns,
        fetched_at=TIMESTAMP,
        status_code=INT,
        body=STRING,
    )


PAGE_RESPONSE = _build_response_schema(page_number=INT)
STATION_RESPONSE = _build_response_schema(location_id=BIGINT)
SENSOR_RESPONSE = _build_response_schema(sensor_id=BIGINT)

RECORD = build_schema(
    location_id=BIGINT,
    station_name=STRING,
    city=STRING,
    country_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    pollutant_type=STRING,
    pollutant_value=DOUBLE,
    unit=STRING,
    recorded_at=TIMESTAMP,
)
BRONZE = build_schema(RECORD, loaded_at=TIMESTAMP)

DEVICE_READING = build_schema(
    device_id=BIGINT,
    city=STRING,
    recorded_at=TIMESTAMP,
    pm25=DOUBLE,
    co2_ppm=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    received_at=TIMESTAMP,
)

SILVER = build_schema(
    city=STRING,
    recorded_at=TIMESTAMP,
    aqi_value=DOUBLE,
    pm25=DOUBLE,
    co2_ppm=DOUBLE,
    health_risk=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

# Provenance columns stored with each silver row to distinguish duplicates from identical readings
# taken by different monitors. ``station`` is null for device readings.
ORIGIN = build_schema(
    monitor_id=BIGINT,
    station=build_schema(station_name=STRING, country_code=STRING, unit=STRING),
)

GOLD = build_schema(
    city=STRING,
    report_date=DATE,
    avg_aqi=DOUBLE,
    max_aqi=DOUBLE,
    min_aqi=DOUBLE,
    avg_pm25=DOUBLE,
    avg_co2=DOUBLE,
    dominant_risk=STRING,
    reading_count=BIGINT,
    livability_score=DOUBLE,
    health_advisory=STRING,
    created_at=TIMESTAMP,
)
