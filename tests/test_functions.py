"""Tests for the AQI, rounding, time and distance column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json, struct

from airshed.functions import aqi, geo, json_values, numbers, times
from tests.rows import INF, NAN, collect_dicts, make_df

UTC = timezone.utc

# Each example runs a Spark job over a long list, so limit the count and disable the deadline.
few_examples = settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, values, data_type="double"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row["y"] for row in collect_dicts(df.select(expression.alias("y")))]


def reference_aqi(pm25):
    for band in aqi.AQI_BANDS:
        if band.pm25_low <= pm25 <= band.pm25_high:
            slope = (band.index_high - band.index_low) / (
                band.pm25_high - band.pm25_low
            )
            return round(slope * (pm25 - band.pm25_low) + band.index_low, 2)
    return None


def test_aqi_value_category_risk_and_colors_at_band_boundaries(spark):
    expected = {
        0.0: (0.0, "GOOD", "LOW", "green", "green"),
        0.006: (0.03, "GOOD", "LOW", "green", "green"),
        0.018: (0.07, "GOOD", "LOW", "green", "green"),
        0.03: (0.12, "GOOD", "LOW", "green", "green"),
        12.0: (50.0, "GOOD", "LOW", "green", "yellow"),
        12.1: (51.0, "MODERATE", "LOW", "green", "yellow"),
        20.0: (67.61, "MODERATE", "LOW", "green", "yellow"),
        35.4: (100.0, "MODERATE", "LOW", "green", "orange"),
        35.5: (101.0, "UNHEALTHY FOR SENSITIVE", "MEDIUM", "yellow", "orange"),
        55.4: (150.0, "UNHEALTHY FOR SENSITIVE", "MEDIUM", "yellow", "orange"),
        55.5: (151.0, "UNHEALTHY", "HIGH", "orange", "orange"),
        150.4: (200.0, "UNHEALTHY", "HIGH", "orange", "red"),
        150.5: (201.0, "VERY UNHEALTHY", "HIGH", "orange", "red"),
        250.4: (300.0, "VERY UNHEALTHY", "HIGH", "orange", "red"),
        250.5: (301.0, "HAZARDOUS", "CRITICAL", "red", "red"),
        500.4: (500.0, "HAZARDOUS", "CRITICAL", "red", "red"),
    }
    out_of_range = [None, NAN, INF, -0.1, 12.05, 35.45, 55.45, 150.45, 250.45, 500.5]
    expected |= dict.fromkeys(out_of_range, (None, None, "UNKNOWN", "red", "red"))
    aqi_value = aqi.aqi_value("x")
    category = aqi.aqi_category("x")
    risk = aqi.health_risk("x")
    labels = struct(
        aqi_value, category, risk, aqi.risk_color(risk), aqi.aqi_color(aqi_value)
    )
    results = [tuple(row.values()) for row in evaluate(spark, labels, expected)]
    assert results == [*expected.values()]
    assert all(evaluate(spark, aqi.category_risk(category) == risk, expected))


def test_aqi_matches_python_reference_across_pm25_range(spark):
    pm25_df = spark.range(501_000).select((col("id") / 1000).alias("pm25"))
    result = pm25_df.withColumn("index", aqi.aqi_value("pm25")).toArrow()
    aqi_values = result["index"].to_pylist()
    assert aqi_values == [reference_aqi(pm25) for pm25 in result["pm25"].to_pylist()]
    non_null = [value for value in aqi_values if value is not None]
    assert non_null == sorted(non_null) and (non_null[0], non_null[-1]) == (0, 500)


rounding_boundary_values = st.integers(-(10**6), 10**6).map(lambda n: n / 200)


@few_examples
@given(
    st.lists(rounding_boundary_values | st.floats(-1e6, 1e6), min_size=50),
    st.integers(0, 2),
)
def test_round_half_even_matches_python_round(spark, values, decimals):
    rounded = evaluate(spark, numbers.round_half_even("x", decimals), values)
    assert rounded == [round(value, decimals) for value in values]


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.integers(), min_size=100
    )
)
def test_json_numbers_parse_with_full_double_precision(spark, values):
    parsed = evaluate(
        spark, json_values.number(parse_json("x"), "$"), map(repr, values), "string"
    )
    assert parsed == [float(value) for value in values]


def test_finite_or_null_replaces_non_finite_values(spark):
    cleaned = evaluate(
        spark, numbers.finite_or_null("x"), [NAN, INF, -INF, None, -1.0, 1e308]
    )
    assert cleaned == [None, None, None, None, -1.0, 1e308]


def test_parse_iso_handles_format_variants_and_invalid_input(spark):
    base_time = datetime(2024, 1, 30, 5, tzinfo=UTC)
    expected = {
        "2024-01-30T05:00:00Z": base_time,
        "2024-01-30T05:00:00.000Z": base_time,
        "2024-01-30T10:00:00+05:00": base_time,
        "2024-01-30T01:30:00-0330": base_time,
        "2024-01-30T10:00+05": base_time,
        "2024-01-30T05:00:00": base_time,
        "2024-01-30 05:00": base_time,
        "2024-01-30T05Z": base_time,
        "20240130T050000Z": base_time,
        "2024-01-30T05:00:00,25": base_time + timedelta(milliseconds=250),
        "2024-01-30T05:00:00.123456789Z": base_time + timedelta(microseconds=123456),
        "2024-01-30": base_time - timedelta(hours=5),
    }
    invalid = [
        None,
        "",
        "pending",
        "now",
        "2024",
        "2024-1-3",
        "05:00:00",
        "2024-01-30T05:00Zx",
    ]
    invalid += ["2024-01-41T05:00:00Z", "2023-02-29T05:00:00Z", "2024-01-30T25:00:00Z"]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, times.parse_iso(col("x")), expected, "string") == [
        *expected.values()
    ]


def test_time_arithmetic_ignores_session_time_zone_and_works_before_epoch(spark):
    timestamps = [
        datetime(2024, 3, 9, 20, 9, 59, 999999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
    ]

    def evaluate_on_timestamps(expression):
        return evaluate(spark, expression, timestamps, "timestamp")

    assert evaluate_on_timestamps(times.shifted("x", times.DAY)) == [
        ts + times.DAY for ts in timestamps
    ]
    assert evaluate_on_timestamps(times.floor_time("x", 10 * times.MINUTE)) == [
        datetime(2024, 3, 9, 20, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 50, tzinfo=UTC),
    ]
    assert evaluate_on_timestamps(times.date_of("x")) == [
        date(2024, 3, 9),
        date(1969, 12, 31),
    ]
    assert evaluate_on_timestamps(times.date_of("x", "Asia/Karachi")) == [
        date(2024, 3, 10),
        date(1970, 1, 1),
    ]
    assert evaluate_on_timestamps(times.hour_of("x", "+05:00")) == [1, 4]


def test_position_validation_and_great_circle_distance(spark):
    coords = [(0, 1), (90, -180), (0, 0), (999, 999), (NAN, 1), (None, 1)]
    positions_df = make_df(spark, coords, "latitude double, longitude double")
    assert positions_df.filter(geo.has_valid_position()).count() == 2
    coord_pairs = [(0, 179.5, 0, -179.5), (90, 0, -90, 0)]
    pairs_df = make_df(spark, coord_pairs, "a double, b double, c double, d double")
    distances = [
        row[0] for row in pairs_df.select(geo.great_circle_km(*"abcd")).collect()
    ]
    assert distances == pytest.approx([111.19493, 20015.0868])
