"""Tests for the dashboard KPIs, AQI trend, alert feed, map markers and city list."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from airshed.operators import dashboard, silver
from airshed.plans import build, publish
from airshed.schemas import BRONZE, DEVICE_READING, GOLD
from airshed.sources.warehouse import Warehouse
from tests.rows import (
    NOW,
    at,
    make_device_reading,
    collect_dicts,
    make_df,
    build_silver,
    collect_sorted_tuples,
)

LABELS = ("highest_label", "total_label", "critical_label", "as_of_label")


def make_gold_df(spark, *days):
    columns = ("city", "report_date", "avg_aqi", "dominant_risk", "reading_count")
    rows = [
        dict(zip(columns, (city, day and date(2024, 1, day), *rest)))
        for city, day, *rest in days
    ]
    return make_df(spark, rows, GOLD)


@pytest.fixture
def recent(spark):
    rows = [
        make_device_reading(at(hours=-6, seconds=-1), 400.0),
        make_device_reading(at(hours=-6), 35.4),
        make_device_reading(at(hours=-6, seconds=599), 150.4),
        make_device_reading(at(hours=-6, seconds=600), None),
        make_device_reading(at(hours=1), 0.6, city="Quetta"),
        make_device_reading(at(hours=1), 12.0, city=None),
    ]
    return silver.filter_recent(build_silver(spark, rows), NOW)


@pytest.mark.parametrize(
    ("days", "labels"),
    [
        (
            [
                ("Lahore", 29, 320.5, "CRITICAL", 300),
                ("Multan", 30, 320.5, "CRITICAL", 200),
                (None, 30, 320.5, "LOW", 1490),
                ("Peshawar", 30, None, "UNKNOWN", 10),
            ],
            ("Multan (320)", "2,000", "25.0%", "2024-01-30"),
        ),
        ([(None, 5, 1.5, "LOW", 1)], ("None (2)", "1", "0.0%", "2024-01-05")),
        ([("Multan", 5, None, "UNKNOWN", 1)], ("N/A", "1", "0.0%", "2024-01-05")),
        ([], ("N/A", "0", "0%", "No Data")),
    ],
)
def test_kpi_labels(spark, days, labels):
    assert collect_sorted_tuples(
        dashboard.compute_kpis(make_gold_df(spark, *days)), *LABELS
    ) == [labels]


def test_livability_chart_sorts_by_date_descending_without_score_column(spark):
    gold_df = make_gold_df(
        spark, *[("Multan", day, 1.0, "LOW", 1) for day in (3, None, 9)]
    )
    chart_df = dashboard.build_livability_chart(gold_df.drop("livability_score"))
    assert chart_df.columns == ["city", "report_date", "avg_aqi", "health_advisory"]
    dates = [row["report_date"] for row in collect_dicts(chart_df)]
    assert dates == [None, date(2024, 1, 9), date(2024, 1, 3)]


def test_trend_keeps_null_aqi_bucket_and_drops_null_city(recent):
    assert collect_sorted_tuples(dashboard.compute_aqi_trend(recent)) == [
        (at(hours=-6), "Lahore", 150.0),
        (at(hours=-6, minutes=10), "Lahore", None),
        (at(hours=1), "Quetta", 2.5),
    ]


def test_alert_feed_order_and_colors(recent):
    assert collect_sorted_tuples(
        dashboard.alert_feed(recent, length=4), "position", "city", "risk_color"
    ) == [
        (1, "Quetta", "green"),
        (2, None, "green"),
        (3, "Lahore", "red"),
        (4, "Lahore", "orange"),
    ]


def test_map_markers_use_city_center_coordinates(recent):
    markers_df = dashboard.map_markers(recent)
    assert collect_sorted_tuples(
        markers_df, "tooltip", "latitude", "longitude", "color", "popup"
    ) == [
        (
            "Lahore - nan",
            31.5204,
            74.3587,
            "red",
            "<b>Lahore</b><br>AQI: nan<br>Risk: UNKNOWN",
        ),
        ("Quetta - 2", 30.0, 70.0, "green", "<b>Quetta</b><br>AQI: 2<br>Risk: LOW"),
    ]
    assert (
        dashboard.map_markers(recent.drop("health_risk"))
        .first()
        .popup.endswith("Risk: N/A")
    )


def test_forecast_readiness_and_city_series_are_ordered(recent):
    readiness_rows = collect_dicts(
        dashboard.compute_forecast_readiness(recent, min_readings=1)
    )
    assert [(row["position"], row["city"], row["ready"]) for row in readiness_rows] == [
        (1, "Quetta", True),
        (2, None, False),
        (3, "Lahore", True),
    ]
    assert [
        row["y"] for row in collect_dicts(dashboard.city_series(recent, "Lahore"))
    ] == [100, 200, None]
    assert dashboard.city_series(recent, None).isEmpty()
    assert dashboard.city_series(recent, "lahore").isEmpty()


def test_republishing_overwrites_views(spark, warehouse, tmp_path):
    devices_df = make_df(
        spark, [make_device_reading(at(hours=-n)) for n in range(30)], DEVICE_READING
    )
    build.build_silver(make_df(spark, [], BRONZE), devices_df, warehouse)
    build.build_gold(warehouse.read_silver(), warehouse, NOW)
    assert warehouse.read_recent_silver(NOW, timedelta(hours=25)).count() == 26

    output = Warehouse(spark, str(tmp_path / "views"))
    row_counts = [
        collect_sorted_tuples(publish.publish_views(warehouse, output, now))
        for now in (NOW, at(days=1))
    ]
    assert [row[1] for row in row_counts[0]] == [7, 7, 3, 1, 1]
    assert [row[1] for row in row_counts[1]] == [0, 0, 3, 1, 0]
