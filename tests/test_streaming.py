"""Micro-batch tests for the streaming jobs: duplicates, late data, restarts and retries."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from airshed.queries.statements import build_statement
from airshed.schemas import BRONZE
from airshed.sources.landing import (
    DEVICES,
    LATEST,
    LOCATIONS,
    STATIONS,
    Landing,
)
from airshed.sources.tables import Table
from airshed.streaming import crawl, ingest, spells, views
from airshed.streaming.refresh import refresh
from airshed.streaming.replay import replay
from airshed.streaming.runs import await_streams
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    NOW,
    at,
    make_device_reading,
    list_parquet_files,
    make_df,
    make_latest_measurement,
    make_location,
    make_response,
    station,
    collect_sorted_tuples,
)


@pytest.fixture
def stop_after_storing(monkeypatch):
    """Fail the next micro-batch after it updates its table, so Spark retries it on restart."""

    def inject_failure():
        original_revise = Table.revise

        def revise_then_fail(self, *args, **kwargs):
            original_revise(self, *args, **kwargs)
            monkeypatch.undo()
            raise OSError("stopped")

        monkeypatch.setattr(Table, "revise", revise_then_fail)
        return pytest.raises(Exception, match="stopped")

    return inject_failure


def test_replay_emits_each_row_once_in_arrival_order(inbox):
    inbox.land(DEVICES, [make_device_reading(at(hours=n)) for n in (0, 0, 0, 0, 2)])
    inbox.land(STATIONS, [station(at(hours=1))])
    row_counts = [
        (landing.read(DEVICES).count(), landing.read(STATIONS).count())
        for landing in replay(inbox.landing, [DEVICES, STATIONS], slices=3)
    ]
    assert row_counts == [(4, 0), (4, 1), (5, 1)]


def test_bronze_stream_resumes_and_feeds_gold_refresh(inbox, warehouse):
    inbox.land(LOCATIONS, [make_response(1, [make_location(1)])])
    response = make_response(
        1, [make_latest_measurement(at(days=-900)), make_latest_measurement(None)]
    )
    bronze_landing = Landing(
        warehouse.spark, inbox.folder, {STATIONS.table: warehouse.bronze.path}
    )
    for responses, expected_count in (
        ([response], 2),
        ([], 2),
        ([response, make_response(1, "{")], 4),
    ):
        inbox.land(LATEST, responses)
        await_streams(ingest.start_bronze_stream(inbox.landing, warehouse))
        assert warehouse.bronze.read().count() == expected_count
    refresh(bronze_landing, warehouse, NOW)
    assert collect_sorted_tuples(warehouse.read_gold(), "reading_count") == [(1,)]


def test_bronze_stream_with_static_lookups_counts_skipped_responses(inbox, warehouse):
    inbox.land(LOCATIONS, [make_response(1, [make_location(1)])])
    inbox.land(
        LATEST,
        [make_response(n, [make_latest_measurement(NOW)]) for n in (1, 2)]
        + [make_response(1, "{")],
    )
    skipped_counts = await_streams(ingest.start_bronze_stream(inbox.landing, warehouse))
    assert +skipped_counts == {"skipped.unknown_station": 1, "skipped.bad_json": 1}


def test_running_crawl_picks_up_new_station(inbox, warehouse):
    query = crawl.start_crawl(
        inbox.landing, warehouse, interval=timedelta(milliseconds=100)
    )
    try:
        for feed, items in (
            (LATEST, [make_latest_measurement(NOW)]),
            (LOCATIONS, [make_location(5)]),
        ):
            inbox.land(feed, [make_response(5, items)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.bronze.read(), "location_id") == [(5,)]
    assert crawl.pending_readings_table(warehouse).read().isEmpty()


def test_crawl_stores_only_changed_locations(spark, inbox, warehouse):
    def make_page(hour, name):
        return make_response(
            1, [make_location(1, name=name)], fetched_at=at(hours=hour)
        )

    for pages in (
        [make_page(0, "a"), make_page(1, "a")],
        [make_page(2, "a"), make_page(3, "b"), make_page(4, "a")],
    ):
        inbox.land(LOCATIONS, pages)
        await_streams(crawl.start_crawl(inbox.landing, warehouse))
    changes_df = spark.read.parquet(f"{warehouse.root}/crawl_locations")
    assert collect_sorted_tuples(changes_df, "fetched_at") == [
        (at(hours=hour),) for hour in (0, 3, 4)
    ]


def test_station_update_rewrites_only_affected_bucket_once(
    inbox, warehouse, monkeypatch
):
    table = ingest.stations_table(warehouse)
    writes = []
    original_write = Table._write
    inbox.land(LOCATIONS, [make_response(1, [make_location(n) for n in range(100)])])
    await_streams(ingest.start_station_list(inbox.landing, warehouse))
    files_before = list_parquet_files(table.path)
    monkeypatch.setattr(
        Table, "_write", lambda *args: writes.append(original_write(*args))
    )
    inbox.land(
        LOCATIONS,
        [make_response(1, [make_location(7, name="new")], fetched_at=at(hours=1))],
    )
    await_streams(ingest.start_station_list(inbox.landing, warehouse))
    assert (
        len(files_before),
        len(files_before - list_parquet_files(table.path)),
        len(writes),
    ) == (table.buckets, 1, 1)
    assert collect_sorted_tuples(table.read(), "station_name") == [
        ("Mill Gate",)
    ] * 99 + [("new",)]


@pytest.mark.parametrize(
    ("start", "table", "result"),
    [
        (ingest.start_device_cleaning, ingest.clean_devices, "clean_device_readings"),
        (views.start_trend, views.trend_table, "live_trend"),
        (spells.start_critical_alerts, spells.ALERT_SESSIONS.table, "critical_alerts"),
        (views.start_forecast, views.forecast_table, "hourly_forecasts"),
    ],
)
def test_backlog_split_by_device_survives_restart_without_data_loss(
    inbox, warehouse, monkeypatch, start, table, result
):
    def make_history(device_id):
        timestamps = (at(minutes=-25 * step - device_id) for step in range(500))
        return [
            make_device_reading(ts, 200.0 + n * 37 % 150, device_id=device_id)
            for n, ts in enumerate(timestamps)
        ]

    for rows in (make_history(1), make_history(2) + make_history(1)[::7]):
        inbox.land(DEVICES, rows)
    landing = replace(inbox.landing, files_per_batch=1)
    original_append = Table.append
    pending_failures = [True]

    def fail_first_readings_append(self, rows, change_id=None):
        if (
            self.time_column
            and not rows.isEmpty()
            and pending_failures
            and pending_failures.pop()
        ):
            raise OSError("stopped")
        original_append(self, rows, change_id)

    monkeypatch.setattr(Table, "append", fail_first_readings_append)
    with pytest.raises(Exception, match="stopped"):
        await_streams(start(landing, warehouse))
    await_streams(start(landing, warehouse))
    expected = run_sql(build_statement(result), inbox.folder)
    assert expected.num_rows > 1
    assert_same_rows(table(warehouse).read().select(expected.column_names), expected)


def test_stale_page_does_not_overwrite_newer_station_record(inbox, warehouse):
    newer_page = make_response(1, [make_location(1, name="new")])
    older_page = make_response(
        1,
        [make_location(1, name="old"), make_location(2, name="gone")],
        fetched_at=at(days=-9),
    )
    for page in (newer_page, older_page):
        inbox.land(LOCATIONS, [page])
        await_streams(ingest.start_station_list(inbox.landing, warehouse))
    stations_df = ingest.stations_table(warehouse).read()
    assert collect_sorted_tuples(stations_df, "location_id", "station_name") == [
        (1, "new"),
        (2, "gone"),
    ]


def test_trend_accepts_row_at_lateness_limit_after_max_clock_skew(inbox, warehouse):
    lateness_cutoff = at(hours=-25)
    inbox.land(DEVICES, [make_device_reading(lateness_cutoff, 12.0, received_at=NOW)])
    inbox.land(DEVICES, [make_device_reading(at(hours=25), received_at=NOW)])
    inbox.land(STATIONS, [station(at(hours=25), loaded_at=NOW)])
    await_streams(views.start_trend(inbox.landing, warehouse))

    readings = [
        (lateness_cutoff, 12.0),
        (lateness_cutoff, 35.4),
        (at(hours=-25, seconds=-1), 1.0),
        (at(days=9), 1.0),
    ]
    inbox.land(
        DEVICES,
        [make_device_reading(ts, pm25, received_at=NOW) for ts, pm25 in readings],
    )
    skipped_counts = await_streams(views.start_trend(inbox.landing, warehouse))
    assert +skipped_counts == {
        "device_readings.too_late": 1,
        "device_readings.too_early": 1,
    }
    trend_df = views.trend_table(warehouse).read()
    assert collect_sorted_tuples(
        trend_df, "time_bucket", "aqi_value", "reading_count"
    ) == [
        (lateness_cutoff, 75.0, 2),
        (at(hours=25), 67.61, 2),
    ]


def test_older_reading_does_not_overwrite_latest_reading(inbox, warehouse):
    inbox.land(DEVICES, [make_device_reading(NOW, None)])
    query = views.start_latest(
        inbox.landing, warehouse, interval=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        inbox.land(
            STATIONS, [station(at(hours=-1)), station(at(days=-99), city="Multan")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    latest_df = views.latest_table(warehouse).read()
    assert collect_sorted_tuples(latest_df, "city", "pm25") == [
        ("Lahore", None),
        ("Multan", 20.0),
    ]


def test_feed_deduplicates_readings_across_batches(inbox, warehouse):
    for rows in (
        [make_device_reading(), make_device_reading(at(days=-1))],
        [make_device_reading(), make_device_reading(device_id=2)],
    ):
        inbox.land(DEVICES, rows)
        await_streams(views.start_feed(inbox.landing, warehouse, NOW))
    assert collect_sorted_tuples(views.feed_table(warehouse).read(), "monitor_id") == [
        (1,),
        (2,),
    ]


def test_device_cleaning_deduplicates_and_rejects_invalid_timestamps(inbox, warehouse):
    first_batch = [
        make_device_reading(pm25=None),
        make_device_reading(None),
        make_device_reading(at(days=-2), received_at=NOW),
    ]
    second_batch = [
        make_device_reading(pm25=float("nan")),
        make_device_reading(pm25=300.0),
        make_device_reading(at(days=2), received_at=NOW),
    ]
    for rows in (first_batch, second_batch):
        inbox.land(DEVICES, rows)
        await_streams(ingest.start_device_cleaning(inbox.landing, warehouse))
    clean_df = ingest.clean_devices(warehouse).read()
    assert collect_sorted_tuples(clean_df, "pm25", "health_risk") == [
        (None, "UNKNOWN"),
        (300.0, "CRITICAL"),
    ]
    rejected_df = ingest.rejected_device_readings_table(warehouse).read()
    assert collect_sorted_tuples(rejected_df, "reason") == [
        ("no_time",),
        ("too_early",),
        ("too_late",),
    ]


def test_alert_state_stores_many_duplicates_as_one_reading(spark, inbox, warehouse):
    inbox.land(DEVICES, [make_device_reading(pm25=300.0)] * 30_000)
    await_streams(spells.start_critical_alerts(inbox.landing, warehouse))
    assert spark.read.parquet(f"{warehouse.root}/critical_readings").count() == 1
    assert collect_sorted_tuples(spells.read_alerts(warehouse), "reading_count") == [
        (1,)
    ]


def test_late_reading_merges_alert_sessions_idempotently(
    inbox, warehouse, stop_after_storing
):
    inbox.land(
        DEVICES,
        [
            make_device_reading(at(hours=-1), 250.5),
            make_device_reading(at(hours=1), 300.0),
            make_device_reading(NOW, 9.0),
        ],
    )
    await_streams(spells.start_critical_alerts(inbox.landing, warehouse))
    assert spells.read_alerts(warehouse).count() == 2

    inbox.land(
        DEVICES,
        [
            make_device_reading(NOW, 500.4),
            make_device_reading(NOW, 500.5),
            make_device_reading(at(hours=1), 300.0),
        ],
    )
    with stop_after_storing():
        await_streams(spells.start_critical_alerts(inbox.landing, warehouse))
    await_streams(spells.start_critical_alerts(inbox.landing, warehouse))
    assert collect_sorted_tuples(spells.read_alerts(warehouse)) == [
        (1, at(hours=-1), at(hours=1), 3, 500.4)
    ]


def test_late_readings_split_and_remove_outages(inbox, warehouse):
    def ingest_and_get_outages(*hours):
        inbox.land(DEVICES, [make_device_reading(at(hours=hour)) for hour in hours])
        await_streams(spells.start_outages(inbox.landing, warehouse))
        return collect_sorted_tuples(
            spells.read_outages(warehouse, NOW), "silent_from", "resumed_at"
        )

    def make_intervals(*hour_pairs):
        return [
            (at(hours=start), None if end is None else at(hours=end))
            for start, end in hour_pairs
        ]

    assert ingest_and_get_outages(-90, -80, -13, -10, -3) == make_intervals(
        (-90, -80), (-80, -13), (-13, -10), (-10, -3), (-3, None)
    )
    old_partition_files = list_parquet_files(
        f"{spells.ACTIVITY_SESSIONS.table(warehouse).path}/next_date=2024-01-27"
    )
    assert ingest_and_get_outages(-12, -6, -2) == make_intervals(
        (-90, -80), (-80, -13), (-10, -6), (-6, -3)
    )
    assert old_partition_files and all(file.exists() for file in old_partition_files)


def test_forecast_requires_ten_distinct_readings(inbox, warehouse, stop_after_storing):
    rising_readings = [
        make_device_reading(at(minutes=5 * n - 60), 0.24 * n) for n in range(10)
    ]
    inbox.land(DEVICES, rising_readings[:9] * 2)
    await_streams(views.start_forecast(inbox.landing, warehouse))
    assert views.forecast_table(warehouse).read_or_empty().isEmpty()

    inbox.land(DEVICES, rising_readings[8:])
    with stop_after_storing():
        await_streams(views.start_forecast(inbox.landing, warehouse))
    await_streams(views.start_forecast(inbox.landing, warehouse))
    forecast_df = views.forecast_table(warehouse).read()
    assert collect_sorted_tuples(
        forecast_df, "issued_at", "reading_count", "aqi_now", "aqi_in_6h"
    ) == [
        (at(hours=n), 10, pytest.approx(12 * n + 12), pytest.approx(12 * n + 84))
        for n in range(6)
    ]
