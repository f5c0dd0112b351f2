"""Test building, backfilling and refreshing the stored silver and gold tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, lower, timestamp_seconds, unix_millis, when

from airshed.functions.times import HOUR, shifted
from airshed.operators import gold, silver
from airshed.operators.gold import GoldRules
from airshed.plans import build, upkeep
from airshed.plans.publish import publish_views
from airshed.schemas import BRONZE, DEVICE_READING, SILVER, MissingColumnsError
from airshed.sources.landing import (
    DEVICES,
    LATEST,
    LOCATIONS,
    RESPONSE_FEEDS,
    STATIONS,
    Landing,
)
from airshed.sources.tables import PAGE_ROWS, Table
from airshed.sources.warehouse import OutOfSyncError, Warehouse
from airshed.streaming.refresh import refresh
from tests.compare import assert_same_rows
from tests.rows import (
    INF,
    NAN,
    NOW,
    at,
    make_device_reading,
    list_parquet_files,
    make_df,
    make_latest_measurement,
    make_location,
    make_response,
    build_silver,
    station,
    collect_sorted_tuples,
)


def assert_up_to_date(inbox, warehouse, rules=GoldRules()):
    expected_silver = silver.build(
        inbox.landing.read(STATIONS), inbox.landing.read(DEVICES)
    )
    assert_same_rows(
        warehouse.read_silver().select(SILVER.names),
        expected_silver.select(SILVER.names),
    )
    expected_gold = gold.aggregate_city_daily(expected_silver, NOW, rules)
    assert_same_rows(
        warehouse.read_gold().drop("created_at"), expected_gold.drop("created_at")
    )


def test_silver_deduplicates_but_keeps_equal_readings_from_different_sources(spark):
    devices = [
        make_device_reading(),
        make_device_reading(received_at=at(hours=5)),
        make_device_reading(device_id=2),
        make_device_reading(None),
    ]
    devices += [
        make_device_reading(pm25=invalid, co2_ppm=invalid)
        for invalid in (NAN, INF, None)
    ]
    stations = [station(), station(loaded_at=at(days=1)), station(station_name=None)]
    stations += [station(pollutant_type="pm10"), station(pollutant_type="PM25")]
    assert collect_sorted_tuples(
        build_silver(spark, devices, stations), "pm25", "aqi_value", "health_risk"
    ) == [
        (None, None, "UNKNOWN"),
        *[(20.0, 67.61, "LOW")] * 4,
    ]


def test_dominant_risk_ignores_unknown_and_breaks_ties_by_severity(spark):
    values = {
        "tie": [5, 6, 100, 101, -1, -2, -3],
        "low": [5, 20, 300],
        None: [-999, 12.05],
    }
    rows = [
        make_device_reading(pm25=pm25, city=city)
        for city, readings in values.items()
        for pm25 in readings
    ]
    daily_df = gold.aggregate_city_daily(build_silver(spark, rows), NOW)
    assert collect_sorted_tuples(
        daily_df, "city", "dominant_risk", "reading_count"
    ) == [
        (None, "UNKNOWN", 2),
        ("low", "LOW", 3),
        ("tie", "HIGH", 7),
    ]
    unknown_row = daily_df.filter("city is null").first()
    assert (unknown_row.avg_aqi, unknown_row.livability_score) == (
        None,
        None,
    ) and unknown_row.health_advisory
    assert unknown_row.avg_pm25 == pytest.approx(-493.475)


def test_gold_rebuild_overwrites_table_with_custom_time_zone_and_rules(
    spark, warehouse
):
    readings = build_silver(
        spark,
        [
            make_device_reading(at(hours=-6), 12.0),
            make_device_reading(at(hours=-5), 12.0),
        ],
    )
    build.build_gold(readings, warehouse, NOW)
    rules = GoldRules("Asia/Karachi", score=lambda mean: -mean, advisory=lower)
    report = build.build_gold(readings, warehouse, NOW, rules)
    assert (report.read, report.written) == (2, 2)
    assert collect_sorted_tuples(
        warehouse.read_gold(), "report_date", "livability_score", "health_advisory"
    ) == [
        (date(2024, 1, 30), -50.0, "low"),
        (date(2024, 1, 31), -50.0, "low"),
    ]


def test_pipeline_reports_each_stage_and_can_be_rerun(inbox, warehouse):
    inbox.land(LOCATIONS, [make_response(1, [make_location(1)])])
    items = [
        make_latest_measurement(NOW),
        make_latest_measurement(NOW, name="pm10"),
        make_latest_measurement(NOW, name="o3"),
    ]
    inbox.land(LATEST, [make_response(1, items)])
    response_paths = {
        feed.table: inbox.landing.path(feed) for feed in RESPONSE_FEEDS.values()
    }
    landing_without_devices = Landing(
        warehouse.spark, f"{inbox.folder}/nothing_else", response_paths
    )

    def run_pipeline():
        reports = build.load_and_build(landing_without_devices, warehouse, NOW)
        return [(r.stage, r.read, r.rejected, r.written) for r in reports]

    assert run_pipeline() == [
        ("bronze", 3, 1, 2),
        ("silver", 2, 1, 1),
        ("gold", 1, 0, 1),
    ]
    assert run_pipeline() == [
        ("bronze", 3, 1, 2),
        ("silver", 4, 3, 1),
        ("gold", 1, 0, 1),
    ]


def test_failed_stage_aborts_pipeline(inbox, warehouse):
    misconfigured_landing = Landing(
        warehouse.spark, inbox.folder, {DEVICES.table: inbox.landing.path(STATIONS)}
    )
    with pytest.raises(MissingColumnsError, match="device_id"):
        build.load_and_build(misconfigured_landing, warehouse, NOW)
    assert not warehouse.silver.exists() and not warehouse.gold.exists()


def test_backfill_overwrites_only_partitions_in_date_range(spark, warehouse):
    build.build_gold(
        build_silver(spark, [make_device_reading(at(days=-n)) for n in range(4)]),
        warehouse,
        NOW,
    )
    out_of_range_files = list_parquet_files(
        f"{warehouse.gold.path}/report_date=2024-01-31"
    )
    corrected_df = build_silver(
        spark, [make_device_reading(at(days=-n), city="Multan") for n in (0, 1, 3)]
    )
    for _ in range(2):
        build.backfill_gold(
            corrected_df, warehouse, date(2024, 1, 29), date(2024, 1, 30), at(days=1)
        )
    assert collect_sorted_tuples(
        warehouse.read_gold(), "report_date", "city", "created_at"
    ) == [
        (date(2024, 1, 28), "Lahore", NOW),
        (date(2024, 1, 30), "Multan", at(days=1)),
        (date(2024, 1, 31), "Lahore", NOW),
    ]
    assert (
        list_parquet_files(f"{warehouse.gold.path}/report_date=2024-01-31")
        == out_of_range_files
    )


def test_restatements_ignore_late_arriving_duplicates(spark):
    yesterday = at(hours=-1)
    two_days_ago = at(days=-2)
    rows = [
        make_device_reading(two_days_ago),
        make_device_reading(two_days_ago, received_at=NOW),
        make_device_reading(yesterday, 12.0),
    ]
    rows += [
        make_device_reading(yesterday, 500.4, received_at=NOW),
        make_device_reading(two_days_ago, city=None, received_at=NOW),
    ]
    assert collect_sorted_tuples(
        gold.find_restatements(build_silver(spark, rows)).drop("report_date")
    ) == [
        (None, 0, 1, None, 67.61, None, "LOW"),
        ("Lahore", 1, 2, 50.0, 275.0, "LOW", "CRITICAL"),
    ]


def test_refresh_updates_only_partitions_with_new_readings(inbox, warehouse):
    old = make_device_reading(at(days=-400))
    recent = make_device_reading(at(hours=-1))
    inbox.land(DEVICES, [old, recent])
    inbox.land(STATIONS, [station(at(days=-3), station_name=None), station(None)])
    refresh(inbox.landing, warehouse, NOW)

    files = list_parquet_files(warehouse.root)
    refresh(inbox.landing, warehouse, at(minutes=15))
    assert list_parquet_files(warehouse.root) == files

    inbox.land(DEVICES, [{**recent, "received_at": NOW}, {**old, "pm25": 300.0}])
    inbox.land(STATIONS, [station(at(days=-3), station_name=None, loaded_at=NOW)])
    refresh(inbox.landing, warehouse, at(minutes=30))
    assert_up_to_date(inbox, warehouse)
    creation_times = [
        row[1]
        for row in collect_sorted_tuples(
            warehouse.read_gold(), "report_date", "created_at"
        )
    ]
    assert creation_times == [at(minutes=30), NOW, NOW]


@pytest.mark.parametrize(
    "step", [(Table, "overwrite_dates"), (Table, "append"), (Warehouse, "mark_in_step")]
)
def test_interrupted_refresh_blocks_publishing_and_recovers_on_retry(
    inbox, warehouse, monkeypatch, step
):
    def fail(*_):
        raise OSError("stopped")

    rules = GoldRules("Asia/Karachi")
    output = Warehouse(warehouse.spark, f"{warehouse.root}/views")
    inbox.land(
        DEVICES, [make_device_reading(at(hours=-6)), make_device_reading(at(hours=-4))]
    )
    refresh(inbox.landing, warehouse, NOW, rules)
    inbox.land(
        DEVICES,
        [
            make_device_reading(at(hours=1), 99.0),
            make_device_reading(NOW, city="Multan"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(*step, fail)
        refresh(inbox.landing, warehouse, NOW, rules)
    with pytest.raises(OutOfSyncError):
        publish_views(warehouse, output, NOW)
    assert not list_parquet_files(output.root)
    refresh(inbox.landing, warehouse, NOW, rules)
    assert_up_to_date(inbox, warehouse, rules)
    assert warehouse.is_in_step()


def test_refresh_resumes_after_rebuild_and_is_detected_by_concurrent_readers(
    spark, inbox, warehouse
):
    inbox.land(
        DEVICES, [make_device_reading(at(days=-2)), make_device_reading(at(hours=1))]
    )
    build.build_silver(
        inbox.landing.read(STATIONS), inbox.landing.read(DEVICES), warehouse
    )
    assert not warehouse.is_in_step()
    build.build_gold(warehouse.read_silver(), warehouse, NOW)
    inbox.land(DEVICES, [make_device_reading(at(hours=2), 300.0)])
    with pytest.raises(OutOfSyncError, match="changed while"), warehouse.one_state():
        refresh(inbox.landing, warehouse, at(hours=3))
    assert_up_to_date(inbox, warehouse)
    assert collect_sorted_tuples(warehouse.read_gold(), "created_at") == [
        (NOW,),
        (at(hours=3),),
    ]


def test_rows_scanned_per_batch_stay_bounded_as_partition_grows(spark, tmp_path):
    def count_scanned_rows(other_row_count):
        warehouse = Warehouse(spark, str(tmp_path / str(other_row_count)))
        hour = when(col("id") < 100, 12).otherwise(col("id") % 23 + 13) % 24
        readings = make_df(spark, [make_device_reading()], DEVICE_READING).join(
            spark.range(100 + other_row_count)
        )
        time = shifted("recorded_at", HOUR, hour)
        readings = readings.withColumns({"device_id": col("id"), "recorded_at": time})
        build.build_silver(make_df(spark, [], BRONZE), readings, warehouse)
        existing_df = warehouse.silver.read_hours_of(
            build_silver(spark, [make_device_reading(at(hours=12))])
        )
        assert len(existing_df.collect()) == 100
        scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert max(count_scanned_rows(20_000), count_scanned_rows(200_000)) <= 2 * PAGE_ROWS


def test_refresh_ingests_device_feed_added_after_first_run(spark, inbox, warehouse):
    inbox.land(STATIONS, [station()])
    inbox.land(DEVICES, [make_device_reading()])
    station_paths = {STATIONS.table: inbox.landing.path(STATIONS)}
    refresh(
        Landing(spark, f"{inbox.folder}/nothing_else", station_paths), warehouse, NOW
    )
    assert warehouse.read_silver().count() == 1
    refresh(inbox.landing, warehouse, NOW)
    assert_up_to_date(inbox, warehouse)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Karachi"])
def test_refresh_tolerates_out_of_range_timestamps(spark, inbox, warehouse, zone):
    df = make_df(
        spark,
        [make_device_reading(), make_device_reading(at(days=-40_000))],
        DEVICE_READING,
    )
    out_of_range_df = df.withColumn(
        "recorded_at", timestamp_seconds(unix_millis("recorded_at"))
    )
    for batch in (
        out_of_range_df,
        out_of_range_df.union(out_of_range_df.withColumn("pm25", lit(1.0))),
    ):
        batch.write.mode("append").parquet(inbox.landing.path(DEVICES))
        refresh(inbox.landing, warehouse, NOW, GoldRules(zone))
    assert collect_sorted_tuples(warehouse.read_gold(), "reading_count") == [(2,), (2,)]
    assert_up_to_date(inbox, warehouse, GoldRules(zone))


def test_compaction_distinguishes_nan_from_null(spark, warehouse):
    rows = [station(value=NAN, loaded_at=at(hours=n)) for n in (2, 1)] + [
        station(None, None)
    ]
    table = upkeep.compact_bronze(
        make_df(spark, [*rows, station(value=None)], BRONZE), warehouse
    )
    stored_rows = collect_sorted_tuples(table.read(), "copies", "first_loaded_at")
    assert stored_rows == [(1, NOW), (1, NOW), (2, at(hours=1))]


def test_quarantine_lists_every_failed_validation_rule(spark, warehouse):
    valid_rows = [
        make_device_reading(pm25=500.4),
        make_device_reading(at(hours=-25), 0.0, received_at=NOW, latitude=0.0),
    ]
    invalid_rows = [
        make_device_reading(None, None, device_id=2, city=" ", longitude=None),
        make_device_reading(
            at(seconds=1), INF, device_id=3, received_at=NOW, latitude=NAN
        ),
        make_device_reading(
            at(hours=-26),
            NAN,
            device_id=4,
            received_at=NOW,
            latitude=0.0,
            longitude=0.0,
        ),
    ]
    quarantine, report = upkeep.quarantine_invalid_readings(
        make_df(spark, valid_rows + invalid_rows, DEVICE_READING), warehouse
    )
    assert collect_sorted_tuples(quarantine.read(), "device_id", "problems") == [
        (2, "no_city,no_time,no_pm25,no_position"),
        (3, "future_time,pm25_range,bad_position"),
        (4, "late,no_pm25,bad_position"),
    ]
    assert (report.read, report.written, report.details["bad_position"]) == (5, 2, 2)
    assert warehouse.table("devices_accepted", DEVICE_READING).read().count() == 2


def test_hourly_record_resolves_revisions_and_rejects_faulty_readings(spark, warehouse):
    values = [10.0, 90.0, 14.0, *[12.0] * 10, 13.0]
    devices = [
        make_device_reading(at(minutes=10 * n), pm25) for n, pm25 in enumerate(values)
    ]
    devices += [
        devices[1],
        make_device_reading(NOW, 99.0, received_at=at(hours=-1)),
        make_device_reading(NOW, -1.0),
    ]
    stations = [station(at(minutes=n), 600.0) for n in range(6)]
    stations += [
        station(NOW, value, loaded_at=at(days=1)) for value in (1.0, 1200.0, NAN)
    ]
    feeds = make_df(spark, stations, BRONZE), make_df(spark, devices, DEVICE_READING)
    hourly_df = (
        build.build_hourly_record(*feeds, warehouse)
        .read()
        .drop("reading_date", "monitor_id")
    )
    assert collect_sorted_tuples(hourly_df) == [
        ("device", NOW, 2, 3, 1, 12.0, 50.0, "LOW"),
        ("device", at(hours=1), 0, 6, 0, None, None, "UNKNOWN"),
        ("device", at(hours=2), 1, 1, 0, 13.0, 52.89, "LOW"),
        ("station", NOW, 6, 0, 0, 700.0, None, "UNKNOWN"),
    ]
    rejected_df = spark.read.parquet(f"{warehouse.root}/rejected_readings")
    assert collect_sorted_tuples(rejected_df, "reason", "pm25") == [
        ("spike", 90.0),
        *[("stuck", 12.0)] * 10,
    ]
