"""End-to-end CLI tests, from landing feeds to published views."""

from __future__ import annotations

import shlex
from pathlib import Path

import pytest

from airshed.cli import main
from airshed.queries.catalog import QUERIES
from airshed.sources.database import DatabaseSettingsError


def run_cli(command_line):
    main(shlex.split(command_line))


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest --country NP --pollutants pm10", "bronze"),
        ("build --as-of now --time-zone Asia/Karachi", "gold"),
        ("run --as-of now", "gold"),
        ("compact", "bronze_compacted"),
        ("quarantine", "quarantined_items"),
        ("screen-devices", "devices_quarantined"),
        ("station-history", "station_history"),
        ("sensor-history", "sensor_history"),
        ("hourly", "validated_hourly"),
        ("stream bronze", "bronze"),
        ("stream devices", "devices_clean"),
        ("stream feed --as-of 2024-01-31", "live_feed"),
    ],
)
def test_job_populates_target_table(spark, small_dir, warehouse, command, table):
    run_cli(f"{command} --landing {small_dir} --warehouse {warehouse.root}")
    assert not spark.read.parquet(str(Path(warehouse.root, table))).isEmpty()


@pytest.mark.parametrize("command", ["ingest", "merge"])
def test_fetched_from_skips_earlier_crawls(small_dir, warehouse, command):
    base_command = (
        f"{command} --landing {small_dir} --warehouse {warehouse.root} --fetched-from"
    )
    run_cli(f"{base_command} 2024-03-01")
    assert warehouse.bronze.read_or_empty().isEmpty()
    run_cli(f"{base_command} 2024-01-31T20:00")
    assert not warehouse.bronze.read().isEmpty()


def test_ingest_database_requires_connection_settings(spark, small_dir):
    with pytest.raises(DatabaseSettingsError, match="url"):
        run_cli(f"ingest-database --landing {small_dir} --table bronze")


def test_city_filter_is_applied_or_rejected_if_unsupported(spark, small_dir, tmp_path):
    run_cli(
        f"query forecast_city_aqi --data {small_dir} --city Lahore --output {tmp_path}/one"
    )
    assert {row.city for row in spark.read.parquet(f"{tmp_path}/one").collect()} == {
        "Lahore"
    }
    with pytest.raises(SystemExit, match="does not take --city"):
        run_cli(f"query alert_feed --data {small_dir} --city Lahore")


def test_queries_command_lists_all_queries(capsys):
    run_cli("queries")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
