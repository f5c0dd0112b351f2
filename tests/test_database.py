"""Tests for the JDBC source and sink, using an in-process embedded database."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import spark_partition_id

from airshed.operators.gold import aggregate_city_daily
from airshed.operators.silver import filter_recent
from airshed.plans.publish import publish_from_database
from airshed.schemas import RECORD
from airshed.session import session_settings
from airshed.sources import database as jdbc
from airshed.sources.database import Database, DatabaseSettingsError
from tests.rows import NAN, at, make_df, station, collect_sorted_tuples


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    embedded_db = Database.embedded(spark, str(tmp_path_factory.mktemp("database")))
    return replace(embedded_db, connections=3)


@pytest.fixture
def host_with_summer_time(spark):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Europe/Berlin"))
    yield
    time_zone_cls.setDefault(original_zone)


def read_table_rows(database, table):
    return collect_sorted_tuples(database.read(table, RECORD, split_on="recorded_at"))


def test_missing_settings_fail_fast_and_repr_hides_password(spark):
    # The URL and credentials are dummy test values.
    settings = {
        jdbc.URL_SETTING: "jdbc:postgresql://db.invalid/air",
        jdbc.USER_SETTING: "loader",
    }
    with session_settings(spark, settings), pytest.raises(
        DatabaseSettingsError, match="password"
    ):
        Database.from_settings(spark)
    with session_settings(spark, {**settings, jdbc.PASSWORD_SETTING: "made-up"}):
        assert "made-up" not in repr(Database.from_settings(spark))


def test_round_trip_preserves_values(spark, database, host_with_summer_time):
    dst_overlap_times = [
        datetime(2023, 10, 29, hour, 30, 0, 1, timezone.utc) for hour in (0, 1)
    ]
    rows = [
        station(
            dst_overlap_times[0],
            0.1 + 0.2,
            location_id=2**63 - 1,
            station_name=" 'a'\n\"مرکز\" ",
        ),
        station(dst_overlap_times[1], 5e-324, station_name="x" * 70_000, unit=""),
        *[station(None, None, station_name=None, unit=None, latitude=None)] * 2,
    ]
    records_df = make_df(spark, rows, RECORD)
    assert database.append(records_df, "round_trip") == 4
    assert read_table_rows(database, "round_trip") == collect_sorted_tuples(records_df)


def test_appends_accumulate_and_empty_append_adds_no_rows(spark, database):
    for rows in ([], [station()], [], [station()]):
        database.append(make_df(spark, rows, RECORD), "growing")
    assert len(read_table_rows(database, "growing")) == 2


def test_failed_batch_raises_without_partial_write(spark, database):
    database.append(make_df(spark, [station()], RECORD), "strict")
    invalid_df = make_df(
        spark, [*[station()] * 50, station(value=NAN)], RECORD
    ).repartition(3)
    with pytest.raises(Exception, match="outside the range"):
        database.append(invalid_df, "strict")
    assert len(read_table_rows(database, "strict")) == 1


def test_batch_committed_twice_is_stored_once(spark, database, monkeypatch):
    original_write = Database._write
    pending_retries = [True]

    def write_with_one_retry(self, df, table):
        original_write(self, df, table)
        if not df.isEmpty() and pending_retries and pending_retries.pop():
            original_write(self, df, table)

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    database.append(make_df(spark, [station()] * 3, RECORD), "retried")
    assert not pending_retries and len(read_table_rows(database, "retried")) == 3


def test_interrupted_load_resumes_with_missing_batches(spark, database, monkeypatch):
    small_batch_db = replace(database, batch_rows=4, connections=2)
    records_df = make_df(
        spark, [station()] * 9 + [station(at(hours=n)) for n in range(6)], RECORD
    )
    original_commit = Database._commit_staged

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Database, "_commit_staged", commit_then_fail)
        small_batch_db.append(records_df, "resumed")
    assert len(read_table_rows(database, "resumed")) == 8
    small_batch_db.append(records_df.repartition(5), "resumed")
    assert read_table_rows(database, "resumed") == collect_sorted_tuples(records_df)


@pytest.mark.parametrize("native_times", [False, True])
def test_recent_rows_are_partitioned_evenly_across_connections(
    spark, database, native_times
):
    times = [at(days=-8800), at(days=900), *[at(minutes=-10 * n) for n in range(200)]]
    records_df = make_df(spark, map(station, times), RECORD)
    table = f"spread_{native_times}"
    if native_times:
        records_df.write.jdbc(database.url, table)
    else:
        database.append(records_df, table)
    recent_df = database.read(table, RECORD, "recorded_at", since=at(hours=-6))
    assert collect_sorted_tuples(recent_df.groupBy(spark_partition_id()).count()) == [
        (0, 12),
        (1, 13),
        (2, 13),
    ]
