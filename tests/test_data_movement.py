"""Tests for shuffle counts and task sizes in jobs that write tables."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from airshed import session
from airshed.functions.times import shifted
from airshed.plans.build import load_and_build
from airshed.queries.catalog import QUERIES
from airshed.schemas import BRONZE
from airshed.sources.landing import DEVICES
from airshed.streaming.replay import replay
from tests.rows import (
    at,
    make_device_reading,
    list_parquet_files,
    make_df,
    collect_sorted_tuples,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SMALL_TASK_SIZES = (str(16 << 20),) * 2


class CapturedWrite(NamedTuple):
    path: str
    plan: str
    task_sizes: tuple[str | None, ...]


def task_sizes(spark):
    return tuple(
        spark.conf.get(key, None)
        for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY)
    )


@pytest.fixture
def writes_of(spark, odd_dir, monkeypatch):
    writes = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        writes.append(CapturedWrite(path, plan, task_sizes(writer._df.sparkSession)))
        original_write(writer, path)

    def run_query(query_name):
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
        QUERIES[query_name](spark, odd_dir)
        return writes

    return run_query


def test_small_tasks_keeps_smaller_setting_and_restores_larger_on_exit(spark):
    with session.session_settings(
        spark, {MAX_PARTITION_BYTES_KEY: "1m", ADVISORY_PARTITION_SIZE_KEY: "1g"}
    ):
        with session.small_tasks(spark):
            with session.small_tasks(spark):
                assert task_sizes(spark) == ("1m", SMALL_TASK_SIZES[1])
            assert task_sizes(spark) == ("1m", SMALL_TASK_SIZES[1])
        assert task_sizes(spark) == ("1m", "1g")


def test_anomaly_scores_deduplicate_and_mark_runs_in_one_shuffle(writes_of):
    first_write = writes_of("device_anomaly_scores")[0]
    assert "in_long_run" in first_write.plan
    assert (first_write.plan.count("Exchange"), first_write.task_sizes) == (
        1,
        SMALL_TASK_SIZES,
    )


def get_shuffle_counts(table, writes):
    return {
        write.plan.count("Exchange")
        for write in writes
        if f"/{table}.journal/" in write.path
    }


def test_incremental_refresh_writes_new_readings_without_extra_shuffle(writes_of):
    writes = writes_of("incremental_refresh")
    assert any("rangepartitioning(recorded_at" in write.plan for write in writes)
    assert get_shuffle_counts("silver", writes) == {0}


def test_live_trend_writes_readings_without_extra_shuffle(writes_of):
    assert get_shuffle_counts("live_trend_readings", writes_of("stream_trend")) == {0}


def test_replay_allows_concurrent_file_writers_to_avoid_sort(spark, inbox, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def capture_writer_limit(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_writer_limit)
    inbox.land(DEVICES, [make_device_reading(at(minutes=n % 3)) for n in range(9)])
    row_counts = [
        landing.read(DEVICES).count() for landing in replay(inbox.landing, [DEVICES])
    ]
    assert row_counts == [3, 6, 9]
    assert min(writer_limits) > len(row_counts)
    assert spark.conf.get(config_key) == "0"


def test_duplicates_do_not_evict_other_readings_from_live_feed(spark, inbox):
    inbox.land(
        DEVICES,
        [make_device_reading(at(minutes=-n), received_at=at()) for n in range(30)] * 25,
    )
    feed_df = QUERIES["stream_alert_feed"](spark, inbox.folder)
    assert collect_sorted_tuples(feed_df, "position", "recorded_at") == [
        (n + 1, at(minutes=-n)) for n in range(20)
    ]


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Configure two shuffle partitions and a target task size of a few thousand rows."""
    monkeypatch.setattr(session, "TASK_BYTES", 64 << 10)
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "2",
    }
    with session.session_settings(spark, settings):
        yield


@pytest.mark.parametrize("readings", [20_000, 80_000])
def test_silver_task_size_stays_bounded_as_input_grows(
    spark, inbox, warehouse, tiny_tasks, readings
):
    inbox.land(
        DEVICES,
        [make_device_reading(at(seconds=n), device_id=n) for n in range(readings)],
    )
    load_and_build(inbox.landing, warehouse, at(days=1))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(warehouse.silver.path)
    ]
    assert sum(row_counts) == readings
    assert max(row_counts) < 7000
    assert spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None


def test_partition_count_is_unchanged_if_sufficient_or_explicitly_set(
    spark, inbox, tiny_tasks
):
    inbox.land(
        DEVICES,
        [make_device_reading(at(seconds=n), device_id=n) for n in range(10_000)],
    )

    def get_initial_partitions(df, settings):
        with session.session_settings(spark, settings), session.enough_partitions(df):
            return spark.conf.get(INITIAL_PARTITIONS_KEY, None)

    devices_df = inbox.landing.read(DEVICES)
    unknown_size_df = spark.createDataFrame(devices_df.rdd, devices_df.schema)
    assert int(get_initial_partitions(devices_df, {})) > 2
    assert get_initial_partitions(devices_df, {INITIAL_PARTITIONS_KEY: "3"}) == "3"
    assert (
        get_initial_partitions(devices_df, {"spark.sql.shuffle.partitions": "500"})
        is None
    )
    assert get_initial_partitions(unknown_size_df, {}) is None
