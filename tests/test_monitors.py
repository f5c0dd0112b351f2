"""Test spike detection, sketches and smog regions against brute-force results."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from airshed.functions.times import EPOCH, HOUR
from airshed.operators import devices, maps, sketches, spikes
from airshed.queries import inputs, monitors
from airshed.queries.statements import build_statement
from airshed.schemas import DEVICE_READING
from airshed.session import session_settings
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    NOW,
    at,
    make_device_reading,
    collect_dicts,
    make_df,
    build_silver,
    collect_sorted_tuples,
)


def assert_within_rank_error(estimate, values, quantile, rank_error):
    sorted_values, n = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * n)
    high = math.ceil((quantile + rank_error) * n)
    assert sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


@pytest.mark.parametrize("batch_rows", [1, 37, 10_000])
def test_spikes_do_not_depend_on_block_or_batch_boundaries(spark, batch_rows):
    rng = random.Random(1)
    readings = [
        (
            device_id,
            at(minutes=minute),
            rng.choice([0.0, 10.0, 10.0, 11.0, 12.0, 40.0, 44.5, 900.0]),
        )
        for device_id, count in enumerate((700, 60, 2, 1))
        for minute in sorted(rng.sample(range(-600, 600), count))
    ]
    expected = []
    for device_id, time, pm25 in readings:
        neighbours = sorted(
            r[2] for r in readings if r[0] == device_id and abs(r[1] - time) <= HOUR
        )
        neighbours.remove(pm25)
        if len(neighbours) >= 2 and pm25 > 4 * (
            baseline := neighbours[(len(neighbours) - 1) // 2]
        ):
            expected.append((device_id, time, pm25, baseline, len(neighbours)))
    df = make_df(
        spark,
        [make_device_reading(t, pm25, device_id=n) for n, t, pm25 in readings],
        DEVICE_READING,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert collect_sorted_tuples(spikes.pm25_spikes(df)) == expected


def test_salting_does_not_change_join_result_for_skewed_station(spark, odd_dir):
    feeds = inputs.read_devices(spark, odd_dir), inputs.bronze(spark, odd_dir).filter(
        "location_id = 0"
    )
    unsalted_df, salted_df = (
        devices.join_station_readings(*feeds, 50.0, lane_size=size) for size in (99, 2)
    )
    assert unsalted_df.select("device_id").distinct().count() >= 10
    assert_same_rows(salted_df, unsalted_df)


def test_arrival_delay_percentiles_are_within_rank_error(spark, data_dir):
    sql = build_statement("arrival_times")
    delays = defaultdict(list)
    for feed, arrived_at, recorded_at in (
        row.values() for row in run_sql(sql, data_dir).to_pylist()
    ):
        if recorded_at:
            day = arrived_at.astimezone(EPOCH.tzinfo).date()
            delays[feed, day].append((arrived_at - recorded_at).total_seconds())
    result = collect_dicts(monitors.approx_arrival_delays(spark, data_dir))
    assert len(result) == len(delays)
    for row in result:
        group = delays[row["feed"], row["arrival_date"]]
        assert (row["row_count"], row["over_25h"]) == (
            len(group),
            sum(d > 90_000 for d in group),
        )
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}"], group, percentile / 100, 0.002
            )


def test_active_devices_are_counted_once_per_rolling_week(spark):
    ids_by_day = {day: range(2000 * day, 2000 * day + 5000) for day in (0, 1, 6, 7, 20)}
    rows = [
        make_device_reading(at(days=d), device_id=n, city=None)
        for d, ids in ids_by_day.items()
        for n in ids
    ]
    result = collect_sorted_tuples(
        sketches.estimate_active_devices(
            make_df(spark, rows + rows[:99], DEVICE_READING)
        )
    )
    weekly_ids = [
        {n for d in ids_by_day if day - 6 <= d <= day for n in ids_by_day[d]}
        for day in ids_by_day
    ]
    assert [row[2:] for row in result] == [
        (5000, pytest.approx(len(w), rel=0.05)) for w in weekly_ids
    ]


def test_smog_regions_do_not_wrap_around_grid_edges(spark):
    corners = product((-90.0, 90.0), (-180.0, 180.0), (NOW, NOW + timedelta(hours=1)))
    rows = [
        make_device_reading(time, 400.0, latitude=y, longitude=x)
        for y, x, time in corners
    ]
    assert (
        collect_sorted_tuples(
            maps.find_smog_regions(build_silver(spark, rows)), "cell_hours"
        )
        == [(2,)] * 4
    )
