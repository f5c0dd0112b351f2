"""Test the generic operators against brute-force references on random, skewed data."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, count

from airshed.functions.times import HOUR
from airshed.operators import proximity
from airshed.operators.components import connected_components
from airshed.operators.joins import (
    asof_join,
    new_rows,
    apply_bloom_filter,
    without_matches,
)
from airshed.operators.sequences import (
    find_equal_runs,
    mark_long_runs,
    merge_intervals,
    get_latest_per_key,
    with_sequence_number,
)
from airshed.session import session_settings
from tests.rows import NAN, at, make_df, collect_sorted_tuples

TIME_SERIES_SCHEMA = "key bigint, time timestamp, value double"
POINT_SCHEMA = "id bigint, latitude double, longitude double"
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_time_series(seed, values=(1.0, 1.0, 1.0, 2.0, None)):
    """Generate minute-aligned rows for a dense key, a sparse key and a single-row key."""
    rng = random.Random(seed)
    return [
        (key, at(minutes=minute), rng.choice(values))
        for key, row_count in enumerate((600, 25, 1))
        for minute in sorted(rng.sample(range(-900, 900), row_count))
    ]


def distance(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def generate_points(seed):
    """Generate points in a town, in a dense cluster, across the antimeridian and near the pole."""
    rng = random.Random(seed)
    coords = [(rng.gauss(31.5, 0.03), rng.gauss(74.3, 0.03)) for _ in range(150)]
    coords += [
        (rng.gauss(31.5 + seed / 400, 2e-4), rng.gauss(74.3, 2e-4)) for _ in range(150)
    ]
    coords += [
        (rng.gauss(-17, 0.005), rng.gauss(0, 0.005) % 360 - 180) for _ in range(25)
    ]
    coords += [(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(25)]
    coords += [(10.0, 10.0)] * 20 + [(-40.0, 5.0 * seed)]
    rng.shuffle(coords)
    return [(point_id, *coord) for point_id, coord in enumerate(coords)]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(members)) for node, members in components.items())


def test_get_latest_per_key_keeps_whole_row_and_orders_nulls_last(spark):
    rows = [(1, at(hours=-1), 9.0), (1, at(), None), (2, at(), None), (2, at(), -5.0)]
    result = get_latest_per_key(
        make_df(spark, rows, TIME_SERIES_SCHEMA), ["key"], ["time", "value"]
    )
    assert collect_sorted_tuples(result) == [(1, at(), None), (2, at(), -5.0)]


@pytest.mark.parametrize("min_length", [1, 4])
def test_find_equal_runs(spark, min_length):
    rows = generate_time_series(1) + [
        (7, at(hours=hour), 3.0) for hour in range(0, 200, 7)
    ]
    runs = [
        (*run_key, list(run))
        for run_key, run in groupby(rows, lambda row: (row[0], row[2]))
    ]
    expected = [
        (k, r[0][1], r[-1][1], v, len(r)) for k, v, r in runs if len(r) >= min_length
    ]
    result = find_equal_runs(
        make_df(spark, rows, TIME_SERIES_SCHEMA), "key", "time", ["value"], min_length
    )
    assert (
        collect_sorted_tuples(
            result, "key", "started_at", "ended_at", "value", "length"
        )
        == expected
    )


@pytest.mark.parametrize("min_length", [1, 2, 6])
def test_mark_long_runs_spans_dense_days_sparse_days_and_excluded_rows(
    spark, min_length
):
    rng = random.Random(7)
    rows = [
        (key, at(minutes=minute), rng.choice([1.0] * 6 + [2.0, None, -1.0]))
        for key, row_count in enumerate((900, 400, 200, 60, 20, 1))
        for minute in sorted(rng.sample(range(30 * 24 * 60), row_count))
    ]
    eligible_rows = [row for row in rows if row[2] != -1]
    runs = [
        list(run) for _, run in groupby(eligible_rows, lambda row: (row[0], row[2]))
    ]
    long_run_rows = {row for run in runs if len(run) >= min_length for row in run}
    is_eligible = ~col("value").eqNullSafe(-1)
    result = mark_long_runs(
        make_df(spark, rows, TIME_SERIES_SCHEMA),
        "key",
        "time",
        ["value"],
        min_length,
        is_eligible,
    )
    assert collect_sorted_tuples(result) == [
        (*row, row in long_run_rows) for row in rows
    ]


def test_with_sequence_number_orders_by_time(spark):
    rows, expected = generate_time_series(2), []
    for key, group in groupby(rows, lambda row: row[0]):
        times = [row[1] for row in group]
        expected += [
            (key, n + 1, *pair) for n, pair in enumerate(zip(times, [*times[1:], None]))
        ]
    result = with_sequence_number(
        make_df(spark, rows, TIME_SERIES_SCHEMA), "key", "time"
    )
    assert (
        collect_sorted_tuples(result, "key", "number", "time", "next_time") == expected
    )


def test_merge_intervals_handles_nested_adjacent_and_duplicate_intervals(spark):
    minutes = [(0, 500), (10, 20), (560, 570), (631, 631), (631, 631)]
    rows = [(1, at(minutes=start), at(minutes=end)) for start, end in minutes]
    intervals_df = make_df(spark, rows, "key int, start timestamp, end timestamp")
    merged_df = merge_intervals(
        intervals_df, "key", "start", "end", HOUR, [count("*").alias("parts")]
    )
    assert collect_sorted_tuples(merged_df) == [
        (1, at(), at(minutes=570), 3),
        (1, *[at(minutes=631)] * 2, 2),
    ]


@pytest.mark.parametrize("tolerance", [timedelta(minutes=2), HOUR])
def test_asof_join(spark, tolerance):
    left_rows = generate_time_series(3, [0.0]) * 2
    right_rows = generate_time_series(4)
    expected = []
    for key, time, _ in sorted(left_rows):
        matches = [
            r for r in right_rows if r[0] == key and time - tolerance <= r[1] <= time
        ]
        expected += [(key, time, *matches[-1][1:])] if matches else []
    right_df = make_df(spark, right_rows, "key bigint, since timestamp, level double")
    result = asof_join(
        make_df(spark, left_rows, TIME_SERIES_SCHEMA),
        right_df,
        ["key"],
        "time",
        "since",
        tolerance,
    )
    assert collect_sorted_tuples(result, "key", "time", "since", "level") == expected


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_100


@pytest.mark.parametrize(
    ("subtract", "ids"), [(without_matches, [2, 3, 6]), (new_rows, [2, 3])]
)
def test_null_differs_from_nan_and_from_null_in_another_column(spark, subtract, ids):
    schema = "id int, a double, b double"
    rows = [
        (1, None, 1.0),
        (2, NAN, 1.0),
        (3, 1.0, None),
        (4, -0.0, 2.0),
        (5, NAN, NAN),
    ]
    right_df = make_df(spark, [(0, None, 1.0), (0, 0.0, 2.0), (0, NAN, NAN)], schema)
    result = subtract(
        make_df(spark, [*rows, (6, NAN, 1.0)], schema), right_df, ["a", "b"]
    )
    assert [row[0] for row in collect_sorted_tuples(result)] == ids


def test_range_partitioned_new_rows_matches_nulls_nans_and_signed_zeros(spark):
    rows = [
        (1, time, value) for time in (None, at()) for value in (None, -0.0, 1.0, NAN)
    ]
    existing_rows = [
        (1, time, value) for time in (None, at()) for value in (None, 0.0, NAN)
    ]
    dfs = make_df(spark, rows * 2, TIME_SERIES_SCHEMA), make_df(
        spark, existing_rows, TIME_SERIES_SCHEMA
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        result = collect_sorted_tuples(
            new_rows(*dfs, ["key", "time", "value"], ranges_of="time")
        )
    assert result == [(1, None, 1.0), (1, at(), 1.0)]


@pytest.mark.parametrize("stretch", [10**6, 60])
def test_connected_components_on_chain_star_and_random_graphs(spark, stretch):
    rng = random.Random(6)
    chain = rng.sample(range(-(10**12), 10**12), 400)
    edges = [*zip(chain, chain[1:]), *((5000, 5001 + leaf) for leaf in range(200))]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(150)]
    result = connected_components(make_df(spark, edges, "a bigint, b bigint"), stretch)
    assert collect_sorted_tuples(result) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(("radius", "cube_size"), [(0.4, 8), (25.0, 48), (5.0, 1000)])
def test_find_nearest_within(spark, radius, cube_size):
    points = generate_points(1)
    targets = generate_points(2)
    nearest = [(p[0], *min((distance(p, t), t[0]) for t in targets)) for p in points]
    expected = [
        (id_, target, pytest.approx(km)) for id_, km, target in nearest if km <= radius
    ]
    dfs = make_df(spark, points, POINT_SCHEMA), make_df(spark, targets, POINT_SCHEMA)
    assert (
        collect_sorted_tuples(proximity.find_nearest_within(*dfs, radius, cube_size))
        == expected
    )


@pytest.mark.parametrize("cube_size", [8, 1000])
def test_cluster_by_distance(spark, cube_size):
    points = generate_points(3) + [(1000 + n, 50 + n * 0.0044, 8.0) for n in range(60)]
    edges = [(a[0], b[0]) for a, b in combinations(points, 2) if distance(a, b) <= 0.5]
    result = proximity.cluster_by_distance(
        make_df(spark, points, POINT_SCHEMA), 0.5, cube_size
    )
    assert collect_sorted_tuples(result) == reference_connected_components(
        [point[0] for point in points], edges
    )
