"""Test the fitted models on held-out data, against dense solvers and with injected faults."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expm1, log1p, pmod, xxhash64

from airshed.functions.geo import grid_cell, has_valid_position
from airshed.functions.times import HOUR, floor_time
from airshed.models import anomalies, bias, profiles, ratios, surface
from airshed.queries import inputs, monitors, predictions
from airshed.schemas import DEVICE_READING
from tests.compare import assert_same_rows
from tests.rows import (
    NAN,
    NOW,
    to_pandas,
    at,
    make_device_reading,
    collect_dicts,
    make_df,
    build_silver,
    station,
    collect_sorted_tuples,
)


def test_calibration_reduces_error_on_held_out_readings(spark, sample_dir):
    calibrated_pdf = to_pandas(predictions.calibrate_devices(spark, sample_dir))
    pairs_pdf = to_pandas(monitors.device_station_pairs(spark, sample_dir))
    is_training = pairs_pdf.recorded_at < at(days=-1)
    has_enough_training = (
        is_training.groupby(pairs_pdf.device_id).transform("sum") >= 10
    )
    assert len(calibrated_pdf) == (has_enough_training & ~is_training).sum() >= 1000
    median_errors = (
        calibrated_pdf[["device_pm25", "calibrated_pm25"]]
        .sub(calibrated_pdf.station_pm25, axis=0)
        .abs()
        .median()
    )
    assert median_errors.calibrated_pm25 <= 0.6 * median_errors.device_pm25


def test_fit_gains_ignores_spikes_zeros_and_held_out_pairs(spark):
    training_pairs = [(1, 20.0, 10.0)] * 7 + [
        (1, 900.0, 10.0),
        (1, 0.0, 10.0),
        (1, 20.0, 0.0),
    ]
    training_pairs += [(2, 0.0, 0.0)] * 10 + [(3, 5.0, 10.0)] * 9
    rows = [(*pair, at(hours=-1)) for pair in training_pairs]
    rows += [(device_id, 8.0, 500.0, NOW) for device_id in (1, 2, 3)] * 20
    schema = "device_id bigint, device_pm25 double, station_pm25 double, recorded_at timestamp"
    pairs_df = make_df(spark, rows, schema)
    calibrated_df = ratios.calibrate(
        pairs_df.where("device_pm25 = 8"), ratios.fit_gains(pairs_df, NOW)
    )
    assert collect_sorted_tuples(
        calibrated_df.distinct(), "device_id", "calibrated_pm25"
    ) == [
        (1, pytest.approx(4.0, rel=0.002)),
        (2, 8.0),
    ]


def test_pm25_median_error_is_within_ten_percent_on_held_out_days(spark, sample_dir):
    estimates_pdf = to_pandas(predictions.estimate_pm25_from_pm10(spark, sample_dir))
    assert (
        len(estimates_pdf)
        == monitors.pm25_pm10_pairs(spark, sample_dir).where("pm10 >= 0").count()
    )
    assert (
        np.isfinite(estimates_pdf.estimated_pm25).all()
        and (estimates_pdf.estimated_pm25 >= 0).all()
    )
    holdout_pdf = estimates_pdf[
        (estimates_pdf.recorded_at >= at(days=-3)) & (estimates_pdf.pm25 > 0)
    ]
    assert (
        len(holdout_pdf) >= 500
        and (holdout_pdf.estimated_pm25 / holdout_pdf.pm25 - 1).abs().median() <= 0.1
    )


def test_station_without_training_data_falls_back_to_network_fine_share(spark):
    rows = [(1, at(hours=-hours_ago), 30.0, 100.0) for hours_ago in (1, 2, 3)] + [
        (2, NOW, 49.0, 50.0)
    ] * 3
    schema = "location_id bigint, recorded_at timestamp, pm25 double, pm10 double"
    pairs_df = make_df(spark, rows, schema)
    for cutoff, expected in ((NOW, 15.0), (at(days=-1), 25.0)):
        estimates_df = ratios.estimate_pm25(
            pairs_df, ratios.fit_fine_shares(pairs_df, cutoff)
        )
        assert collect_sorted_tuples(estimates_df)[-1][-1] == pytest.approx(
            expected, rel=0.002
        )


@pytest.mark.parametrize("block_size", [10**6, 150])
def test_bias_factors_match_dense_ridge_solution(spark, block_size):
    rng = random.Random(2)
    readings = {
        (device_id, city, hour): 1.2 ** (device_id % 7)
        * rng.lognormvariate(3 + hour % 2, 0.2)
        for device_id in range(24)
        for city in (
            ["a"] if device_id < 17 else ["a", "b"] if device_id == 17 else ["b"]
        )
        for hour in rng.sample(range(device_id, device_id + 40), rng.randrange(1, 40))
    }
    readings[24, "alone", 0] = 77.0
    city_hours = sorted({key[1:] for key in readings})
    design = np.zeros((len(readings), 25 + len(city_hours)))
    for row_index, (device_id, *city_hour) in enumerate(readings):
        design[row_index, [device_id, 25 + city_hours.index(tuple(city_hour))]] = 1
    penalty = np.diag([1.0] * 25 + [0.0] * len(city_hours))
    exact_solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log([*readings.values()])
    )

    rows = [
        make_device_reading(at(hours=hour), pm25, device_id=device_id, city=city)
        for (device_id, city, hour), pm25 in readings.items()
    ]
    rows += (
        rows[:50]
        + [
            make_device_reading(pm25=excluded_pm25)
            for excluded_pm25 in (0.0, NAN, 501.0)
        ]
        + [make_device_reading(city=None)]
    )
    assert collect_sorted_tuples(
        bias.estimate_bias_factors(make_df(spark, rows, DEVICE_READING), block_size)
    ) == [
        (i, design[:, i].sum(), pytest.approx(math.exp(exact_solution[i]), rel=0.003))
        for i in range(25)
    ]


def test_clustering_assigns_nearest_centroid_and_is_deterministic(spark, sample_dir):
    profiles_df = profiles.build_daily_profiles(inputs.silver(spark, sample_dir))
    clusters_df = predictions.city_profile_clusters(spark, sample_dir)
    cities_pdf = to_pandas(clusters_df.join(profiles_df, "city"))
    points = np.stack(cities_pdf.profile)
    labels = cities_pdf.cluster.to_numpy()
    assert len(cities_pdf) == profiles_df.count() and set(labels) == {0, 1, 2, 3}
    np.testing.assert_allclose(points.mean(axis=1), 1)
    centroids = np.stack([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        cities_pdf.distance, distances[np.arange(len(cities_pdf)), labels], atol=1e-9
    )
    assert (cities_pdf.distance <= distances.min(axis=1) + 0.001).all()
    assert_same_rows(profiles.cluster_profiles(profiles_df.repartition(5)), clusters_df)


@pytest.mark.parametrize("peaks", [[3, 3], [3, 3, 15, 15], [1, 1, 1, 1, 1, 2, 3, 4]])
def test_equal_profiles_share_a_cluster(spark, peaks):
    rows = [
        make_device_reading(
            at(hours=hour), (1 + (hour == peak)) * (0.1 + i / 3), city=f"town {i}"
        )
        for i, peak in enumerate(peaks)
        for hour in range(24)
    ]
    rows += [
        make_device_reading(at(hours=hour), 0.0, city="zero") for hour in range(24)
    ] + [make_device_reading()]
    result = collect_sorted_tuples(
        profiles.cluster_profiles(
            profiles.build_daily_profiles(build_silver(spark, rows))
        )
    )
    clusters = [cluster for _, cluster, _ in result]
    assert len(result) == len(peaks) and max(distance for *_, distance in result) < 1e-9
    assert len(set(zip(peaks, clusters))) == len(set(clusters)) == len(set(peaks))


def test_surface_predicts_held_out_cells(spark, sample_dir):
    cell_columns = {
        "cell_y": grid_cell("latitude", 8),
        "cell_x": grid_cell("longitude", 8),
    }
    silver_df = (
        inputs.silver(spark, sample_dir)
        .where(has_valid_position())
        .withColumns(cell_columns)
    )
    is_holdout = (
        pmod(xxhash64("cell_y", "cell_x", floor_time("recorded_at", HOUR)), 5) == 0
    )
    measured_df = (
        silver_df.where(is_holdout & (col("pm25") >= 0))
        .groupBy(floor_time("recorded_at", HOUR).alias("hour_start"), *cell_columns)
        .agg(expm1(avg(log1p("pm25"))).alias("measured"))
    )
    estimates_df = surface.estimate_pollution_surface(silver_df.where(~is_holdout))
    holdout_pdf = to_pandas(
        estimates_df.join(measured_df, ["hour_start", *cell_columns])
    )
    assert len(holdout_pdf) >= 500
    assert (
        0.7
        <= holdout_pdf.measured.between(
            holdout_pdf.pm25_lower, holdout_pdf.pm25_upper
        ).mean()
        <= 0.9
    )
    baseline_error = (
        (holdout_pdf.measured - holdout_pdf.measured.median()).abs().median()
    )
    assert (
        holdout_pdf.measured - holdout_pdf.pm25
    ).abs().median() <= 0.5 * baseline_error


def test_surface_interpolates_across_the_antimeridian(spark):
    longitude_by_pm25 = {10.0: 179.8, 100.0: -179.95}
    rows = [
        make_device_reading(pm25=pm25, latitude=0.05, longitude=longitude)
        for pm25, longitude in longitude_by_pm25.items()
    ]
    cells = collect_dicts(
        surface.estimate_pollution_surface(build_silver(spark, rows)).where(
            "cell_y = 0"
        )
    )
    cells_by_x = {cell["cell_x"]: cell for cell in cells}
    assert set(cells_by_x) == {1436, 1437, 1438, 1439, -1440, -1439, -1438}
    assert cells_by_x[1439]["pm25"] == pytest.approx(math.sqrt(11 * 101) - 1)
    assert cells_by_x[1439]["nearest_km"] == pytest.approx(13.9, abs=0.01)
    assert cells_by_x[1438]["pm25"] == pytest.approx(10, rel=0.02)


def test_prediction_interval_uses_available_checks_and_is_null_without_any(spark):
    longitude_by_pm25 = {math.e - 1: 74.05, math.e**2 - 1: 74.2}
    rows = [
        make_device_reading(pm25=pm25, latitude=0.05, longitude=longitude)
        for pm25, longitude in longitude_by_pm25.items()
    ]
    cells = collect_dicts(
        surface.estimate_pollution_surface(build_silver(spark, rows)).where(
            "cell_y = 0"
        )
    )
    cells_by_x = {cell["cell_x"]: cell for cell in cells}
    adjacent_cell = cells_by_x[594]
    distant_cell = cells_by_x[595]
    assert adjacent_cell["interval_checks"] == 2
    assert (1 + adjacent_cell["pm25_upper"]) / (
        1 + adjacent_cell["pm25"]
    ) == pytest.approx(math.e)
    assert distant_cell["interval_checks"] == 0
    assert distant_cell["pm25_lower"] is distant_cell["pm25_upper"] is None


def test_detects_faults_in_sparse_networks_without_false_positives(spark):
    def day(device_id, pm25_fn, minutes=10, steps=36, **fields):
        timestamps = (at(minutes=minutes * step) for step in range(steps))
        return [
            make_device_reading(timestamp, pm25_fn(i), device_id=device_id, **fields)
            for i, timestamp in enumerate(timestamps)
        ]

    rows = [
        row
        for device_id in (1, 2, 3)
        for row in day(device_id, lambda step: 60.0 + step)
    ]
    rows += day(4, lambda step: 0.0) + day(5, lambda step: 0.1 * (step % 2))
    rows += day(6, lambda step: 9000.0 + step, latitude=10.0)
    rows += day(7, lambda step: 40.0, minutes=30, latitude=12.0)
    rows += day(8, lambda step: 60.0 + step, latitude=14.0)
    rows += day(9, lambda step: 300.0 + step, steps=3)
    scores_df = anomalies.compute_anomaly_scores(build_silver(spark, rows))
    assert collect_sorted_tuples(scores_df, "device_id", "status", "main_symptom") == [
        *[(device_id, "healthy", None) for device_id in (1, 2, 3)],
        (4, "faulty", "stuck"),
        (5, "faulty", "bias"),
        (6, "faulty", "invalid"),
        (7, "faulty", "stuck"),
        (8, "not_compared", None),
        (9, "faulty", "bias"),
    ]
    assert collect_sorted_tuples(
        scores_df.where("device_id in (1, 8)"), "device_id", "score"
    ) == [(1, 0), (8, None)]


def test_classifies_injected_faults_without_flagging_healthy_devices(spark):
    rng = random.Random(3)
    fault_injectors = {
        None: lambda pm25, step: pm25 * 1.2,
        "bias": lambda pm25, step: pm25 * 3,
        "drift": lambda pm25, step: pm25 * (0.8 if step < 144 else 1.4),
        "noise": lambda pm25, step: pm25 * (1.7 if step // 6 % 2 else 0.6),
        "stuck": lambda pm25, step: 60.0,
        "spikes": lambda pm25, step: pm25 * (6 if step % 12 == 0 else 1),
        "invalid": lambda pm25, step: -999.0 if step % 2 else pm25,
    }
    device_rows, station_rows = [], []
    for step in range(288):
        timestamp, true_pm25 = at(minutes=10 * step), 60 + 20 * math.sin(step / 20)
        station_rows += [
            station(timestamp, true_pm25, location_id=location_id, latitude=31.4)
            for location_id in range(8)
        ]
        device_rows.append(
            make_device_reading(timestamp, true_pm25, device_id=99, latitude=None)
        )
        for device_id, inject_fault in enumerate(fault_injectors.values()):
            device_rows.append(
                make_device_reading(
                    timestamp,
                    inject_fault(true_pm25 + rng.random(), step),
                    device_id=device_id,
                )
            )
    scores_df = anomalies.compute_anomaly_scores(
        build_silver(spark, device_rows, station_rows)
    )
    second_day_df = scores_df.where(col("report_date") == at(days=1).date())
    assert collect_sorted_tuples(second_day_df, "device_id", "main_symptom") == [
        *enumerate(fault_injectors),
        (99, None),
    ]
    assert collect_sorted_tuples(
        second_day_df.where("device_id = 99"), "hours_compared", "bias"
    ) == [(0, None)]


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (predictions.calibrate_devices, "calibrated_pm25"),
        (predictions.estimate_pm25_from_pm10, "estimated_pm25"),
        (predictions.device_bias_factors, "factor"),
        (predictions.critical_warning_model, "probability"),
        (predictions.pollution_surface, "pm25"),
    ],
)
def test_edge_case_rows_produce_finite_estimates(spark, odd_dir, query, estimate):
    values = to_pandas(query(spark, odd_dir))[estimate]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()


def test_edge_case_rows_produce_finite_intervals_when_checks_exist(spark, odd_dir):
    surface_pdf = to_pandas(predictions.pollution_surface(spark, odd_dir))
    has_checks = surface_pdf.interval_checks > 0
    assert (np.isfinite(surface_pdf.pm25_lower) == has_checks).all() and (
        surface_pdf.pm25_lower[has_checks] >= 0
    ).all()


def test_every_device_day_has_finite_score_unless_not_compared(spark, data_dir):
    scores_pdf = to_pandas(predictions.device_anomaly_scores(spark, data_dir))
    assert not scores_pdf.duplicated(["device_id", "report_date"]).any()
    is_scored = scores_pdf.status != "not_compared"
    assert (np.isfinite(scores_pdf.score) == is_scored).all() and (
        scores_pdf.score[is_scored] >= 0
    ).all()
    device_readings_df = inputs.silver(spark, data_dir).where("station is null")
    assert scores_pdf.reading_count.sum() == device_readings_df.count()
