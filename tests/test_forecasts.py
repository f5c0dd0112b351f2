"""Tests for forecast accuracy, prediction interval coverage and look-ahead bias."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from airshed.functions.times import HOUR, timestamp_literal, slot
from airshed.models import daily_cycle, history, linear, page, piecewise, warning
from airshed.queries import inputs, predictions
from airshed.schemas import SILVER
from tests.compare import assert_same_rows
from tests.rows import NOW, to_pandas, at, collect_dicts, make_df, collect_sorted_tuples


def make_series(city, values, step_minutes=10):
    return [
        (city, at(hours=-6, minutes=3 + step_minutes * n), y)
        for n, y in enumerate(values)
    ]


def halve_aqi_from(silver_df, cutoff):
    """Halve every AQI value recorded at or after ``cutoff``."""
    at_or_after_cutoff = col("recorded_at") >= timestamp_literal(cutoff)
    adjusted_aqi = when(at_or_after_cutoff, F.round(col("aqi_value") / 2, 2)).otherwise(
        col("aqi_value")
    )
    return silver_df.withColumn("aqi_value", adjusted_aqi)


@pytest.fixture(params=["linear", "piecewise"])
def forecast(request):
    if request.param == "linear":
        return lambda recent_df: linear.forecast(recent_df, NOW)
    return lambda recent_df: piecewise.forecast(recent_df).predictions


def test_extrapolates_linear_trend(spark, forecast):
    rows = make_series("rising", range(100, 110)) + make_series("zero", [0.0] * 10)
    result = collect_sorted_tuples(forecast(make_df(spark, rows, SILVER)))
    assert [row[2] for row in result] == ([False] * 10 + [True] * 6) * 2
    assert [row[1] for row in result[10:16]] == [
        at(hours=n - 4, minutes=33) for n in range(6)
    ]
    expected = [*range(100, 110), *range(115, 146, 6), *[0] * 16]
    for column in (3, 4, 5):
        assert [row[column] for row in result] == pytest.approx(expected, abs=1e-4)


def test_cities_that_cannot_be_fitted_are_skipped_and_reported(spark, forecast):
    rows = (
        make_series("nine", range(9))
        + make_series(None, range(10))
        + make_series("instant", range(10), 0)
    )
    rows += make_series("two", [1, 2] + [None] * 8) + make_series(
        "three", [1, 5, 3] + [None] * 7
    )
    recent_df = make_df(spark, rows, SILVER)
    assert collect_sorted_tuples(forecast(recent_df), "city") == [("three",)] * 16
    assert collect_sorted_tuples(piecewise.forecast(recent_df).skipped) == [
        ("instant", "single_instant"),
        ("nine", "too_few_readings"),
        ("two", "too_few_indexed"),
    ]


@pytest.mark.parametrize(("readings", "noise"), [(10, 0), (36, 4), (3000, 20)])
def test_piecewise_estimates_slope_after_changepoint_better_than_linear(
    spark, readings, noise
):
    rng, step = random.Random(1), 360 / readings
    values = [
        100 + max(n * step - 180, 0) / 2 + rng.gauss(0, noise) for n in range(readings)
    ]
    recent_df = make_df(
        spark, make_series("bend", [round(y, 2) for y in values], step), SILVER
    )
    piecewise_rows, linear_rows = (
        collect_sorted_tuples(df.where("is_future"), "ds", "yhat")
        for df in (
            piecewise.forecast(recent_df).predictions,
            linear.forecast(recent_df, NOW),
        )
    )
    assert (
        abs(piecewise_rows[1][1] - piecewise_rows[0][1] - 30)
        < abs(linear_rows[1][1] - linear_rows[0][1] - 30) / 3
    )


@pytest.mark.parametrize("days_ahead", [120, 2_000_000])
def test_far_future_timestamp_does_not_shift_changepoint(spark, days_ahead):
    values = [100.0 + 5 * max(step - 18, 0) for step in range(36)]
    rows = [*make_series("bend", values), ("bend", at(days=days_ahead), 150.0)]
    fitted = collect_sorted_tuples(
        piecewise.forecast(make_df(spark, rows, SILVER)).predictions, "ds", "yhat"
    )
    assert [yhat for _, yhat in fitted[:22]] == pytest.approx(values[:22], abs=4)
    assert fitted[36][1] == pytest.approx(150, abs=1)


def test_prediction_interval_covers_most_holdout_readings(spark, sample_dir):
    silver_df = inputs.silver(spark, sample_dir).select(
        "city", "recorded_at", "aqi_value"
    )
    # Forecast each (city, six-hour window) as a separate series and evaluate on the next window.
    period = slot("recorded_at", 6 * HOUR)
    train_df, holdout_df = (
        history.to_time_series(
            silver_df.withColumn("city", concat("city", (period - lag).cast("string")))
        )
        for lag in (0, 1)
    )
    result = piecewise.forecast(train_df.toDF(*silver_df.columns)).predictions.where(
        "is_future"
    )
    intervals_pdf, readings_pdf = (
        to_pandas(df).dropna().sort_values("ds") for df in (result, holdout_df)
    )
    options = {"on": "ds", "by": "city", "direction": "nearest", "tolerance": HOUR / 6}
    scored_pdf = pd.merge_asof(readings_pdf, intervals_pdf, **options).dropna()
    assert len(scored_pdf) > 10_000
    assert (
        0.72
        <= scored_pdf.y.between(scored_pdf.yhat_lower, scored_pdf.yhat_upper).mean()
        <= 0.88
    )


def test_forecast_page_returns_city_forecast_or_skip_reason(spark):
    rows = (
        make_series("few", range(9))
        + make_series("instant", range(10), 0)
        + make_series(None, range(10))
    )
    rows += make_series("ok", [*range(100, 109), None]) + make_series("ok", [102])
    recent_df = make_df(spark, rows, SILVER)
    null_fields = [None] * 5
    expected_skips = {
        None: ("too_few", 0),
        "few": ("too_few", 9),
        "instant": ("not_fitted", 10),
    }
    for city, status_and_count in expected_skips.items():
        assert collect_sorted_tuples(page.build_forecast_page(recent_df, city)) == [
            (None, *status_and_count, *null_fields)
        ]
    page_df = page.build_forecast_page(recent_df, "ok")
    assert set(collect_sorted_tuples(page_df, "status", "reading_count")) == {
        ("ok", 11)
    }
    assert [row["observed_aqi"] for row in collect_dicts(page_df)] == [
        101,
        *range(101, 109),
        *[None] * 7,
    ]
    expected_df = piecewise.forecast(recent_df).predictions.drop("city")
    assert_same_rows(page_df.select(expected_df.columns), expected_df)


def test_piecewise_fits_at_least_as_well_as_linear_with_calibrated_intervals(
    spark, data_dir
):
    recent_df = inputs.read_recent_silver(spark, data_dir, NOW)
    result = predictions.forecast_city_aqi(spark, data_dir)
    piecewise_pdf = to_pandas(result)
    linear_pdf = to_pandas(linear.forecast(recent_df, NOW))
    joined_pdf = piecewise_pdf.merge(
        linear_pdf, on=["city", "ds", "is_future"], suffixes=("", "_line")
    )
    assert len(joined_pdf) == len(piecewise_pdf) == len(linear_pdf)
    assert np.isfinite(piecewise_pdf[["yhat_lower", "yhat_upper"]]).all(axis=None)
    assert piecewise_pdf.yhat.between(
        piecewise_pdf.yhat_lower, piecewise_pdf.yhat_upper
    ).all()

    fitted_pdf = (
        to_pandas(history.to_time_series(recent_df))
        .dropna()
        .merge(joined_pdf, on=["city", "ds"])
    )
    mse = (
        fitted_pdf[["yhat", "yhat_line"]]
        .sub(fitted_pdf.y, axis=0)
        .pow(2)
        .groupby(fitted_pdf.city)
        .mean()
    )
    assert (mse.yhat <= mse.yhat_line + 1e-3).all()
    assert (
        0.75
        <= fitted_pdf.y.between(fitted_pdf.yhat_lower, fitted_pdf.yhat_upper).mean()
        <= 0.85
    )

    for city, trend in piecewise_pdf.sort_values("ds").groupby("city"):
        slopes = trend.yhat.diff() / trend.ds.diff().dt.total_seconds()
        changepoints = trend.ds[slopes.diff().shift(-1).abs() > 1e-7]
        times = fitted_pdf.ds[fitted_pdf.city == city].sort_values()
        assert (
            len(changepoints) <= 25
            and (changepoints <= times.iloc[int(0.8 * len(times)) - 1]).all()
        )

    single_city_df = piecewise.forecast(
        recent_df.where("city = 'Lahore'").repartition(3)
    ).predictions
    assert_same_rows(single_city_df, result.where("city = 'Lahore'"))


def test_daily_cycle_outperforms_naive_baseline(spark, sample_dir):
    pdf = to_pandas(predictions.forecast_daily_cycle(spark, sample_dir))
    assert pdf.issued_at.nunique() == 8 and pdf.issued_at.min() == at(days=-2)
    assert (pdf.groupby(["city", "issued_at"]).size() == 6).all()
    assert pdf.yhat.between(0, 500).all()

    pdf = pdf.sort_values(["city", "hour_start"])
    pdf["known"] = pdf.groupby("city").actual.transform(
        lambda actual: actual.ffill().shift()
    )
    pdf["repeated"] = pdf.groupby(["city", "issued_at"]).known.transform(
        lambda s: s.iloc[0]
    )
    scored_pdf = pdf.dropna()
    assert len(scored_pdf) >= 500
    model_mae, naive_mae = (
        (scored_pdf[column] - scored_pdf.actual).abs().mean()
        for column in ("yhat", "repeated")
    )
    assert model_mae <= 0.7 * naive_mae


def test_daily_cycle_requires_three_days_and_has_no_lookahead_bias(spark):
    hourly_aqi = [100.0 + 40 * (hour % 24 >= 12) for hour in range(100)]
    rows = [
        (*row, None, None, "HIGH")
        for row in make_series("a", hourly_aqi, 60)
        + make_series("b", hourly_aqi, 60)[1:]
    ]
    silver_df = make_df(spark, rows, SILVER)
    origin = at(hours=66)
    forecasts = [
        collect_sorted_tuples(
            daily_cycle.forecast(df, [origin]), "city", "hour_start", "yhat"
        )
        for df in (silver_df, halve_aqi_from(silver_df, origin))
    ]
    assert forecasts[0] == forecasts[1]
    assert [row[0] for row in forecasts[0]] == ["a"] * 6


def test_warning_model_meets_roc_auc_threshold(spark, sample_dir):
    pdf = to_pandas(predictions.critical_warning_model(spark, sample_dir))
    assert pdf.hour_start.min() == at(days=-3) and pdf.probability.between(0, 1).all()
    n_positive = pdf.critical.sum()
    n_negative = (~pdf.critical).sum()
    rank_sum = pdf.probability.rank()[pdf.critical].sum()
    assert min(n_positive, n_negative) >= 30
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.9


def test_warning_model_has_no_lookahead_bias(spark, sample_dir, warehouse):
    silver_df = inputs.silver(spark, sample_dir)
    cutoff = at(days=-3)
    example_dfs = [
        warning.build_training_examples(df)
        for df in (silver_df, halve_aqi_from(silver_df, cutoff))
    ]
    model, perturbed_model = (
        warning.WarningModel.fit(df, cutoff) for df in example_dfs
    )
    model.save(warehouse)
    assert warning.WarningModel.load(warehouse) == model == perturbed_model
    before_cutoff = col("hour_start") < timestamp_literal(cutoff)
    assert_same_rows(
        *(model.score(df.where(before_cutoff)).drop("critical") for df in example_dfs)
    )


def test_warning_model_fits_without_positive_examples(spark):
    rows = [(*row, None, None, "LOW") for row in make_series("calm", [40.0] * 14, 60)]
    examples_df = warning.build_training_examples(make_df(spark, rows, SILVER))
    scored_df = warning.WarningModel.fit(examples_df, at(days=1)).score(examples_df)
    assert (
        collect_sorted_tuples(scored_df, "probability") == [(pytest.approx(0.1),)] * 14
    )
