"""Six-hour forecast using a piecewise linear trend.

The trend follows Taylor and Letham, "Forecasting at Scale" (2018): a linear term plus a hinge at
each of up to 25 changepoints in the first 80% of the history, with a Laplace prior that keeps most
slope changes at zero. The six-hour horizon is too short for seasonal terms.

Spark aggregates each city to sufficient statistics per time bin. Changepoints align with the first
reading of a bin, so these statistics give exactly the same fit as the raw readings, and the solver
receives only one row per bin regardless of city size.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    sqrt,
    var_pop,
    when,
)

from airshed.functions.aqi import mean_aqi
from airshed.functions.numbers import is_finite
from airshed.functions.times import elapsed_time
from airshed.models import history
from airshed.models.history import HORIZON_HOURS, Z_SCORE_80
from airshed.models.quantiles import log_bucket_quantile
from airshed.operators.joins import lookup_join
from airshed.operators.silver import RECENT_WINDOW
from airshed.sources.scratch import materialize

log = logging.getLogger(__name__)

# Bins per unit of scaled time. Bins are log-spaced past t = 1, so clock skew adds few of them.
NUM_BINS = 256
MAX_CHANGEPOINTS = 25
CHANGEPOINT_SHARE = 0.8

# Changepoint prior scale, relative to scaled time and the city's maximum AQI.
FLEXIBILITY = 0.25

# Low residual noise implies a reliable slope, so cap the slope error at this multiple of the
# prediction interval's half-width per unit of scaled time.
MAX_SLOPE_ERROR = 10

_IRLS_ITERATIONS = 50
_NEGLIGIBLE_CHANGE = 1e-7

# Fitted trend coefficients. Both arrays are zero-padded to a fixed length so that Spark can use
# codegen for the sum of hinge terms instead of interpreting a loop for every row.
_FIT_SCHEMA = "city string, intercept double, slope double, knots array<double>, changes array<double>"
_TREND_EXPR = "intercept + slope * t + " + " + ".join(
    f"changes[{i}] * greatest(t - knots[{i}], 0)" for i in range(MAX_CHANGEPOINTS)
)


class Forecast(NamedTuple):
    """Predictions and skipped cities, with the skip reason in ``obstacle``."""

    predictions: DataFrame
    skipped: DataFrame


class _BinMoments(NamedTuple):
    """Per-bin moments of time ``t`` and AQI ``y`` for one city, ordered by time."""

    n: np.ndarray
    first_t: np.ndarray
    mean_t: np.ndarray
    var_t: np.ndarray
    mean_y: np.ndarray
    var_y: np.ndarray
    covar: np.ndarray
    max_y: np.ndarray


def forecast(
    recent_df: DataFrame, horizon: int = HORIZON_HOURS, prior_scale: float = FLEXIBILITY
) -> Forecast:
    """Fit a trend per city and predict over its historical timestamps and the forecast horizon.

    The prediction interval covers 80% of the city's residuals. Over the horizon, it widens by the
    variance of future slope changes, assumed to match past ones in frequency and magnitude. Trends
    do not persist within a daily cycle, so the final slope also has an error equal to its magnitude.
    """
    series_df = materialize(history.to_time_series(recent_df))
    train_df = series_df.filter(col("y").isNotNull())
    cities_df = materialize(
        _with_trend_coefficients(
            train_df, history.summarize_by_city(series_df), prior_scale
        )
    )
    skipped_df = cities_df.filter(col("obstacle").isNotNull()).select(
        "city", "obstacle"
    )
    for row in skipped_df.groupBy("obstacle").agg(count("*"), F.max("city")).collect():
        log.warning("%s: no forecast for %d cities, such as %r", *row)

    trends_df = history.filter_fittable_cities(cities_df)
    trend = expr(_TREND_EXPR)
    noise_df = (
        _with_scaled_time(lookup_join(train_df, trends_df, "city"))
        .withColumn("residual", F.abs(col("y") - trend))
        .groupBy("city")
        .agg(log_bucket_quantile(col("residual"), 0.8).alias("noise"))
    )
    # A random-walk slope with variance q per unit of time adds q * h^3 / 3 to the trend variance.
    slope_variance = aggregate(
        "changes", lit(0.0), lambda acc, change: acc + change * change
    )
    last_slope = aggregate("changes", col("slope"), lambda acc, change: acc + change)
    models_df = trends_df.withColumns(
        {"wander": slope_variance, "last_slope": last_slope}
    ).join(noise_df, "city")
    lead_time = greatest(col("t") - col("t_end"), lit(0.0))
    slope_error = least(F.abs("last_slope"), MAX_SLOPE_ERROR * col("noise"))
    variance = col("wander") * F.pow(lead_time, 3) / 3 + F.pow(
        slope_error * lead_time, 2
    )
    prediction_df = _with_scaled_time(
        history.build_prediction_frame(series_df, models_df, horizon)
    )
    margin = hypot("noise", Z_SCORE_80 * sqrt(variance))
    return Forecast(
        history.with_prediction_interval(prediction_df, trend, margin), skipped_df
    )


def _with_scaled_time(df: DataFrame) -> DataFrame:
    """Add ``t``, scaled time since a city's first training reading, and ``t_end``, ``t`` at its last.

    Time is scaled by the history length, capped at the recent window so that a single timestamp
    months in the future cannot compress the valid readings into a tiny range.
    """
    history_length = elapsed_time("fit_from", "fit_to")
    time_scale = least(history_length, lit(RECENT_WINDOW.total_seconds()))
    return df.withColumns(
        {
            "t": elapsed_time("fit_from", "ds") / time_scale,
            "t_end": history_length / time_scale,
        }
    )


def _with_trend_coefficients(
    train_df: DataFrame, summary_df: DataFrame, prior_scale: float
) -> DataFrame:
    """Add trend coefficients for each fittable city, setting ``obstacle`` if the fit fails."""
    t, y = col("t"), col("y")
    coefficients_df = (
        _with_scaled_time(
            lookup_join(train_df, history.filter_fittable_cities(summary_df), "city")
        )
        .groupBy(
            "city",
            floor(when(t > 1, 1 + F.log(t)).otherwise(t) * NUM_BINS).alias("bin"),
        )
        .agg(
            count("*").alias("n"),
            F.min(t).alias("first_t"),
            avg(t).alias("mean_t"),
            var_pop(t).alias("var_t"),
            mean_aqi("y").alias("mean_y"),
            var_pop(y).alias("var_y"),
            covar_pop(t, y).alias("covar"),
            F.max(y).alias("max_y"),
        )
        .groupBy("city")
        .applyInArrow(lambda bin_table: _fit_city(bin_table, prior_scale), _FIT_SCHEMA)
    )
    skip_reason = coalesce("obstacle", when(~is_finite("slope"), "no_solution"))
    return summary_df.join(coefficients_df, "city", "left").withColumn(
        "obstacle", skip_reason
    )


def _fit_city(bin_table: pa.Table, prior_scale: float) -> pa.Table:
    bin_table = bin_table.sort_by("bin")
    bins = _BinMoments(*(bin_table[name].to_numpy() for name in _BinMoments._fields))
    knots = _select_changepoints(bins)
    try:
        weights = _estimate_map_weights(bins, knots, prior_scale)
    except np.linalg.LinAlgError:
        weights = np.full(2 + len(knots), np.nan)
    padding = (0, MAX_CHANGEPOINTS - len(knots))
    return pa.table(
        {
            "city": bin_table["city"][:1],
            "intercept": weights[:1],
            "slope": weights[1:2],
            "knots": [np.pad(knots, padding)],
            "changes": [np.pad(weights[2:], padding)],
        }
    )


def _select_changepoints(bins: _BinMoments) -> np.ndarray:
    """Select bin start times spaced evenly over the early readings, excluding both endpoints."""
    bin_offsets = np.cumsum(bins.n) - bins.n
    max_index = int(CHANGEPOINT_SHARE * bins.n.sum()) - 1
    target_indices = np.linspace(0, max_index, MAX_CHANGEPOINTS + 1)[1:]
    knots = np.unique(
        bins.first_t[np.searchsorted(bin_offsets, target_indices, side="right") - 1]
    )
    return knots[(knots > 0) & (knots < bins.first_t[-1])]


def _estimate_map_weights(
    bins: _BinMoments, knots: np.ndarray, prior_scale: float
) -> np.ndarray:
    """Estimate the intercept, slope and slope changes by iteratively reweighted ridge regression."""
    # Solve for per-segment slopes so that an outlier timestamp inflates only the last term.
    # Each basis function is linear within a bin, defined by its slope and its value at the mean time.
    n, starts = bins.n, np.concatenate([[0.0], knots])
    ends = np.append(knots, np.inf)
    in_segment = (bins.first_t[:, None] >= starts) & (bins.first_t[:, None] < ends)
    basis_values = np.column_stack(
        [np.ones(len(n)), bins.mean_t[:, None].clip(starts, ends) - starts]
    )
    basis_slopes = np.column_stack([np.zeros(len(n)), in_segment])
    diff_matrix = np.eye(len(starts) + 1)
    diff_matrix[2:, 1:-1] -= np.eye(len(knots))
    y_scale = max(bins.max_y.max(), 1.0)
    gram = (basis_values.T * n) @ basis_values + (
        basis_slopes.T * n * bins.var_t
    ) @ basis_slopes
    moments = (
        basis_values.T @ (n * bins.mean_y) + basis_slopes.T @ (n * bins.covar)
    ) / y_scale
    sum_squares = n @ (bins.mean_y**2 + bins.var_y) / y_scale**2

    # Start with weak regularisation to avoid a local optimum that treats a real changepoint as noise.
    penalties = np.concatenate([[0.0, 0.0], np.full(len(knots), 1e-3)])
    for _ in range(_IRLS_ITERATIONS):
        slopes = np.linalg.solve(
            gram + (diff_matrix.T * penalties) @ diff_matrix, moments
        )
        variance = max(
            (sum_squares - slopes @ (2 * moments - gram @ slopes)) / n.sum(), 1e-8
        )
        weights = diff_matrix @ slopes
        penalties[2:] = variance / (
            prior_scale * (np.abs(weights[2:]) + _NEGLIGIBLE_CHANGE / 100)
        )
    weights[2:][np.abs(weights[2:]) * bins.mean_t[-1] < _NEGLIGIBLE_CHANGE] = 0.0
    return weights * y_scale
