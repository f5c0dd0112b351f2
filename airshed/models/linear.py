"""Linear trend forecast and backtest, built entirely on Spark's regression aggregates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    first,
    floor,
    greatest,
    lit,
    posexplode,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_syy,
    sqrt,
    struct,
    when,
)

from airshed.functions import aqi
from airshed.functions.times import (
    HOUR,
    elapsed_time,
    floor_time,
    timestamp_literal,
    slot,
)
from airshed.models import history
from airshed.models.history import HORIZON_HOURS, Z_SCORE_80
from airshed.operators.dashboard import MIN_FORECAST_READINGS
from airshed.operators.silver import filter_non_null_city, filter_valid_aqi
from airshed.sources.scratch import materialize


def forecast(
    recent_df: DataFrame, as_of: datetime, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Return each city's least-squares fitted and forecast values with 80% prediction intervals.

    Time is measured from ``as_of`` to keep the sums of squares small and numerically stable.
    """
    series_df = history.to_time_series(recent_df)
    x = elapsed_time(timestamp_literal(as_of), "ds")
    y = col("y")
    models_df = history.summarize_by_city(
        series_df,
        regr_count(y, x).alias("n"),
        regr_avgx(y, x).alias("mean_x"),
        regr_avgy(y, x).alias("mean_y"),
        regr_slope(y, x).alias("slope"),
        regr_sxx(y, x).alias("sxx"),
        regr_syy(y, x).alias("syy"),
    )
    n = col("n")
    slope = col("slope")
    sxx = col("sxx")
    dx = x - col("mean_x")
    residual_variance = greatest(col("syy") - slope * slope * sxx, lit(0.0)) / (n - 2)
    return history.with_prediction_interval(
        history.build_prediction_frame(
            series_df, materialize(history.filter_fittable_cities(models_df)), horizon
        ),
        estimate=col("mean_y") + slope * dx,
        margin=Z_SCORE_80 * sqrt(residual_variance * (1 + 1 / n + dx * dx / sxx)),
    )


def backtest(silver_df: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Compute forecast error per city and lead time over all history, alongside a mean baseline.

    History is split into periods of ``horizon`` hours. A single aggregation computes each period's
    linear fit and hourly means, and each period is then predicted from the previous period's fit.
    """
    period_length = HOUR * horizon
    x, y = col("x"), col("aqi_value")
    model = struct(
        regr_intercept(y, x).alias("intercept"),
        regr_slope(y, x).alias("slope"),
        aqi.mean_aqi().alias("mean"),
    )
    can_fit = (count("*") >= MIN_FORECAST_READINGS) & (F.min(x) < F.max(x))
    actuals = [avg(when(floor(x) == hour, y)) for hour in range(horizon)]
    prev_period_window = (
        Window.partitionBy("city").orderBy("period").rangeBetween(-1, -1)
    )
    evaluation_df = (
        filter_valid_aqi(filter_non_null_city(silver_df))
        .withColumn(
            "x",
            elapsed_time(floor_time("recorded_at", period_length), "recorded_at", HOUR),
        )
        .groupBy("city", slot("recorded_at", period_length).alias("period"))
        .agg(when(can_fit, model).alias("line"), array(*actuals).alias("actuals"))
        .withColumn("line", first("line").over(prev_period_window))
        .select("city", "line", posexplode("actuals").alias("hour", "actual"))
        .filter(col("line").isNotNull() & col("actual").isNotNull())
    )
    hour_midpoint = horizon + col("hour") + 0.5
    error = col("line.intercept") + col("line.slope") * hour_midpoint - col("actual")
    return evaluation_df.groupBy("city", (col("hour") + 1).alias("horizon")).agg(
        count("*").alias("cases"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(col("line.mean") - col("actual"))).alias("baseline_mae"),
    )
