"""Build the forecast page data for a single city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airshed.functions.aqi import mean_aqi
from airshed.models import history, piecewise
from airshed.operators.dashboard import MIN_FORECAST_READINGS
from airshed.operators.silver import filter_by_city
from airshed.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, build_schema
from airshed.sources.scratch import materialize

FORECAST_PAGE_SCHEMA = build_schema(
    ds=TIMESTAMP,
    status=STRING,
    reading_count=BIGINT,
    is_future=BOOLEAN,
    observed_aqi=DOUBLE,
    yhat=DOUBLE,
    yhat_lower=DOUBLE,
    yhat_upper=DOUBLE,
)


def build_forecast_page(recent_df: DataFrame, city: str | None) -> DataFrame:
    """Return a city's mean observed AQI, forecast and prediction interval, ordered by timestamp.

    If no forecast is available, return one row with ``status`` ``too_few`` or ``not_fitted``.
    """
    readings_df = materialize(
        filter_by_city(recent_df, city).select("city", "recorded_at", "aqi_value")
    )
    reading_count = readings_df.count()
    status, page_df = "too_few", recent_df.sparkSession.range(1)
    if reading_count >= MIN_FORECAST_READINGS:
        predictions_df, skipped_df = piecewise.forecast(readings_df)
        status = "ok" if skipped_df.isEmpty() else "not_fitted"
        if status == "ok":
            observed_df = (
                history.to_time_series(readings_df).groupBy("ds").agg(mean_aqi("y"))
            )
            page_df = predictions_df.join(
                observed_df.toDF("ds", "observed_aqi"), "ds", "left"
            )
    page_df = page_df.withColumns(
        {"status": lit(status), "reading_count": lit(reading_count)}
    )
    page_df = page_df.withColumns(
        {
            name: lit(None)
            for name in FORECAST_PAGE_SCHEMA.names
            if name not in page_df.columns
        }
    )
    return page_df.select(
        [col(field.name).cast(field.dataType) for field in FORECAST_PAGE_SCHEMA]
    ).orderBy("ds")
