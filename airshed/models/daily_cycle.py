"""Hourly forecast fitted on a city's full history: daily seasonality plus a decaying anomaly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from airshed.functions.aqi import MAX_AQI
from airshed.functions.numbers import clamp
from airshed.functions.times import HOUR, timestamp_literal, slot, slot_start
from airshed.models.history import HORIZON_HOURS
from airshed.operators.cities import compute_hourly_means
from airshed.sources.scratch import materialize

MIN_HISTORY_HOURS = 72

# Weight of each hour in the current anomaly estimate, relative to the following hour.
SMOOTHING_FACTOR = 0.2

# Fraction of the anomaly that remains after one hour.
PERSISTENCE = 0.97


def forecast(
    silver_df: DataFrame, origins: Sequence[datetime], horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Forecast each city's hourly mean AQI from each of the hour-aligned ``origins``.

    Each forecast uses only readings from before its origin. ``actual`` is the observed mean for
    the forecast hour, if available.
    """
    hourly_df = materialize(compute_hourly_means(silver_df))
    hour, origin = col("hour"), col("origin")
    time_of_day_df = (
        hourly_df.withColumn(
            "origin",
            explode(array(*[slot(timestamp_literal(o), HOUR) for o in origins])),
        )
        .filter(hour < origin)
        .groupBy("city", "origin", pmod(hour, lit(24)).alias("time_of_day"))
        .agg(
            count("*").alias("days"),
            # Decimal sums are order-independent, so reruns give bit-identical results.
            F.sum(col("mean_aqi").cast("decimal(9, 6)")).alias("total"),
            F.max(hour).alias("last_hour"),
            max_by("mean_aqi", hour).alias("last_mean"),
        )
    )

    window = Window.partitionBy("city", "origin")
    days, level = col("days"), col("level")
    weight = F.pow(SMOOTHING_FACTOR, col("newest_hour") - col("last_hour"))
    anomaly = col("last_mean") - level - col("swing")
    models_df = (
        time_of_day_df.withColumns(
            {
                "level": F.sum("total").over(window).cast("double")
                / F.sum(days).over(window),
                "newest_hour": F.max("last_hour").over(window),
            }
        )
        # A pseudocount of one day shrinks rarely observed times of day towards the city mean.
        .withColumn("swing", (col("total").cast("double") - days * level) / (days + 1))
        .groupBy("city", "origin", "level", "newest_hour")
        .agg(
            F.sum(days).alias("hours"),
            map_from_entries(collect_list(struct("time_of_day", "swing"))).alias(
                "swings"
            ),
            F.round(F.sum(weight * anomaly) / F.sum(weight), 6).alias("anomaly"),
        )
        .filter(col("hours") >= MIN_HISTORY_HOURS)
    )

    seasonal_baseline = level + zeroifnull(
        try_element_at("swings", pmod(hour, lit(24)))
    )
    decayed_anomaly = col("anomaly") * F.pow(PERSISTENCE, hour - col("newest_hour"))
    return (
        models_df.withColumn("hour", explode(sequence(origin, origin + horizon - 1)))
        .withColumn("yhat", clamp(seasonal_baseline + decayed_anomaly, 0, MAX_AQI))
        .join(hourly_df, ["city", "hour"], "left")
        .select(
            "city",
            slot_start(origin, HOUR).alias("issued_at"),
            slot_start(hour, HOUR).alias("hour_start"),
            "yhat",
            col("mean_aqi").alias("actual"),
        )
    )
