"""Quality-controlled hourly PM2.5 aggregates for every station and device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, when

from airshed.functions.numbers import is_valid_concentration, round_half_even
from airshed.functions.times import HOUR, floor_time
from airshed.operators.devices import MIN_STUCK_READINGS, deduplicate_device_readings
from airshed.operators.sequences import mark_long_runs, get_latest_per_key
from airshed.operators.silver import classify, normalize_station_readings
from airshed.operators.spikes import detect_spikes
from airshed.sources.scratch import materialize

STUCK, SPIKE = "stuck", "spike"


def validate_readings(bronze: DataFrame, devices: DataFrame) -> DataFrame:
    """Deduplicate by ``feed``, ``monitor_id`` and timestamp, and set ``reason`` on rejected rows.

    Keeps the last received valid ``pm25``, or the highest if tied. Only device readings are
    checked: first for stuck values, then for spikes.
    """
    station_readings = normalize_station_readings(bronze).filter(
        is_valid_concentration("pm25")
    )
    station_readings = station_readings.select(
        "monitor_id", "recorded_at", "pm25", "arrived_at"
    )
    station_readings = get_latest_per_key(
        station_readings, ["monitor_id", "recorded_at"], ["arrived_at", "pm25"]
    )

    deduplicated = materialize(deduplicate_device_readings(devices))
    spikes = detect_spikes(deduplicated).select(
        "device_id", "recorded_at", lit(SPIKE).alias("spike")
    )
    device_readings = (
        mark_long_runs(
            deduplicated, "device_id", "recorded_at", ["pm25"], MIN_STUCK_READINGS
        )
        .join(spikes, ["device_id", "recorded_at"], "left")
        .select(
            lit("device").alias("feed"),
            col("device_id").alias("monitor_id"),
            "recorded_at",
            "pm25",
            when(col("in_long_run"), STUCK).otherwise(col("spike")).alias("reason"),
        )
    )
    station_readings = station_readings.drop("arrived_at").withColumn(
        "feed", lit("station")
    )
    return device_readings.unionByName(station_readings, allowMissingColumns=True)


def aggregate_hourly(validated: DataFrame) -> DataFrame:
    """Compute and classify the mean of the accepted readings per monitor and UTC hour.

    Also counts accepted, stuck and spike readings. The mean is rounded to six decimals before
    classification so that floating-point summation order cannot change its AQI band.
    """
    reason = col("reason")
    hour_start = floor_time("recorded_at", HOUR).alias("hour_start")
    hourly = validated.groupBy("feed", "monitor_id", hour_start).agg(
        count_if(reason.isNull()).alias("kept_count"),
        count_if(reason == STUCK).alias("stuck_count"),
        count_if(reason == SPIKE).alias("spike_count"),
        avg(when(reason.isNull(), col("pm25"))).alias("pm25"),
    )
    return classify(
        hourly.withColumn("level", round_half_even("pm25", 6)), "level"
    ).drop("level")
