"""Compute a daily maintenance score for each device by comparing it with nearby monitors.

Each device's hourly level is compared with the median of all other stations and devices in its grid
cell and the eight adjacent cells, so one faulty monitor does not get the others flagged. The median
is computed from a neighbourhood histogram, which avoids a pairwise join of monitors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    rint,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    stddev,
    struct,
    try_divide,
    unix_date,
    when,
)

from airshed.functions.aqi import MAX_PM25
from airshed.functions.geo import grid_cell, has_valid_position, wrap_cell_x
from airshed.functions.times import DAY, HOUR, date_of, slot, slot_start
from airshed.operators.devices import MIN_STUCK_READINGS
from airshed.operators.joins import lookup_join
from airshed.operators.sequences import mark_long_runs
from airshed.session import small_tasks
from airshed.sources.scratch import materialize

CELLS_PER_DEGREE = 8
SPIKE_FACTOR = 4

# Maintenance threshold for each symptom. The first three are on a natural log scale.
TOLERANCES = {
    "bias": math.log(2),
    "drift": math.log(1.3),
    "noise": 0.3,
    "stuck": 0.2,
    "spikes": 0.2,
    "invalid": 0.2,
}

# Levels are quantized in 1% steps, so a histogram has at most 623 bins.
_STEPS_PER_LOG_UNIT = 100
# Each bin is packed into a long, with the count in these low bits and the level in the high bits.
_COUNT_BITS = 40
_CELL_HOUR_KEYS = ["cell_y", "cell_x", "hour"]


def compute_anomaly_scores(
    silver_df: DataFrame, tolerances: Mapping[str, float] = TOLERANCES
) -> DataFrame:
    """Score each device-day in ``silver_df``, which must include the origin columns.

    ``bias`` is the mean log ratio to the neighbours over ``hours_compared``, ``noise`` is the log
    ratio's standard deviation, and ``drift`` is the change in bias from the device's previous week.
    ``stuck`` and ``invalid`` (missing or outside the AQI scale) are fractions of readings;
    ``spikes`` is a fraction of hours.

    ``score`` is the largest ratio of a symptom to its tolerance. At 1 or above, ``status`` is
    ``faulty`` and ``main_symptom`` names the cause. Below 1, a day is ``healthy`` only if it had
    neighbours to compare with. Otherwise it is ``not_compared`` and its score is null.
    """
    with small_tasks(silver_df.sparkSession):
        hourly_df = _with_neighbour_deviation(
            materialize(_aggregate_device_hours(silver_df))
        )
    device_window = Window.partitionBy("device_id").orderBy(unix_date("report_date"))
    daily_df = (
        hourly_df.groupBy(
            col("monitor_id").alias("device_id"),
            date_of(slot_start(col("hour"), HOUR)).alias("report_date"),
        )
        .agg(
            F.sum("readings").alias("reading_count"),
            F.count("gap").alias("hours_compared"),
            avg("gap").alias("bias"),
            stddev("gap").alias("noise"),
            (F.sum("stuck") / F.sum("readings")).alias("stuck"),
            (count_if("has_spike") / F.count("*")).alias("spikes"),
            (1 - F.sum("valid") / F.sum("readings")).alias("invalid"),
        )
        .withColumn(
            "drift", col("bias") - avg("bias").over(device_window.rangeBetween(-7, -1))
        )
    )
    symptoms = [
        struct((F.abs(name) / tolerance).alias("size"), lit(name).alias("name"))
        for name, tolerance in tolerances.items()
    ]
    is_faulty = col("worst.size") >= 1
    was_compared = col("hours_compared") > 0
    status = (
        when(is_faulty, "faulty")
        .when(was_compared, "healthy")
        .otherwise("not_compared")
    )
    return daily_df.withColumn("worst", array_max(array(*symptoms))).select(
        "device_id",
        "report_date",
        "reading_count",
        "hours_compared",
        *TOLERANCES,
        when(is_faulty | was_compared, col("worst.size")).alias("score"),
        when(is_faulty, col("worst.name")).alias("main_symptom"),
        status.alias("status"),
    )


def _aggregate_device_hours(silver_df: DataFrame) -> DataFrame:
    """Compute each monitor-hour's cell, fault metrics and mean level of valid, non-stuck values."""
    log_pm25 = when(col("pm25").between(0, MAX_PM25), log1p("pm25"))
    y, x = (
        when(has_valid_position(), grid_cell(col(name), CELLS_PER_DEGREE))
        for name in ("latitude", "longitude")
    )
    # Including the day in the keys avoids a shuffle when silver is partitioned by monitor and day.
    day = slot("recorded_at", DAY).alias("day")
    per_timestamp_df = (
        silver_df.withColumns({"is_device": isnull("station"), "value": log_pm25})
        .groupBy("is_device", "monitor_id", day, "recorded_at")
        .agg(
            F.count("*").alias("readings"),
            F.count("value").alias("valid"),
            F.sum("value").alias("total"),
            F.max("value").alias("top"),
            F.min("value").alias("bottom"),
            F.max(y).alias("cell_y"),
            F.max(x).alias("cell_x"),
        )
        .drop("day")
    )
    is_eligible = col("is_device") & isnotnull("top")
    total, count = (
        F.sum(when(~col("in_long_run"), col(c))) for c in ("total", "valid")
    )
    return (
        mark_long_runs(
            per_timestamp_df,
            "monitor_id",
            "recorded_at",
            ["top"],
            MIN_STUCK_READINGS,
            is_eligible,
        )
        .groupBy("is_device", "monitor_id", slot("recorded_at", HOUR).alias("hour"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("valid").alias("valid"),
            F.sum(when(col("in_long_run"), col("readings")).otherwise(0)).alias(
                "stuck"
            ),
            rint(try_divide(total, count) * _STEPS_PER_LOG_UNIT)
            .cast("int")
            .alias("level"),
            (F.max("top") - F.min("bottom") > math.log(SPIKE_FACTOR)).alias(
                "has_spike"
            ),
            F.max("cell_y").alias("cell_y"),
            F.max("cell_x").alias("cell_x"),
        )
        .withColumn("cell_x", wrap_cell_x(col("cell_x"), CELLS_PER_DEGREE))
    )


def _with_neighbour_deviation(hourly_df: DataFrame) -> DataFrame:
    """Return device-hours with ``gap``, the deviation from the leave-one-out neighbourhood median.

    With an even number of other monitors, any level between the two middle values has a gap of 0.
    """
    level = col("level")
    monitor_count = col("monitors")

    def get_leave_one_out_level(index: Column | int) -> Column:
        candidate = get("middle", index)
        next_candidate = get("middle", index + 1)
        return when(candidate < level, candidate).otherwise(next_candidate)

    lower = get_leave_one_out_level(0)
    upper = get_leave_one_out_level((monitor_count % 2).cast("int"))
    deviation = (level - least(greatest(level, lower), upper)) / _STEPS_PER_LOG_UNIT
    candidates_df = materialize(_compute_median_candidates(hourly_df))
    joined_df = lookup_join(
        hourly_df.filter("is_device"), candidates_df, _CELL_HOUR_KEYS, "left"
    )
    return joined_df.withColumn("gap", when(monitor_count > 1, deviation))


def _compute_median_candidates(hourly_df: DataFrame) -> DataFrame:
    """Return the monitor count and the three middle levels for each neighbourhood and hour.

    These three levels are enough to derive any leave-one-out median. Each cell's histogram is
    replicated to its neighbours as a single row.
    """
    y, x = col("cell_y"), col("cell_x")
    packed_bin = shiftleft(col("level").cast("long"), _COUNT_BITS) + col("count")

    def get_level_at_rank(rank: Column) -> Column:
        def accumulate_bin(acc: Column, hist_bin: Column) -> Column:
            remaining = acc["left"] - hist_bin.bitwiseAND((1 << _COUNT_BITS) - 1)
            level = shiftright(hist_bin, _COUNT_BITS).cast("int")
            next_acc = struct(remaining.alias("left"), level.alias("level"))
            return when(acc["left"] > 0, next_acc).otherwise(acc)

        initial = struct(rank.alias("left"), lit(None).cast("int").alias("level"))
        return aggregate("bars", initial, accumulate_bin)["level"]

    candidates = [get_level_at_rank(floor(col("monitors") / 2) + n) for n in range(3)]
    return (
        hourly_df.filter(y.isNotNull() & col("level").isNotNull())
        .groupBy(*_CELL_HOUR_KEYS, "level")
        .count()
        .groupBy(_CELL_HOUR_KEYS)
        .agg(F.sum("count").alias("monitors"), collect_list(packed_bin).alias("bars"))
        .withColumn("cell_y", explode(sequence(y - 1, y + 1)))
        .withColumn("cell_x", explode(sequence(x - 1, x + 1)))
        .withColumn("cell_x", wrap_cell_x(x, CELLS_PER_DEGREE))
        .repartition(*_CELL_HOUR_KEYS)
        .groupBy(_CELL_HOUR_KEYS)
        .agg(
            F.sum("monitors").alias("monitors"),
            sort_array(flatten(collect_list("bars"))).alias("bars"),
        )
        .select(*_CELL_HOUR_KEYS, "monitors", array(*candidates).alias("middle"))
    )
