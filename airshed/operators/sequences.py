"""Per-key time series operators that avoid sorting all of a key's rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from airshed.functions.times import DAY, HOUR, shifted, slot
from airshed.operators.joins import lookup_join
from airshed.sources.scratch import materialize


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_cols`` for each key. Nulls sort lowest.

    Using an aggregate reduces hot keys before the shuffle and also supports streaming.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_row")
    )
    return latest.select(*key_cols, "_row.*").select(df.columns)


def find_equal_runs(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with equal ``value_cols``.

    Timestamps must be unique within a key. Returns the key, the values, ``started_at``,
    ``ended_at`` and ``length``. Runs are found within each hour first. Only an hour's first and
    last runs can cross its boundaries, so merging involves at most two rows per key and hour.
    """
    values = struct(*value_cols)
    hour_window = Window.partitionBy(key_col, "_hour").orderBy(time_col)
    hourly_runs = (
        df.withColumn("_hour", slot(time_col, HOUR))
        .withColumns(
            {
                "_changed": ~values.eqNullSafe(lag(values).over(hour_window)),
                "_closes": lead(time_col).over(hour_window).isNull(),
            }
        )
        .withColumn("_piece", _running_count(col("_changed"), hour_window))
        .groupBy(key_col, "_hour", "_piece", *value_cols)
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            count("*").alias("length"),
            F.max("_closes").alias("_closes"),
        )
    )

    is_first_run = col("_piece") == 1
    is_boundary = is_first_run | col("_closes")
    meets_min_length = col("length") >= min_length
    merge_window = Window.partitionBy(key_col, "_lane").orderBy("started_at")
    return (
        hourly_runs.filter(is_boundary | meets_min_length)
        .withColumn("_lane", when(~is_boundary, col("_hour")))
        .withColumn(
            "_continues",
            is_first_run & values.eqNullSafe(lag(values).over(merge_window)),
        )
        .withColumn("_run", _running_count(~col("_continues"), merge_window))
        .groupBy(key_col, "_lane", "_run", *value_cols)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("length").alias("length"),
        )
        .filter(meets_min_length)
        .drop("_lane", "_run")
    )


def mark_long_runs(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_cols: Sequence[str],
    min_length: int,
    condition: Column | bool = True,
) -> DataFrame:
    """Add ``in_long_run``, flagging rows in a run of at least ``min_length`` equal values.

    Runs are defined as in :func:`find_equal_runs`. Rows that fail ``condition`` neither belong
    to a run nor interrupt one.

    Each key and day is processed independently, in at most one shuffle. Only a day's first and
    last ``min_length - 1`` rows can depend on other days, so only those get a second pass.
    """
    values = struct(*value_cols)
    row_number = col("_number")
    lookahead = max(min_length - 1, 0)

    def mark_runs(
        subset: DataFrame, window: WindowSpec, is_adjacent: Column
    ) -> DataFrame:
        continues_run = is_adjacent & values.eqNullSafe(lag(values).over(window))
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        run_start = F.max(when(~col("_continues"), col("_place"))).over(
            cumulative_window
        )
        meets_min_length = F.max("_completes").over(
            window.rowsBetween(Window.currentRow, lookahead)
        )
        return (
            subset.withColumns(
                {"_place": F.row_number().over(window), "_continues": continues_run}
            )
            .withColumn(
                "_completes", col("_among") & (col("_place") - run_start >= lookahead)
            )
            .withColumn("in_long_run", col("in_long_run") | meets_min_length)
            .select(subset.columns)
        )

    day_window = Window.partitionBy(key_col, "_day", "_among").orderBy(time_col)
    with_day = df.withColumns(
        {"_day": slot(time_col, DAY), "_among": lit(condition).eqNullSafe(True)}
    )
    numbered = with_day.withColumns(
        {
            "_number": F.row_number().over(day_window),
            "_near_end": lead("_among", lookahead).over(day_window).isNull(),
            "in_long_run": lit(False),
        }
    )
    marked_by_day = materialize(mark_runs(numbered, day_window, lit(True)).drop("_day"))

    is_boundary = col("_among") & ((row_number <= lookahead) | col("_near_end"))
    key_window = Window.partitionBy(key_col).orderBy(time_col)
    is_adjacent = (row_number == 1) | (
        row_number == lag(row_number).over(key_window) + 1
    )
    boundary_rows = mark_runs(
        marked_by_day.filter(is_boundary), key_window, is_adjacent
    )
    return (
        marked_by_day.filter(~is_boundary)
        .unionByName(boundary_rows)
        .select(*df.columns, "in_long_run")
    )


def with_sequence_number(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Add ``number``, the one-based row number per key in time order, and ``next_time``.

    Rows are numbered within each hour. A summary per key and hour supplies the row offset and
    the first timestamp after that hour.
    """
    df = df.withColumn("_hour", slot(time_col, HOUR))
    key_window = Window.partitionBy(key_col).orderBy("_hour")
    hourly_offsets = (
        df.groupBy(key_col, "_hour")
        .agg(count("*").alias("_rows"), F.min(time_col).alias("_first"))
        .select(
            key_col,
            "_hour",
            (F.sum("_rows").over(key_window) - col("_rows")).alias("_before"),
            lead("_first").over(key_window).alias("_following"),
        )
    )
    hour_window = Window.partitionBy(key_col, "_hour").orderBy(time_col)
    return (
        lookup_join(df, hourly_offsets, [key_col, "_hour"])
        .withColumns(
            {
                "number": col("_before") + F.row_number().over(hour_window),
                "next_time": coalesce(lead(time_col).over(hour_window), "_following"),
            }
        )
        .drop("_hour", "_before", "_following")
    )


def merge_intervals(
    intervals: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    ``aggregates`` are computed per merged interval. Pass time-bucket summaries rather than raw
    readings, so the row count per key is bounded by the length of its history.
    """
    key_window = Window.partitionBy(key_col).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_apart", col(start_col) > shifted(previous_max_end, max_gap)
        )
        .withColumn("_spell", count_if("_apart").over(key_window))
        .groupBy(key_col, "_spell")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_spell")
    )


def _running_count(condition: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return count_if(condition).over(cumulative_window)
