"""Hourly spatial interpolation of PM2.5 onto a grid, with prediction intervals.

Readings are averaged per cell and hour on a log scale, then interpolated to nearby cells using
inverse distance weighting (IDW). The cost per cell-hour is constant regardless of how many
monitors share a cell.

The same pass computes leave-one-out residuals for the monitored cells. These residuals, grouped by
distance to the nearest neighbour, set the interval widths without assuming a noise model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    cos,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    radians,
    sqrt,
    when,
    zeroifnull,
)

from airshed.functions.geo import (
    EARTH_RADIUS_KM,
    grid_cell,
    has_valid_position,
    wrap_cell_x,
)
from airshed.functions.numbers import clamp
from airshed.functions.times import HOUR, slot, slot_start
from airshed.models.quantiles import log_bucket_quantile
from airshed.sources.scratch import materialize

INTERVAL_COVERAGE = 0.8


def estimate_pollution_surface(
    silver_df: DataFrame, cells_per_degree: int = 8, radius: int = 2
) -> DataFrame:
    """Estimate hourly PM2.5 for all cells within ``radius`` cells of a monitored cell.

    Each row has the cell and its centre, ``pm25`` with an 80% interval, the number of contributing
    cells and readings, and the distance to the nearest contributing cell. ``interval_checks`` is
    the number of residuals used to estimate the interval. The interval is null if there are none.
    """
    surface_df = materialize(
        _interpolate_cells(
            _aggregate_monitored_cells(silver_df, cells_per_degree),
            cells_per_degree,
            radius,
        )
    )
    margins_df = (
        surface_df.filter(col("miss").isNotNull())
        .groupBy(col("other_ring").alias("ring"))
        .agg(
            log_bucket_quantile(F.abs("miss"), INTERVAL_COVERAGE).alias("margin"),
            count("*").alias("checks"),
        )
    )
    log_pm25, margin = col("level"), col("margin")
    # Safe to broadcast: there is one margin per ring of cells, so at most ``radius`` rows.
    return surface_df.join(broadcast(margins_df), "ring", "left").select(
        slot_start(col("hour"), HOUR).alias("hour_start"),
        "cell_y",
        "cell_x",
        ((col("cell_y") + 0.5) / cells_per_degree).alias("latitude"),
        ((col("cell_x") + 0.5) / cells_per_degree).alias("longitude"),
        expm1(log_pm25).alias("pm25"),
        clamp(expm1(log_pm25 - margin), 0, math.inf).alias("pm25_lower"),
        expm1(log_pm25 + margin).alias("pm25_upper"),
        zeroifnull("checks").alias("interval_checks"),
        "source_cells",
        "reading_count",
        "nearest_km",
    )


def _aggregate_monitored_cells(
    silver_df: DataFrame, cells_per_degree: int
) -> DataFrame:
    max_cell_y = lit(90 * cells_per_degree - 1)
    return (
        silver_df.filter(has_valid_position() & (col("pm25") >= 0))
        .groupBy(
            slot("recorded_at", HOUR).alias("hour"),
            least(grid_cell("latitude", cells_per_degree), max_cell_y).alias("y"),
            wrap_cell_x(
                grid_cell("longitude", cells_per_degree), cells_per_degree
            ).alias("x"),
        )
        .agg(avg(log1p("pm25")).alias("measured"), count("*").alias("readings"))
    )


def _interpolate_cells(
    monitored_df: DataFrame, cells_per_degree: int, radius: int
) -> DataFrame:
    offsets = lit(list(range(-radius, radius + 1)))
    dy, dx, measured, reading_count = map(col, ("dy", "dx", "measured", "readings"))
    longitude_scale = cos(radians((col("y") + 0.5) / cells_per_degree))
    contributions_df = (
        monitored_df.withColumn("narrowing", longitude_scale)
        .withColumn("dy", explode(offsets))
        .withColumn("dx", explode(offsets))
        .withColumns(
            {
                "cell_y": col("y") + dy,
                "cell_x": wrap_cell_x(col("x") + dx, cells_per_degree),
                "ring": greatest(F.abs(dy), F.abs(dx)),
                "squared": dy * dy + dx * dx * col("narrowing") * col("narrowing"),
            }
        )
        .filter(
            col("cell_y").between(-90 * cells_per_degree, 90 * cells_per_degree - 1)
        )
    )
    # Smooth the distance, as monitors are usually off-centre, and downweight cells with few readings.
    smoothed_dist_sq = col("squared") + 0.25
    weight = reading_count / (reading_count + 1) / (smoothed_dist_sq * smoothed_dist_sq)
    is_neighbour = col("ring") > 0
    neighbour_estimate = F.sum(when(is_neighbour, weight * measured)) / F.sum(
        when(is_neighbour, weight)
    )
    cell_km = math.radians(1 / cells_per_degree) * EARTH_RADIUS_KM
    return contributions_df.groupBy("hour", "cell_y", "cell_x").agg(
        (F.sum(weight * measured) / F.sum(weight)).alias("level"),
        (neighbour_estimate - F.max(when(~is_neighbour, measured))).alias("miss"),
        greatest(F.min("ring"), lit(1)).alias("ring"),
        F.min(when(is_neighbour, col("ring"))).alias("other_ring"),
        count("*").alias("source_cells"),
        F.sum(reading_count).alias("reading_count"),
        (sqrt(F.min("squared")) * cell_km).alias("nearest_km"),
    )
