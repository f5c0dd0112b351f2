"""Map datasets over the full history: playback frames, heat-map cells and smog regions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from airshed.functions import aqi
from airshed.functions.geo import grid_cell, has_valid_position
from airshed.functions.times import (
    HOUR,
    MICROSECOND,
    date_of,
    shifted,
    slot,
    slot_start,
)
from airshed.operators.components import connected_components
from airshed.operators.sequences import get_latest_per_key
from airshed.operators.silver import (
    RECENT_WINDOW,
    filter_non_null_city,
    filter_valid_aqi,
)
from airshed.sources.scratch import materialize

ZOOM_LEVELS = (1, 8, 64)
SMOG_CELLS_PER_DEGREE = 8
SMOG_AQI = 200


def build_hourly_playback(
    silver: DataFrame, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Build hourly snapshots of the live map from each city's latest reading within ``lookback``.

    Only the last reading up to each hour boundary can appear in a frame, so readings are reduced
    to those before being exploded across the frames they cover.
    """
    readings = filter_non_null_city(silver).select(
        "city", "recorded_at", "aqi_value", "health_risk"
    )
    order_by = ["recorded_at", "aqi_value"]
    first_frame = slot(shifted("recorded_at", HOUR - MICROSECOND), HOUR)
    last_frame = slot(shifted("recorded_at", lookback), HOUR)
    candidates = (
        get_latest_per_key(
            readings.withColumn("frame", first_frame), ["city", "frame"], order_by
        )
        .filter(col("frame") <= last_frame)
        .withColumn("frame", explode(sequence("frame", last_frame)))
    )
    return get_latest_per_key(candidates, ["city", "frame"], order_by).select(
        "city",
        slot_start(col("frame"), HOUR).alias("frame_at"),
        "recorded_at",
        "aqi_value",
        "health_risk",
        aqi.aqi_color("aqi_value").alias("color"),
    )


def build_daily_grid(
    silver: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate readings into daily heat-map cells at each zoom level (in cells per degree).

    Readings are aggregated at the finest level and then rolled up to the coarser ones, so each
    level must evenly divide the finest.
    """
    max_zoom = max(zoom_levels)
    if any(max_zoom % level for level in zoom_levels):
        raise ValueError(f"every zoom level must divide {max_zoom}")
    fine_cells = (
        _with_grid_cells(silver, max_zoom)
        .groupBy("cell_y", "cell_x", date_of("recorded_at").alias("report_date"))
        .agg(
            count("*").alias("readings"),
            F.sum(aqi.aqi_hundredths()).alias("hundredths"),
            F.max("aqi_value").alias("max_aqi"),
        )
    )
    scale = max_zoom / col("cells_per_degree")
    return (
        fine_cells.withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(
            {c: floor(col(c) / scale).cast("int") for c in ("cell_y", "cell_x")}
        )
        .groupBy("cells_per_degree", "cell_y", "cell_x", "report_date")
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("hundredths") / (F.sum("readings") * 100)).alias("avg_aqi"),
            F.max("max_aqi").alias("max_aqi"),
        )
    )


def find_smog_regions(
    silver: DataFrame,
    cells_per_degree: int = SMOG_CELLS_PER_DEGREE,
    aqi_threshold: float = SMOG_AQI,
) -> DataFrame:
    """Find smog events as connected components of smoggy cell-hours in space and time.

    A cell-hour is smoggy when more than half of its readings exceed ``aqi_threshold``. Diagonal
    neighbours count as adjacent. Each event is identified by its first cell-hour.
    """
    # Node ids are ordered by hour, row and column. The grid is padded so that neighbour offsets
    # do not wrap around to the opposite edge of the map.
    num_rows = 180 * cells_per_degree + 3
    num_cols = 360 * cells_per_degree + 3

    def encode_node_id(
        hour: Column | int, y: Column | int, x: Column | int
    ) -> Column | int:
        return (hour * num_rows + y) * num_cols + x

    smog_cells = materialize(
        _with_grid_cells(silver, cells_per_degree)
        .groupBy(slot("recorded_at", HOUR).alias("hour"), "cell_y", "cell_x")
        .agg(
            (count_if(col("aqi_value") > aqi_threshold) * 2 > count("*")).alias(
                "is_smoggy"
            ),
            F.max("aqi_value").alias("peak"),
        )
        .filter("is_smoggy")
        .withColumn("node", encode_node_id(col("hour"), col("cell_y"), col("cell_x")))
    )
    forward_deltas = [
        delta
        for offset in product((-1, 0, 1), repeat=3)
        if (delta := encode_node_id(*offset)) > 0
    ]
    edges = (
        smog_cells.select(
            col("node").alias("origin"), explode(lit(forward_deltas)).alias("step")
        )
        .select("origin", (col("origin") + col("step")).alias("node"))
        .join(smog_cells, "node", "left_semi")
    )
    regions = (
        smog_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("region"), "cell_y", "cell_x")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("hours"),
            F.max("peak").alias("peak"),
        )
        .groupBy("region")
        .agg(
            F.min(struct("first_hour", "cell_y", "cell_x")).alias("first"),
            F.max("last_hour").alias("last_hour"),
            F.sum("hours").alias("cell_hours"),
            count("*").alias("cell_count"),
            F.max("peak").alias("peak_aqi"),
        )
    )
    return regions.select(
        slot_start(col("first.first_hour"), HOUR).alias("started_at"),
        "first.cell_y",
        "first.cell_x",
        slot_start(col("last_hour") + 1, HOUR).alias("ended_at"),
        "cell_hours",
        "cell_count",
        "peak_aqi",
    )


def _with_grid_cells(silver: DataFrame, cells_per_degree: int) -> DataFrame:
    return (
        filter_valid_aqi(silver)
        .filter(has_valid_position())
        .withColumns(
            {
                "cell_y": grid_cell("latitude", cells_per_degree),
                "cell_x": grid_cell("longitude", cells_per_degree),
            }
        )
    )
