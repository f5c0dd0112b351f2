"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Points are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the
antimeridian, and binned into cubes. Each query starts with the cubes within its radius. While any
cube holds too many points, all cubes are subdivided and each query prunes the subcubes that cannot
contain its nearest neighbour. Points are compared only at the final level, where the number of
points per cube is bounded.

All inputs must have the columns ``id``, ``latitude`` and ``longitude``, with valid positions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from airshed.functions.geo import EARTH_RADIUS_KM, great_circle_km
from airshed.operators.components import connected_components
from airshed.operators.joins import lookup_join
from airshed.sources.scratch import materialize

AXES = ("x", "y", "z")
POINTS_PER_CUBE = 48
SPLITS_PER_AXIS = 4

# One micrometre. This exceeds the rounding error of a coordinate, so pruning never drops a match.
TOLERANCE_KM = 1e-9


def find_nearest_within(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    cube_capacity: int = POINTS_PER_CUBE,
) -> DataFrame:
    """Find each point's nearest target within ``radius_km``, breaking ties by smallest id.

    Returns ``id``, ``target_id`` and ``distance_km``. Points with no target in range are omitted.
    """
    edge_km = 2 * radius_km
    queries = _explode_cubes_within_radius(
        _with_cartesian_coordinates(points), radius_km, edge_km
    )
    return _search_nearest(
        queries,
        ["id"],
        _deduplicate_positions(targets),
        radius_km,
        edge_km,
        cube_capacity,
    )


def cluster_by_distance(
    points: DataFrame, radius_km: float, cube_capacity: int = POINTS_PER_CUBE
) -> DataFrame:
    """Cluster points by single linkage, connecting any two at most ``radius_km`` apart.

    Returns ``id`` and ``group_id``, the smallest id in the cluster. Cubes are sized so that all
    points in a cube are connected and can be collapsed into a single graph node. Two cubes are
    connected if any point in one is within the radius of a point in the other.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    edge_km = (chord_km - TOLERANCE_KM) / math.sqrt(3)
    binned_points = _with_cartesian_coordinates(points).withColumn(
        "home", _cube_key(edge_km)
    )
    nodes = binned_points.groupBy("home").agg(F.min("id").alias("node"))
    members = materialize(lookup_join(binned_points, nodes, "home").drop("home", *AXES))

    positions = _deduplicate_positions(
        members.select(col("node").alias("id"), "latitude", "longitude")
    )
    queries = (
        _explode_cubes_within_radius(positions, radius_km, edge_km)
        .filter(col("cube") > _cube_key(edge_km))
        .withColumn("start", col("cube"))
    )
    query_keys = ["id", "latitude", "longitude", "start"]
    matches = _search_nearest(
        queries, query_keys, positions, radius_km, edge_km, cube_capacity
    )
    components = connected_components(matches.select("id", "target_id").distinct())
    clustered = lookup_join(members, components, "node", "left")
    return clustered.select("id", coalesce("component", "node").alias("group_id"))


def _search_nearest(
    queries: DataFrame,
    keys: Sequence[str],
    targets: DataFrame,
    radius_km: float,
    edge_km: float,
    cube_capacity: int,
) -> DataFrame:
    """Find the nearest target in each query's candidate cubes, if any is within the radius."""
    level = 0
    while (
        edge_km / SPLITS_PER_AXIS**level > TOLERANCE_KM
        and _max_cube_count(targets, edge_km, level) > cube_capacity
    ):
        level += 1
        queries = _prune_search_cubes(
            queries, keys, _summarise_subcubes(targets, edge_km, level), radius_km
        )

    candidates = targets.select(
        _cube_key(edge_km, level).alias("cube"),
        col("id").alias("target_id"),
        col("latitude").alias("target_latitude"),
        col("longitude").alias("target_longitude"),
    )
    distance = great_circle_km(
        "latitude", "longitude", "target_latitude", "target_longitude"
    )
    return (
        queries.join(candidates, "cube")
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
        .groupBy(*keys)
        .agg(F.min(struct("distance_km", "target_id")).alias("best"))
        .select(*keys, "best.target_id", "best.distance_km")
    )


def _max_cube_count(points: DataFrame, edge_km: float, level: int) -> int:
    """Return the maximum number of points in any cube at ``level``."""
    return (
        points.groupBy(_cube_key(edge_km, level)).count().agg(F.max("count")).first()[0]
        or 0
    )


def _summarise_subcubes(points: DataFrame, edge_km: float, level: int) -> DataFrame:
    """Return the bounding box and a representative point for each non-empty subcube."""
    return points.groupBy(
        _cube_key(edge_km, level - 1).alias("cube"),
        _cube_key(edge_km, level).alias("part"),
    ).agg(
        *[F.min(axis).alias(f"min_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in AXES],
        F.min(struct(*AXES)).alias("witness"),
    )


def _prune_search_cubes(
    queries: DataFrame, keys: Sequence[str], subcubes: DataFrame, radius_km: float
) -> DataFrame:
    """Replace each query's cubes with the subcubes that could contain its nearest neighbour.

    A subcube is pruned if its bounding box is beyond the radius or farther away than the closest
    representative point.
    """
    bbox_distance = _euclidean_norm(
        greatest(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}"), lit(0.0))
        for a in AXES
    )
    representative_distance = _euclidean_norm(
        col(f"witness.{a}") - col(a) for a in AXES
    )
    return (
        lookup_join(queries, subcubes, "cube")
        .withColumn("at_least", bbox_distance - TOLERANCE_KM)
        .filter(col("at_least") <= radius_km)
        .withColumn(
            "at_most", F.min(representative_distance).over(Window.partitionBy(*keys))
        )
        .filter(col("at_least") <= col("at_most"))
        .withColumn("cube", col("part"))
        .select(queries.columns)
    )


def _explode_cubes_within_radius(
    points: DataFrame, radius_km: float, edge_km: float
) -> DataFrame:
    """Return one row per point and ``cube`` in range that may intersect the Earth's surface."""
    padded_radius = radius_km + TOLERANCE_KM
    exploded = points
    for axis in AXES:
        first, last = (
            floor((col(axis) + offset) / edge_km)
            for offset in (-padded_radius, padded_radius)
        )
        exploded = exploded.withColumn(f"cube_{axis}", explode(sequence(first, last)))
    centre = {axis: (col(f"cube_{axis}") + 0.5) * edge_km for axis in AXES}
    cube_distance = _euclidean_norm(
        greatest(F.abs(centre[a] - col(a)) - edge_km / 2, lit(0.0)) for a in AXES
    )
    near_surface = (
        F.abs(_euclidean_norm(centre.values()) - EARTH_RADIUS_KM)
        <= edge_km * math.sqrt(3) / 2
    )
    cube = struct(*[col(f"cube_{axis}").alias(axis) for axis in AXES])
    return exploded.filter((cube_distance <= padded_radius) & near_surface).select(
        *points.columns, cube.alias("cube")
    )


def _deduplicate_positions(points: DataFrame) -> DataFrame:
    """Deduplicate points by position, keeping the smallest id to match the distance tiebreaker."""
    positions = points.groupBy("latitude", "longitude").agg(F.min("id").alias("id"))
    return materialize(_with_cartesian_coordinates(positions))


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    latitude = radians("latitude")
    longitude = radians("longitude")
    return points.select(
        "id",
        "latitude",
        "longitude",
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )


def _cube_key(edge_km: float, level: int = 0) -> Column:
    """Return a point's cube key at ``level``. Power-of-two scaling makes the cubes nest exactly."""
    scale = float(SPLITS_PER_AXIS**level)
    return struct(*[floor(col(axis) / edge_km * scale).alias(axis) for axis in AXES])


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))
