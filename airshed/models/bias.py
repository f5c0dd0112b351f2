"""Estimate each device's measurement bias relative to the other devices in its city.

The log of a device's hourly mean is modelled as a city-hour fixed effect plus the device's bias,
with a unit ridge penalty on the biases. Eliminating the fixed effects leaves a sparse system
``A bias = deviations``, where A is the identity plus a graph Laplacian. It is solved by conjugate
gradients, with each matrix-vector product computed as two grouped aggregations.

The block Jacobi preconditioner solves blocks of bounded size within tasks. A city that fits in one
block converges in one iteration. A larger city is split across blocks and needs a few more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, exp, lit, log, pmod, xxhash64

from airshed.functions.aqi import MAX_PM25
from airshed.functions.times import HOUR, slot
from airshed.operators.joins import lookup_join
from airshed.operators.silver import filter_non_null_city
from airshed.sources.scratch import materialize

OBSERVATIONS_PER_BLOCK = 1_000_000

# Each row of A's inverse sums to at most 1, so the largest residual bounds the error in any bias.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 500

_CITY_HOUR_KEYS = ["city", "hour"]
_STATE_COLUMNS = ["device_id", "hours", "block", "bias", "residual", "direction"]


def estimate_bias_factors(
    readings_df: DataFrame, block_size: int = OBSERVATIONS_PER_BLOCK
) -> DataFrame:
    """Return each device's observed ``hours`` and its bias ``factor`` relative to its city."""
    observations_df = materialize(
        _demean_by_city_hour(materialize(_aggregate_hourly_log_pm25(readings_df)))
    )
    state_df = materialize(_build_initial_state(observations_df, block_size))
    residual = col("residual")
    direction = col("direction")
    prev_rho = None
    for _ in range(MAX_ITERATIONS):
        if (
            state_df.agg(F.max(F.abs(residual))).first()[0] or 0.0
        ) <= CONVERGENCE_TOLERANCE:
            return state_df.select("device_id", "hours", exp("bias").alias("factor"))
        state_df = materialize(
            state_df.join(
                _apply_block_preconditioner(observations_df, state_df), "device_id"
            )
        )
        rho = state_df.agg(F.sum(residual * col("guess"))).first()[0]
        beta = rho / prev_rho if prev_rho else 0.0
        state_df = state_df.withColumn("direction", col("guess") + direction * beta)
        state_df = materialize(_with_matrix_vector_product(observations_df, state_df))
        alpha = rho / state_df.agg(F.sum(direction * col("image"))).first()[0]
        state_df = state_df.withColumns(
            {
                "bias": col("bias") + direction * alpha,
                "residual": residual - col("image") * alpha,
            }
        ).select(_STATE_COLUMNS)
        prev_rho = rho
    raise RuntimeError(
        f"the device biases did not settle within {MAX_ITERATIONS} steps"
    )


def _aggregate_hourly_log_pm25(readings_df: DataFrame) -> DataFrame:
    is_in_range = (col("pm25") > 0) & (col("pm25") <= MAX_PM25)
    return (
        filter_non_null_city(readings_df)
        .filter(col("recorded_at").isNotNull() & is_in_range)
        .select("device_id", "city", "recorded_at", "pm25")
        .distinct()
        .groupBy("device_id", "city", slot("recorded_at", HOUR).alias("hour"))
        .agg(log(avg("pm25")).alias("y"))
    )


def _demean_by_city_hour(hourly_df: DataFrame) -> DataFrame:
    """Return each row's ``deviation`` from its city-hour mean and the group size (``crowd``)."""
    stats_df = hourly_df.groupBy(_CITY_HOUR_KEYS).agg(
        count("*").alias("crowd"), avg("y").alias("level")
    )
    deviation = (col("y") - col("level")).alias("deviation")
    return lookup_join(hourly_df, stats_df, _CITY_HOUR_KEYS).select(
        "device_id", *_CITY_HOUR_KEYS, "crowd", deviation
    )


def _build_initial_state(observations_df: DataFrame, block_size: int) -> DataFrame:
    devices_df = observations_df.groupBy("device_id").agg(
        count("*").alias("hours"),
        F.sum("deviation").alias("residual"),
        F.min(xxhash64("city")).alias("home"),
    )
    block_counts_df = devices_df.groupBy("home").agg(
        ceil(F.sum("hours") / block_size).alias("blocks")
    )
    block_id = xxhash64("home", pmod(xxhash64("device_id"), "blocks"))
    initial_cols = {"block": block_id, "bias": lit(0.0), "direction": lit(0.0)}
    return (
        lookup_join(devices_df, block_counts_df, "home")
        .withColumns(initial_cols)
        .select(_STATE_COLUMNS)
    )


def _with_matrix_vector_product(
    observations_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Add ``image``, the product of A and the search direction."""
    means_df = (
        lookup_join(observations_df, state_df, "device_id")
        .groupBy(_CITY_HOUR_KEYS)
        .agg(avg("direction").alias("level"))
    )
    device_sums_df = (
        lookup_join(observations_df, means_df, _CITY_HOUR_KEYS)
        .groupBy("device_id")
        .agg(F.sum("level").alias("pull"))
    )
    product = (col("hours") + 1) * col("direction") - col("pull")
    return state_df.join(device_sums_df, "device_id").withColumn("image", product)


def _apply_block_preconditioner(
    observations_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Solve each block independently to get each device's preconditioned residual (``guess``)."""
    return (
        lookup_join(observations_df, state_df, "device_id")
        .select(
            "block",
            "device_id",
            xxhash64(*_CITY_HOUR_KEYS).alias("cell"),
            "crowd",
            "residual",
        )
        .groupBy("block")
        .applyInArrow(_solve_block, "device_id bigint, guess double")
    )


def _solve_block(rows: pa.Table) -> pa.Table:
    device_ids, first_idx, device_idx = np.unique(
        rows["device_id"].to_numpy(), return_index=True, return_inverse=True
    )
    group_idx = np.unique(rows["cell"].to_numpy(), return_inverse=True)[1]
    group_sizes = rows["crowd"].to_numpy()
    diagonal = np.bincount(device_idx) + 1.0

    def matvec(vector: np.ndarray) -> np.ndarray:
        group_means = (
            np.bincount(group_idx, vector[device_idx])[group_idx] / group_sizes
        )
        return diagonal * vector - np.bincount(device_idx, group_means)

    solution = np.zeros(len(device_ids))
    residual = rows["residual"].to_numpy()[first_idx]
    direction = residual / diagonal
    rho = residual @ direction
    tolerance = rho * 1e-20
    while rho > tolerance:
        product = matvec(direction)
        alpha = rho / (direction @ product)
        solution += alpha * direction
        residual -= alpha * product
        rho, prev_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / prev_rho * direction
    return pa.table({"device_id": device_ids, "guess": solution})
