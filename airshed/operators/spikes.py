"""Detect readings far above the rolling median of the same device.

Spark recomputes a sliding window frame for every row, which is quadratic for high-frequency
devices. Instead, Spark deduplicates, partitions and sorts the readings, and a rolling quantile
streams over each sorted partition, buffering only one Arrow batch and its surrounding window.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sequence, timestamp_micros, unix_micros

from airshed.functions.times import HOUR, MICROSECOND, shifted, slot
from airshed.operators.devices import deduplicate_device_readings

# Each device's history is split into blocks whose length is this multiple of the window radius.
WINDOWS_PER_BLOCK = 6

_SPIKE_SCHEMA = "device_id bigint, micros bigint, pm25 double, baseline double, neighbour_count bigint"

# With "lower" interpolation, this quantile of m values selects the one at rank floor(m / 2). If a
# reading exceeds that value, the value is also the lower median of the other m - 1.
_JUST_BELOW_HALF = 0.5 - 2.0**-40


def pm25_spikes(
    devices: DataFrame, radius: timedelta = HOUR, factor: float = 4.0
) -> DataFrame:
    """Deduplicate the device feed and apply :func:`detect_spikes`."""
    return detect_spikes(deduplicate_device_readings(devices), radius, factor)


def detect_spikes(
    deduplicated: DataFrame, radius: timedelta = HOUR, factor: float = 4.0
) -> DataFrame:
    """Return readings that exceed ``factor`` times the lower median of their neighbours.

    Neighbours are the same device's other readings at most ``radius`` away in time. At least
    two are required.
    """
    if factor < 1:
        raise ValueError(
            "a spike lies above its baseline, so factor must be at least 1"
        )
    block_length = radius * WINDOWS_PER_BLOCK
    first_block, last_block = (
        slot(shifted("recorded_at", offset), block_length)
        for offset in (-radius, radius)
    )
    blocks = deduplicated.select(
        "device_id",
        explode(sequence(first_block, last_block)).alias("block"),
        unix_micros("recorded_at").alias("micros"),
        "pm25",
    )
    radius_micros = radius // MICROSECOND
    return (
        blocks.repartition("device_id", "block")
        .sortWithinPartitions("device_id", "block", "micros")
        .mapInPandas(
            lambda batches: _scan(batches, radius_micros, factor), _SPIKE_SCHEMA
        )
        .withColumn("micros", timestamp_micros("micros"))
        .withColumnRenamed("micros", "recorded_at")
    )


def _scan(
    batches: Iterator[pd.DataFrame], radius_micros: int, factor: float
) -> Iterator[pd.DataFrame]:
    """Yield spikes from sorted batches, evaluating each reading once its window is complete."""
    buffer: list[pd.DataFrame] = []
    processed_count = 0
    for batch in batches:
        buffer.append(batch)
        # Buffer until new rows outnumber the carried-over rows, to keep the total work linear.
        if sum(map(len, buffer)) <= 2 * len(buffer[0]):
            continue
        pdf = pd.concat(buffer, ignore_index=True)
        time_axis = _build_time_axis(pdf, radius_micros)
        ready_end = int(np.searchsorted(time_axis, time_axis[-1] - radius_micros))
        yield _detect_spikes_in_chunk(
            pdf, time_axis, slice(processed_count, ready_end), radius_micros, factor
        )
        carry_start = int(
            np.searchsorted(time_axis, time_axis[ready_end] - radius_micros)
        )
        buffer = [pdf.iloc[carry_start:]]
        processed_count = ready_end - carry_start
    if sum(map(len, buffer)):
        pdf = pd.concat(buffer, ignore_index=True)
        yield _detect_spikes_in_chunk(
            pdf,
            _build_time_axis(pdf, radius_micros),
            slice(processed_count, None),
            radius_micros,
            factor,
        )


def _build_time_axis(pdf: pd.DataFrame, radius_micros: int) -> np.ndarray:
    """Map all blocks onto one time axis, separated by gaps wider than the window radius."""
    device_ids, block_ids, micros = (
        pdf[name].to_numpy() for name in ("device_id", "block", "micros")
    )
    same_block = (device_ids[1:] == device_ids[:-1]) & (block_ids[1:] == block_ids[:-1])
    deltas = np.where(
        same_block, np.minimum(np.diff(micros), radius_micros + 1), radius_micros + 1
    )
    return np.concatenate([[0], np.cumsum(deltas)])


def _detect_spikes_in_chunk(
    pdf: pd.DataFrame,
    time_axis: np.ndarray,
    row_slice: slice,
    radius_micros: int,
    factor: float,
) -> pd.DataFrame:
    series = pd.Series(
        pdf["pm25"].to_numpy(), index=time_axis.astype("timedelta64[us]")
    )
    window = series.rolling(
        pd.Timedelta(microseconds=2 * radius_micros), center=True, closed="both"
    )
    scored = pdf.assign(
        baseline=window.quantile(_JUST_BELOW_HALF, interpolation="lower").to_numpy(),
        neighbour_count=window.count().to_numpy().astype("int64") - 1,
    ).iloc[row_slice]
    in_own_block = (
        scored["micros"] // (radius_micros * WINDOWS_PER_BLOCK) == scored["block"]
    )
    is_spike = (scored["neighbour_count"] >= 2) & (
        scored["pm25"] > factor * scored["baseline"]
    )
    return scored[in_own_block & is_spike].drop(columns="block")
