"""Deterministic approximate quantiles with bounded memory usage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, log, percentile, rint

from airshed.functions.numbers import clamp

_SMALLEST, _LARGEST = 1e-9, 1e9
_BUCKETS_PER_LOG_UNIT = 500


def log_bucket_quantile(value: Column, quantile: float = 0.5) -> Column:
    """Return an aggregate expression for a quantile of positive values, within 0.1% relative error.

    Values are counted in at most about 20,000 logarithmic buckets. Unlike
    ``percentile_approx``, the result does not depend on task completion order.
    """
    bucket = rint(log(clamp(value, _SMALLEST, _LARGEST)) * _BUCKETS_PER_LOG_UNIT).cast(
        "int"
    )
    return exp(percentile(bucket, quantile) / _BUCKETS_PER_LOG_UNIT)
