"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    equal_null,
    explode,
    expr,
    isnull,
    last,
    lit,
    struct,
    xxhash64,
)

from airshed.functions.times import shifted, slot

# Maximum Bloom filter size in 64-bit words, about 80 MB per executor as a broadcast table.
BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key.

    No broadcast hint is used: Spark broadcasts ``lookup`` if it is small enough, and otherwise
    splits skewed partitions across tasks. Spark skips that skew optimisation when the join shares
    a shuffle with an upstream or downstream aggregation on the same key. Adding the key's hash to
    the join keys forces a separate shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = (df.withColumn("_hash", xxhash64(*keys)) for df in (rows, lookup))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def apply_bloom_filter(
    rows: DataFrame, others: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``on`` key may occur in ``others``, allowing a few false positives.

    ``rows`` is not shuffled. It is probed against a Bloom filter in which each key of ``others``
    sets three bits of one word. The filter is capped at :data:`BLOOM_FILTER_WORDS` words, so
    exceeding about 20 million keys only raises the false positive rate.
    """
    key_hash = col("_hash")
    word_index = key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1).alias("_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(_hash >> {shift} & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = (
        others.select(xxhash64(*on).alias("_hash"))
        .groupBy(word_index)
        .agg(bit_or(mask))
    )
    probes = rows.withColumn("_hash", xxhash64(*on)).select("*", word_index)
    candidates = probes.join(broadcast(bloom_filter.toDF("_word", "_bits")), "_word")
    return candidates.filter(col("_bits").bitwiseAND(mask) == mask).select(rows.columns)


def new_rows(
    rows: DataFrame, held: DataFrame, on: Sequence[str], ranges_of: str | None = None
) -> DataFrame:
    """Deduplicate ``rows`` by ``on`` and drop keys already in ``held``, using null-safe equality.

    Each non-key column takes its minimum value. A single aggregation replaces a distinct and an
    anti join, and combines duplicates from both inputs map-side. ``held`` is pre-filtered with
    :func:`apply_bloom_filter`, so only its candidate matches are shuffled.

    If ``ranges_of`` names one of the ``on`` columns, the data is range-partitioned by that column
    and duplicates are combined just after the shuffle instead.
    """
    held = apply_bloom_filter(held, rows, on)
    non_key_aggs = [F.min(name).alias(name) for name in rows.columns if name not in on]
    existing_keys = held.select(*on, lit(True).alias("_held"))
    combined = rows.unionByName(existing_keys, allowMissingColumns=True)
    if ranges_of:
        combined = combined.repartitionByRange(
            ranges_of, *(name for name in on if name != ranges_of)
        )
    return (
        combined.groupBy(*on)
        .agg(F.max("_held").alias("_held"), *non_key_aggs)
        .filter(isnull("_held"))
        .select(rows.columns)
    )


def without_matches(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left anti join ``rows`` with ``others`` by the ``on`` columns, using null-safe equality.

    The first join key is a hash of all the key columns, so the sort rarely compares the rest.
    """
    right_keys = [f"_other_{name}" for name in on]
    conditions = [
        xxhash64(*on) == xxhash64(*right_keys),
        *map(equal_null, on, right_keys),
    ]
    return rows.join(others.select(*on).toDF(*right_keys), conditions, "left_anti")


def asof_join(
    rows: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    value_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to its key's latest value at or before its timestamp, within ``tolerance``.

    Unmatched rows are dropped, and ``values`` must be unique by key and timestamp. Both inputs
    are unioned and partitioned by key and time bucket, then the values are forward-filled. This
    avoids generating candidate pairs and spreads a hot key across its time buckets.
    """
    value_cols = [name for name in values.columns if name not in keys]
    bucket = slot(value_time_col, tolerance)
    bucketed_values = values.select(
        *keys,
        col(value_time_col).alias(row_time_col),
        struct(*value_cols).alias("_value"),
        explode(array(bucket, bucket + 1)).alias("_block"),
    )
    timeline = rows.withColumn("_block", slot(row_time_col, tolerance)).unionByName(
        bucketed_values, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(row_time_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_is_row", col("_value").isNull())
        .withColumn("_value", last("_value", ignorenulls=True).over(fill_window))
        .filter("_is_row")
        .select(*rows.columns, "_value.*")
        .filter(col(row_time_col) <= shifted(value_time_col, tolerance))
    )
