"""Replay stored feeds in arrival order to test a streaming job or rebuild its tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from airshed.functions.times import MINUTE, slot
from airshed.session import session_settings, run_concurrently
from airshed.sources.files import Location
from airshed.sources.landing import Feed, Landing
from airshed.sources.scratch import create_scratch_dir

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    landing: Landing, feed: Feed, slices: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split a feed into consecutive batches by arrival time, earliest first."""
    df = landing.read(feed)
    boundaries = _compute_batch_boundaries({feed: df}, slices)
    return (
        df.filter(_batch_index(feed, boundaries) == i)
        for i in range(len(boundaries) + 1)
    )


def replay(
    landing: Landing, feeds: Sequence[Feed], slices: int = DEFAULT_NUM_BATCHES
) -> Iterator[Landing]:
    """Replay ``feeds`` into a scratch directory in batches with shared time boundaries.

    After each batch, yield a landing zone with the batches so far and all other feeds in full.
    """
    scratch_dir = Location(landing.spark, create_scratch_dir(landing.spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    landing_dir = scratch_dir / "landed"
    feed_dfs = {feed: landing.read(feed) for feed in feeds}
    boundaries = _compute_batch_boundaries(feed_dfs, slices)

    def stage_feed(feed: Feed) -> None:
        batched_df = feed_dfs[feed].withColumn("slice", _batch_index(feed, boundaries))
        batched_df.write.partitionBy("slice").parquet((staging_dir / feed.table).path)
        (landing_dir / feed.table).make_folder()

    # Allow more concurrent writers than batches, or each task sorts its rows by the slice column.
    # Rows with a null arrival time need one more writer.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(slices + 2)}
    with session_settings(landing.spark, writer_conf):
        run_concurrently(landing.spark, stage_feed, feeds)
    paths = {feed.table: (landing_dir / feed.table).path for feed in feeds}
    for batch_index in range(len(boundaries) + 1):
        for feed in feeds:
            batch_dir = staging_dir / f"{feed.table}/slice={batch_index}"
            if batch_dir.exists():
                batch_dir.move_to(landing_dir / f"{feed.table}/{batch_index}")
        yield Landing(landing.spark, landing.root, {**landing.paths, **paths})


def _compute_batch_boundaries(
    feed_dfs: Mapping[Feed, DataFrame], slices: int
) -> list[int]:
    """Return the last arrival minute of each batch except the final one.

    Each batch covers roughly the same number of distinct arrival minutes. There are fewer than
    ``slices`` batches only if there are too few distinct minutes.
    """
    arrivals = (df.select(slot(feed.arrival, MINUTE)) for feed, df in feed_dfs.items())
    minutes = reduce(DataFrame.union, arrivals).toDF("minute").distinct()
    quantiles = minutes.approxQuantile(
        "minute", [(i + 1) / slices for i in range(slices)], 0.001
    )
    return sorted({int(minute) for minute in quantiles})[:-1]


def _batch_index(feed: Feed, boundaries: Sequence[int]) -> Column:
    return sum(
        ((slot(feed.arrival, MINUTE) > bound).cast("int") for bound in boundaries),
        lit(0),
    )
