"""Late-data filtering and deduplication for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull

from airshed.functions.logic import case_when
from airshed.functions.times import shifted
from airshed.operators import silver
from airshed.operators.devices import MAX_DELAY
from airshed.operators.joins import new_rows
from airshed.session import small_tasks
from airshed.sources.landing import Feed, Landing
from airshed.sources.scratch import briefly_cached, briefly_materialized
from airshed.sources.tables import Table
from airshed.sources.warehouse import with_reading_date

REJECTION_REASONS = ("no_time", "too_late", "too_early")


def rejection_reason(arrival_col: str) -> Column:
    """Return one of :data:`REJECTION_REASONS`; null if recorded within ``MAX_DELAY`` of arrival."""
    recorded_at = col("recorded_at")
    conditions = (
        recorded_at.isNull(),
        recorded_at < shifted(arrival_col, -MAX_DELAY),
        recorded_at > shifted(arrival_col, MAX_DELAY),
    )
    return case_when(zip(conditions, REJECTION_REASONS))


def stream_with_rejection_reason(landing: Landing, feed: Feed) -> DataFrame:
    """Stream a feed with a rejection ``reason`` column, reporting counts as observed metrics."""
    df = landing.stream(feed).withColumn("reason", rejection_reason(feed.arrival))
    counts = [
        count_if(col("reason") == reason).alias(reason) for reason in REJECTION_REASONS
    ]
    return df.observe(feed.table, *counts)


def stream_on_time_rows(landing: Landing, feed: Feed) -> DataFrame:
    """Filter :func:`stream_with_rejection_reason` to on-time rows. The check is stateless."""
    return (
        stream_with_rejection_reason(landing, feed)
        .filter(isnull("reason"))
        .drop("reason")
    )


@contextmanager
def unseen_readings(batch: DataFrame, seen: Table) -> Iterator[DataFrame]:
    """Yield the batch's distinct readings not yet in ``seen``, classified and with a reading date.

    Deduplication uses stored rows rather than expiring state, so files may land in any order. The
    result is already partitioned by time, so it can be written without another shuffle.
    """
    seen.journal.recover()
    with small_tasks(batch.sparkSession), briefly_cached(batch) as cached_df:
        new_df = new_rows(
            cached_df, seen.read_hours_of(cached_df), batch.columns, seen.time_column
        )
        with briefly_materialized(new_df) as materialized_df:
            yield with_reading_date(silver.classify(materialized_df))


@contextmanager
def first_sightings(batch: DataFrame, seen: Table) -> Iterator[DataFrame]:
    """Yield :func:`unseen_readings` and append them to ``seen`` once the block succeeds.

    A retried batch therefore yields the same readings, or none if the earlier attempt completed.
    """
    with unseen_readings(batch, seen) as new_df:
        yield new_df
        seen.for_gathered_rows().append(new_df)
