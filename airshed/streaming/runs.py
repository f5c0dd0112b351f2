"""Helpers to start streaming queries, await their termination and collect their metrics."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.session import is_local_mode, session_settings

log = logging.getLogger(__name__)

POLL_SECONDS = 5

# Spark's default of 200 state partitions is excessive in local mode, and on a local filesystem the
# default checkpoint file manager spawns several processes for every file rename.
_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Guards the temporary session config overrides, which a query copies when it starts.
_START_LOCK = Lock()


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark trigger interval string."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def start_update_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's updated rows and an ID stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}/{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, checkpoint_dir, interval)


def await_streams(*queries: StreamingQuery) -> Counter[str]:
    """Wait for queries to terminate, logging each batch's observed metrics, and return the totals.

    If one query fails, the others are stopped and its exception is raised.
    """
    totals: Counter[str] = Counter()
    next_batch_ids = {query: 0 for query in queries}
    try:
        while next_batch_ids:
            for query in list(next_batch_ids):
                terminated = query.awaitTermination(POLL_SECONDS)
                for progress in query.recentProgress:
                    if (
                        progress.batchId >= next_batch_ids[query]
                        and progress.observedMetrics
                    ):
                        counts = {
                            f"{group}.{name}": count
                            for group, row in progress.observedMetrics.items()
                            for name, count in row.asDict().items()
                        }
                        log.info("batch %d: %s", progress.batchId, counts)
                        totals.update(counts)
                        next_batch_ids[query] = progress.batchId + 1
                if terminated:
                    del next_batch_ids[query]
    finally:
        for query in queries:
            query.stop()
    return totals


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: timedelta | None,
) -> StreamingQuery:
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(interval))
    with _START_LOCK, session_settings(spark, _stream_settings(spark)):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return {}
    return {k: v for k, v in _LOCAL_DEFAULTS.items() if spark.conf.get(k, None) is None}
