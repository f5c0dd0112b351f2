"""Scratch storage in the cluster's shared checkpoint directory.

Data written here survives executor loss and is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airshed.session import is_local_mode
from airshed.sources.files import Location, ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    scratch_dir = _create_managed_dir(spark, purpose)
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage like a checkpoint. It also gives the planner accurate size
    statistics, so downstream joins broadcast the result only if it is actually small.
    """
    return _read_materialized(frame, create_scratch_dir(frame.sparkSession, "step"))


@contextmanager
def briefly_materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so streaming jobs do not leak files."""
    scratch_dir = _create_managed_dir(frame.sparkSession, "batch")
    try:
        yield _read_materialized(frame, scratch_dir.path)
    finally:
        scratch_dir.remove()


@contextmanager
def briefly_cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _create_managed_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    return ManagedDirectory(
        Location(spark, get_shared_dir(spark)), f"airshed-{purpose}"
    )


def _read_materialized(frame: DataFrame, scratch_dir: str) -> DataFrame:
    frame.write.parquet(f"{scratch_dir}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{scratch_dir}/rows")
