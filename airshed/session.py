"""SparkSession setup and tuning for CLI jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from math import ceil
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Applied only to keys that the deployment has not set. These settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark sizes tasks by compressed bytes, but readings are 10 to 50 times larger in memory.
TASK_BYTES = 16 << 20

# Approximate ratio of shuffle size to Parquet file size for readings.
SHUFFLE_GROWTH_FACTOR = 4

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_RESIZE_LOCK = Lock()


def build_session(app_name: str = "airshed") -> SparkSession:
    """Return the active session, or create one with the library's default settings."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = SparkSession.builder.appName(app_name).getOrCreate()
        spark_conf = spark.sparkContext.getConf()
        for key, value in DEFAULT_SETTINGS.items():
            if not spark_conf.contains(key):
                spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target partition size at :data:`TASK_BYTES` to avoid spills.

    Smaller configured sizes are left unchanged.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        # Lock so that only one concurrent job captures and restores the session's original sizes.
        with _RESIZE_LOCK:
            sizes = {key: spark.conf.get(key, None) for key in _PARTITION_SIZE_SETTINGS}
            keys_to_cap = [
                key
                for key, size in sizes.items()
                if not size or parse_bytes(size) > TASK_BYTES
            ]
            stack.enter_context(
                session_settings(spark, dict.fromkeys(keys_to_cap, str(TASK_BYTES)))
            )
        yield


@contextmanager
def enough_partitions(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with the input file size of ``rows``.

    Adaptive query execution (AQE) coalesces small partitions but does not split uniformly large
    ones, so with a fixed count, tasks grow with the input until they spill. Has no effect if the
    session already has enough shuffle partitions or sets an initial partition count for AQE.
    """
    spark = rows.sparkSession
    target_partitions = ceil(
        _get_input_bytes(rows) * SHUFFLE_GROWTH_FACTOR / TASK_BYTES
    )
    with ExitStack() as stack:
        with _RESIZE_LOCK:
            initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
            if not initial_partitions and target_partitions > int(
                spark.conf.get("spark.sql.shuffle.partitions")
            ):
                stack.enter_context(
                    session_settings(
                        spark, {_INITIAL_PARTITIONS_SETTING: str(target_partitions)}
                    )
                )
        yield


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent jobs concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _get_input_bytes(rows: DataFrame) -> int:
    """Return a DataFrame's input size in bytes, using Spark's cached file listings."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )
    # Sources of unknown size, such as databases, report a placeholder that is very large by default.
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size != default_size)
