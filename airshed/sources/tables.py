"""Single-writer Parquet tables with optional partitioning."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from airshed.functions.times import EPOCH, HOUR, date_of, hour_of, slot, clamp_date
from airshed.operators.joins import without_matches
from airshed.schemas import BIGINT, build_schema
from airshed.session import small_tasks
from airshed.sources.files import Location
from airshed.sources.journal import WHOLE_TABLE, Journal
from airshed.sources.parquet import STREAM_METADATA_DIR, empty_frame, read_with_schema
from airshed.sources.scratch import briefly_materialized

# The partition value that Spark uses for null dates.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet readers skip whole pages, so an hour range scan reads at most one extra page on each side.
PAGE_ROWS = 4096

# Compression codec for the large readings tables, unless the session configures its own.
READINGS_CODEC = "zstd"

_BUCKET = "bucket"
_HOUR = "epoch_hour"
_MAX_HOUR_RANGES = 32
_STRETCH = 6 * HOUR

Transform = Callable[[DataFrame], DataFrame]
Partition = date | int | None
PartitionPredicate = Callable[[Partition], bool]


def _any_partition(partition: Partition) -> bool:
    return True


@dataclass(frozen=True)
class Table:
    """A directory of plain Parquet files that any engine can read.

    The table is partitioned by ``date_column`` if set, or else by hashing ``bucket_key`` into
    ``buckets`` buckets. With a ``time_column``, each date's files are sorted by hour.

    To make a write idempotent, pass a ``change_id`` such as ``stream/7``. The write is skipped if
    that ID matches the stream's last committed change.

    Rows are shuffled before writing to limit the number of files per partition. Use
    :meth:`for_gathered_rows` to skip the shuffle if the input is already range-partitioned by time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str | None = None
    time_column: str | None = None
    bucket_key: str | None = None
    buckets: int = 16
    gathered: bool = False

    @cached_property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def journal(self) -> Journal:
        return Journal(self.location)

    def for_gathered_rows(self) -> Table:
        """Return a handle to the same table that skips the shuffle before writing."""
        return replace(self, gathered=True)

    def exists(self) -> bool:
        self.journal.require_finished()
        return self.location.exists()

    def read(self, optional: Collection[str] = ()) -> DataFrame:
        """Read all rows. Raise on a missing table, incomplete write or missing required column."""
        self.journal.require_finished()
        return read_with_schema(self.spark, self.path, self.schema, optional)

    def read_since(self, start_date: date, optional: Collection[str] = ()) -> DataFrame:
        """Like :meth:`read`, but prune any partitions before ``start_date`` before file listing."""
        self.journal.require_finished()
        names = self._partitions(lambda day: day is not None and day >= start_date)
        df = read_with_schema(
            self.spark, self.path, self.schema, optional, self._paths(names)
        )
        return df if names or not self._partitions() else df.filter(lit(False))

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else empty_frame(self.spark, self.schema)

    def read_dates(self, dates: Collection[date | None]) -> DataFrame:
        """Read the partitions for ``dates`` without listing files in other partitions."""
        return self._scan(self._partitions(lambda day: day in dates), self.schema)

    def read_hours_of(self, df: DataFrame) -> DataFrame:
        """Read the rows for every hour present in ``df``, and possibly some extra hours.

        Partition pruning skips other dates, and Parquet page skipping avoids other hours.
        """
        hour_bit = F.pow(2, hour_of(self.time_column)).cast("int")
        masks_df = df.groupBy(clamp_date(date_of(self.time_column))).agg(
            bit_or(hour_bit)
        )
        hour_masks = dict(masks_df.collect())
        names = self._partitions(lambda day: day in hour_masks)
        existing_df = self._scan(names, build_schema(self.schema, **{_HOUR: BIGINT}))
        return existing_df.filter(_build_hour_filter(hour_masks)).drop(_HOUR)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct buckets or dates in ``df``, clamping dates to Python's date range."""
        partition_expr = (
            clamp_date(self.date_column) if self.date_column else self._bucket()
        )
        return {
            partition for (partition,) in df.select(partition_expr).distinct().collect()
        }

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append ``df`` atomically. A failed write adds no rows."""
        if self._may_change(change_id):
            self._change(df, lambda written: (), change_id)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. A failed write leaves the existing data intact."""
        if self._may_change():
            self._change(df, lambda written: [WHOLE_TABLE])

    def overwrite_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        if self._may_change():
            self._change(df, lambda written: [name for name in written if "=" in name])

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``changes``, replacing existing rows that have the same keys."""
        self.merge(
            changes, lambda old, new: without_matches(old, new, keys).unionByName(new)
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Write ``merge_fn(existing, changes)``, rewriting only the affected partitions."""
        with briefly_materialized(changes.select(self.schema.names)) as new:
            is_partitioned = self._partition_column is not None
            affected = self.partitions_of(new) if is_partitioned else ()
            if affected or not new.isEmpty():
                self.revise(
                    lambda old: merge_fn(old, new), affected.__contains__, change_id
                )

    def revise(
        self,
        transform: Transform,
        covers: PartitionPredicate = _any_partition,
        change_id: str | None = None,
    ) -> None:
        """Rewrite the partitions matching ``covers`` by applying ``transform`` to their rows."""
        if not self._may_change(change_id):
            return
        if self._partition_column is None:
            replaced, existing_df = [WHOLE_TABLE], self.read_or_empty()
        else:
            replaced = self._partitions(covers)
            existing_df = self._scan(replaced, self.schema)
        self._change(transform(existing_df), lambda written: replaced, change_id)

    def compact(self, max_writes: int) -> int:
        """Compact partitions with files from more than ``max_writes`` writes; return the count."""

        def count_writes(name: str) -> int:
            # Spark names each file part-<task>-<write ID>, followed by suffixes.
            files = (self.location / name).children()
            return len({file.split("-", 2)[-1].partition(".")[0] for file in files})

        self.journal.recover()
        fragmented = {
            self._value(p) for p in self._partitions() if count_writes(p) > max_writes
        }
        if fragmented:
            self.revise(lambda df: df, fragmented.__contains__)
        return len(fragmented)

    @property
    def _partition_column(self) -> str | None:
        return self.date_column or (_BUCKET if self.bucket_key else None)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.bucket_key), lit(self.buckets))

    def _may_change(self, change_id: str | None = None) -> bool:
        if (self.location / STREAM_METADATA_DIR).exists():
            raise ValueError(
                f"{self.path} belongs to a file sink, which would hide other rows"
            )
        self.journal.recover()
        return not self.journal.has_applied(change_id)

    def _change(
        self,
        df: DataFrame,
        get_replaced_partitions: Callable[[list[str]], Collection[str]],
        change_id: str | None = None,
    ) -> None:
        def stage(staging_dir: Location) -> Collection[str]:
            output_df = df.select(self.schema.names)
            if self._partition_column == _BUCKET:
                output_df = output_df.withColumn(_BUCKET, self._bucket())
            self._write(
                output_df if self.gathered else self._gather(output_df),
                staging_dir.path,
            )
            return get_replaced_partitions(staging_dir.children())

        with small_tasks(df.sparkSession):
            self.journal.change(stage, change_id)

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written by one task and a large one by several."""
        partition_col = self._partition_column
        if partition_col is None:
            return df
        if self.time_column is None:
            return df.hint("rebalance", partition_col)
        # Spark cannot split one map task's output for a single key, which could be a whole date.
        slotted_df = df.withColumn("_stretch", slot(self.time_column, _STRETCH))
        return slotted_df.hint("rebalance", partition_col, "_stretch").drop("_stretch")

    def _write(self, df: DataFrame, path: str) -> None:
        partition_col = self._partition_column
        if partition_col is None:
            df.write.parquet(path)
            return
        if self.time_column:
            df = df.withColumn(_HOUR, slot(self.time_column, HOUR))
            df = df.sortWithinPartitions(partition_col, _HOUR)
        writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        if self.time_column:
            session_codec = df.sparkSession.conf.get(
                "spark.sql.parquet.compression.codec", None
            )
            writer = writer.option("compression", session_codec or READINGS_CODEC)
        writer.partitionBy(partition_col).parquet(path)

    def _partitions(self, covers: PartitionPredicate = _any_partition) -> set[str]:
        """Return the directory names of the partitions matching ``covers``."""
        names = (
            n
            for n in self.location.children()
            if n.startswith(f"{self._partition_column}=")
        )
        return {name for name in names if covers(self._value(name))}

    def _value(self, partition: str) -> Partition:
        raw_value = partition.partition("=")[2]
        return _parse_partition_date(raw_value) if self.date_column else int(raw_value)

    def _paths(self, partitions: Collection[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in sorted(partitions)]

    def _scan(self, partitions: Collection[str], schema: StructType) -> DataFrame:
        self.journal.require_finished()
        if not partitions:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self._paths(partitions)).select(schema.names)


def _parse_partition_date(value: str) -> date | None:
    """Parse a partition value, clamping it to Python's date range like :func:`clamp_date`."""
    if value == NULL_PARTITION:
        return None
    if value.startswith("+"):
        return date.max
    return date.min if value.startswith(("-", "0000")) else date.fromisoformat(value)


def _build_hour_filter(hour_masks: Mapping[date | None, int | None]) -> Column:
    """Build a compact range predicate from per-day hour bitmasks, excluding the widest gaps."""
    hours = sorted(
        (day - EPOCH.date()).days * 24 + hour
        for day, mask in hour_masks.items()
        for hour in range(24)
        if day in (date.min, date.max) or (day is not None and mask >> hour & 1)
    )
    gaps = [(a, b) for a, b in zip(hours, hours[1:]) if b - a > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_HOUR_RANGES - 1]
    bounds = sorted(
        [*hours[:1], *hours[-1:], *(bound for gap in widest_gaps for bound in gap)]
    )
    conditions = [
        "IS NULL",
        *(f"BETWEEN {a} AND {b}" for a, b in zip(bounds[::2], bounds[1::2])),
    ]
    # Dates are clamped, so date.min and date.max also represent all out-of-range dates.
    if date.min in hour_masks:
        conditions.append(f"< {hours[0]}")
    if date.max in hour_masks:
        conditions.append(f"> {hours[-1]}")
    return expr(" OR ".join(f"{_HOUR} {condition}" for condition in conditions))
