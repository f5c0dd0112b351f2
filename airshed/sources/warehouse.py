"""The layout of the warehouse tables under a single root directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.functions.times import as_utc, date_of
from airshed.operators.silver import RECENT_WINDOW, filter_recent
from airshed.schemas import BRONZE, DATE, GOLD, ORIGIN, SILVER, build_schema
from airshed.sources.files import Location
from airshed.sources.tables import Table

READING_DATE = "reading_date"
OPTIONAL_SILVER_COLUMNS = (*ORIGIN.names, READING_DATE)
OPTIONAL_GOLD_COLUMNS = ("livability_score", "health_advisory")


class OutOfSyncError(RuntimeError):
    """Raised when silver and gold do not reflect the same readings."""


def with_reading_date(df: DataFrame, time_column: str = "recorded_at") -> DataFrame:
    """Add the UTC date column used to partition readings tables."""
    return df.withColumn(READING_DATE, date_of(time_column))


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table, plus checkpoints for the incremental jobs."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, schema: StructType, date_column: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, date_column)

    def readings_table(self, name: str, schema: StructType) -> Table:
        """Return a table partitioned by the column that :func:`with_reading_date` adds."""
        table = self.table(name, build_schema(schema, reading_date=DATE), READING_DATE)
        return (
            replace(table, time_column="recorded_at")
            if "recorded_at" in schema.names
            else table
        )

    def store(self, name: str, df: DataFrame, date_column: str | None = None) -> Table:
        """Create or overwrite the named table with ``df``."""
        table = self.table(name, df.schema, date_column)
        table.overwrite(df)
        return table

    def progress(self, job: str) -> str:
        """Return the checkpoint path that holds a job's source offsets and state between runs."""
        return f"{self.root}/progress/{job}"

    @property
    def bronze(self) -> Table:
        return self.readings_table("bronze", BRONZE)

    @property
    def silver(self) -> Table:
        return self.readings_table("silver", build_schema(SILVER, ORIGIN))

    @property
    def gold(self) -> Table:
        return self.table("gold", GOLD, "report_date")

    def read_silver(self) -> DataFrame:
        """Read the silver table, including the origin columns if present."""
        return self.silver.read(OPTIONAL_SILVER_COLUMNS)

    def read_recent_silver(
        self, as_of: datetime, window: timedelta = RECENT_WINDOW
    ) -> DataFrame:
        """Read silver from ``as_of - window`` onward, without listing earlier partitions."""
        silver = self.silver.read_since(
            (as_utc(as_of) - window).date(), OPTIONAL_SILVER_COLUMNS
        )
        return filter_recent(silver, as_of, window).select(SILVER.names)

    def read_gold(self) -> DataFrame:
        """Read the gold table, including the score and advisory columns if present."""
        return self.gold.read(OPTIONAL_GOLD_COLUMNS)

    def mark_in_step(self) -> None:
        """Record that the current versions of silver and gold are in sync."""
        self._step_mark.write_text(self._versions())

    def is_in_step(self) -> bool:
        """Return whether both tables are unchanged since :meth:`mark_in_step`, or never written."""
        return (self._step_mark.read_text() or "") == self._versions()

    @contextmanager
    def keeping_step(self) -> Iterator[None]:
        """Preserve the sync status across a block whose writes keep silver and gold consistent."""
        was_in_sync = self.is_in_step()
        yield
        if was_in_sync:
            self.mark_in_step()

    @contextmanager
    def one_state(self) -> Iterator[None]:
        """Raise unless silver and gold are in sync and remain unchanged throughout the block."""
        versions = self._versions()
        if not self.is_in_step():
            raise OutOfSyncError(
                f"a build or refresh of {self.root} is running or has stopped"
            )
        yield
        if self._versions() != versions:
            raise OutOfSyncError(f"{self.root} changed while it was being read")

    @property
    def _step_mark(self) -> Location:
        return Location(self.spark, self.progress("silver_and_gold"))

    def _versions(self) -> str:
        return "".join(
            table.journal.version() or "" for table in (self.silver, self.gold)
        )
