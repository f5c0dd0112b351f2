"""Periodic incremental refresh of the silver and gold tables from newly landed readings.

The checkpoint only tracks processed files. Each batch is deduplicated against the silver rows for
the same hours rather than expiring state, so late readings are never dropped. New readings are
merged into partial aggregates per city and day, and gold is derived from those, which avoids
re-aggregating whole days.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from airshed.functions.times import date_literal, expand_with_adjacent_days, clamp_date
from airshed.operators import gold, silver
from airshed.operators.gold import GoldRules
from airshed.session import run_concurrently
from airshed.sources.files import Location
from airshed.sources.landing import DEVICES, STATIONS, Landing
from airshed.sources.tables import Table
from airshed.sources.warehouse import Warehouse
from airshed.streaming.lateness import unseen_readings
from airshed.streaming.runs import await_streams, start_update_stream

log = logging.getLogger(__name__)


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    as_of: datetime,
    rules: GoldRules = GoldRules(),
) -> None:
    """Process the readings that have landed since the last run, then return."""

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        merge_new_readings(batch_df, warehouse, as_of, rules)

    devices = landing.stream_optional(DEVICES)
    # Sources cannot be added to an existing checkpoint, so adding the device feed needs a new one.
    checkpoint_dir = warehouse.progress(
        "refresh_stations" if devices is None else "refresh"
    )
    readings = silver.union_feeds(landing.stream(STATIONS), devices).select(
        *silver.DEDUP_KEYS
    )
    await_streams(
        start_update_stream(readings, merge_batch, checkpoint_dir, interval=None)
    )


def merge_new_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    rules: GoldRules = GoldRules(),
) -> None:
    """Merge readings that are not yet in silver into both silver and gold.

    If interrupted at any point, rerunning with the same or any other input restores consistency.
    """
    aggregator = _IncrementalGold(warehouse, as_of, rules)
    aggregator.catch_up()
    with unseen_readings(
        readings.select(*silver.DEDUP_KEYS), warehouse.silver
    ) as new_df:
        days = warehouse.gold.partitions_of(
            new_df.select(rules.report_date().alias("report_date"))
        )
        if days:
            aggregator.note_open_days(days)
            writes = warehouse.silver.for_gathered_rows().append, partial(
                aggregator.add, days=days
            )
            run_concurrently(new_df.sparkSession, lambda write: write(new_df), writes)
    log.info("took in readings of %s", ", ".join(map(str, sorted(days))) or "no date")
    aggregator.note_open_days(())
    warehouse.mark_in_step()


@dataclass(frozen=True)
class _IncrementalGold:
    """Maintains gold and its partial aggregates, tracking the silver generation and dirty dates."""

    warehouse: Warehouse
    as_of: datetime
    rules: GoldRules

    def catch_up(self) -> None:
        """Recompute an interrupted run's dates from silver, or all dates after a rebuild."""
        self.warehouse.silver.journal.recover()
        try:
            state = json.loads(self._note.read_text() or "{}")
        except json.JSONDecodeError:
            state = {}
        if state.get("basis") != self._basis():
            if self.warehouse.silver.exists() or state:
                self._recount(None)
        elif state["open_days"]:
            self._recount({date.fromisoformat(day) for day in state["open_days"]})

    def add(self, new_df: DataFrame, days: Collection[date]) -> None:
        partials = gold.compute_partial_aggregates(new_df, self.rules)
        self._sums.revise(
            lambda old: gold.merge_partial_aggregates(old.unionByName(partials)),
            days.__contains__,
        )
        gold_df = gold.finalize_aggregates(
            self._sums.read_dates(days), self.as_of, self.rules
        )
        self.warehouse.gold.overwrite_dates(gold_df)

    def note_open_days(self, days: Collection[date]) -> None:
        state = {
            "basis": self._basis(),
            "open_days": [day.isoformat() for day in sorted(days)],
        }
        self._note.write_text(json.dumps(state))

    @property
    def _sums(self) -> Table:
        return self.warehouse.table(
            "gold_sums", gold.PARTIAL_AGGREGATE_SCHEMA, "report_date"
        )

    @property
    def _note(self) -> Location:
        return Location(self.warehouse.spark, self.warehouse.progress("gold_sums.json"))

    def _basis(self) -> str:
        return f"{self.warehouse.silver.journal.generation()} in {self.rules.time_zone}"

    def _recount(self, days: Collection[date] | None) -> None:
        def is_affected(day: date) -> bool:
            return days is None or day in days

        silver_table = self.warehouse.silver
        if days is None:
            readings = silver_table.read_or_empty()
        else:
            # A local day can span two UTC date partitions.
            date_filter = clamp_date(self.rules.report_date()).isin(
                *map(date_literal, days)
            )
            readings = silver_table.read_dates(expand_with_adjacent_days(days)).filter(
                date_filter
            )
        self._sums.revise(
            lambda _: gold.compute_partial_aggregates(readings, self.rules), is_affected
        )
        partials = self._sums.read() if days is None else self._sums.read_dates(days)
        gold_df = gold.finalize_aggregates(partials, self.as_of, self.rules)
        self.warehouse.gold.revise(
            lambda old: gold.preserve_created_at(old, gold_df), is_affected
        )
