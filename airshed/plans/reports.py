"""Row count metrics collected while a job runs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count_if, lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """Counts of rows read, rejected and written by a stage, with a breakdown in ``details``."""

    stage: str
    read: int
    rejected: int
    written: int
    details: Mapping[str, int] = field(default_factory=dict)

    def logged(self) -> StageReport:
        log.info("%s", self)
        return self


class RowCounter:
    """Collects row counts during the first action on ``rows``, without a second scan.

    A stage that is retried after executor loss is counted again, so use these counts only for
    reporting, never for control flow.
    """

    def __init__(
        self, rows: DataFrame, conditions: Mapping[str, Column] | None = None
    ) -> None:
        self._tests = {"rows": lit(True), **(conditions or {})}
        self._counts = array(*map(count_if, self._tests.values())).alias("counts")
        self._unobserved = rows
        self._observation = Observation()
        self.rows = rows.observe(self._observation, self._counts)

    def counts(self) -> dict[str, int]:
        """Return the total (keyed ``rows``) and per-condition counts. Call after the action."""
        try:
            counts = self._observation.get["counts"]
        except (KeyError, Py4JJavaError):
            # Spark prunes empty subplans along with their observed metrics.
            counts = self._unobserved.agg(self._counts).first()[0]
        return dict(zip(self._tests, counts))

    def total(self) -> int:
        return self.counts()["rows"]
