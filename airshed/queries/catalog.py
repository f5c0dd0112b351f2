"""Registry of built-in queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed.queries import (
    ingest,
    ingest_steps,
    live,
    monitors,
    predictions,
    reports,
    tables,
    view_parts,
    views,
)

MODULES = (
    ingest,
    tables,
    views,
    monitors,
    reports,
    predictions,
    live,
    ingest_steps,
    view_parts,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
