"""Helpers for caching Column expressions and building CASE WHEN expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, wraps
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for hashable arguments such as column names and constants.

    Each Column operation makes several JVM calls, which adds noticeable overhead to short jobs.
    Columns are immutable, so they can safely be shared across query plans.
    """
    cached_build = lru_cache(maxsize=128)(build)

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> Column:
        is_cacheable = all(
            isinstance(value, Hashable) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    (condition, value), *rest = cases
    expr = when(condition, value)
    for condition, value in rest:
        expr = expr.when(condition, value)
    return expr if default is None else expr.otherwise(default)


def translate(
    key: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a key in a small constant mapping. Null and unmapped keys return ``default``."""
    key = as_column(key)
    return case_when(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )
