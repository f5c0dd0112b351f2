"""Typed accessors for JSON stored as VARIANT.

The feeds distinguish a missing key from an explicit null, and the number 12 from the string "12".
``from_json`` with a typed schema loses these distinctions. VARIANT preserves them while still
parsing each payload only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    schema_of_variant,
    try_variant_get,
    when,
)

from airshed.functions.logic import reusable
from airshed.functions.times import parse_iso


def kind(value: Column | str, path: str) -> Column:
    """Return the Spark type name at ``path``: null for a missing key, ``VOID`` for a JSON null."""
    return schema_of_variant(try_variant_get(value, path, "variant"))


def is_key_missing(value: Column | str, path: str) -> Column:
    """Check whether the key is missing. An explicit JSON null counts as present."""
    return try_variant_get(value, path, "variant").isNull()


@reusable
def has_value(value: Column | str, path: str) -> Column:
    """Check whether the key is present and its value is not a JSON null."""
    field = try_variant_get(value, path, "variant")
    return field.isNotNull() & ~is_variant_null(field)


@reusable
def is_object(value: Column | str, path: str) -> Column:
    """Check whether the value at ``path`` is a JSON object. Never returns null."""
    return try_variant_get(value, path, "map<string, variant>").isNotNull()


@reusable
def text(value: Column | str, path: str, if_absent: str | None = None) -> Column:
    """Extract the string at ``path``. ``if_absent`` applies to missing keys, not explicit nulls."""
    extracted = try_variant_get(value, path, "string")
    if if_absent is None:
        return extracted
    return when(is_key_missing(value, path), if_absent).otherwise(extracted)


@reusable
def integer(value: Column | str, path: str) -> Column:
    """Extract the 64-bit integer at ``path``. Fractions, strings and other types return null."""
    return when(kind(value, path) == "BIGINT", try_variant_get(value, path, "bigint"))


@reusable
def number(value: Column | str, path: str) -> Column:
    """Extract the JSON number at ``path`` as a double. Other types return null."""
    is_string_or_boolean = kind(value, path).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, try_variant_get(value, path, "double"))


@reusable
def timestamp(value: Column | str, path: str) -> Column:
    """Parse the ISO-8601 string at ``path`` as a timestamp; null if missing or malformed."""
    return parse_iso(text(value, path))
