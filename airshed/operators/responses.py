"""Parsing of landed web-service responses, whose bodies are ``{"results": [item, ...]}``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from airshed.functions import json_values as json
from airshed.functions.logic import case_when, reusable
from airshed.functions.times import date_of

ITEM = "item"
HTTP_OK = 200
GOOD = "ok"
FAILURE_OUTCOMES = ("no_answer", "http_error", "bad_json", "no_results", "empty")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``status_code`` and ``body`` with ``outcome`` and the parsed ``results`` array.

    The outcome is the first match in :data:`FAILURE_OUTCOMES`, otherwise :data:`GOOD`.
    """
    # JSON allows duplicate keys. Spark rejects them unless configured to keep the last value.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (
        responses.withColumn("_sealed", _parse_body_with_checksum())
        .withColumn("_document", _parse_json_object())
        .withColumns(
            {"results": col("_document.results"), "outcome": _classify_outcome()}
        )
        .drop("status_code", "body", "_sealed", "_document")
    )


def explode_results(parsed_responses: DataFrame) -> DataFrame:
    """Explode ``results`` into one row per ``item``, with its zero-based ``position``.

    A response with no items keeps one row with both columns null, so it can still be counted.
    """
    item = posexplode_outer("results").alias("position", ITEM)
    return parsed_responses.select("*", item).drop("results")


def items(responses: DataFrame) -> DataFrame:
    """Return the items of all successful responses."""
    return (
        explode_results(parse_responses(responses))
        .filter(col("position").isNotNull())
        .drop("outcome")
    )


def rejection_reason(rejection_rules: Mapping[str, Column]) -> Column:
    """Build an exploded row's ``reason``: its failure outcome, else the first matching rule."""
    failure_case = (col("outcome") != GOOD, col("outcome"))
    return case_when(
        [
            failure_case,
            *((condition, name) for name, condition in rejection_rules.items()),
        ]
    ).alias("reason")


def filter_valid(validation_results: DataFrame) -> DataFrame:
    """Keep the rows with no :func:`rejection_reason`."""
    return validation_results.filter(col("reason").isNull()).drop("reason")


def audit_responses(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count responses, duplicate deliveries and items per feed, UTC day and outcome."""
    return (
        _deduplicate_responses(feeds)
        .groupBy("feed", date_of("fetched_at").alias("fetch_date"), "outcome")
        .agg(
            count("*").alias("responses"),
            F.sum(col("copies") - 1).alias("extra_copies"),
            F.sum("items").alias("item_count"),
        )
    )


def find_failed_requests(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find the pages, stations and sensors whose latest request failed and should be retried.

    An empty result list counts as a success. ``last_answered_at`` is null if no request has
    ever succeeded.
    """
    succeeded = col("outcome").isin(GOOD, "empty")
    last_failure = F.max(
        when(~succeeded, struct("fetched_at", "response_id", "outcome"))
    )
    return (
        _deduplicate_responses(feeds)
        .groupBy("feed", "subject")
        .agg(
            last_failure["outcome"].alias("outcome"),
            last_failure["fetched_at"].alias("failed_at"),
            F.max(when(succeeded, col("fetched_at"))).alias("last_answered_at"),
            count_if(~succeeded).alias("failures"),
        )
        .filter(
            isnull("last_answered_at") | (col("failed_at") > col("last_answered_at"))
        )
    )


def _deduplicate_responses(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate responses and drop their bodies.

    The second column of each feed must identify the requested resource.
    """
    deliveries = reduce(
        DataFrame.union,
        (
            parse_responses(responses).select(
                lit(name).alias("feed"),
                col(responses.columns[1]).cast("long").alias("subject"),
                "response_id",
                "fetched_at",
                "outcome",
                coalesce(array_size("results"), lit(0)).alias("items"),
            )
            for name, responses in feeds.items()
        ),
    )
    return deliveries.groupBy(deliveries.columns).agg(count("*").alias("copies"))


@reusable
def _parse_body_with_checksum() -> Column:
    """Parse the body of an HTTP 200 response wrapped as ``[body, checksum]``.

    Spark stops parsing after the first JSON value, so it would accept a body with trailing
    text. The checksum is the second element only if the body was exactly one value.
    """
    wrapped_body = concat(
        lit("["), "body", lit(","), _checksum().cast("string"), lit("]")
    )
    return when(col("status_code") == HTTP_OK, try_parse_json(wrapped_body))


@reusable
def _parse_json_object() -> Column:
    """Return the body as a struct, or null if it is not a single JSON object."""
    body = try_variant_get("_sealed", "$[0]", "struct<results: array<variant>>")
    return when(json.integer("_sealed", "$[1]") == _checksum(), body)


@reusable
def _classify_outcome() -> Column:
    status, document, results = map(
        col, ("status_code", "_document", "_document.results")
    )
    failure_conditions = (
        status.isNull(),
        status != HTTP_OK,
        document.isNull(),
        results.isNull(),
        size(results) == 0,
    )
    return case_when(zip(failure_conditions, FAILURE_OUTCOMES), GOOD)


def _checksum() -> Column:
    return crc32(col("body").cast("binary"))
