"""Flatten latest-value and history responses into bronze records.

Every item gets a validation result instead of being filtered out. A load's valid records,
quarantined items and counts all derive from those results, so they are always consistent. Each
rule depends on a single response, so the rules also work on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from airshed.functions import json_values as json
from airshed.functions.times import DAY, shifted
from airshed.operators import responses
from airshed.operators.catalogs import (
    POLLUTANTS,
    PUBLICATION_ORDER,
    STATION_ATTRIBUTES,
    is_requested_pollutant,
    extract_parameter_columns,
)
from airshed.operators.joins import lookup_join
from airshed.operators.responses import ITEM
from airshed.schemas import BRONZE

REJECTION_REASONS = (
    "no_parameter",
    "other_pollutant",
    "unknown_sensor",
    "unknown_station",
    "bad_time",
    "outside_24h",
    "over_50",
)

_READING_COLUMNS = ("pollutant_value", "recorded_at", "fetched_at")


@dataclass(frozen=True)
class CrawlRules:
    """Crawl request parameters: country, pollutants and per-sensor history limits."""

    country_code: str = "PK"
    pollutants: tuple[str, ...] = POLLUTANTS
    history: timedelta = DAY
    history_items: int = 50


def latest_items(latest: DataFrame) -> DataFrame:
    """Parse latest-value responses into typed items.

    A response with no items yields one placeholder row.
    """
    return responses.explode_results(responses.parse_responses(latest)).select(
        "*",
        json.has_value(ITEM, "$.parameter").alias("has_parameter"),
        *extract_parameter_columns(),
        json.number(ITEM, "$.latest.value").alias("pollutant_value"),
        json.timestamp(ITEM, "$.latest.datetime").alias("recorded_at"),
    )


def history_items(
    measurements: DataFrame, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Parse history responses into typed items.

    A response with no items yields one placeholder row. ``over_limit`` flags items that follow
    the first ``rules.history_items`` items in the request window.
    """

    def position_if_in_window(item: Column, position: Column) -> Column:
        return when(
            is_in_request_window(json.timestamp(item, "$.datetime"), rules), position
        )

    in_window_positions = transform("results", position_if_in_window)
    last_allowed_position = when(
        size("results") > rules.history_items,
        get(array_compact(in_window_positions), rules.history_items - 1),
    )
    parsed = responses.parse_responses(measurements).withColumn(
        "_last", last_allowed_position
    )
    return (
        responses.explode_results(parsed)
        .select(
            "*",
            json.number(ITEM, "$.value").alias("pollutant_value"),
            json.timestamp(ITEM, "$.datetime").alias("recorded_at"),
            (col("position") > col("_last")).eqNullSafe(True).alias("over_limit"),
        )
        .drop("_last")
    )


def is_in_request_window(timestamp: Column, rules: CrawlRules = CrawlRules()) -> Column:
    """Check whether a timestamp is within its response's request window, bounds inclusive."""
    return timestamp.between(shifted("fetched_at", -rules.history), col("fetched_at"))


def validate_latest(latest: DataFrame, rules: CrawlRules = CrawlRules()) -> DataFrame:
    """Validate latest values without a station lookup, setting ``reason`` on invalid rows."""
    columns = "location_id", "pollutant_type", "unit", *_READING_COLUMNS
    return latest_items(latest).select(
        *columns, responses.rejection_reason(_latest_rejection_rules(rules))
    )


def validate_history(
    measurements: DataFrame, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Validate historical values without a sensor lookup, setting ``reason`` on invalid rows."""
    reason = responses.rejection_reason(_history_rejection_rules(rules))
    return history_items(measurements, rules).select(
        "sensor_id", *_READING_COLUMNS, reason
    )


def enrich_latest(
    latest: DataFrame, stations: DataFrame, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Join latest values to their stations and return the validation results."""
    enriched = lookup_join(
        latest_items(latest), _select_station_details(stations), "location_id", "left"
    )
    rejection_rules = {
        **_latest_rejection_rules(rules),
        "unknown_station": col("is_listed").isNull(),
    }
    return _build_validation_results(enriched, "latest", rejection_rules, rules)


def enrich_history(
    measurements: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Join historical values to their sensors and stations and return the validation results.

    The two catalogs are joined first, so the much larger set of items is joined only once.
    """
    sensors = sensors.select("sensor_id", "location_id", "pollutant_type", "unit")
    sensor_details = lookup_join(
        sensors, _select_station_details(stations), "location_id", "left"
    )
    enriched = lookup_join(
        history_items(measurements, rules), sensor_details, "sensor_id", "left"
    )
    rejection_rules = {
        "unknown_sensor": col("pollutant_type").isNull(),
        "unknown_station": col("is_listed").isNull(),
        **_history_rejection_rules(rules),
    }
    return _build_validation_results(enriched, "measurements", rejection_rules, rules)


def validate_and_enrich(
    latest: DataFrame,
    measurements: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Return the validation results for both feeds, including duplicates.

    ``reason`` is null for a valid record, one of :data:`REJECTION_REASONS` for a rejected item,
    and the response outcome for the placeholder row of a response with no items.
    """
    history = enrich_history(measurements, stations, sensors, rules)
    return enrich_latest(latest, stations, rules).unionByName(history)


def select_valid_records(validation_results: DataFrame) -> DataFrame:
    """Return the valid records in the bronze schema. ``loaded_at`` is the fetch time."""
    return responses.filter_valid(validation_results).select(BRONZE.names)


def rejected(validation_results: DataFrame) -> DataFrame:
    """Return rejected items as JSON with their reasons, deduplicating redelivered responses."""
    return (
        validation_results.filter(col("reason").isin(*REJECTION_REASONS))
        .select(
            "feed", "response_id", "position", "reason", to_json("item").alias("item")
        )
        .distinct()
    )


def extract_published_values(measurements: DataFrame) -> DataFrame:
    """Extract historical values with a valid timestamp for :func:`deduplicate_published_values`."""
    values = responses.items(measurements).select(
        "sensor_id",
        json.timestamp(ITEM, "$.datetime").alias("recorded_at"),
        json.number(ITEM, "$.value").alias("value"),
        col("fetched_at").alias("first_fetched_at"),
        *PUBLICATION_ORDER,
    )
    return values.filter(col("recorded_at").isNotNull())


def deduplicate_published_values(values: DataFrame) -> DataFrame:
    """Return the latest published value and earliest fetch time per sensor and timestamp.

    The output has the same columns as the input. The aggregation is idempotent and
    order-independent, so its result can be merged incrementally with new values.
    """
    return (
        values.groupBy("sensor_id", "recorded_at")
        .agg(
            F.max(struct(*PUBLICATION_ORDER, "value")).alias("last"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select("*", "last.*")
        .select(values.columns)
    )


def _latest_rejection_rules(rules: CrawlRules) -> dict[str, Column]:
    return {
        "no_parameter": ~col("has_parameter"),
        "other_pollutant": ~is_requested_pollutant(rules.pollutants),
    }


def _history_rejection_rules(rules: CrawlRules) -> dict[str, Column]:
    return {
        "bad_time": col("recorded_at").isNull(),
        "outside_24h": ~is_in_request_window(col("recorded_at"), rules),
        "over_50": col("over_limit"),
    }


def _select_station_details(stations: DataFrame) -> DataFrame:
    return stations.select(
        "location_id", *STATION_ATTRIBUTES, lit(True).alias("is_listed")
    )


def _build_validation_results(
    enriched: DataFrame,
    feed: str,
    rejection_rules: dict[str, Column],
    rules: CrawlRules,
) -> DataFrame:
    return enriched.withColumns(
        {
            "feed": lit(feed),
            "reason": responses.rejection_reason(rejection_rules),
            "country_code": lit(rules.country_code),
            "loaded_at": col("fetched_at"),
        }
    ).select("feed", "response_id", "position", "item", "reason", *BRONZE.names)
