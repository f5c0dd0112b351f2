"""Gold layer: daily aggregates per city."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
)

from airshed.functions import aqi
from airshed.functions.logic import translate
from airshed.functions.times import date_of, timestamp_literal
from airshed.operators.joins import without_matches
from airshed.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema

# The default health advisory for each dominant risk.
ADVISORIES = {
    "LOW": "The air is acceptable. Outdoor activity is safe.",
    "MEDIUM": "Children, older people and those with heart or lung disease should take it easy.",
    "HIGH": "Everyone should cut down on time and exertion outdoors.",
    "CRITICAL": "Stay indoors with the windows shut, and wear a respirator outside.",
}
NO_ADVISORY = "There are no usable readings to base advice on."

CITY_DAY_KEYS = ("city", "report_date")

_RISK_COUNT_COLUMNS = {risk: f"{risk.lower()}_count" for risk in aqi.RISKS}
_COUNT_COLUMNS = (
    "aqi_count",
    "pm25_count",
    "co2_count",
    "reading_count",
    *_RISK_COUNT_COLUMNS.values(),
)
PARTIAL_AGGREGATE_SCHEMA = build_schema(
    city=STRING,
    report_date=DATE,
    max_aqi=DOUBLE,
    min_aqi=DOUBLE,
    aqi_hundredths=BIGINT,
    pm25_sum=DOUBLE,
    co2_sum=DOUBLE,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
)


def livability_score(avg_aqi: Column) -> Column:
    """Return the default score, which falls linearly from 100 at AQI 0 to 0 at the maximum AQI."""
    return 100 - avg_aqi / (aqi.MAX_AQI / 100)


def health_advisory(dominant_risk: Column) -> Column:
    """Return the default health advisory for a day's dominant risk."""
    return translate(dominant_risk, ADVISORIES, NO_ADVISORY)


@dataclass(frozen=True)
class GoldRules:
    """Business rules for the gold table: reporting time zone, scoring and health advisory."""

    time_zone: str = "UTC"
    score: Callable[[Column], Column] = livability_score
    advisory: Callable[[Column], Column] = health_advisory

    def report_date(self) -> Column:
        """Return the date of ``recorded_at`` in the reporting time zone."""
        return date_of("recorded_at", self.time_zone)


def aggregate_city_daily(
    silver: DataFrame, as_of: datetime, rules: GoldRules = GoldRules()
) -> DataFrame:
    """Aggregate silver by city and day in a single pass. Null cities form their own group."""
    return finalize_aggregates(compute_partial_aggregates(silver, rules), as_of, rules)


def compute_partial_aggregates(
    silver: DataFrame, rules: GoldRules = GoldRules()
) -> DataFrame:
    """Compute mergeable partial aggregates per city-day (see :data:`PARTIAL_AGGREGATE_SCHEMA`)."""
    return silver.groupBy("city", rules.report_date().alias("report_date")).agg(
        F.max("aqi_value").alias("max_aqi"),
        F.min("aqi_value").alias("min_aqi"),
        F.sum(aqi.aqi_hundredths()).alias("aqi_hundredths"),
        F.sum("pm25").alias("pm25_sum"),
        F.sum("co2_ppm").alias("co2_sum"),
        count("aqi_value").alias("aqi_count"),
        count("pm25").alias("pm25_count"),
        count("co2_ppm").alias("co2_count"),
        count("*").alias("reading_count"),
        *[
            count_if(col("health_risk") == risk).alias(c)
            for risk, c in _RISK_COUNT_COLUMNS.items()
        ],
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per city-day."""
    agg_overrides = {"max_aqi": F.max, "min_aqi": F.min}
    measures = [
        name for name in PARTIAL_AGGREGATE_SCHEMA.names if name not in CITY_DAY_KEYS
    ]
    return partials.groupBy(*CITY_DAY_KEYS).agg(
        *[agg_overrides.get(c, F.sum)(c).alias(c) for c in measures]
    )


def finalize_aggregates(
    partials: DataFrame, as_of: datetime, rules: GoldRules = GoldRules()
) -> DataFrame:
    """Convert each city-day's partial aggregates into a gold row."""
    risk_counts = {risk: col(name) for risk, name in _RISK_COUNT_COLUMNS.items()}
    return partials.select(
        *CITY_DAY_KEYS,
        try_divide("aqi_hundredths", col("aqi_count") * 100).alias("avg_aqi"),
        "max_aqi",
        "min_aqi",
        try_divide("pm25_sum", "pm25_count").alias("avg_pm25"),
        try_divide("co2_sum", "co2_count").alias("avg_co2"),
        aqi.dominant_risk_from_counts(risk_counts).alias("dominant_risk"),
        "reading_count",
    ).withColumns(
        {
            "livability_score": rules.score(col("avg_aqi")).cast("double"),
            "health_advisory": rules.advisory(col("dominant_risk")).cast("string"),
            "created_at": timestamp_literal(as_of),
        }
    )


def find_changed_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming city-days that are new or whose reading count has changed."""
    return without_matches(incoming, existing, [*CITY_DAY_KEYS, "reading_count"])


def preserve_created_at(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming``, keeping the existing ``created_at`` for unchanged city-days."""
    join_key = struct(*CITY_DAY_KEYS, "reading_count").alias("state")
    existing_timestamps = existing.select(join_key, col("created_at").alias("earlier"))
    joined = incoming.select("*", join_key).join(existing_timestamps, "state", "left")
    return joined.withColumn("created_at", coalesce("earlier", "created_at")).select(
        incoming.columns
    )


def find_restatements(silver: DataFrame) -> DataFrame:
    """Return the initial and restated aggregates for city-days with late-arriving readings.

    A reading is late if it arrived after its UTC day ended. ``silver`` must include each reading's
    earliest ``arrived_at``. Both versions are computed in a single pass.
    """
    is_on_time = col("in_time")
    first_risk = aqi.dominant_risk(when(is_on_time, col("health_risk")))
    return (
        silver.withColumn("report_date", date_of("recorded_at"))
        .withColumn("in_time", date_of("arrived_at") <= col("report_date"))
        .groupBy("city", "report_date")
        .agg(
            count_if(is_on_time).alias("first_count"),
            count("*").alias("final_count"),
            aqi.mean_aqi(when(is_on_time, col("aqi_value"))).alias("first_avg_aqi"),
            aqi.mean_aqi().alias("final_avg_aqi"),
            when(bool_or(is_on_time), first_risk).alias("first_risk"),
            aqi.dominant_risk().alias("final_risk"),
        )
        .filter(col("final_count") > col("first_count"))
    )
