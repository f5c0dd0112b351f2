"""PM2.5 air quality index (AQI) values, categories, health risks and colours."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, lit, rint, try_divide

from airshed.functions.logic import as_column, case_when, reusable, translate
from airshed.functions.numbers import round_half_even


class AqiBand(NamedTuple):
    """An inclusive PM2.5 range and its corresponding AQI range."""

    pm25_low: float
    pm25_high: float
    index_low: int
    index_high: int
    category: str
    risk: str


# The US EPA's 2012 PM2.5 breakpoints in micrograms per cubic metre, with each band's health risk.
# A concentration between two bands, such as 12.05, or outside all of them has no AQI.
AQI_BANDS = (
    AqiBand(0.0, 12.0, 0, 50, "GOOD", "LOW"),
    AqiBand(12.1, 35.4, 51, 100, "MODERATE", "LOW"),
    AqiBand(35.5, 55.4, 101, 150, "UNHEALTHY FOR SENSITIVE", "MEDIUM"),
    AqiBand(55.5, 150.4, 151, 200, "UNHEALTHY", "HIGH"),
    AqiBand(150.5, 250.4, 201, 300, "VERY UNHEALTHY", "HIGH"),
    AqiBand(250.5, 500.4, 301, 500, "HAZARDOUS", "CRITICAL"),
)
CRITICAL_BAND = AQI_BANDS[-1]
MAX_PM25 = CRITICAL_BAND.pm25_high
MAX_AQI = CRITICAL_BAND.index_high

# Known risk levels, in ascending order of severity.
RISKS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
CRITICAL = "CRITICAL"
UNKNOWN = "UNKNOWN"

# Feed colours are keyed by risk level, and map colours by exclusive AQI upper bound.
RISK_COLORS = {"LOW": "green", "MEDIUM": "yellow", "HIGH": "orange"}
INDEX_COLORS = {50: "green", 100: "yellow", 200: "orange"}
ALARM_COLOR = "red"


@reusable
def aqi_value(pm25: Column | str) -> Column:
    """Linearly interpolate the AQI within each band to two decimals; null outside the bands."""
    pm25 = as_column(pm25)

    def interpolate(band: AqiBand) -> Column:
        slope = (band.index_high - band.index_low) / (band.pm25_high - band.pm25_low)
        return (pm25 - band.pm25_low) * slope + band.index_low

    return round_half_even(_map_pm25_band(pm25, interpolate), 2)


@reusable
def aqi_category(pm25: Column | str) -> Column:
    """Return the AQI category for a concentration, or null outside the bands."""
    return _map_pm25_band(as_column(pm25), lambda band: band.category)


@reusable
def health_risk(pm25: Column | str) -> Column:
    """Return the health risk for a concentration, or ``UNKNOWN`` outside the bands."""
    return _map_pm25_band(as_column(pm25), lambda band: band.risk, UNKNOWN)


def category_risk(category: Column | str) -> Column:
    """Return the health risk for a category, or ``UNKNOWN`` if it is null or unrecognised."""
    return translate(
        category, {band.category: band.risk for band in AQI_BANDS}, UNKNOWN
    )


def risk_color(risk: Column | str) -> Column:
    """Return the feed colour for a risk level. Unknown levels use ``ALARM_COLOR``."""
    return translate(risk, RISK_COLORS, ALARM_COLOR)


def aqi_color(aqi: Column | str) -> Column:
    """Return the map colour for an AQI value. Nulls use ``ALARM_COLOR``."""
    aqi = as_column(aqi)
    return case_when(
        ((aqi < limit, color) for limit, color in INDEX_COLORS.items()), ALARM_COLOR
    )


@reusable
def aqi_hundredths(aqi: Column | str = "aqi_value") -> Column:
    """Convert the AQI to integer hundredths so sums are exact and order-independent."""
    return rint(as_column(aqi) * 100).cast("long")


@reusable
def mean_aqi(aqi: Column | str = "aqi_value") -> Column:
    """Aggregate to the mean AQI. The result is bitwise identical regardless of partitioning."""
    return try_divide(F.sum(aqi_hundredths(aqi)), count(aqi) * 100)


@reusable
def dominant_risk(risk: Column | str = "health_risk") -> Column:
    """Aggregate to the most frequent known risk, or ``UNKNOWN``. Ties go to the more severe."""
    risk = as_column(risk)
    return dominant_risk_from_counts({name: count_if(risk == name) for name in RISKS})


def dominant_risk_from_counts(counts: Mapping[str, Column]) -> Column:
    """Compute :func:`dominant_risk` from reading counts per known risk level."""
    max_count = greatest(*counts.values(), lit(1))
    return case_when(
        ((counts[name] == max_count, name) for name in reversed(RISKS)), UNKNOWN
    )


def _map_pm25_band(
    pm25: Column, get_value: Callable[[AqiBand], Any], default: Any = None
) -> Column:
    cases = (
        (pm25.between(band.pm25_low, band.pm25_high), get_value(band))
        for band in AQI_BANDS
    )
    return case_when(cases, default)
