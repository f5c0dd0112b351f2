"""City-level reports over the full history.

Readings are always aggregated before applying window functions, so each city's window partition
has one row per hour, day or ten-minute bucket regardless of the number of monitors.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    covar_pop,
    create_map,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    lower,
    percentile,
    sequence,
    stddev_pop,
    struct,
    trim,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
    zeroifnull,
)

from airshed.functions import aqi
from airshed.functions.times import (
    HOUR,
    date_of,
    elapsed_time,
    floor_time,
    hour_of,
    shifted,
    slot,
)
from airshed.operators.dashboard import TREND_BUCKET, compute_aqi_trend
from airshed.operators.joins import lookup_join
from airshed.operators.ranking import with_rank
from airshed.operators.sequences import merge_intervals
from airshed.operators.silver import classify, filter_non_null_city, filter_valid_aqi

# Pakistan Standard Time.
LOCAL_ZONE = "+05:00"

# WHO 2021 limits for 24-hour mean PM2.5, in micrograms per cubic metre.
DAILY_LIMITS = {
    "who_guideline": 15.0,
    "who_interim_4": 25.0,
    "who_interim_3": 37.5,
    "who_interim_2": 50.0,
    "who_interim_1": 75.0,
}
MIN_HOURS_PER_DAY = 18


def map_spelling_variants(*dfs: DataFrame) -> DataFrame:
    """Map each ``city`` to its most frequent spelling, matching on the trimmed, lowercased name."""
    cities_df = reduce(
        DataFrame.union, (filter_non_null_city(df).select("city") for df in dfs)
    )
    spellings_df = (
        cities_df.groupBy("city")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", lower(trim("city")))
    )
    most_frequent = F.min(struct((-col("row_count")).alias("rarity"), "city"))["city"]
    canonical_df = spellings_df.groupBy("folded").agg(most_frequent.alias("commonest"))
    return lookup_join(spellings_df, canonical_df, "folded").select(
        "city",
        when(col("folded") != "", col("commonest")).alias("canonical_city"),
        "row_count",
    )


def summarise_unclassified_readings(silver_df: DataFrame) -> DataFrame:
    """Count readings without an AQI by city and reason, with their percentage of the city total."""
    pm25 = col("pm25")
    reason = (
        when(col("health_risk") != aqi.UNKNOWN, None)
        .when(pm25.isNull(), "missing")
        .when(pm25 < 0, "negative")
        .when(pm25 > aqi.MAX_PM25, "above_scale")
        .otherwise("between_bands")
    )
    city_total = F.sum("reading_count").over(Window.partitionBy("city"))
    return (
        silver_df.groupBy("city", reason.alias("reason"))
        .agg(F.count("*").alias("reading_count"))
        .withColumn("pct_of_city", col("reading_count") / city_total * 100)
        .filter(col("reason").isNotNull())
    )


def compute_risk_shares(silver_df: DataFrame) -> DataFrame:
    """Count readings by risk level for each city-day, with the percentage that are critical."""
    risk_counts = {
        risk: count_if(col("health_risk") == risk) for risk in (*aqi.RISKS, aqi.UNKNOWN)
    }
    return silver_df.groupBy("city", date_of("recorded_at").alias("report_date")).agg(
        *[count.alias(f"{risk.lower()}_count") for risk, count in risk_counts.items()],
        (risk_counts[aqi.CRITICAL] / F.count("*") * 100).alias("pct_critical"),
    )


def rank_cities_daily(gold_df: DataFrame) -> DataFrame:
    """Rank cities by daily mean AQI, with the previous day's rank and a 7-day rolling mean."""
    daily_df = filter_non_null_city(gold_df).filter(col("avg_aqi").isNotNull())
    ranked_df = with_rank(
        daily_df.select("city", "report_date", "avg_aqi"),
        "report_date",
        F.round("avg_aqi", 6),
    )
    city_window = Window.partitionBy("city").orderBy("day")
    rank = col("rank").cast("int")
    return ranked_df.withColumn("day", unix_date("report_date")).select(
        "city",
        "report_date",
        "avg_aqi",
        rank.alias("aqi_rank"),
        F.max(rank).over(city_window.rangeBetween(-1, -1)).alias("previous_rank"),
        avg("avg_aqi").over(city_window.rangeBetween(-6, 0)).alias("week_avg_aqi"),
    )


def compute_rollups(silver_df: DataFrame) -> DataFrame:
    """Compute weekly and overall rollups per city, and daily, weekly and overall national rollups.

    Readings are pre-aggregated to city-days before being exploded into the five grouping levels.
    """
    daily_df = silver_df.groupBy("city", date_of("recorded_at").alias("day")).agg(
        F.count("*").alias("readings"),
        F.count("aqi_value").alias("indexed"),
        F.sum(aqi.aqi_hundredths()).alias("hundredths"),
        F.max("aqi_value").alias("max_aqi"),
    )
    city = col("member")
    day = col("day")
    week = date_sub("day", weekday("day"))
    null_city = lit(None).cast("string")
    null_period = lit(None).cast("date")
    grouping_sets = {
        "city_week": (city, week),
        "city_total": (city, null_period),
        "national_day": (null_city, day),
        "national_week": (null_city, week),
        "national_total": (null_city, null_period),
    }
    grouping_keys = [
        struct(
            lit(level).alias("level"),
            city_key.alias("city"),
            period_key.alias("period_start"),
        )
        for level, (city_key, period_key) in grouping_sets.items()
    ]
    return (
        daily_df.withColumnRenamed("city", "member")
        .select("*", inline(array(*grouping_keys)))
        .groupBy("level", "city", "period_start")
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("member").alias("city_count"),
            try_divide(F.sum("hundredths"), F.sum("indexed") * 100).alias("avg_aqi"),
            F.max("max_aqi").alias("max_aqi"),
        )
    )


def compute_hourly_means(silver_df: DataFrame) -> DataFrame:
    """Compute ``mean_aqi`` per city and ``hour`` (hours since the epoch) from valid AQI readings."""
    hour = slot("recorded_at", HOUR).alias("hour")
    return (
        filter_valid_aqi(filter_non_null_city(silver_df))
        .groupBy("city", hour)
        .agg(aqi.mean_aqi().alias("mean_aqi"))
    )


def compute_rolling_24h_aqi(silver_df: DataFrame) -> DataFrame:
    """Compute hourly AQI per city from a 24-hour rolling average of hourly PM2.5 means."""
    hourly_df = (
        filter_non_null_city(silver_df)
        .filter(col("pm25") >= 0)
        .groupBy("city", floor_time("recorded_at", HOUR).alias("hour_start"))
        .agg(avg("pm25").alias("pm25"))
    )
    window_24h = Window.partitionBy("city").orderBy("hour").rangeBetween(-23, 0)
    rolling_df = hourly_df.withColumn("hour", slot("hour_start", HOUR)).select(
        "city",
        "hour_start",
        F.count("*").over(window_24h).cast("int").alias("hours_present"),
        avg("pm25").over(window_24h).alias("pm25_24h"),
    )
    # Round so that floating-point error cannot push a mean on an AQI breakpoint into a gap between bands.
    return classify(
        rolling_df.withColumn("level", F.round("pm25_24h", 6)), "level"
    ).drop("level")


def compute_hour_of_day_profile(
    silver_df: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each city's mean and exact median AQI by local hour of day.

    The median uses value frequencies, which stay bounded as AQI has only 50,001 possible values.
    """
    reading_count = col("readings")
    return (
        filter_valid_aqi(filter_non_null_city(silver_df))
        .groupBy(
            "city", hour_of("recorded_at", time_zone).alias("local_hour"), "aqi_value"
        )
        .agg(F.count("*").alias("readings"))
        .groupBy("city", "local_hour")
        .agg(
            F.sum(reading_count).alias("reading_count"),
            (
                F.sum(aqi.aqi_hundredths() * reading_count)
                / (F.sum(reading_count) * 100)
            ).alias("avg_aqi"),
            percentile("aqi_value", 0.5, reading_count).alias("median_aqi"),
        )
    )


def find_critical_episodes(silver_df: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive hours in which most valid AQI readings were critical."""
    critical_hours_df = (
        filter_valid_aqi(filter_non_null_city(silver_df))
        .groupBy("city", floor_time("recorded_at", HOUR).alias("started_at"))
        .agg(
            F.count("*").alias("readings"),
            count_if(col("health_risk") == aqi.CRITICAL).alias("critical"),
            F.max("aqi_value").alias("peak"),
        )
        .filter(col("critical") * 2 > col("readings"))
        .withColumn("ended_at", shifted("started_at", HOUR))
    )
    agg_exprs = [
        F.count("*").cast("int").alias("hours"),
        F.sum("readings").alias("reading_count"),
        F.max("peak").alias("peak_aqi"),
    ]
    return merge_intervals(
        critical_hours_df, "city", "started_at", "ended_at", timedelta(0), agg_exprs
    )


def build_gap_filled_trend(
    silver_df: DataFrame,
    bucket_size: timedelta = TREND_BUCKET,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Resample AQI per city to regular buckets, linearly interpolating gaps up to ``max_gap``."""
    city_window = Window.partitionBy("city").orderBy("time_bucket")
    buckets_to_next = elapsed_time(
        "time_bucket", lead("time_bucket").over(city_window), bucket_size
    )
    observed_df = compute_aqi_trend(
        filter_valid_aqi(silver_df), bucket_size
    ).withColumns(
        {
            "steps": when(
                buckets_to_next <= max_gap / bucket_size, buckets_to_next.cast("int")
            ).otherwise(1),
            "rise": zeroifnull(lead("aqi_value").over(city_window) - col("aqi_value")),
        }
    )
    step = col("step")
    return observed_df.withColumn(
        "step", explode(sequence(lit(0), col("steps") - 1))
    ).select(
        "city",
        shifted("time_bucket", bucket_size, step).alias("time_bucket"),
        (col("aqi_value") + col("rise") * step / col("steps")).alias("aqi_value"),
        (step > 0).alias("filled"),
    )


def count_limit_exceedances(
    silver_df: DataFrame,
    limits: Mapping[str, float] = DAILY_LIMITS,
    time_zone: str = LOCAL_ZONE,
    complete_hours: int = MIN_HOURS_PER_DAY,
) -> DataFrame:
    """Count the local days on which each city's mean PM2.5 exceeded each limit.

    The daily mean is the average of the hourly means. All measured days and all cities are included.
    Days with fewer than ``complete_hours`` measured hours are also counted separately as incomplete.
    """
    daily_df = (
        filter_non_null_city(silver_df)
        .groupBy(
            "city",
            date_of("recorded_at", time_zone).alias("day"),
            hour_of("recorded_at", time_zone),
        )
        .agg(avg(when(col("pm25") >= 0, col("pm25"))).alias("pm25"))
        .groupBy("city", "day")
        .agg(F.round(avg("pm25"), 6).alias("pm25"), F.count("pm25").alias("hours"))
    )
    limits_map = create_map(*[lit(part) for item in limits.items() for part in item])
    exceeds_limit = col("pm25") > col("daily_limit")
    is_incomplete = col("hours").between(1, complete_hours - 1)
    return (
        daily_df.select("*", explode(limits_map).alias("standard", "daily_limit"))
        .groupBy("city", "standard", "daily_limit")
        .agg(
            F.count("pm25").alias("days_measured"),
            count_if(exceeds_limit).alias("days_over"),
            F.max(when(exceeds_limit, col("day"))).alias("last_day_over"),
            count_if(is_incomplete).alias("incomplete_days"),
            count_if(is_incomplete & exceeds_limit).alias("incomplete_days_over"),
        )
    )


def compute_co2_correlation(silver_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and regression slope of CO2 on PM2.5 for each city."""
    pairs_df = filter_non_null_city(silver_df).filter(
        col("co2_ppm").isNotNull() & (col("pm25") >= 0)
    )
    both_vary = (F.min("pm25") < F.max("pm25")) & (F.min("co2_ppm") < F.max("co2_ppm"))
    covariance = when(both_vary, covar_pop("pm25", "co2_ppm"))
    stddev_product = stddev_pop("pm25") * stddev_pop("co2_ppm")
    return pairs_df.groupBy("city").agg(
        F.count("*").alias("pair_count"),
        try_divide(covariance, stddev_product).alias("correlation"),
        try_divide(covariance, var_pop("pm25")).alias("co2_per_pm25"),
    )
