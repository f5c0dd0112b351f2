"""Test physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from airshed.operators.joins import lookup_join
from airshed.plans import build
from airshed.queries import ingest_steps, inputs, monitors, reports, views
from airshed.queries.catalog import QUERIES
from airshed.session import session_settings
from airshed.sources.landing import MEASUREMENTS, Landing
from tests.rows import NOW

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JVM_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (views.__name__, monitors.__name__, reports.__name__)
    and name != "pm25_spikes"
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield explain


@pytest.mark.parametrize(
    "name", [*JVM_ONLY_QUERIES, "bronze_records", "forecast_linear"]
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, odd_dir, plan_of, name
):
    with session_settings(spark, NO_BROADCASTS):
        plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize("name", ["city_series", "forecast_linear"])
def test_time_and_city_filters_are_pushed_down_to_both_scans(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir, city="Lahore"))
    scans = re.findall(r"PushedFilters: \[(.*?recorded_at.*?)\]", plan)
    assert len(scans) == 2
    assert all(
        "GreaterThanOrEqual(recorded_at" in s and "EqualTo(city,Lahore)" in s
        for s in scans
    )


def test_warehouse_views_prune_partitions_and_columns(
    spark, odd_dir, warehouse, plan_of
):
    build.build_silver(inputs.bronze(spark, odd_dir), None, warehouse)
    trend = views.aqi_trend_10min(spark, warehouse.root, NOW)
    assert (
        min(re.findall(r"reading_date=([\d-]+)", " ".join(trend.inputFiles())))
        == "2024-01-30"
    )
    assert "struct<city:string,recorded_at:timestamp,aqi_value:double>" in plan_of(
        trend
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("classify_readings", 0),
        ("map_markers", 1),
        ("alert_feed", 1),
        ("critical_city_days", 2),
    ],
)
def test_number_of_shuffles(spark, odd_dir, plan_of, name, shuffles):
    assert plan_of(QUERIES[name](spark, odd_dir)).count("Exchange") == shuffles


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(views.alert_feed(spark, odd_dir))
    plan = plan_of(monitors.worst_stations_per_city(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_each_response_body_is_parsed_once(spark, odd_dir, plan_of):
    assert (
        plan_of(ingest_steps.join_history_sensors(spark, odd_dir)).count("parseJson")
        == 3
    )


def test_arrival_time_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    plan = plan_of(Landing(spark, odd_dir).read(MEASUREMENTS, arrived_from=NOW))
    assert "GreaterThanOrEqual(fetched_at" in plan


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    filler = sha1(col("id").cast("string")).alias("filler")
    df = spark.range(60_000, numPartitions=6).select(key, filler)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, NO_BROADCASTS | small_partition_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        aggregated_df = joined_df.groupBy("key").agg(F.max("filler"), F.sum("count"))
        assert len(aggregated_df.collect()) == 40_001
        assert "skew=true" in plan_of(aggregated_df)
