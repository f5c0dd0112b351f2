"""Test reports against small hand-computed cases and check the row order of sorted queries."""

from __future__ import annotations

import random
from datetime import date

import pytest

from airshed.operators import cities, responses, stations
from airshed.queries import view_parts
from airshed.schemas import BRONZE, STATION_RESPONSE
from airshed.sources.landing import DEVICES
from tests.rows import (
    NAN,
    NOW,
    at,
    make_device_reading,
    collect_dicts,
    make_df,
    make_response,
    build_silver,
    station,
    collect_sorted_tuples,
)

TODAY = date(2024, 1, 31)
YESTERDAY = date(2024, 1, 30)
MONDAY = date(2024, 1, 29)

# PM2.5 breakpoint concentrations, keyed by the AQI value they map to.
PM25 = {0: 0.0, 50: 12.0, 100: 35.4, 200: 150.4, 500: 500.4}


def make_readings_df(spark, aqi_by_minute, **fields):
    rows = [
        make_device_reading(at(minutes=m), PM25[aqi], **fields)
        for m, aqi in aqi_by_minute.items()
    ]
    return build_silver(spark, rows)


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (view_parts.silver_newest_first, ["recorded_at"], True),
        (view_parts.gold_newest_first, ["report_date"], True),
        (view_parts.distinct_cities, ["last_seen"], True),
        (view_parts.city_chronological, ["city", "ds"], False),
    ],
)
def test_sorted_queries_return_rows_in_order(spark, inbox, query, columns, descending):
    hours = random.Random(0).sample(range(-5, 200), 60)
    inbox.land(
        DEVICES,
        [
            make_device_reading(at(hours=hour), city=f"town {hour % 12}")
            for hour in hours
        ],
    )
    keys = [
        [row[name] for name in columns]
        for row in collect_dicts(query(spark, inbox.folder))
    ]
    assert len(keys) > 10 and keys == sorted(keys, reverse=descending)


def test_exceedances_include_every_city_and_count_incomplete_days(spark):
    rows = [make_device_reading(at(hours=-24 + hour), 15.0) for hour in range(3)]
    rows += [make_device_reading(at(minutes=minute), 10.0) for minute in range(5)] + [
        make_device_reading(at(hours=1), 22.0)
    ]
    rows += [
        make_device_reading(at(hours=19), 16.0, city="brief"),
        make_device_reading(NOW, -999.0, city="broken"),
    ]
    report = cities.count_limit_exceedances(
        build_silver(spark, rows), {"goal": 15.0}, complete_hours=3
    )
    assert collect_sorted_tuples(report.drop("standard", "daily_limit")) == [
        ("Lahore", 2, 1, TODAY, 1, 1),
        ("brief", 1, 1, date(2024, 2, 1), 1, 1),
        ("broken", 0, 0, None, 0, 0),
    ]


def test_only_requests_whose_last_attempt_failed_are_listed(spark):
    def make_attempt(subject_id, hour, body, status=200):
        return make_response(
            subject_id, body, fetched_at=at(hours=hour), status_code=status
        )

    duplicate = make_attempt(2, 2, "{")
    rows = [
        make_attempt(1, 0, None, 500),
        make_attempt(1, 1, []),
        make_attempt(2, 0, [{}]),
        make_attempt(2, 1, "{}"),
    ]
    rows += [
        duplicate,
        duplicate,
        make_attempt(3, 0, None, None),
        make_attempt(4, 0, []),
        make_attempt(4, 0, "{"),
    ]
    assert collect_sorted_tuples(
        responses.find_failed_requests(
            {"latest": make_df(spark, rows, STATION_RESPONSE)}
        )
    ) == [
        ("latest", 2, "bad_json", at(hours=2), NOW, 2),
        ("latest", 3, "no_answer", NOW, None, 1),
    ]


def test_selects_most_frequent_spelling_and_breaks_ties_lexicographically(spark):
    names = [
        (name,)
        for name in ("lahore ", "lahore ", "Lahore", "multan", "Multan", " ", None)
    ]
    assert collect_sorted_tuples(
        cities.map_spelling_variants(make_df(spark, names, "city string"))
    ) == [
        (" ", None, 1),
        ("Lahore", "lahore ", 1),
        ("Multan", "Multan", 1),
        ("lahore ", "lahore ", 2),
        ("multan", "Multan", 1),
    ]


def test_unclassified_readings_and_risk_shares(spark):
    values = [None, -1.0, -999.0, 600.0, 12.05, 5.0, 40.0, 100.0, 300.0, 400.0]
    silver = build_silver(spark, [make_device_reading(pm25=pm25) for pm25 in values])
    assert collect_sorted_tuples(
        cities.summarise_unclassified_readings(silver).drop("city")
    ) == [
        ("above_scale", 1, 10.0),
        ("between_bands", 1, 10.0),
        ("missing", 1, 10.0),
        ("negative", 2, 20.0),
    ]
    assert collect_sorted_tuples(cities.compute_risk_shares(silver)) == [
        ("Lahore", TODAY, 1, 1, 1, 2, 5, 20.0)
    ]


def test_tied_cities_share_rank_and_previous_rank_is_null_after_missing_day(spark):
    rows = [("a", YESTERDAY, 10.0), ("b", YESTERDAY, 20.0), ("c", MONDAY, 90.0)]
    rows += [
        ("a", TODAY, 50.0),
        ("b", TODAY, 50.0),
        ("c", TODAY, 30.0),
        (None, TODAY, 99.0),
    ]
    gold = make_df(spark, rows, "city string, report_date date, avg_aqi double")
    assert [
        row[3:]
        for row in collect_sorted_tuples(cities.rank_cities_daily(gold))
        if row[1] == TODAY
    ] == [
        (1, 2, 30.0),
        (1, 1, 35.0),
        (3, None, 60.0),
    ]


def test_rollups_weight_by_reading_count_and_start_weeks_on_monday(spark):
    lahore_df = make_readings_df(spark, {0: 50, 1: 50, -3 * 1440: 200})
    rows = collect_sorted_tuples(
        cities.compute_rollups(
            lahore_df.union(make_readings_df(spark, {0: 500}, city=None))
        )
    )
    assert [row for row in rows if row[0] in ("city_week", "national_total")] == [
        ("city_week", None, MONDAY, 1, 0, 500.0, 500.0),
        ("city_week", "Lahore", date(2024, 1, 22), 1, 1, 200.0, 200.0),
        ("city_week", "Lahore", MONDAY, 2, 1, 50.0, 50.0),
        ("national_total", None, None, 4, 1, 200.0, 500.0),
    ]


def test_rolling_mean_weights_hours_equally_over_24h_window(spark):
    values = {0: 10.0, 30: 30.0, 23 * 60: 4.0, 24 * 60: 8.0}
    silver = build_silver(
        spark,
        [
            make_device_reading(at(minutes=minute), pm25)
            for minute, pm25 in values.items()
        ],
    )
    assert [
        row[2:5]
        for row in collect_sorted_tuples(cities.compute_rolling_24h_aqi(silver))
    ] == [
        (1, 20.0, 67.61),
        (2, 12.0, 50.0),
        (2, 6.0, 25.0),
    ]


def test_hour_of_day_profile_uses_local_time(spark):
    silver = make_readings_df(spark, {0: 50, 1: 50, 1440: 100, 2880: 500})
    assert collect_sorted_tuples(cities.compute_hour_of_day_profile(silver)) == [
        ("Lahore", 5, 4, 175.0, 75.0)
    ]


def test_episode_ends_at_hour_without_critical_majority(spark):
    silver = make_readings_df(
        spark, {0: 500, 60: 500, 61: 500, 62: 50, 120: 500, 121: 50, 180: 500}
    )
    assert collect_sorted_tuples(
        cities.find_critical_episodes(silver).drop("city")
    ) == [
        (NOW, at(hours=2), 2, 4, 500.0),
        (at(hours=3), at(hours=4), 1, 1, 500.0),
    ]


def test_only_short_gaps_are_interpolated(spark):
    trend = cities.build_gap_filled_trend(
        make_readings_df(spark, {0: 0, 40: 100, 110: 50})
    )
    assert collect_sorted_tuples(trend.drop("city")) == [
        *[(at(minutes=10 * step), 25.0 * step, 0 < step < 4) for step in range(5)],
        (at(minutes=110), 50.0, False),
    ]


def test_correlation_is_null_for_zero_variance(spark):
    rows = [
        make_device_reading(pm25=x, co2_ppm=y)
        for x, y in ((0.0, 400.0), (1.0, 420.0), (2.0, 410.0))
    ]
    rows += [
        make_device_reading(pm25=x, co2_ppm=400.0, city="flat")
        for x in (1.0, 2.0, -1.0)
    ]
    assert collect_sorted_tuples(
        cities.compute_co2_correlation(build_silver(spark, rows))
    ) == [
        ("Lahore", 3, pytest.approx(0.5), pytest.approx(5.0)),
        ("flat", 2, None, None),
    ]


def test_conflicts_resolve_to_latest_load_then_largest_value(spark):
    rows = [
        station(NOW, 90.0),
        *[station(NOW, v, loaded_at=at(days=1)) for v in (10.0, 20.0, NAN)],
    ]
    rows += [station(NOW, 80.0, pollutant_type="pm10")] * 2
    bronze = make_df(spark, rows, BRONZE)
    assert collect_sorted_tuples(stations.find_conflicts(bronze)) == [
        (1, "pm25", NOW, 3, 10.0, 90.0, 20.0)
    ]
    assert collect_sorted_tuples(stations.pair_pm25_pm10(bronze)) == [
        (1, NOW, 20.0, 80.0, 0.25)
    ]


def test_freshness_and_coverage(spark):
    rows = [station(at(hours=hour), 7.0) for hour in (-6, -7, -20)]
    rows += [
        station(at(hours=-6, seconds=-1), location_id=2),
        station(NOW, -1.0, location_id=3),
    ]
    bronze = make_df(spark, rows, BRONZE)
    assert collect_sorted_tuples(
        stations.compute_freshness(bronze, NOW), "location_id", "last_value", "status"
    ) == [
        (1, 7.0, "live"),
        (2, 20.0, "stale"),
        (3, None, "no_data"),
    ]
    assert collect_sorted_tuples(
        stations.compute_daily_coverage(bronze).filter("location_id = 1")
    ) == [
        (1, "pm25", YESTERDAY, 3, 12),
        (1, "pm25", TODAY, 0, 24),
    ]


def test_worst_station_ranking_breaks_ties_by_id(spark):
    values = [
        (4, 30.0),
        (3, 30.0),
        (2, 10.0),
        (2, 10.0),
        (2, 50.0),
        (1, 29.0),
        (5, 31.0),
    ]
    bronze = make_df(
        spark, [station(NOW, value, location_id=n) for n, value in values], BRONZE
    )
    assert [
        row[2:] for row in collect_sorted_tuples(stations.rank_worst_per_city(bronze))
    ] == [
        (1, 5, 31.0, 1),
        (2, 2, 30.0, 2),
        (3, 3, 30.0, 1),
    ]
