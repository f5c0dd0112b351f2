"""Generate a small synthetic sensor network with a wide range of data quality issues."""

from __future__ import annotations

import random

from airshed.sources.landing import (
    DEVICES,
    LATEST,
    LOCATIONS,
    MEASUREMENTS,
    SENSORS,
    STATIONS,
)
from tests.rows import (
    INF,
    NAN,
    LandingZoneFixture,
    at,
    make_device_reading,
    make_latest_measurement,
    make_location,
    make_measurement,
    make_response,
    make_sensor,
    station,
)

CITIES = [
    "Lahore",
    "Lahore",
    "Karachi",
    " lahore",
    "LAHORE",
    "Ébène",
    "ébène",
    "Unknown City",
    " ",
]
EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    -999.0,
    0.0,
    12.0,
    12.05,
    250.5,
    500.4,
    500.5,
    1e6,
]
EDGE_CASE_COORDINATES = [
    (None, 74.3),
    (0.0, 0.0),
    (999.0, 999.0),
    (NAN, 1.0),
    (INF, 1.0),
    (-33.9, -70.6),
]


def write_edge_case_feeds(landing_zone: LandingZoneFixture, seed: int = 7) -> None:
    """Populate all six feeds, skewed so device 0 and station 0 have about a third of their feeds' rows."""
    rng = random.Random(seed)

    def maybe_replace(default, edge_cases, probability=0.08):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def generate_coordinates(entity_id):
        coordinates = (31.5 + 0.003 * entity_id**1.5, 74.3 + rng.gauss(0, 2e-4))
        return dict(
            zip(
                ("latitude", "longitude"),
                maybe_replace(coordinates, EDGE_CASE_COORDINATES),
            )
        )

    def generate_reading():
        entity_id = max(0, rng.randrange(-5, 14))
        minutes = -10 * int(abs(rng.gauss(0, 120)))
        delay = maybe_replace(0, [-1501, -1500, -30, 200, 1500, 1501, 6000], 0.15)
        concentration = (
            77.7
            if entity_id == 3
            else round(rng.lognormvariate(5.4 - entity_id / 5, 0.6), 2)
        )
        recorded_at = at(minutes=minutes, seconds=maybe_replace(0, [-1, 1, 301.5], 0.3))
        recorded_at = maybe_replace(
            recorded_at, [None, at(days=-8000), at(days=-20_000)], 0.02
        )
        return (
            entity_id,
            recorded_at,
            maybe_replace(concentration, EDGE_CASE_VALUES),
            at(minutes=minutes + delay),
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    devices, stations = [], []
    for _ in range(1500):
        entity_id, recorded_at, value, ingested_at = generate_reading()
        city = maybe_replace(CITIES[entity_id % len(CITIES)], [None, ""], 0.03)
        co2 = maybe_replace(rng.gauss(600, 80), [None, NAN], 0.3)
        fields = {
            "device_id": entity_id,
            "city": city,
            "co2_ppm": co2,
            **generate_coordinates(entity_id),
        }
        devices.append(
            make_device_reading(recorded_at, value, received_at=ingested_at, **fields)
        )

        entity_id, recorded_at, value, ingested_at = generate_reading()
        fields = {
            "location_id": entity_id,
            "city": CITIES[entity_id % len(CITIES)],
            "station_name": maybe_replace("Mill Gate", [None, "", "Old Gate"]),
            "pollutant_type": maybe_replace("pm25", ["pm10", "pm10", "PM25"], 0.4),
            "unit": maybe_replace("ug/m3", [None, ""]),
        }
        stations.append(
            station(
                recorded_at,
                value,
                loaded_at=ingested_at,
                **fields,
                **generate_coordinates(entity_id),
            )
        )
    devices += [{**row, "received_at": at()} for row in rng.sample(devices, 100)]
    stations += [{**row, "loaded_at": at()} for row in rng.sample(stations, 100)]
    landing_zone.land(DEVICES, add_duplicates(devices))
    landing_zone.land(STATIONS, add_duplicates(stations))

    def generate_responses(resource_ids, generate_results):
        return add_duplicates(
            [
                make_response(
                    resource_id,
                    maybe_replace(
                        generate_results(resource_id), [None, "{}", '{"results": [', []]
                    ),
                    fetched_at=at(hours=hours),
                    status_code=maybe_replace(200, [None, 500]),
                )
                for hours in (0, 8, 8, 16, 30)
                for resource_id in resource_ids
            ]
        )

    def generate_timestamp():
        timestamp = at(minutes=-15 * rng.randrange(-20, 80))
        return maybe_replace(timestamp, [None, "", "2024-01-30T20:00:00"])

    def generate_value():
        return maybe_replace(rng.randrange(300), [None, "n/a", "7", -1.5])

    def generate_locations(_):
        return [
            make_location(
                maybe_replace(location_id, [None]),
                maybe_replace(31.5 + 0.003 * location_id**1.5, [None, 999]),
                name=maybe_replace("Mill Gate", [None, 'Old "Gate"\n']),
                locality=maybe_replace(CITIES[location_id % len(CITIES)], [None, ""]),
            )
            for location_id in range(12)
        ]

    def generate_sensors(entity_id):
        return [
            make_sensor(entity_id, maybe_replace("pm25", ["pm10", "o3"], 0.4)),
            make_sensor(0),
            {"id": 99},
        ]

    def generate_latest_measurements(_):
        return [
            make_latest_measurement(generate_timestamp(), generate_value(), name)
            for name in ("pm25", "pm10", "no2")
        ]

    def generate_measurements(_):
        return [
            make_measurement(generate_timestamp(), generate_value())
            for _ in range(rng.choice([5, 90]))
        ]

    landing_zone.land(LOCATIONS, generate_responses([1, 2], generate_locations))
    landing_zone.land(SENSORS, generate_responses(range(14), generate_sensors))
    landing_zone.land(
        LATEST, generate_responses(range(14), generate_latest_measurements)
    )
    landing_zone.land(
        MEASUREMENTS, generate_responses(range(16), generate_measurements)
    )
