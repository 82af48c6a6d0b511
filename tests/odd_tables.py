"""Build a small synthetic dataset of edge cases.

It covers cities on both sides of the antimeridian, at a pole and at identical coordinates; data
skew, with one city holding a third of the rows; late-arriving, duplicate and unloadable runs; and
intentionally malformed responses.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from galewatch import schemas
from tests.rows import make_arrow_table

SCHEMAS = {
    "city_list": schemas.CITY_LIST,
    "city_files": schemas.BINARY_FILES,
    "api_replies": schemas.REPLIES,
    "bronze_records": schemas.BRONZE,
    "bronze_files": schemas.TEXT_FILES,
    "silver_forecasts": schemas.SILVER_RUNS,
    "silver_files": schemas.TEXT_FILES,
    "dim_cities": schemas.CITIES,
    "fact_weather_forecasts": schemas.FACTS,
    "dashboard_selections": schemas.SELECTIONS,
}

PLACES = {
    "Hub": (10.0, 10.0),
    "hub ": (10.0, 10.0),
    "HÜB": (10.0, 10.0),
    "Écho": (10.11, 10.02),
    "Écho": (10.23, 10.13),
    'Pont, dit "le Vieux"': (10.37, 10.29),
    "#Two\nlines": (10.52, 10.41),
    "Back\\slash}": (10.9, 10.4),
    "Νήσος": (-16.5, 179.95),
    "ΝΗΣΟΣ 2": (-16.52, -179.97),
    "Dateline": (-16.61, -179.8),
    "Pole A": (89.95, 0.0),
    "Pole B": (89.93, 180.0),
    "Nowhere": (None, None),
    "Half": (10.0, None),
    "🌧" * 100: (45.0, 5.0),
}
NEW_PLACES = {"Newtown": (1.2345675, 2.0), " Newtown": (None, 3.0), "NaN": (4.0, 4.0)}

EDGE_VALUES = {
    "temperature_max": [
        0.0,
        1.9,
        2.0,
        -0.05,
        24.95,
        29.99,
        30.0,
        35.0,
        40.0,
        40.04,
        21.3,
    ],
    "temperature_min": [0.0, -12.25, 15.0, 41.0],
    "precipitation_sum": [0.0, 0.1, 4.96, 5.0, 10.0, 24.96, 25.0, 60.0],
    "precipitation_probability_max": [0.0, 9.99, 55.9, 90.0, 100.0, 100.5, -0.5],
    "wind_speed_max": [0.0, 29.9, 30.0, 50.0, 50.01],
    "wind_gusts_max": [0.0, 44.99, 45.0, 70.0, 501.0],
}
INVALID_ROW_OVERRIDES = [
    {"city": None},
    {"city": ""},
    {"city": "x" * 101},
    {"date": None},
    {"weather_code": None},
    {"temperature_max": 999.95},
    {"temperature_max": math.nan},
    {"precipitation_sum": math.inf},
    {"wind_speed_max": -9999.95},
    {"precipitation_probability_max": 2.0**31},
    {"latitude": 1000.0},
    {"longtitude": math.nan},
]
MALFORMED_VALUES = [
    None,
    "12.5",
    "-3",
    "",
    "NaN",
    "12f",
    "3,5",
    "0x10",
    True,
    [1],
    {"a": 1},
]
MALFORMED_RESPONSES = [
    None,
    "",
    "null",
    "[1]",
    "{}",
    '{"daily": null}',
    '{"daily": {}}',
    '{"daily": [1]}',
    '{"daily": {"time": "2024-06-03"}}',
    '{"daily": {"time": [], "Time": 1}}',
    '{"data": {"daily": {"time": ["2024-06-03"]}}}',
    '{"daily": {"time": ["2024-06-03"]}, "hourly": [1,',
    '{"daily": {"time": ["2024-06-03"]}} and more',
    '{"daily": {"time": ["2024-06-03"], "weather_code": [oops]}}',
    "{'daily': {'time': ['2024-06-03']}}",
    "<html>busy</html>",
]

# Listed in arrival order: the third run is late and has older forecasts than the second.
RUN_DAYS = [3, 5, 4, 6, 7, 8, 11, 12]
BAD_RUN = 4


def build_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for each table, keyed by table name."""
    rng = random.Random(7)
    return {
        "city_list": _build_city_list(rng),
        "api_replies": _build_replies(rng),
        "bronze_records": _build_bronze(rng),
        "silver_forecasts": _build_silver(rng),
        "dim_cities": [
            {"city_id": 3 * n + 1, "city_name": name, "lat": lat, "lng": lng}
            for n, (name, (lat, lng)) in enumerate(
                [*PLACES.items(), ("Unforecast", (10.1, 10.1))]
            )
        ],
        "fact_weather_forecasts": _build_facts(rng),
        "dashboard_selections": _build_selections(),
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to Parquet in shuffled row order. Omitted tables are written empty.

    Parquet statistics are disabled because they ignore NaN, so DuckDB would assume there is none.
    """
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        shuffled = random.Random(1).sample(rows, len(rows))
        path = folder / f"{name}.parquet"
        pq.write_table(make_arrow_table(schema, shuffled), path, write_statistics=False)
    return str(folder)


def _with_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: 2 * n + 1} | row for n, row in enumerate(rows)]


def _build_city_list(rng: random.Random) -> list[dict]:
    cities = [*list(PLACES.items())[:-2], *NEW_PLACES.items()]
    cities += [("Hub", (10.0, 10.0)), ("Hub", (10.11, 10.02)), (None, (7.0, 7.0))]
    rows = [
        {
            "city": name,
            "lat": lat,
            "lng": lng,
            "country": rng.choice(["Nord", "Nord", "Sud", "all", None]),
            "admin_name": rng.choice(["Centre", " Côte ", "all", "", None]),
            "population": rng.choice([0, 1200, 3_000_000_000, None]),
        }
        for name, (lat, lng) in cities
    ]
    return _with_ids("src_pos", rows)


def _response(rng: random.Random, start_date: date) -> str:
    num_days = rng.randint(1, 4)
    daily = {"time": [str(start_date + timedelta(days=n)) for n in range(num_days)]}
    for column, edge_values in EDGE_VALUES.items():
        length = rng.choice([num_days, num_days, num_days, num_days - 1, num_days + 2])
        elements = [
            rng.choice(edge_values if rng.random() < 0.75 else MALFORMED_VALUES)
            for _ in range(length)
        ]
        field = (
            schemas.DAILY_LISTS[column] if rng.random() < 0.95 else f"renamed_{column}"
        )
        daily[field] = (
            elements if rng.random() < 0.9 else rng.choice([None, 5, "", {"a": [1]}])
        )
    daily["weather_code"] = [
        rng.choice([0, 3.0, "61", "95.0"]) for _ in range(num_days)
    ]
    payload = {"unit": "°C", "daily": daily}
    return json.dumps(payload, ensure_ascii=False, indent=rng.choice([None, None, 2]))


def _build_replies(rng: random.Random) -> list[dict]:
    """Build API replies whose timestamps span midnight and the Europe/Paris DST gap."""
    received_at = datetime(2024, 3, 30, 23, 40)
    rows = []
    for round_index in range(5):
        for lat, lng in [*PLACES.values(), *NEW_PLACES.values()][2:]:
            if rng.random() < 0.3:
                continue
            received_at += timedelta(
                seconds=rng.choice([0, 0.5, 15, 30, 60, 60.000001])
            )
            status = rng.choice(
                [200, 200, 200, 302, 404, 429, 429, 500, 501, 503, None]
            )
            parseable_body = _response(rng, date(2024, 6, 7))
            body = (
                parseable_body
                if rng.random() < 0.8
                else rng.choice(MALFORMED_RESPONSES)
            )
            metadata = {"lat": lat, "lng": lng, "received_at": received_at}
            rows.append(
                metadata
                | {"elapsed_ms": rng.randint(1, 900), "status": status, "body": body}
            )
        received_at += timedelta(hours=2 * (round_index == 3))
    rows_with_ids = _with_ids("reply_id", rows)
    return rows_with_ids + rng.choices(rows_with_ids, k=25)


def _generate_fetches(rng: random.Random):
    """Each run's fetches as (run_id, city, lat, lng, time)."""
    places = PLACES | NEW_PLACES
    for run_id, day_of_june in enumerate(RUN_DAYS, start=1):
        names = [name for name in places if rng.random() < 0.8] + ["Hub"] * 8
        for name in rng.sample(names, len(names)):
            lat, lng = (
                places[name]
                if rng.random() < 0.8
                else rng.choice(list(places.values()))
            )
            hour = rng.choice([5, 12, 12, 23])
            microsecond = rng.choice([0, 0, 1])
            yield run_id, name, lat, lng, datetime(
                2024, 6, day_of_june, hour, 0, 0, microsecond
            )


def _build_bronze(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "city": name,
            "lat": lat,
            "lng": lng,
            "raw_response": _response(rng, extracted_at.date()),
            "extracted_at": extracted_at.isoformat(),
        }
        for run_id, name, lat, lng, extracted_at in _generate_fetches(rng)
    ]
    rows += [
        rows[0] | {"run_id": 2, "raw_response": response}
        for response in MALFORMED_RESPONSES
    ]
    rows += [row | {"run_id": 8} for row in rng.choices(rows, k=20)]
    bad_dates = '{"daily": {"time": ["2024-06-31", "2024-6-3", "2024-06-03x", null, "2024-06-03"]}}'
    rows += [
        rows[1] | {"run_id": BAD_RUN, "city": None},
        rows[1] | {"run_id": BAD_RUN, "city": None},
        rows[2] | {"run_id": 5, "raw_response": bad_dates},
        rows[3] | {"run_id": 6, "extracted_at": "2024-06-08T25:00:00"},
        rows[4] | {"run_id": 7, "extracted_at": "yesterday", "raw_response": "{}"},
    ]
    return _with_ids("record_id", rows)


def _build_silver(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "city": name,
            "latitude": lat,
            "longtitude": lng,
            "date": extracted_at.date() + timedelta(days=lead_days),
            **{
                column: rng.choice(edge_values)
                for column, edge_values in EDGE_VALUES.items()
            },
            "weather_code": rng.choice([0, 3, 61]),
            "extracted_at": extracted_at,
        }
        for run_id, name, lat, lng, extracted_at in _generate_fetches(rng)
        for lead_days in range(rng.choice([-1, 0, 0]), 4)
    ]
    rows += [
        rng.choice(rows) | {"run_id": BAD_RUN} | override
        for override in INVALID_ROW_OVERRIDES
    ]
    rows.append(rows[0] | {"extracted_at": datetime(2024, 3, 31, 2, 30)})
    return _with_ids("seq", rows)


def _build_facts(rng: random.Random) -> list[dict]:
    choices = {
        "temp_max": [None, 0, -3.5, 45, *[20, 20.1, 20.3] * 15],
        "temp_min": [None, 10, 10, 21],
        "precipitation_sum": [None, 0, 5, 9.9, 25, 31.5],
        "precipitation_probability_max": [None, 0, 55],
        "wind_speed_max": [None, 10, 50, 50.1],
        "wind_gusts_max": [None, 20, 45, 70],
        "weather_code": [None, 3],
        "risk_score": [None, 0, 7.5, 22.25, 35, 50, 85, 85],
        "risk_level": [
            None,
            "faible",
            "faible",
            "faible",
            "modere",
            "eleve",
            "critique",
            "Faible",
        ],
        "updated_at": [
            None,
            datetime(2024, 3, 31, 2, 30, 0, 123456),
            datetime(2024, 6, 15),
        ],
    }
    dates = [date(2024, 4, 28) + timedelta(days=n) for n in range(42) if n != 9]
    city_ids = [3 * n + 1 for n in range(len(PLACES))] + [None, None, -5]
    rows = [
        {"city_id": city_id, "forecast_date": forecast_date}
        | {column: rng.choice(options) for column, options in choices.items()}
        for city_id in city_ids
        for forecast_date in dates
        if rng.random() < 0.85
    ]
    return _with_ids("id", rng.sample(rows, len(rows)))


def _build_selections() -> list[dict]:
    may, june = date(2024, 5, 20), date(2024, 6, 2)
    rows = [
        {},
        {"cities": [], "risk_levels": [], "start_date": june},
        {"cities": ["Hub", "Hub", "Écho", None, "hub"], "end_date": may},
        {"cities": [None]},
        {"risk_levels": [None]},
        {
            "risk_levels": ["eleve", "eleve", "Faible", None],
            "start_date": may,
            "end_date": june,
        },
        {"start_date": june, "end_date": may},
        {"start_date": date(2024, 5, 21), "end_date": may},
        {"start_date": date(1, 1, 1), "end_date": date(9999, 12, 31)},
        {"start_date": date(2030, 1, 1), "end_date": date(2031, 1, 1)},
        {
            "cities": ["Nowhere"],
            "risk_levels": ["faible"],
            "start_date": may,
            "end_date": june,
        },
    ]
    return _with_ids("selection_id", rows)
