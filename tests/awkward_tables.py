"""Small synthetic input tables with low cardinality, to produce ties, duplicates and edge cases."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from skyledger.schemas import INPUT_SCHEMAS
from tests.helpers import INF, NAN, make_arrow_table, day, listed

IDS = [-(2**63), -1, 0, 7, 7, 7, 7, 7, 7, *range(8, 20), 2**63 - 1]
DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 3, 10),
    *map(day, range(-2, 4)),
    day(0),
]
NAMES = [
    None,
    "",
    " padded ",
    'a, "quoted" \\ name',
    "two\nlines",
    "two\r\nlines\r",
    "🌠" * 256,
    "(A 1)",
    "3 (A 1)  ",
    "(a 1)",
    "(B 2)\n",
    "(inner) (B 2)",
    "((B 2))",
    "()",
]
DIAMETERS = [0.0, 0.5, 1.0, 1.0, 2.5, 2.5, 2.5]
VELOCITIES = [0.0, -3.0, 5.0, 5.00001, 5.000011, 12.5, 12500.0]
DISTANCES = [
    -1.0,
    0.0,
    4999999.999999999,
    5e6,
    25e6,
    25e6 + 10,
    25e6 + 20.5,
    3e7,
    5e7,
    9e7,
]
INVALID_MEASURES = [None, NAN, INF, -INF]

# Timestamps around New York's DST gap, its DST overlap and the default cutoff.
TIMES = [
    start + timedelta(minutes=minutes, microseconds=micros)
    for start in (
        datetime(2024, 3, 10, 1, 30),
        datetime(2023, 11, 5, 1),
        datetime(2024, 3, 31, 23),
    )
    for minutes, micros in ((0, 0), (30, 0), (60, 0), (90, 1), (150, 1), (211, 0))
]
TEXTS = [
    None,
    "",
    "a",
    "A",
    " a",
    "a  b",
    "A B",
    "a\tb",
    "É",
    "é",
    "b",
    "b",
    "b",
    "\uffee",
    "🌠",
]


def write_parquet(path, name, rows):
    pq.write_table(make_arrow_table(name, rows), path)


def write_tables(folder, tables):
    for name in INPUT_SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    choice = rng.choice

    def generate_measures():
        pools = (DIAMETERS, DIAMETERS, VELOCITIES, DISTANCES)
        return [
            choice(INVALID_MEASURES if rng.random() < 0.1 else pool) for pool in pools
        ]

    versions = [
        (choice(NAMES), choice([True, False, None]), *generate_measures())
        for _ in range(60)
    ]

    def generate_batch(batch_id):
        loaded_at = choice(TIMES)
        inject_errors = rng.random() < 0.15
        for row_no in range(rng.randrange(1, 25)):
            asteroid_id, approach_date = (
                (7, day(0)) if rng.random() < 0.35 else (choice(IDS), choice(DATES))
            )
            row = [
                batch_id,
                row_no,
                loaded_at,
                asteroid_id,
                *choice(choice([versions[:2], versions])),
                approach_date,
            ]
            if inject_errors and rng.random() < 0.3:
                column_index, invalid_value = choice(
                    [(3, None), (10, None), (4, "n" * 256 + " ")]
                )
                row[column_index] = invalid_value
            yield from [tuple(row)] * choice([1, 1, 1, 2, 5])

    def generate_feed_object():
        name = "n" * 257 if rng.random() < 0.01 else choice(NAMES)
        asteroid_id = (
            choice(["x", None])
            if rng.random() < 0.01
            else choice([int, str])(choice(IDS))
        )
        velocity = choice([float, str])(choice(VELOCITIES))
        distance = str(choice([*DISTANCES, "NaN"]))
        max_diameter = choice([*DIAMETERS, "NaN"])
        return listed(
            asteroid_id,
            name,
            choice([True, False, None]),
            0.1,
            max_diameter,
            velocity,
            distance,
            x=[{"y": None}],
        )

    def generate_date_map_json():
        objects_by_date = {
            f"{approach_date.year}-{approach_date.month}-{approach_date.day}": [
                generate_feed_object() for _ in range(rng.randrange(5))
            ]
            for approach_date in rng.sample(DATES, rng.randrange(5))
        }
        return json.dumps(objects_by_date, indent=choice([None, 1]))

    def maybe_corrupt(text):
        if rng.random() > 0.15:
            return text
        return choice(
            [None, "", text[:-1], text + "}", "[]", text.replace("2024-", "24/")]
        )

    def generate_response(response_id):
        window_offsets = choice(
            [(-1, 2), (-1, 2), (-2, 1), (0, 0), (2, -1), (-130, 15)]
        )
        payload = maybe_corrupt(f'{{"near_earth_objects": {generate_date_map_json()}}}')
        return (
            response_id,
            choice(TIMES),
            *map(day, window_offsets),
            choice([200, 200, 503, None]),
            payload,
        )

    request_dates = [None, date(1970, 1, 1), date(2200, 1, 1), *DATES]
    return {
        "asteroids": [
            (asteroid_id, *choice(versions), approach_date)
            for asteroid_id in sorted(set(IDS))
            for approach_date in sorted(set(DATES))
            if rng.random() < 0.7
        ],
        "approach_loads": [
            row for batch_id in range(50) for row in generate_batch(batch_id)
        ],
        "feed_responses": [
            generate_response(response_id) for response_id in range(120)
        ],
        "snapshot_files": [
            (file_id, choice(TIMES), maybe_corrupt(generate_date_map_json()))
            for file_id in range(40)
        ],
        "export_files": [(0, TIMES[0], None), (1, TIMES[0], "1,a,,,,,,2024-01-01\n2,")],
        "range_requests": [
            (
                request_id,
                choice(request_dates),
                choice(request_dates),
                choice(DISTANCES + INVALID_MEASURES),
                choice(DISTANCES + INVALID_MEASURES),
            )
            for request_id in range(600)
        ],
        "resorts": [(choice(TEXTS), choice(TEXTS[:5])) for _ in range(90)]
        + [(None, "unnamed")],
        "price_paid": [
            (
                rng.randrange(100),
                choice(
                    [
                        None,
                        *(date(year, 1, 1) for year in (2018, 2020, 2021, 2022, 2023)),
                    ]
                ),
                choice([None, 0, 0, 1, 7, 100, 2**40]),
                choice(["flat", "flat", "terraced", "Flat", "other", None]),
                choice([True, False, None]),
                choice(TEXTS),
                choice(TEXTS[:4]),
            )
            for _ in range(400)
        ]
        + [
            (1, None, None, "flat", None, "no prices", None),
            (1, day(0), 0, "flat", None, "0", ""),
        ],
        "area_codes": [
            (choice(TEXTS[:-1]), choice([None, "X", "X", "X", "Y"])) for _ in range(30)
        ]
        + [("no prices", "N"), ("0", "Z")],
    }
