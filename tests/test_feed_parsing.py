"""Tests for parsing and validating feed documents. All malformed payloads are synthetic."""

import json
import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.functions.feed_json import extract_date_map_json
from skyledger.operators import feed
from skyledger.plans.feed.audits import validate_responses
from skyledger.plans.feed.extraction import (
    extract_close_approaches,
    flatten,
    compute_row_metrics,
)
from skyledger.plans.feed.inventory import build_field_inventory
from skyledger.schemas import DATE, ID, MEASURE_COLUMNS
from tests.helpers import (
    DAY,
    INF,
    assert_same_rows,
    body,
    day,
    listed,
    at_minute,
    response,
    table,
)

VALID_BODY = body({DAY: [listed()]})
OBJECT_JSON = json.dumps(listed())


def enveloped(date_map):
    return f'{{"near_earth_objects": {date_map}}}'


FAULT_CASES = [
    (VALID_BODY, {}),
    (f" \n{VALID_BODY}\r\n\t", {}),
    (body({}), {}),
    (body({"2024-4-1": [], "2024-04-01": []}), {}),
    (body({DAY: [listed(id=str(2**63 - 1), small="NaN", speed=0, km=-1e3)]}), {}),
    (body({DAY: [listed(name={"odd": 1}, flag="maybe")]}), {}),
    *(
        (payload, {"bad_json": 1})
        for payload in (
            None,
            "",
            " ",
            "<html></html>",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
        )
    ),
    *(
        (VALID_BODY + suffix, {"bad_json": 1})
        for suffix in (
            "x",
            "}",
            "]",
            "]}}",
            ",",
            VALID_BODY,
            f",{VALID_BODY}",
            ',"x":1',
            '],"x":[1',
        )
    ),
    (VALID_BODY.replace("0.1", "NaN"), {"bad_json": 1}),
    (VALID_BODY.replace("0.1", "00.1"), {"bad_json": 1}),
    (VALID_BODY.replace('"a"', '"a\tb"'), {"bad_json": 1}),
    *(
        (payload, {"no_envelope": 1})
        for payload in (
            "null",
            "1",
            "[]",
            f"[{VALID_BODY}]",
            json.dumps(VALID_BODY),
            '{"Near_Earth_Objects": {}}',
        )
    ),
    *(
        (enveloped(value), {"no_envelope": 1})
        for value in ("null", "[]", "[{}]", '"{}"', '""')
    ),
    (
        enveloped('{"2024-01-01": [], "2024-01-01": 1, "2024-01-01": []}'),
        {"repeated_date": 2},
    ),
    *(
        (body({key: None}), {"bad_date": 1})
        for key in (
            "2023-02-29",
            "24-01-01",
            "2024-01",
            "2024-01-01 ",
            "0000-01-01",
            "2024-1-1\n",
        )
    ),
    *(
        (body({DAY: value}), {"bad_list": 1})
        for value in (None, 1, "", "[]", " []", {}, listed())
    ),
    *(
        (body({DAY: [listed(id=value)]}), {"bad_id": 1})
        for value in (None, "", "7x", 7.5, True, 2**63, [7], " 7")
    ),
    (body({DAY: [None, 7, OBJECT_JSON, [listed()], listed()]}), {"bad_id": 4}),
    *(
        (body({DAY: [listed(close_approach_data=value)]}), {"no_approach": 1})
        for value in (None, [], {}, "[{}]", listed()["close_approach_data"][0])
    ),
    *(
        (body({DAY: [listed(speed=value)]}), {"bad_measure": 1})
        for value in (None, "", "1,5", "1d", "0x1p3", True, [1])
    ),
    (body({DAY: [listed(close_approach_data=[None])]}), {"bad_measure": 1}),
    (body({DAY: [listed(close_approach_data=[1])]}), {"bad_measure": 1}),
    (body({DAY: [listed(estimated_diameter=[])]}), {"bad_measure": 1}),
    (
        body(
            {
                "soon": [listed(id="x", speed="x"), listed(km="x"), listed(small=None)],
                DAY: 0,
            }
        ),
        {"bad_date": 1, "bad_list": 1, "bad_id": 1, "bad_measure": 2},
    ),
]


def make_responses_df(spark, payloads):
    return table(
        spark,
        "feed_responses",
        [response(n, payload) for n, payload in enumerate(payloads)],
    )


@pytest.fixture(scope="module")
def found_faults(spark):
    parsed_df = feed.parse_documents(
        make_responses_df(spark, [payload for payload, _ in FAULT_CASES])
    )
    return {
        row.response_id: dict(row.faults) for row in parsed_df.drop("days").collect()
    }


@pytest.mark.parametrize("case", range(len(FAULT_CASES)))
def test_faults_are_counted_by_reason(found_faults, case):
    payload, expected = FAULT_CASES[case]
    assert found_faults[case] == expected, payload


def test_flatten_preserves_document_order_and_uses_first_approach(spark):
    first, second = (
        listed(speed=speed)["close_approach_data"][0] for speed in (3, "99")
    )
    unnamed_entry = {k: v for k, v in listed(id=8).items() if k[:2] not in ("na", "is")}
    payload = body(
        {
            "2024-1-2": [
                listed("7", close_approach_data=[first, second]),
                unnamed_entry,
            ],
            DAY: [],
        }
    )
    assert_same_rows(
        flatten(
            make_responses_df(spark, [payload, body({day(1): [], day(0): [listed()]})])
        ),
        [
            (0, 0, 0, 7, "a", False, 0.1, 0.2, 3.0, 3e7, date(2024, 1, 2)),
            (0, 0, 1, 8, None, None, 0.1, 0.2, 10.0, 3e7, date(2024, 1, 2)),
            (1, 1, 0, 1, "a", False, 0.1, 0.2, 10.0, 3e7, DAY),
        ],
    )


def test_double_overflow_parses_as_infinity(spark):
    [row] = flatten(
        make_responses_df(spark, [VALID_BODY.replace("0.2", "1e999")])
    ).collect()
    assert row.estimated_diameter_max_km == INF


def test_malformed_extra_approaches_are_kept_without_affecting_other_rows(spark):
    extra_approaches = [
        7,
        None,
        {"orbiting_body": "[Moon]", "miss_distance": "far"},
        {"miss_distance": []},
    ]
    name = ' ["odd"] \\ "{name}'
    entry = listed(
        name=name,
        close_approach_data=listed()["close_approach_data"] + extra_approaches,
    )
    responses_df = make_responses_df(spark, [body({DAY: [entry, listed(2)]})])
    assert [row.name for row in flatten(responses_df).collect()] == [name, "a"]
    assert [
        tuple(row)[2:] for row in extract_close_approaches(responses_df).collect()
    ] == [
        (0, 0, 1, DAY, None, 10.0, 3e7),
        (0, 1, 1, DAY, None, None, None),
        (0, 2, 1, DAY, None, None, None),
        (0, 3, 1, DAY, "[Moon]", None, None),
        (0, 4, 1, DAY, None, None, None),
        (1, 0, 2, DAY, None, 10.0, 3e7),
    ]


def test_malformed_extra_approach_does_not_corrupt_escapes_or_unicode(spark):
    name = '\ufdd0["x"]\ufdd0'
    entry = listed(
        "71", name, close_approach_data=[*listed()["close_approach_data"], 7]
    )
    payload = (
        body({DAY: [entry]})
        .replace('"71"', '"\\u00371"')
        .replace('"near', '"\\u006eear')
    )
    assert [
        (row.id, row.name)
        for row in flatten(make_responses_df(spark, [payload])).collect()
    ] == [(71, name)]


def test_snapshots_handle_double_overflow_and_escaped_or_duplicate_keys(spark):
    overflow_payload = VALID_BODY.replace("0.2", "1e999").replace('"a"', '"{ \\"}, :"')
    payloads = [
        VALID_BODY.replace('"near', '"\\u006eear'),
        overflow_payload,
        f'{{"near_earth_objects": {{}},\n {overflow_payload[1:-1]}, "after": [{{"a": "-Infinity"}}, 2]}}',
    ]
    snapshots_df = make_responses_df(spark, payloads).select(
        "response_id", extract_date_map_json(F.col("body"))
    )
    for case, snapshot in snapshots_df.collect():
        assert json.loads(snapshot) == json.loads(payloads[case])["near_earth_objects"]


def test_largest_object_ties_are_broken_by_document_order(spark):
    newest_first = {
        day(1): [
            listed(9, "unknown size", large="NaN", speed=0),
            listed(8, "first", large=2),
        ],
        day(0): [listed(1, "second", flag=True, large=2, km=7200, speed=1)],
    }
    parsed_df = feed.parse_documents(make_responses_df(spark, [body(newest_first)]))
    assert compute_row_metrics(feed.explode_approaches(parsed_df)).collect() == [
        (1, "first", 2.0)
    ]


def test_validation_quarantines_entire_rejected_response(spark, tmp_path):
    invalid_payload = body({DAY: [listed(), listed("x")]})
    long_name_payload = body({DAY: [listed(name="n" * 300)]})
    report_df = validate_responses(
        make_responses_df(
            spark, [VALID_BODY, invalid_payload, long_name_payload, body({})]
        ),
        str(tmp_path),
    )
    assert_same_rows(
        report_df, [(0, "ok", 1), (1, "bad_id", 1), (2, "ok", 1), (3, "ok", 0)]
    )
    [quarantined] = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert (quarantined.response_id, quarantined.body, quarantined.faults) == (
        1,
        invalid_payload,
        [("bad_id", 1)],
    )


def test_snapshot_is_extracted_if_and_only_if_date_map_exists(spark):
    payloads = [payload for payload, _ in FAULT_CASES]
    snapshots_df = make_responses_df(spark, payloads).select(
        "response_id", extract_date_map_json(F.col("body"))
    )
    for case, snapshot in snapshots_df.collect():
        payload, faults = FAULT_CASES[case]
        if faults.keys() & {"bad_json", "no_envelope"}:
            assert snapshot is None, payload
        else:
            assert json.loads(snapshot) == json.loads(payload)["near_earth_objects"]


def test_inventory_traverses_unknown_fields_and_keeps_last_duplicate_key(spark):
    extra_fields = '"k1": 1, "k1": [[1.5, "2"], null, {"a\\":1": -1e3, "B": true}], "": "x\\":", "e": {}'
    payload = enveloped(f'{{"{DAY}": [{OBJECT_JSON[:-1]}, {extra_fields}}}]}}')
    rows = [
        response(0, payload, at=5),
        response(1, payload, at=9),
        response(2, payload[:-1], at=11),
    ]
    inventory = build_field_inventory(table(spark, "feed_responses", rows)).collect()
    assert {(row.first_seen, row.last_seen) for row in inventory} == {
        (at_minute(5), at_minute(9))
    }
    assert {
        tuple(row)[:3]
        for row in inventory
        if re.split(r"[.\[]", row.path)[0] not in listed()
    } == {
        ("k1", "array", 2),
        ("k1[]", "array", 2),
        ("k1[]", "null", 2),
        ("k1[]", "object", 2),
        ("k1[][]", "number", 2),
        ("k1[][]", "string", 2),
        ('k1[].a":1', "number", 2),
        ("k1[].B", "boolean", 2),
        ("", "string", 2),
        ("e", "object", 2),
    }


def test_inventory_traverses_deeply_nested_arrays(spark):
    nested_array = json.loads("[" * 10 + "true" + "]" * 10)
    inventory = build_field_inventory(
        make_responses_df(spark, [body({DAY: [listed(z=nested_array)] * 2})])
    ).collect()
    assert {tuple(row)[:3] for row in inventory if row.path.startswith("z")} == {
        ("z" + "[]" * depth, "boolean" if depth == 10 else "array", 2)
        for depth in range(11)
    }


def get_value_at_path(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def convert_or_none(convert, value):
    try:
        return convert(str(value))
    except ValueError:
        return None


def parse_date_map_reference(date_map):
    """Return a date map's fault counts and approach rows using pure Python. Assumes valid keys."""
    if not isinstance(date_map, dict):
        return {"no_envelope": 1}, []
    faults, rows = Counter(), []
    for key, entries in date_map.items():
        if not isinstance(entries, list):
            faults["bad_list"] += 1
            continue
        for entry in entries:
            id = convert_or_none(int, get_value_at_path(entry, "id"))
            approaches = get_value_at_path(entry, "close_approach_data")
            if id is None or not (isinstance(approaches, list) and approaches):
                faults["bad_id" if id is None else "no_approach"] += 1
                continue
            diameters = get_value_at_path(entry, "estimated_diameter", "kilometers")
            first_approach = approaches[0]
            measures = [
                convert_or_none(
                    float, get_value_at_path(diameters, "estimated_diameter_min")
                ),
                convert_or_none(
                    float, get_value_at_path(diameters, "estimated_diameter_max")
                ),
                convert_or_none(
                    float,
                    get_value_at_path(
                        first_approach, "relative_velocity", "kilometers_per_second"
                    ),
                ),
                convert_or_none(
                    float,
                    get_value_at_path(first_approach, "miss_distance", "kilometers"),
                ),
            ]
            if None in measures:
                faults["bad_measure"] += 1
            rows.append((id, *measures, date.fromisoformat(key)))
    return dict(faults), [] if faults else rows


def mutate_json_value(value, rng):
    if rng.random() < 0.02:
        return rng.choice(
            [None, 3, -2.5, "4", "", "NaN", True, [], {}, [value], json.dumps(value)]
        )
    if isinstance(value, dict):
        return {
            key: mutate_json_value(item, rng)
            for key, item in value.items()
            if rng.random() > 0.005
        }
    return (
        [mutate_json_value(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


@pytest.mark.parametrize("kind", [feed.RESPONSES, feed.SNAPSHOTS])
def test_fuzzed_documents_match_reference_parser(spark, kind):
    rng = random.Random(5)
    valid_entry = listed(close_approach_data=listed()["close_approach_data"] * 3)
    date_maps = [
        mutate_json_value({"2024-01-02": [valid_entry] * 2, "2024-01-01": []}, rng)
        for _ in range(1500)
    ]
    wrap = enveloped if kind.envelope else str
    documents_df = spark.createDataFrame(
        [
            (n, at_minute(0), wrap(json.dumps(date_map)))
            for n, date_map in enumerate(date_maps)
        ],
        f"{kind.id_column} bigint, {kind.time_column} timestamp_ntz, {kind.text_column} string",
    )
    parsed_df = feed.parse_documents(documents_df, kind)
    expected = [parse_date_map_reference(date_map) for date_map in date_maps]

    actual_faults = {
        n: dict(faults)
        for n, faults in parsed_df.select(kind.id_column, "faults").collect()
    }
    assert actual_faults == {n: faults for n, (faults, _) in enumerate(expected)}
    approaches_df = feed.explode_approaches(parsed_df, kind).select(
        kind.id_column, ID, *MEASURE_COLUMNS, DATE
    )
    assert_same_rows(
        approaches_df,
        [(n, *row) for n, (_, rows) in enumerate(expected) for row in rows],
    )
