"""Tests for file exports and imports. All malformed lines are synthetic."""

import csv
import json
import math
import random
import re
from datetime import date

from skyledger.functions.csv_lines import HEADER
from skyledger.plans.etl import archives, exports
from skyledger.plans.feed.extraction import feed_flatten, flatten
from skyledger.schemas import APPROACH_COLUMNS
from skyledger.sources.files import read_csv, read_snapshots, write_csv, write_snapshots
from skyledger.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.helpers import (
    DAY,
    INF,
    NAN,
    NOON,
    approach,
    collect_approach_rows,
    assert_same_rows,
    day,
    load,
    response,
    table,
)

SPECIAL_CSV_TOKENS = [*",\"\\\n\r \t#'é🌠\0\N{BYTE ORDER MARK}a", '""', "\r\n"]


def generate_edge_case_texts(count, tokens=SPECIAL_CSV_TOKENS):
    rng = random.Random(3)
    return ["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(count)]


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    names = [*generate_edge_case_texts(3000), "null", HEADER, "x" * 2_000_000]
    rows = [approach(n, name, km=n / 7) for n, name in enumerate(names)]
    rows += [
        (None,) * 8,
        approach(-(2**63), small=5e-324, large=INF, speed=-INF, on=date(1, 1, 1)),
    ]
    write_csv(table(spark, "asteroids", rows), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path)), rows)

    csv_reader_names = []
    for path in tmp_path.glob("export/*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            csv.field_size_limit(10**7)
            header, *records = csv.reader(csv_file)
        assert tuple(header) == APPROACH_COLUMNS
        csv_reader_names += [record[1] for record in records]
    assert sorted(csv_reader_names) == sorted(row[1] or "" for row in rows)


def test_csv_export_writes_nan_as_empty_and_overwrites_previous_export(spark, tmp_path):
    write_csv(table(spark, "asteroids", [approach(1), approach(2)]), str(tmp_path))
    write_csv(table(spark, "asteroids", [approach(3, "", None, NAN)]), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path)), [approach(3, None, None, None)])
    assert "3,,,,0.2," in "".join(
        path.read_text() for path in tmp_path.glob("export/*.csv")
    )


def test_snapshots_preserve_all_fields_in_order_and_overwrite_previous_output(
    spark, tmp_path
):
    date_map = {
        "z": [
            {"n": "1.50", "null": None, "texts": generate_edge_case_texts(3000)},
            1.25,
        ],
        "a": {},
    }
    payload = json.dumps(
        {"links": 1, "near_earth_objects": date_map}, indent=2, ensure_ascii=False
    )
    for response_id in (1, 2):
        responses_df = table(spark, "feed_responses", [response(response_id, payload)])
        write_snapshots(responses_df, str(tmp_path))
    [(response_id, snapshot)] = read_snapshots(spark, str(tmp_path)).collect()
    assert response_id == 2 and "\n" not in snapshot
    assert list(json.loads(snapshot).items()) == list(date_map.items())


def test_snapshot_export_matches_source_date_maps(spark, data_root):
    expected = {}
    for row in read_table(spark, f"{data_root}/sf0.01", "feed_responses").collect():
        try:
            date_map = json.loads(row.body)["near_earth_objects"]
        except (TypeError, ValueError, KeyError):
            continue
        if isinstance(date_map, dict):
            expected[row.response_id] = (len(date_map), list(date_map.items()))
    actual = exports.raw_snapshot_export(spark, f"{data_root}/sf0.01").collect()
    assert {
        id: (count, list(json.loads(snapshot).items()))
        for id, count, snapshot in actual
    } == expected


def test_nest_and_flatten_round_trip(spark, awkward_dir):
    unique_loads = {
        row[:2]: row
        for row in read_table(spark, awkward_dir, "approach_loads").collect()
    }
    valid_rows = [
        row
        for row in unique_loads.values()
        if None not in (row.id, *row[6:]) and all(map(math.isfinite, row[6:10]))
    ]
    valid_rows.sort(
        key=lambda row: (row.batch_id, -row.searching_date.toordinal(), row.row_no)
    )

    documents = exports.nest_approaches_to_feed(spark, awkward_dir).collect()
    responses_df = table(
        spark, "feed_responses", [response(d.batch_id, d.body) for d in documents]
    )
    flattened_rows = sorted(flatten(responses_df).collect(), key=lambda row: row[:3])
    assert [(row[0], *row[3:]) for row in flattened_rows] == [
        (row[0], *row[3:]) for row in valid_rows
    ]
    for document in documents:
        dates = [
            row.searching_date
            for row in valid_rows
            if row.batch_id == document.batch_id
        ]
        assert (document.date_count, document.object_count) == (
            len(set(dates)),
            len(dates),
        )
        assert not set("\r\n") & set(document.body)


def test_build_feed_documents_paginates_large_batch(spark):
    rows = [load(1, n, id=n, name=None, on=day(n % 2)) for n in range(25)]
    pages = exports.build_feed_documents(
        table(spark, "approach_loads", rows), 10
    ).collect()
    assert sorted((page.page, page.object_count) for page in pages) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert all('"name":null' in page.body for page in pages)
    responses_df = table(
        spark, "feed_responses", [response(page.page, page.body) for page in pages]
    )
    assert_same_rows(
        collect_approach_rows(flatten(responses_df)), [row[3:] for row in rows]
    )


def test_multi_fragment_batch_preserves_order_and_deduplicates_rows(spark):
    rows = [
        load(1, n, id=n, on=day(n % 2))
        for n in range(2 * exports.ROWS_PER_FRAGMENT + 5)
    ]
    loads_df = table(spark, "approach_loads", rows[::-1] + rows[::3]).repartition(5)
    [document] = exports.build_feed_documents(loads_df).collect()
    date_map = json.loads(document.body)["near_earth_objects"]
    assert (document.date_count, document.object_count) == (2, len(rows))
    assert [
        (key, [int(entry["id"]) for entry in entries])
        for key, entries in date_map.items()
    ] == [(str(day(n)), list(range(n, len(rows), 2))) for n in (1, 0)]


def parse_line_reference(line):
    """Parse a line with the standard library CSV reader; return its status and approach columns."""
    # Append a sentinel line to detect an unclosed quote, which would consume it.
    fields, *next_line = csv.reader([line, "next"])
    if len(fields) != 8 or not next_line:
        return ("bad_shape", *[None] * 8)
    id, name, flag, *measures, date_str = fields
    numeric_fields = ",".join([id, *measures, date_str])
    try:
        if not re.fullmatch(
            r"[+-]?\d+(,[-+.\deE]*){4},\d{4}-\d\d-\d\d", numeric_fields
        ):
            raise ValueError(line)
        flag = {"": None, "true": True, "false": False}[flag.lower()]
        measures = [float(measure) if measure else None for measure in measures]
        int(id).to_bytes(8, signed=True)
        return (
            "ok",
            int(id),
            name or None,
            flag,
            *measures,
            date.fromisoformat(date_str),
        )
    except (ValueError, KeyError, OverflowError):
        return ("bad_value", *[None] * 8)


def parse_files_reference(files):
    return [
        (file_id, line_number, *parse_line_reference(line))
        for file_id, _, content in files
        for line_number, line in enumerate(re.split(r"\r?\n", content or ""), 1)
        if line not in ("", HEADER)
    ]


def test_fuzzed_csv_lines_match_reference_parser(spark):
    rng = random.Random(4)
    names = generate_edge_case_texts(
        2000, [token for token in SPECIAL_CSV_TOKENS if not set(token) & set("\r\n")]
    )
    names += ['"' + name.replace('"', '""') + '"' for name in names] + ["", '""']

    def sample_field(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    measures = ("1.5", "", "1E+07", ".5", "NaN", "inf", "1d", "1,5", " ")
    lines = [
        ",".join(
            [
                sample_field("7", "", "-7", '"7"', " 7", "7.0", str(2**63), "#7"),
                name,
                sample_field("True", "", '""', "FALSE", "yes", "1", "true "),
                *(sample_field(*measures) for _ in range(4)),
                sample_field(
                    "2024-02-29",
                    "",
                    "2023-02-29",
                    "2024-2-9",
                    '"2024-02-29"',
                    '"2024-02-29',
                ),
            ]
        )
        for name in names
    ]
    files = [
        (1, NOON, "\r\n".join([HEADER, "", " ", *lines, HEADER, ""])),
        (2, NOON, None),
    ]
    parsed_df = archives.parse_exports(table(spark, "export_files", files))
    assert_same_rows(parsed_df.drop("written_at", "line"), parse_files_reference(files))


def test_archive_import_matches_reference_parser(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.01", "export_files").collect()
    assert_same_rows(
        archives.csv_archive_import(spark, f"{data_root}/sf0.01"),
        parse_files_reference(files),
    )


def test_malformed_lines_are_quarantined_with_location_and_raw_text(spark, tmp_path):
    content = f"{HEADER}\n1,a\rb,,,,,,{DAY}\n\n2,cut"
    imported_df, quarantined_df = archives.import_exports(
        table(spark, "export_files", [(9, NOON, content)]), str(tmp_path)
    )
    assert_same_rows(imported_df, [(9, NOON, 2, "ok", 1, "a\rb", *[None] * 5, DAY)])
    assert_same_rows(quarantined_df, [(9, NOON, 4, "bad_shape", "2,cut")])


def test_text_after_closing_quote_is_appended_to_field(spark):
    files_df = table(spark, "export_files", [(1, NOON, f'1,"a,b"c,True,1,2,3,4,{DAY}')])
    assert collect_approach_rows(archives.parse_exports(files_df)) == [
        (1, "a,bc", True, 1, 2, 3, 4, DAY)
    ]


def test_export_overwrites_previous_output_in_same_directory(
    spark, awkward_dir, empty_dir, tmp_path
):
    output_dir = str(tmp_path)
    exports.csv_export(spark, awkward_dir, output_dir)
    flattened_rows = (
        feed_flatten(spark, awkward_dir, output_dir)
        .select("id", "searching_date")
        .collect()
    )
    assert flattened_rows
    assert_same_rows(
        read_csv(spark, output_dir).select("id", "searching_date"), flattened_rows
    )
    assert not exports.raw_snapshot_export(spark, awkward_dir, output_dir).isEmpty()
    exports.raw_snapshot_export(spark, empty_dir, output_dir)
    assert read_snapshots(spark, output_dir).isEmpty()


def test_large_batch_is_written_in_pages_and_returned_as_one_document(
    spark, tmp_path, monkeypatch
):
    def extract_ids(payload):
        return [
            int(entry["id"])
            for entry in json.loads(payload)["near_earth_objects"][str(DAY)]
        ]

    monkeypatch.setattr(exports, "ROWS_PER_WRITTEN_DOCUMENT", 2)
    data_dir = write_tables(
        tmp_path, {"approach_loads": [load(1, n, id=n) for n in range(5)]}
    )
    (document,) = exports.nest_approaches_to_feed(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    written_pages = spark.read.text(f"{tmp_path}/out/documents").collect()
    assert sorted(extract_ids(row.value) for row in written_pages) == [
        [0, 1],
        [2, 3],
        [4],
    ]
    assert extract_ids(document.body) == [0, 1, 2, 3, 4]


def test_written_snapshot_preserves_number_outside_double_range(spark, tmp_path):
    payload = '{"near_earth_objects": {"x": [1e999]}}'
    write_snapshots(
        table(spark, "feed_responses", [response(1, payload)]), str(tmp_path)
    )
    assert json.loads(read_snapshots(spark, str(tmp_path)).first().snapshot) == {
        "x": [INF]
    }
