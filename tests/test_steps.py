"""Test individual pipeline steps whose JSON or nested output cannot be expressed in plain SQL."""

import json

from skyledger.plans.etl.exports import raw_snapshot_export
from skyledger.plans.steps import flattening
from skyledger.sources.tables import read_table
from tests.helpers import arrow_to_rows, assert_same_rows, run_sql


def test_unwrapped_responses_match_exported_snapshots(spark, awkward_dir):
    unwrapped_df = flattening.unwrapped_responses(spark, awkward_dir)
    assert (
        unwrapped_df.count() == read_table(spark, awkward_dir, "feed_responses").count()
    )
    exported_df = raw_snapshot_export(spark, awkward_dir).drop("date_count")
    assert_same_rows(unwrapped_df.dropna(), exported_df.collect())


def test_parsed_responses_match_reference_sql_when_flattened(spark, awkward_dir):
    rows = [
        (
            response_id,
            date_pos,
            object_pos,
            *asteroid[:5],
            *asteroid.approaches[0][1:],
            day[1],
        )
        for response_id, _, days in flattening.parsed_responses(
            spark, awkward_dir
        ).collect()
        for date_pos, day in enumerate(days or [])
        for object_pos, asteroid in enumerate(day.objects)
    ]
    assert_same_rows(rows, arrow_to_rows(run_sql("feed_flatten", awkward_dir)))


def test_serialized_rows_round_trip_through_json(spark, awkward_dir):
    def extract_values(asteroid):
        [approach] = asteroid["close_approach_data"]
        measures = [
            *asteroid["estimated_diameter"]["kilometers"].values(),
            approach["relative_velocity"]["kilometers_per_second"],
            approach["miss_distance"]["kilometers"],
        ]
        id, name, is_hazardous, *_ = asteroid.values()
        return (
            id and int(id),
            name,
            is_hazardous,
            *(None if m is None else float(m) for m in measures),
        )

    serialized = flattening.serialized_rows(spark, awkward_dir).collect()
    loads_df = read_table(spark, awkward_dir, "approach_loads").drop(
        "loaded_at", "searching_date"
    )
    assert_same_rows(
        loads_df,
        [(*row[:2], *extract_values(json.loads(row.listed))) for row in serialized],
    )
