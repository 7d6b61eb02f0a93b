"""Tests for hazard flag change detection: edge-case correctness and shuffle volume."""

import random

import pytest

from skyledger.plans.loads import changes
from skyledger.session import session_settings
from tests.helpers import assert_same_rows, load, at_minute, table


def compute_flag_changes_reference(loads):
    def get_sort_key(row):
        batch_id, row_no, loaded_at = row[:3]
        return [(value is not None, value) for value in (loaded_at, batch_id, row_no)]

    previous_by_id, flag_changes = {}, []
    for batch_id, row_no, loaded_at, id, _, flag, *_ in sorted(loads, key=get_sort_key):
        if id is not None and flag is not None:
            if id in previous_by_id and previous_by_id[id][0] != flag:
                flag_changes.append(
                    (batch_id, row_no, id, loaded_at, flag, previous_by_id[id][1])
                )
            previous_by_id[id] = (flag, loaded_at)
    return flag_changes


@pytest.mark.parametrize("buckets", [1, 7, 2**18])
def test_flag_changes_match_reference_implementation(
    spark, small_slices, monkeypatch, buckets
):
    rng = random.Random(7)
    ids = [None, -(2**63), 0, 1, 1, 1, 2]
    flags = [None, False, True]
    loads = [
        *(
            load(n % 9, n, n % 4, id=rng.choice(ids), flag=rng.choice(flags))
            for n in range(200)
        ),
        *(
            load(20, n, id=10 + n % 10, flag=rng.choice([None, n % 2 == 0]))
            for n in range(50)
        ),
        load(None, 0, id=3, flag=True),
        (21, 0, None, *load(21, 0, id=3, name=None, on=None)[3:]),
    ]
    loads += loads[::3]
    monkeypatch.setattr(changes, "ID_BUCKETS", buckets, raising=False)
    changes_df = changes.find_flag_changes(table(spark, "approach_loads", loads))
    assert_same_rows(changes_df, compute_flag_changes_reference(loads))


@pytest.mark.parametrize("loads", [[], [load(1, 0), load(1, 1, flag=None), load(2, 0)]])
def test_no_changes_for_empty_input_or_constant_flag(spark, loads):
    assert_same_rows(
        changes.find_flag_changes(table(spark, "approach_loads", loads)), []
    )


def test_objects_with_constant_flag_are_filtered_before_shuffle(spark, monkeypatch):
    original_deduplicate = changes._sent_once
    captured_dfs = []

    def deduplicate_spy(df, *columns):
        captured_dfs.append(df)
        return original_deduplicate(df, *columns)

    monkeypatch.setattr(changes, "_sent_once", deduplicate_spy)
    loads = [
        *(load(1, n, id=n % 50) for n in range(100)),
        load(2, 0, 5, id=7, flag=True),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = changes.find_flag_changes(table(spark, "approach_loads", loads))
        plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(changes_df, [(2, 0, 7, at_minute(5), True, at_minute(0))])
    assert_same_rows(captured_dfs[0].select("id"), [(7,)] * 3)
    assert "hashpartitioning" not in plan
