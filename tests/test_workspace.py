"""Test the shared storage and session helpers."""

from types import SimpleNamespace

import pytest

from skyledger.session import (
    INITIAL_PARTITIONS,
    run_concurrently,
    session_settings,
    get_shuffle_settings,
)
from skyledger.workspace import (
    SharedPath,
    materialize,
    save_once,
    scratch_scope,
    get_shared_root,
)


def make_stub_cluster_session(settings):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_shared_root_on_a_cluster_uses_checkpoint_dir_without_local_fallback():
    configured_session = make_stub_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared/skyledger"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_cluster_session({}))


def test_materialized_rows_are_read_from_shared_storage(spark):
    df = materialize(spark.range(5), "numbers")
    root = str(SharedPath(spark, get_shared_root(spark)))
    assert df.count() == 5
    assert all(
        str(SharedPath(spark, file)).startswith(root) for file in df.inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    existing_df = materialize(spark.range(5), "given")
    with scratch_scope():
        outer_df = materialize(existing_df, "outer")
        with scratch_scope():
            scratch_files = materialize(outer_df, "inner").inputFiles()
        assert outer_df.count() == 5
        scratch_files += outer_df.inputFiles()
    assert existing_df.count() == 5
    assert scratch_files and not any(
        SharedPath(spark, file).exists() for file in scratch_files
    )


def test_save_once_keeps_a_complete_table_but_replaces_a_partial_one(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(1).write.parquet(path)
    assert save_once(spark.range(2), path).count() == 2
    assert save_once(spark.range(3), path).count() == 2


def test_settings_are_restored_after_an_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.skyledger.unset": "x"}
    with pytest.raises(RuntimeError), session_settings(spark, settings):
        raise RuntimeError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_directory_size_sums_file_sizes_recursively(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    for name in ("first", "inner/second"):
        (tmp_path / name).write_bytes(b"12345")
    directory = SharedPath(spark, str(tmp_path))
    assert (directory.size(), (directory / "missing").size()) == (10, 0)


def test_shuffle_partitions_scale_with_input_size_unless_explicitly_configured(spark):
    terabyte = 2**40
    assert get_shuffle_settings(spark, 2**20) == {}
    assert get_shuffle_settings(spark, terabyte) == {INITIAL_PARTITIONS: "16384"}
    assert get_shuffle_settings(spark, 100 * terabyte) == {INITIAL_PARTITIONS: "100000"}
    with session_settings(spark, {INITIAL_PARTITIONS: "500"}):
        assert get_shuffle_settings(spark, terabyte) == {}


def test_run_concurrently_propagates_errors_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
