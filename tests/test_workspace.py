"""Tests for workspace tables and temporary staging storage."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length

from ledgersieve.operators.staging import scratch_scope, stage
from ledgersieve.sinks import workspace as workspace_module
from tests.support import assert_same_rows, to_local_path, collect_rows


def create_key_value_df(spark, **values):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, values.items()))} AS pairs(key, value)"
    )


def test_append_is_idempotent_per_run(spark, workspace):
    workspace.table("t").append(create_key_value_df(spark, a=1))
    workspace.for_run("second").table("t").append(create_key_value_df(spark, b=2))
    assert_same_rows(
        workspace.table("t").append(create_key_value_df(spark, a=9)), [("a", 1)]
    )
    assert_same_rows(workspace.table("t").read(), [("a", 1), ("b", 2)])
    assert_same_rows(
        workspace.for_run("second").table("t").before_this_run(), [("a", 1)]
    )
    assert workspace.table("t").before_this_run() is None


def test_failed_commit_is_invisible_to_direct_parquet_reads(spark, workspace):
    def write_then_fail(folder):
        create_key_value_df(spark, lost=0).write.parquet(folder.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        workspace.table("t").commit(write_then_fail)
    workspace.table("t").append(create_key_value_df(spark, a=1))
    assert_same_rows(
        spark.read.parquet((workspace.folder / "t").path).drop("commit"), [("a", 1)]
    )


def test_reads_latest_commit_per_key_before_and_after_compaction(spark, workspace):
    def get_table(run_id):
        return workspace.for_run(run_id).keyed_table("t", ["key"])

    get_table("z").seed(create_key_value_df(spark, a=1, b=1, c=1))
    get_table("z").seed(create_key_value_df(spark, d=1))
    get_table("z").upsert(create_key_value_df(spark, a=2))
    get_table("y").merge(
        create_key_value_df(spark, a=5, e=5),
        lambda df: df.groupBy("key").agg({"value": "min"}).toDF("key", "value"),
    )
    assert_same_rows(get_table("x").read(), [("a", 2), ("b", 1), ("c", 1), ("e", 5)])
    get_table("x").compact()
    get_table("x").upsert(create_key_value_df(spark, b=3))
    assert_same_rows(get_table("x").read(), [("a", 2), ("b", 3), ("c", 1), ("e", 5)])
    assert len({Path(file).parent for file in get_table("x").read().inputFiles()}) == 2


def test_rejects_path_traversal_in_run_id(workspace):
    with pytest.raises(ValueError, match="run id"):
        workspace.for_run("../elsewhere")


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = stage(create_key_value_df(spark, a=1))
    with scratch_scope(spark):
        scoped_path = to_local_path(
            stage(create_key_value_df(spark, b=2)).inputFiles()[0]
        )
        assert scoped_path.is_relative_to(
            to_local_path(spark.sparkContext.getCheckpointDir()).parent
        )
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert_same_rows(unscoped_df, [("a", 1)])


def test_keyed_table_auto_compacts_above_commit_limit(spark, workspace, monkeypatch):
    monkeypatch.setattr(workspace_module, "MAX_LIVE_COMMITS", 2)
    for run_id, values in enumerate([{"a": 1, "b": 1}, {"a": 2}, {"c": 3}]):
        workspace.for_run(str(run_id)).keyed_table("t", ["key"]).upsert(
            create_key_value_df(spark, **values)
        )
    result_df = workspace.keyed_table("t", ["key"]).read()
    assert_same_rows(result_df, [("a", 2), ("b", 1), ("c", 3)])
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 1


def test_route_writes_each_table_once_and_removes_temp_dirs(spark, workspace):
    for input_df in (
        create_key_value_df(spark, a=1, b=2),
        create_key_value_df(spark, c=9),
    ):
        tables = workspace.route(input_df, col("key"), ["a", "b", "c"])
    assert {name: collect_rows(table) for name, table in tables.items()} == {
        "a": [("a", 1)],
        "b": [("b", 2)],
        "c": [],
    }
    assert workspace.folder.names() == ["a", "b", "c"]


def test_compacts_only_partitions_above_commit_limit_and_reads_without_partition_spec(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(workspace_module, "MAX_LIVE_COMMITS", 2)
    for run_id, values in enumerate([{"a": 1, "bb": 1}, {"a": 2}, {"c": 3}]):
        workspace.for_run(f"r{run_id}").keyed_table("t", ["key"], length("key")).upsert(
            create_key_value_df(spark, **values)
        )
    result_df = workspace.keyed_table("t", ["key"]).read()
    assert_same_rows(result_df, [("a", 2), ("bb", 1), ("c", 3)])
    commit_partitions = {
        (Path(file).parts[-3].split("-", 1)[1], Path(file).parts[-2])
        for file in result_df.inputFiles()
    }
    assert commit_partitions == {("compaction-r2", "part=1"), ("r0", "part=2")}


def test_keyed_table_sorts_by_commit_version_only_after_shuffle(
    spark, tmp_path, capsys
):
    for version in range(3):
        run_workspace = workspace_module.Workspace(
            spark, str(tmp_path / "commit=v0000000009-root"), f"run{9 - version}"
        )
        table = run_workspace.keyed_table("t", ["id"])
        table.upsert(spark.range(version, 4).selectExpr("id", f"{version} AS version"))
    result_df = table.read()
    result_df.explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in before_shuffle
    assert re.search(r"Sort .*_commit#\d+L DESC", after_shuffle)
    assert_same_rows(result_df, [(0, 0), (1, 1), (2, 2), (3, 2)])
