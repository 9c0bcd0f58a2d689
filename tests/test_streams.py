"""Tests for streaming queries with out-of-order rows, restarts and micro-batch replay."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from ledgersieve.queries import streams
from ledgersieve.sinks.workspace import Table
from tests.support import (
    add_rows,
    assert_same_rows,
    expected_rows,
    to_local_path,
    write_tables,
)

OLD_TIMESTAMP = datetime(2020, 1, 1).timestamp()

# For each stream: its source tables, and the output table after whose commit a failure is injected.
STREAMS = {
    "stream_inbox": (["inbox_files"], "file_runs"),
    "stream_run_log": (["inbox_files"], "run_log"),
    "stream_api_requests": (["api_requests"], "request_tallies"),
    "stream_hourly_runs": (["run_log"], "hourly_runs"),
    "stream_run_sessions": (["run_log"], "run_sessions"),
    "stream_file_checks": (["ledger_rows"], "file_keys"),
    "stream_latest_rates": (["fx_rows"], "latest_rates"),
    "stream_pickup_delay": (["inbox_files", "run_log"], "pickup_events"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_exactly_once_across_restarts(
    spark, name, odd_rows, odd_dir, tmp_path, workspace, monkeypatch
):
    source_tables, fail_after_table = STREAMS[name]
    data_dir = write_tables(
        tmp_path / "data",
        **odd_rows | {table: odd_rows[table][::2] for table in source_tables},
    )
    original_commit = Table.commit

    def run_stream():
        return getattr(streams, name)(spark, data_dir, workspace=workspace.folder.path)

    def commit_then_fail(table, write):
        path = original_commit(table, write)
        if f"/{fail_after_table}/" in path:
            raise InterruptedError
        return path

    def get_file_mtimes():
        paths = to_local_path(workspace.folder.uri).rglob("*")
        return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}

    run_stream()
    for table in source_tables:
        late_file = add_rows(data_dir, table, odd_rows[table][1::2])
        os.utime(late_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Table, "commit", commit_then_fail)
        run_stream()
    run_stream()
    mtimes_before = get_file_mtimes()
    result_df = run_stream()

    assert get_file_mtimes() == mtimes_before
    if name == "stream_run_log":
        assert result_df.select("etl_id").distinct().count() == result_df.count()
        result_df = result_df.drop("etl_id")
    assert_same_rows(result_df, expected_rows(name, odd_dir))


def test_stream_starts_with_empty_source_directory(
    spark, odd_rows, odd_dir, tmp_path, workspace
):
    (tmp_path / "run_log.parquet").mkdir()
    assert streams.stream_hourly_runs(
        spark, str(tmp_path), workspace=workspace.folder.path
    ).isEmpty()
    add_rows(tmp_path, "run_log", odd_rows["run_log"])
    counts_df = streams.stream_hourly_runs(
        spark, str(tmp_path), workspace=workspace.folder.path
    )
    assert_same_rows(counts_df, expected_rows("stream_hourly_runs", odd_dir))


def test_stream_with_trigger_interval_keeps_running(
    spark, odd_rows, odd_dir, tmp_path, workspace
):
    add_rows(tmp_path, "fx_rows", odd_rows["fx_rows"][::2])
    pending_file = add_rows(tmp_path / "upload", "fx_rows", odd_rows["fx_rows"][1::2])
    with ThreadPoolExecutor(1) as pool:
        options = {"every": "1 second", "workspace": workspace.folder.path}
        rates_future = pool.submit(
            streams.stream_latest_rates, spark, str(tmp_path), **options
        )
        while not (spark.streams.active or rates_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            pending_file.rename(tmp_path / "fx_rows.parquet" / "later.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        rates_future.result(), expected_rows("stream_latest_rates", odd_dir)
    )
