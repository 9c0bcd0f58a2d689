"""Tests that incremental loads and micro-batches read only the affected partitions of a stored table.

Each test stores a year of data, intentionally corrupts the files of the oldest partitions, and loads one more day.
"""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from ledgersieve.jobs import balances
from ledgersieve.queries import streams
from ledgersieve.sources.tables import read_table
from ledgersieve.streaming import monitoring, staged
from tests.support import (
    add_rows,
    assert_same_rows,
    expected_rows,
    to_local_path,
    write_tables,
)

DAYS = [datetime(2024, month, 10) for month in range(1, 13)]
NEXT_DAY = DAYS[-1] + timedelta(days=1)


def make_rows_for_day(day):
    record_id = day.toordinal()
    feed = {"client_id": 1, "tool_id": 1, "dest_file_id": 1}
    ledger_entry = {
        "account": "1",
        "ccy1amt": "2",
        "fiscalyear": "2024",
        "period": str(day.month),
        "source_file": str(day),
    }
    return {
        "ledger_rows": feed | ledger_entry | {"row_id": record_id, "received_at": day},
        "inbox_files": feed
        | {
            "file_id": record_id,
            "file_name": "a",
            "is_regular": True,
            "modified_at": day,
        },
        "run_log": feed
        | {"etl_id": record_id, "rec_file_name": "a", "status": 200, "entry_date": day},
    }


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        **{
            name: [make_rows_for_day(day)[name] for day in DAYS]
            for name in make_rows_for_day(NEXT_DAY)
        },
    )


@contextmanager
def early_parts_unreadable(workspace, *tables):
    root = to_local_path(workspace.folder.uri)
    files = [
        path
        for table in tables
        for path in sorted(root.glob(f"{table}/*/part=*/*.parquet"))[:10]
    ]
    original_contents = {path: path.read_bytes() for path in files}
    assert files
    for path in files:
        path.write_bytes(b"unreadable")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_incremental_load_reads_only_affected_months(spark, data_dir, workspace):
    def load(ledger_df, run_workspace):
        balances.merge_balances(ledger_df, run_workspace)
        balances.replace_snapshots(ledger_df, run_workspace)

    load(read_table(spark, data_dir, "ledger_rows"), workspace)
    increment_path = add_rows(
        data_dir, "ledger_rows", [make_rows_for_day(NEXT_DAY)["ledger_rows"]]
    )
    with early_parts_unreadable(
        workspace, "current_balances", "snapshot_rows", "current_snapshots"
    ):
        load(spark.read.parquet(str(increment_path)), workspace.for_run("next"))
    assert_same_rows(
        balances.current_balances(workspace),
        expected_rows("upsert_current_balances", data_dir),
    )
    snapshots_df = balances.current_snapshots(workspace)
    assert_same_rows(
        snapshots_df.select("source_file"),
        [(str(day),) for day in [*DAYS[:-1], NEXT_DAY]],
    )
    assert len(snapshots_df.inputFiles()) == len(DAYS)


@pytest.mark.parametrize(
    ("name", "module", "table"),
    [
        ("stream_pickup_delay", monitoring, "pickup_events"),
        ("stream_run_sessions", monitoring, "run_sessions"),
        ("stream_file_checks", staged, "file_keys"),
    ],
)
def test_micro_batch_reads_only_affected_partitions(
    spark, data_dir, workspace, monkeypatch, name, module, table
):
    query = getattr(streams, name)
    original_run_stream = module.run_stream

    def run_with_corrupt_partitions(*args):
        with early_parts_unreadable(workspace, table):
            original_run_stream(*args)

    query(spark, data_dir, workspace=workspace.folder.path)
    for source_table, row in make_rows_for_day(NEXT_DAY).items():
        add_rows(data_dir, source_table, [row])
    monkeypatch.setattr(module, "run_stream", run_with_corrupt_partitions)
    assert_same_rows(
        query(spark, data_dir, workspace=workspace.folder.path),
        expected_rows(name, data_dir),
    )
