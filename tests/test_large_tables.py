"""Tests that joins with tables too large to broadcast avoid shuffling wide rows."""

from datetime import datetime

import pytest

from ledgersieve.jobs import balances
from ledgersieve.operators import skew
from ledgersieve.sinks.workspace import Table
from ledgersieve.sources.tables import read_table
from tests.support import assert_same_rows, session_settings, write_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffled_rows_with_column(column, df):
    """Execute ``df`` and count the rows written by shuffles whose output includes ``column``."""

    def count_shuffled(node):
        is_shuffle = (
            node.nodeName() == "Exchange" and f"{column}#" in node.output().toString()
        )
        child_total = sum(
            count_shuffled(node.children().apply(index))
            for index in range(node.children().size())
        )
        return child_total + (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        return count_shuffled(df._jdf.queryExecution().executedPlan())


def test_snapshot_load_shuffles_only_duplicate_or_replaced_rows(
    spark, tmp_path, workspace, monkeypatch
):
    def make_file_rows(name, day, companycode, row_ids):
        snapshot_key = {
            "client_id": 1,
            "dest_file_id": 1,
            "fiscalyear": "2024",
            "period": "1",
            "companycode": companycode,
        }
        return [
            snapshot_key
            | {"row_id": n, "source_file": name, "received_at": datetime(2024, 2, day)}
            for n in row_ids
        ]

    first_batch = [
        *make_file_rows("kept", 1, "1", range(0, 200, 2)),
        *make_file_rows("replaced", 1, "2", range(200, 203)),
    ]
    second_batch = [
        *make_file_rows("added", 2, "3", range(1, 200, 2)),
        *make_file_rows("newer", 2, "2", [203]),
    ]
    data_dir = write_tables(tmp_path / "data", ledger_rows=first_batch + second_batch)
    ledger_df = read_table(spark, data_dir, "ledger_rows")
    original_append = Table.append
    shuffle_counts = []

    def count_and_append(table, df):
        shuffle_counts.append(count_shuffled_rows_with_column("accountdescription", df))
        return original_append(table, df)

    monkeypatch.setattr(Table, "append", count_and_append)
    with session_settings(spark, NO_BROADCAST_CONF):
        balances.replace_snapshots(ledger_df.where("day(received_at) = 1"), workspace)
        balances.replace_snapshots(
            ledger_df.where("day(received_at) = 2 OR row_id = 0"),
            workspace.for_run("second"),
        )
    assert shuffle_counts == [0, 0, 1, 3]
    assert_same_rows(
        balances.current_snapshots(workspace).select("row_id"),
        [(n,) for n in [*range(200), 203]],
    )


@pytest.mark.parametrize("words", [1, 1024])
def test_anti_join_drops_only_matching_rows_despite_bitmap_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "BITMAP_WORDS", words)
    left_df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    right_df = spark.range(0, 300, 3).selectExpr("int(nullif(id, 0)) AS key")
    with session_settings(spark, NO_BROADCAST_CONF):
        unmatched_df = skew.anti_join(left_df, right_df, ["key"], spread_by="id")
        assert_same_rows(
            unmatched_df,
            [(n % 300 or None, n) for n in range(600) if n % 3 or n % 300 == 0],
        )
