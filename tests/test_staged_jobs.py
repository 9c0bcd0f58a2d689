"""Tests for the workspace outputs of jobs that process staged rows."""

from datetime import datetime

import pytest

from ledgersieve.jobs import balances
from ledgersieve.jobs.staged import apply_ruleset
from ledgersieve.operators.typed_rows import SNAPSHOT_KEYS
from ledgersieve.plans.ruleset import Ruleset
from ledgersieve.queries import ledger, staged
from ledgersieve.sources.tables import FX_COLUMNS, read_table
from tests.brute_force import group_by
from tests.brute_force.cells import Run
from tests.support import (
    assert_same_rows,
    expected_rows,
    get_workspace_args,
    plain_tables,
    read_stored_texts,
    write_tables,
)


def test_every_input_row_is_either_accepted_or_rejected(spark, odd_dir, workspace):
    staged.apply_rulesets(spark, odd_dir, **get_workspace_args(workspace))
    ledger_df = read_table(spark, odd_dir, "ledger_rows")
    rejected_df = workspace.table("ledger_rejected").read()
    assert_same_rows(
        rejected_df.select(ledger_df.columns),
        ledger_df.join(workspace.table("ledger_clean").read(), "row_id", "left_anti"),
    )
    expected_reasons = {
        (*row[1:4], row[5])
        for row in expected_rows("file_status", odd_dir)
        if row[0] == "ledger" and row[4] != 200
    }
    assert_same_rows(
        rejected_df.select(
            "source_file", "ruleset_id", "outcome", "response"
        ).distinct(),
        expected_reasons,
    )


def test_valid_files_are_written_in_row_order_and_all_files_get_status(
    spark, odd_dir, workspace
):
    staged.cleanse_fx_rates(spark, odd_dir, **get_workspace_args(workspace))
    rows_by_file = group_by(
        sorted(expected_rows("cleanse_fx_rates", odd_dir)), lambda row: row[1]
    )
    runs = (
        Run(
            "processed",
            None,
            FX_COLUMNS,
            [dict(zip(FX_COLUMNS, row[2:])) for row in rows],
        )
        for rows in rows_by_file.values()
    )
    assert sorted(read_stored_texts(workspace, "fx_rates_files").values()) == sorted(
        "\n".join([*run.lines(), ""]) for run in runs
    )
    statuses = {
        (row.source_file, 200 if row.source_file in rows_by_file else 400)
        for row in plain_tables(odd_dir).fx_rows
    }
    assert_same_rows(
        workspace.table("fx_rates_status")
        .read()
        .where("response != ''")
        .select("source_file", "status"),
        statuses,
    )


@pytest.mark.parametrize("count", [10, 100_001])
def test_source_file_of_any_size_produces_one_ordered_output_file(
    spark, workspace, count
):
    long_file_df = spark.range(count).selectExpr(
        "id * 1000 - 5000 AS row_id", "'C/long' AS source_file", "string(id) AS n"
    )
    short_files_df = spark.range(40).selectExpr(
        "id * 1000 + 1", "'C/short' || id % 20", "string(id)"
    )
    apply_ruleset(
        long_file_df.union(short_files_df).repartition(5),
        ["n"],
        Ruleset(),
        workspace,
        "numbers",
    )
    files = {
        path.split("/", 1)[1]: text.split()
        for path, text in read_stored_texts(workspace, "numbers_files").items()
    }
    assert files.pop("C/long") == ["n", *map(str, range(count))]
    assert files == {f"C/short{n}": ["n", str(n), str(n + 20)] for n in range(20)}


def test_ruleset_referencing_missing_column_raises(spark, workspace):
    with pytest.raises(ValueError, match="segment"):
        apply_ruleset(
            spark.range(1),
            ["account"],
            Ruleset(unique_columns=("segment",)),
            workspace,
            "numbers",
        )


def test_invalid_rows_are_quarantined_with_all_columns(spark, odd_dir, workspace):
    staged.quarantine_bad_cells(spark, odd_dir, **get_workspace_args(workspace))
    errors = group_by(
        expected_rows("quarantine_bad_cells", odd_dir), lambda row: row[:2]
    )
    for layout in ("ledger", "fx"):
        rows = getattr(plain_tables(odd_dir), f"{layout}_rows")
        expected = [
            (*vars(row).values(), len(errors[layout, row.row_id]))
            for row in rows
            if errors[layout, row.row_id]
        ]
        assert_same_rows(
            workspace.table(f"{layout}_quarantine")
            .read()
            .selectExpr("* EXCEPT (reasons)", "size(reasons)"),
            expected,
        )


def test_incremental_loads_handle_partial_files_out_of_order_batches_and_replays(
    spark, odd_dir, workspace
):
    ledger_df = read_table(spark, odd_dir, "ledger_rows")
    for run_id, buckets in (("a", "2"), ("b", "0"), ("a", "2"), ("c", "1, 2")):
        batch_df = ledger_df.where(f"row_id % 3 IN ({buckets})")
        run_workspace = workspace.for_run(run_id)
        balances.merge_balances(batch_df, run_workspace)
        balances.replace_snapshots(batch_df, run_workspace)

    expected = expected_rows("upsert_current_balances", odd_dir)
    assert_same_rows(balances.current_balances(workspace), expected)
    assert workspace.table(
        "balances_set_aside"
    ).read().count() == ledger_df.count() - sum(row[-1] for row in expected)
    snapshots_df = balances.current_snapshots(workspace).select(
        "row_id", *SNAPSHOT_KEYS, "source_file", "account", "ccy1amt"
    )
    assert_same_rows(snapshots_df, expected_rows("replace_period_snapshots", odd_dir))


def test_cross_rates_resolve_long_conversion_chain(spark, tmp_path):
    currencies = ["USD", *(f"C{index:02}" for index in range(12))]
    base_row = {
        "client_id": 1,
        "ratedate": "1/2/2024",
        "received_at": datetime(2024, 1, 2),
        "exchangerate": "2",
    }
    quotes = [
        base_row
        | {"row_id": n, "fromcurrency": currencies[n + 1], "tocurrency": currencies[n]}
        for n in range(12)
    ]
    rates_df = ledger.cross_rates(spark, write_tables(tmp_path, fx_rows=quotes)).drop(
        "client_id", "rate_day"
    )
    assert_same_rows(
        rates_df, [(currencies[n], n, currencies[n - 1], 2.0**n) for n in range(1, 13)]
    )
