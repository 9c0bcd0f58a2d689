"""Integration tests for config edits, runs and reports that share a workspace. Clients and files are synthetic."""

from datetime import datetime

import pytest

from ledgersieve.jobs.requests import RequestBatch
from ledgersieve.queries import configuration, cycles, inbox, run_log
from tests.feeds import CONFIGURATION, FEED, make_delivery
from tests.support import (
    assert_same_rows,
    expected_rows,
    get_workspace_args,
    collect_rows,
    read_stored_texts,
    write_tables,
)


def test_saved_edits_apply_to_runs_and_reports_include_new_runs(
    spark, tmp_path, workspace
):
    new_settings = {
        "client_id": 2,
        "ruleset_id": 1,
        "file_name_start": "NEW",
        "data_format": "txt",
    }
    new_settings |= {"source_cols": ["No"], "dest_cols": ["account"]}
    edits = [
        FEED | new_settings | {"edit_type": "save_settings"},
        {"edit_type": "delete_client", "client_id": 1},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        inbox_files=[
            make_delivery(1, "GL.txt", "Acct\n1"),
            make_delivery(2, "NEW.txt", "No\n2") | {"client_id": 2},
        ],
        config_edits=[
            edit | {"edit_id": n, "edited_at": datetime(2024, 1, 1)}
            for n, edit in enumerate(edits)
        ],
        run_log=[FEED | {"etl_id": 1, "status": 400, "exec_type": "API"}],
        **CONFIGURATION,
    )
    workspace_args = {"workspace": workspace.folder.path}
    configuration.admit_new_settings(spark, data_dir, **workspace_args)
    configuration.purge_deleted_clients(spark, data_dir, **workspace_args)
    outcomes_df = inbox.process_inbox_files(spark, data_dir, **workspace_args)

    assert_same_rows(
        outcomes_df.select("file_id", "settings_id", "outcome"), [(2, 3, "processed")]
    )
    assert read_stored_texts(workspace, "out") == {
        "2/11/NEW.txt": "account\n0000000002\n"
    }
    charts_df = run_log.refresh_dashboard(spark, data_dir, **workspace_args).where(
        "chart = 'status'"
    )
    assert_same_rows(charts_df.select("item", "runs"), [("200", 1), ("400", 1)])
    assert collect_rows(
        run_log.dashboard_counts(spark, data_dir, **workspace_args)
    ) == [(0, 1, 0, 1, 1)]
    assert collect_rows(run_log.dashboard_counts(spark, data_dir)) == [(1, 1, 2, 0, 1)]
    mapping_df = configuration.mapping_listing(
        spark, data_dir, settings_id=3, **workspace_args
    )
    assert collect_rows(mapping_df) == [(3, 1, 2, 1, 11, 21, "NEW", "No", "account")]
    assert configuration.prefix_listing(
        spark, data_dir, client_id=1, **workspace_args
    ).isEmpty()


def test_resumed_cycle_does_not_log_duplicate_runs(
    spark, odd_dir, workspace, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RequestBatch, "publish", fail_publish)
        cycles.run_and_report(spark, odd_dir, **get_workspace_args(workspace))
    assert_same_rows(
        cycles.run_and_report(spark, odd_dir, **get_workspace_args(workspace)),
        expected_rows("run_and_report", odd_dir),
    )
    events_df = run_log.activity_events(spark, odd_dir, workspace=workspace.folder.path)
    assert events_df.select("etl_id").distinct().count() == events_df.count()


def test_saving_edits_is_idempotent(spark, odd_dir, workspace):
    cycles.run_saved_configuration(spark, odd_dir, **get_workspace_args(workspace))
    rerun_df = cycles.run_saved_configuration(
        spark, odd_dir, **get_workspace_args(workspace.for_run("again"))
    )
    assert_same_rows(rerun_df, expected_rows("run_saved_configuration", odd_dir))
