"""Tests for the stored configuration when edits arrive in multiple batches, late or duplicated."""

import pytest

from ledgersieve.jobs.admission import blocking_prefixes
from ledgersieve.queries import configuration
from ledgersieve.sources.current import CurrentTables
from tests.brute_force.configuration import get_blocking_prefixes_by_edit
from tests.support import (
    assert_same_rows,
    expected_rows,
    get_workspace_args,
    plain_tables,
    write_tables,
)


@pytest.mark.parametrize(
    "name", ["merge_ruleset_edits", "merge_client_edits", "apply_schedule_edits"]
)
def test_late_and_duplicate_edits_converge_to_same_table(
    spark, name, odd_rows, odd_dir, tmp_path, workspace
):
    edits = odd_rows["config_edits"]
    for run_id, batch in {
        "some": edits[::2],
        "others": edits[1::2],
        "some-again": edits[::2],
    }.items():
        data_dir = write_tables(tmp_path / run_id, **odd_rows | {"config_edits": batch})
        result_df = getattr(configuration, name)(
            spark, data_dir, **get_workspace_args(workspace.for_run(run_id))
        )
    assert_same_rows(result_df, expected_rows(name, odd_dir))


def test_repeated_purges_store_no_duplicates_and_apply_later_deletes(
    spark, odd_rows, odd_dir, tmp_path, workspace
):
    delete_edit = {"edit_id": 10**6, "edit_type": "delete_client", "client_id": 1}
    updated_dir = write_tables(
        tmp_path / "later",
        **odd_rows | {"config_edits": [*odd_rows["config_edits"], delete_edit]}
    )
    for run_id, data_dir in [
        ("one", odd_dir),
        ("two", updated_dir),
        ("two", updated_dir),
        ("three", odd_dir),
    ]:
        remaining_df = configuration.purge_deleted_clients(
            spark, data_dir, **get_workspace_args(workspace.for_run(run_id))
        )
    expected = expected_rows("purge_deleted_clients", updated_dir)
    assert_same_rows(remaining_df, expected)
    stored_dfs = CurrentTables(spark, odd_dir, workspace.folder.path).read(
        *workspace.folder.names()
    )
    assert sum(df.count() for df in stored_dfs) == len(expected)
    assert len(expected) < sum(len(odd_rows[name]) for name in workspace.folder.names())


def test_accepted_settings_are_stored_once_and_rejections_list_blocking_prefixes(
    spark, odd_dir, workspace
):
    configuration.admit_new_settings(spark, odd_dir, **get_workspace_args(workspace))
    assert configuration.admit_new_settings(
        spark, odd_dir, **get_workspace_args(workspace.for_run("again"))
    ).isEmpty()

    tables = plain_tables(odd_dir)
    edit_conflicts = list(get_blocking_prefixes_by_edit(tables))
    existing_ids = [setting.settings_id for setting in tables.extract_settings]
    accepted_edit_ids = [
        edit.edit_id for edit, conflicts in edit_conflicts if conflicts == []
    ]
    new_ids = {
        edit_id: settings_id
        for settings_id, edit_id in enumerate(accepted_edit_ids, max(existing_ids) + 1)
    }
    assert_same_rows(
        workspace.table("extract_settings").read().select("edit_id", "settings_id"),
        [*new_ids.items(), *((None, settings_id) for settings_id in existing_ids)],
    )
    mappings_table = workspace.table("column_mappings")
    assert (
        mappings_table.read().select("detail_id").distinct().count()
        == mappings_table.read().count()
    )
    assert_same_rows(
        mappings_table.of_this_run().select(
            "settings_id", "ordinal", "source_column", "dest_column"
        ),
        [
            (new_ids[row[0]], *row[1:4])
            for row in expected_rows("number_new_mappings", odd_dir)
            if row[0] in new_ids
        ],
    )
    stored_dfs = (
        workspace.table(name).of_this_run()
        for name in ("settings_verdicts", "blocking_prefixes")
    )
    assert_same_rows(
        blocking_prefixes(*stored_dfs),
        expected_rows("explain_refused_settings", odd_dir),
    )
