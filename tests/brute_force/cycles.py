"""Reference models for end-to-end cycles of edits, runs and reports."""

from collections import Counter
from types import SimpleNamespace as Row

from tests.brute_force import configuration, deliveries, group_by, model
from tests.brute_force.cells import parse_id


def get_usable_runs(tables):
    """Return (file, setting, run) for each run with a usable setting. The file is None for API requests."""
    runs = deliveries.file_runs(tables) + [
        (None, setting, run) for _, setting, _, run in deliveries.request_runs(tables)
    ]
    return [
        (file, setting, run)
        for file, setting, run in runs
        if setting and run.outcome != "bad_config"
    ]


@model
def run_and_report(tables):
    skipped_keys = {
        row[:2] for row in deliveries.resume_inbox_run(tables) if row[3] == "skipped"
    }
    log_entries = [(row, row.status, row.exec_type, 0) for row in tables.run_log] + [
        (setting, run.status, "MANUAL" if file else "API", 1)
        for file, setting, run in get_usable_runs(tables)
        if not file or (file.file_id, setting.settings_id) not in skipped_keys
    ]
    file_types = {
        code.code_id: code.short_code
        for code in tables.master_codes
        if code.kind == "file_type"
    }
    client_short_names = {
        client.client_id: client.client_short for client in tables.erp_clients
    }
    run_counts, new_run_counts = Counter(), Counter()
    for feed, status, exec_type, is_new in log_entries:
        group_keys = [("status", str(status)), ("exec_type", exec_type)]
        group_keys += (
            [("file_type", file_types[feed.dest_file_id])]
            if feed.dest_file_id in file_types
            else []
        )
        group_keys += (
            [("client", client_short_names[feed.client_id])]
            if feed.client_id in client_short_names
            else []
        )
        run_counts.update(group_keys)
        new_run_counts.update(group_keys * is_new)
    return [(*key, count, new_run_counts[key]) for key, count in run_counts.items()]


def apply_all_edits(tables):
    """Return the tables with configuration edits applied. Newly admitted settings use ``(edit_id,)`` as their ID."""
    rulesets = {row.ruleset_id: row for row in tables.rulesets}
    for edit in configuration.get_sorted_edits(
        tables, "save_ruleset", "delete_ruleset"
    ):
        rulesets[edit.ruleset_id] = (
            edit.edit_type == "save_ruleset" and edit.ruleset_id is not None and edit
        )
    admitted_edits = [
        edit
        for edit, conflicts in configuration.get_blocking_prefixes_by_edit(tables)
        if conflicts == []
    ]
    settings = tables.extract_settings + [
        Row(**vars(edit), settings_id=(edit.edit_id,)) for edit in admitted_edits
    ]
    mappings = tables.column_mappings + [
        Row(
            settings_id=(edit.edit_id,),
            source_column=source,
            dest_column=dest,
            ordinal=ordinal,
            detail_id=0,
        )
        for edit in admitted_edits
        for ordinal, (source, dest) in enumerate(
            zip(edit.source_cols or [], edit.dest_cols or [])
        )
    ]
    deleted_client_ids = {
        edit.client_id
        for edit in configuration.get_sorted_edits(tables, "delete_client")
    }
    return Row(
        rulesets=[ruleset for ruleset in rulesets.values() if ruleset],
        extract_settings=[
            setting
            for setting in settings
            if setting.client_id not in deleted_client_ids
        ],
        column_mappings=mappings,
        master_codes=tables.master_codes,
        inbox_files=tables.inbox_files,
        api_requests=tables.api_requests,
        deleted=deleted_client_ids - {None},
    )


@model
def run_saved_configuration(tables):
    updated_tables = apply_all_edits(tables)
    clients = [
        *tables.erp_clients,
        *configuration.get_sorted_edits(tables, "save_client"),
    ]
    client_short_names = {row.client_id: row.client_short for row in clients}
    active_flags = {
        row.scheduler_id: row.active == "Y"
        for row in tables.run_schedules
        if row.client_id not in updated_tables.deleted
    }
    for edit in configuration.get_sorted_edits(
        tables, "toggle_schedule", "delete_schedule"
    ):
        if (
            was_active := active_flags.pop(edit.scheduler_id, None)
        ) is not None and edit.edit_type == "toggle_schedule":
            active_flags[edit.scheduler_id] = not was_active
    active_schedule_counts = Counter(
        parse_id(row.file_name_start)
        for row in tables.run_schedules
        if active_flags.get(row.scheduler_id)
    )

    feeds = deliveries.FeedModel(updated_tables)
    runs_by_setting = group_by(
        get_usable_runs(updated_tables), lambda item: item[1].settings_id
    )
    for setting in updated_tables.extract_settings:
        key = setting.settings_id
        successful_runs = [
            (file, run)
            for file, _, run in runs_by_setting[key]
            if run.outcome == "processed"
        ]
        file_count = sum(file is not None for file, _ in successful_runs)
        counts = (
            file_count,
            len(successful_runs) - file_count,
            len(runs_by_setting[key]) - len(successful_runs),
            sum(len(run.rows) for _, run in successful_runs),
        )
        ids = (None, *key) if isinstance(key, tuple) else (key, None)
        yield *ids, client_short_names.get(setting.client_id), feeds.is_usable(
            setting
        ), active_schedule_counts[key], *counts
