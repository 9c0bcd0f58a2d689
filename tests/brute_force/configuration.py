"""Reference models for sequentially applied configuration edits and configuration audits."""

from collections import Counter

from tests.brute_force import group_by, model
from tests.brute_force.cells import parse_id, load_stored_rules


def get_sorted_edits(tables, *edit_types):
    matching_edits = (
        edit for edit in tables.config_edits if edit.edit_type in edit_types
    )
    return sorted(matching_edits, key=lambda edit: (edit.edited_at, edit.edit_id))


@model
def merge_ruleset_edits(tables):
    current_rulesets = {
        row.ruleset_id: (row.ruleset_name, row, None) for row in tables.rulesets
    }
    for edit in get_sorted_edits(tables, "save_ruleset", "delete_ruleset"):
        current_rulesets.pop(edit.ruleset_id, None)
        if edit.edit_type == "save_ruleset" and edit.ruleset_id is not None:
            current_rulesets[edit.ruleset_id] = edit.new_name, edit, edit.edit_id
    for ruleset_id, (name, version, edit_id) in current_rulesets.items():
        for ordinal, entry in list(enumerate(version.details or [], 1)) or [(0, None)]:
            yield ruleset_id, ordinal, name, version.uniq_flds, *(
                entry.values() if entry else [None] * 5
            ), edit_id


def get_blocking_prefixes_by_edit(tables):
    """Yield each submitted setting with its conflicting prefixes, or with None if the setting is incomplete."""

    def get_scope_key(row):
        return row.client_id, row.tool_id, row.dest_file_id

    settings_by_scope = group_by(tables.extract_settings, get_scope_key)
    for edit in get_sorted_edits(tables, "save_settings"):
        new_prefix = edit.file_name_start
        if new_prefix is None or None in get_scope_key(edit):
            yield edit, None
            continue
        prefixes = (
            row.file_name_start for row in settings_by_scope[get_scope_key(edit)]
        )
        conflicts = [
            prefix
            for prefix in prefixes
            if prefix.startswith(new_prefix) or new_prefix.startswith(prefix)
        ]
        if not conflicts:
            settings_by_scope[get_scope_key(edit)].append(edit)
        yield edit, conflicts


@model
def admit_new_settings(tables):
    for edit, conflicts in get_blocking_prefixes_by_edit(tables):
        yield edit.edit_id, (
            "incomplete"
            if conflicts is None
            else "refused" if conflicts else "admitted"
        ), len(conflicts or [])


@model
def explain_refused_settings(tables):
    for edit, conflicts in get_blocking_prefixes_by_edit(tables):
        yield from (
            (edit.edit_id, edit.file_name_start, prefix)
            for prefix in set(conflicts or [])
        )


@model
def compile_rulesets(tables):
    for ruleset_id, rules in load_stored_rules(tables).items():
        checks = []
        for name, entry in rules.first_entries.items():
            checks += [(name, "required")] * bool(entry["required"])
            checks += [(name, f"length:{entry['column_length']}")] * bool(
                entry["column_length"]
            )
            checks += [(name, f"type:{entry['column_type'].lower()}")] * bool(
                entry["column_type"]
            )
        steps_by_phase = {
            "key": [(name, None) for name in rules.keys],
            "check": checks,
            "rule": [(column, rule and rule.code_name) for column, rule in rules.steps],
        }
        for phase, steps in steps_by_phase.items():
            yield from (
                (ruleset_id, phase, seq, *step) for seq, step in enumerate(steps, 1)
            )


@model
def config_integrity(tables):
    rulesets = load_stored_rules(tables)
    clients = {client.client_id: client for client in tables.erp_clients}
    mappings = group_by(tables.column_mappings, lambda row: row.settings_id)
    valid_ids = {"client_id": clients, "ruleset_id": rulesets}
    for name, kind in (
        ("erp_id", "erp"),
        ("tool_id", "tool"),
        ("dest_file_id", "file_type"),
    ):
        valid_ids[name] = {
            code.code_id for code in tables.master_codes if code.kind == kind
        }

    for setting in tables.extract_settings:
        settings_id, client = setting.settings_id, clients.get(setting.client_id)
        yield from (
            ("unknown_reference", settings_id, name)
            for name, ids in valid_ids.items()
            if getattr(setting, name) not in ids
        )
        for name in ("erp_id", "tool_id"):
            if client and getattr(setting, name) not in (
                getattr(client, name + "s") or []
            ):
                yield "unlinked", settings_id, name
        dest_counts = Counter(row.dest_column for row in mappings[settings_id])
        yield from (
            ("repeated_destination", settings_id, name)
            for name, count in dest_counts.items()
            if count > 1
        )
        if not dest_counts:
            yield "no_mapping", settings_id, ""
        elif rules := rulesets.get(setting.ruleset_id):
            yield from (
                ("unmapped_column", settings_id, name)
                for name in rules.named - set(dest_counts)
            )
    for ruleset_id, rules in rulesets.items():
        yield from (
            ("unknown_rule", ruleset_id, raw_id) for raw_id in rules.unknown_rules
        )
        yield from (("unknown_type", ruleset_id, name) for name in rules.unknown_types)
    settings_ids = {setting.settings_id for setting in tables.extract_settings}
    for schedule in tables.run_schedules:
        if parse_id(schedule.file_name_start) not in settings_ids:
            yield "no_setting", schedule.scheduler_id, schedule.file_name_start
