"""Reference implementations of the inbox file and JSON request queries."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

from tests.brute_force import group_by, model
from tests.brute_force.cells import (
    WHITESPACE,
    Run,
    parse_id,
    integer,
    number,
    split_and_pad,
    parse_timestamp,
    load_stored_rules,
    trim,
)

AS_OF = datetime(2024, 12, 1)

# Field values that are parsed as null.
NULL_TOKENS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a NULL null NaN nan -NaN -nan #NA #N/A 1.#IND -1.#IND 1.#QNAN -1.#QNAN".split(),
}


def parse_delimited_text(text, separator):
    """Parse text character by character and return the complete records and whether a quote is left unclosed."""
    records, fields, state = [], [], "new line"
    for character in (text or "").removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            if character == '"':
                state = "after quote"
            else:
                fields[-1] += character
        elif character in "\r\n":
            if state != "new line":
                records.append(fields)
            state = "new line"
        else:
            if state == "new line":
                fields, state = [""], "new field"
            if character == separator:
                fields.append("")
                state = "new field"
            elif character == '"' and state in ("new field", "after quote"):
                fields[-1] += '"' * (state == "after quote")
                state = "quoted"
            else:
                fields[-1] += character
                state = "plain"
    return records, state == "quoted"


def parse_header(file, separator):
    return next(iter(parse_delimited_text(file.file_text, separator)[0]), None)


def read(file, separator):
    records, has_unclosed_quote = parse_delimited_text(file.file_text, separator)
    if (
        has_unclosed_quote
        or not records
        or any(len(record) > len(records[0]) for record in records)
    ):
        return None
    header = records[0]
    padded_records = (
        record + [""] * (len(header) - len(record)) for record in records[1:]
    )
    return header, [
        [None if cell in NULL_TOKENS else cell for cell in record]
        for record in padded_records
    ]


def get_separator(setting):
    return {"pipe": "|", "comma": ","}.get(setting.column_delimiter, "\t")


def match_files_to_settings(tables, files=None):
    settings = [
        setting
        for setting in tables.extract_settings
        if setting.data_format is not None
    ]
    settings_by_folder = group_by(
        settings, lambda setting: (setting.client_id, setting.tool_id)
    )
    for file in tables.inbox_files if files is None else files:
        for setting in settings_by_folder[file.client_id, file.tool_id]:
            prefix = setting.file_name_start
            name = file.file_name
            if (
                file.is_regular
                and name.startswith(prefix)
                and name[len(prefix) :].endswith("." + setting.data_format)
            ):
                yield file, setting


def get_primary_settings_by_file(tables):
    return {
        file.file_id: setting
        for file, setting in sorted(
            match_files_to_settings(tables), key=lambda pair: -pair[1].settings_id
        )
    }


def iter_files_with_separator(tables):
    primary_settings = get_primary_settings_by_file(tables)
    for file in tables.inbox_files:
        if file.is_regular:
            yield file, (
                get_separator(primary_settings[file.file_id])
                if file.file_id in primary_settings
                else "\t"
            )


def get_source_value(mapping, header, record):
    name = mapping.source_column
    return record[header.index(name)] if name in header and name != "[BLANK]" else None


class FeedModel:
    def __init__(self, tables):
        self.rules = load_stored_rules(tables)
        sorted_mappings = sorted(
            tables.column_mappings, key=lambda row: (row.ordinal, row.detail_id)
        )
        self.mappings = group_by(sorted_mappings, lambda row: row.settings_id)

    def is_usable(self, setting):
        dest_columns = [row.dest_column for row in self.mappings[setting.settings_id]]
        rules = self.rules.get(setting.ruleset_id)
        is_mapped = dest_columns and len(set(dest_columns) - {None}) == len(
            dest_columns
        )
        return bool(
            setting.data_format is not None
            and is_mapped
            and rules
            and rules.fits(dest_columns)
        )

    def run(self, setting, content):
        if not self.is_usable(setting):
            return Run("bad_config")
        if content is None:
            return Run("unreadable")
        (header, records), mappings = content, self.mappings[setting.settings_id]
        rows = [
            {row.dest_column: get_source_value(row, header, record) for row in mappings}
            for record in records
        ]
        return self.rules[setting.ruleset_id].run(
            [row.dest_column for row in mappings], rows
        )


def file_runs(tables, files=None):
    feed_model = FeedModel(tables)
    return [
        (file, setting, feed_model.run(setting, read(file, get_separator(setting))))
        for file, setting in match_files_to_settings(tables, files)
    ]


def get_published_files(tables):
    sorted_runs = sorted(
        file_runs(tables),
        key=lambda item: (item[0].modified_at, item[0].file_id, item[1].settings_id),
    )
    processed_runs = (item for item in sorted_runs if item[2].outcome == "processed")
    return {
        (file.client_id, file.tool_id, file.file_name): (file, setting, run)
        for file, setting, run in processed_runs
    }


@model
def process_inbox_files(tables):
    for file, setting, run in file_runs(tables):
        yield file.file_id, setting.settings_id, run.outcome, run.status, run.response, len(
            run.rows
        )


@model
def inbox_violations(tables):
    for file, setting, run in file_runs(tables):
        for seq, (_, _, key, message, invalid_indices) in enumerate(
            run.failed_checks, 1
        ):
            yield file.file_id, setting.settings_id, seq, key, message, len(
                invalid_indices
            )


@model
def deliver_clean_extracts(tables):
    for file_key, (_, _, run) in get_published_files(tables).items():
        yield from (
            (*file_key, line_no, line) for line_no, line in enumerate(run.lines())
        )


@model
def stream_inbox(tables):
    for file_key, (file, setting, run) in get_published_files(tables).items():
        yield *file_key, file.file_id, setting.settings_id, run.columns, len(run.rows)


@model
def stream_run_log(tables):
    """Yield the expected run log rows, omitting ``etl_id`` because its value is unspecified."""
    for file, setting, run in file_runs(tables):
        if run.outcome != "bad_config":
            ids = (
                file.file_id,
                setting.settings_id,
                setting.client_id,
                setting.tool_id,
                setting.dest_file_id,
            )
            yield *ids, "File", "SCHEDULER", file.file_name, run.status, run.response


@model
def run_due_schedules(tables):
    delivered_files = sorted(
        (f for f in tables.inbox_files if f.modified_at <= AS_OF),
        key=lambda f: (f.modified_at, f.file_id),
    )
    latest_files = {
        (file.client_id, file.tool_id, file.file_name): file for file in delivered_files
    }
    runs_by_setting = group_by(
        file_runs(tables, latest_files.values()), lambda item: item[1].settings_id
    )
    settings = {setting.settings_id: setting for setting in tables.extract_settings}
    feed_model = FeedModel(tables)
    for schedule in tables.run_schedules:
        setting = settings.get(parse_id(schedule.file_name_start))
        if not (
            setting
            and schedule.active == "Y"
            and schedule.date_from
            and schedule.date_from <= AS_OF
        ):
            continue
        ids = schedule.scheduler_id, setting.settings_id
        runs = [run for _, _, run in runs_by_setting[setting.settings_id]]
        if any(
            getattr(schedule, name) != getattr(setting, name)
            for name in ("client_id", "erp_id", "tool_id", "dest_file_id")
        ):
            yield *ids, "mismatch", 0, 0, 0
        elif not feed_model.is_usable(setting):
            yield *ids, "bad_config", 0, 0, 0
        else:
            num_passed = sum(run.outcome == "processed" for run in runs)
            yield *ids, "ran" if runs else "no_files", num_passed, len(
                runs
            ) - num_passed, sum(len(run.rows) for run in runs)


@model
def resume_inbox_run(tables):
    log_entries = group_by(
        tables.run_log, lambda row: (row.settings_id, row.rec_file_name)
    )
    for file, setting, run in file_runs(tables):
        statuses = [
            row.status
            for row in log_entries[setting.settings_id, file.file_name]
            if row.entry_date >= file.modified_at
        ]
        result = (
            ("skipped", None, 0)
            if 200 in statuses
            else ("retried" if statuses else "new", run.outcome, len(run.rows))
        )
        yield file.file_id, setting.settings_id, len(statuses), *result


@model
def parse_file_names(tables):
    for file in tables.inbox_files:
        if file.is_regular:
            stem, extension = (
                file.file_name.rsplit(".", 1)
                if "." in file.file_name
                else (file.file_name, None)
            )
            parts = split_and_pad(stem, "_", 4)
            yield file.file_id, stem, extension, *parts, parse_timestamp(parts[3])


@model
def header_catalogue(tables):
    for file, separator in iter_files_with_separator(tables):
        header = parse_header(file, separator) or []
        yield from (
            (file.file_id, index + 1, name, name in header[:index])
            for index, name in enumerate(header)
        )


@model
def scan_delimited(tables):
    for file, separator in iter_files_with_separator(tables):
        header, records = read(file, separator) or ([], [])
        for record_no, record in enumerate(records, 1):
            yield from (
                (file.file_id, record_no, index + 1, name, record[index])
                for index, name in enumerate(header)
            )


@model
def infer_column_types(tables):
    for file, separator in iter_files_with_separator(tables):
        header, records = read(file, separator) or ([], [])
        for index, name in enumerate(header):
            values = [record[index] for record in records]
            data_type = "string"
            if values and all(integer(value) is not None for value in values):
                data_type = "bigint"
            elif values and all(
                value is None or number(value) is not None for value in values
            ):
                data_type = "double"
            yield file.file_id, index + 1, name, data_type, values.count(None)


@model
def map_columns(tables):
    feed_model = FeedModel(tables)
    for file, setting in match_files_to_settings(tables):
        header, records = read(file, get_separator(setting)) or ([], [])
        for record_no, record in enumerate(records, 1):
            for column_no, mapping in enumerate(
                feed_model.mappings[setting.settings_id], 1
            ):
                yield file.file_id, setting.settings_id, record_no, column_no, mapping.dest_column, get_source_value(
                    mapping, header, record
                )


@model
def mapping_coverage(tables):
    feed_model = FeedModel(tables)
    for file, setting in match_files_to_settings(tables):
        if header := parse_header(file, get_separator(setting)):
            expected_columns = {
                row.source_column for row in feed_model.mappings[setting.settings_id]
            } - {"[BLANK]"}
            for name in expected_columns | set(header):
                coverage = (
                    "unused"
                    if name not in expected_columns
                    else "mapped" if name in header else "missing"
                )
                yield file.file_id, setting.settings_id, name, coverage


@model
def header_drift(tables):
    latest_headers = {}
    for file, setting in sorted(
        match_files_to_settings(tables),
        key=lambda pair: (pair[0].modified_at, pair[0].file_id),
    ):
        if header := parse_header(file, get_separator(setting)):
            prev_file_id, prev_header = latest_headers.get(
                setting.settings_id, (None, header)
            )
            latest_headers[setting.settings_id] = file.file_id, header
            if prev_header != header:
                added = sorted(set(header) - set(prev_header))
                dropped = sorted(set(prev_header) - set(header))
                yield setting.settings_id, file.file_id, prev_file_id, added, dropped, not added and not dropped


@model
def layout_families(tables):
    headers = {
        file.file_id: header
        for file, sep in iter_files_with_separator(tables)
        if (header := parse_header(file, sep))
    }
    files_by_layout = group_by(
        headers,
        lambda file_id: frozenset(trim(name).lower() for name in headers[file_id]),
    )
    unvisited = set(files_by_layout)
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbours = {
                other
                for other in unvisited
                if current & other
                and len(current - other) <= 1
                and len(other - current) <= 1
            }
            unvisited -= neighbours
            component += neighbours
        file_ids = [
            file_id for layout in component for file_id in files_by_layout[layout]
        ]
        yield from (
            (file_id, min(file_ids), len(file_ids), len(component))
            for file_id in file_ids
        )


@model
def stream_hourly_runs(tables):
    def get_hour_and_type(row):
        return (parse_timestamp(row.p_timestamp) or row.entry_date).replace(
            minute=0, second=0, microsecond=0
        ), row.exec_type

    for key, rows in group_by(tables.run_log, get_hour_and_type).items():
        yield *key, len(rows), sum(row.status == 200 for row in rows), sum(
            row.status != 200 for row in rows
        )


def parse_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant, parse_int=Decimal)
        columns = list(parsed["filedata"].values())
        is_tabular = all(
            isinstance(values, list) and len(values) == len(columns[0])
            for values in columns
        )
        return (
            parsed
            if is_tabular
            and all(
                isinstance(parsed[key], str) for key in ("aid", "type", "sid", "cid")
            )
            else None
        )
    except (ValueError, TypeError, KeyError, AttributeError):
        return None


def extract_payload(body):
    records = zip(*body["filedata"].values())
    return list(body["filedata"]), [
        [None if cell is None else str(cell) for cell in record] for record in records
    ]


def requests(tables):
    return [
        (request, parse_body(request.body))
        for request in {row.request_id: row for row in tables.api_requests}.values()
    ]


def resolve_request(tables, request, body):
    tool_id, file_type_id = (
        min(
            (
                code.code_id
                for code in tables.master_codes
                if (code.kind, code.short_code) == lookup_key
            ),
            default=None,
        )
        for lookup_key in (("tool", body["aid"]), ("file_type", body["type"]))
    )
    if tool_id is None or file_type_id is None:
        return tool_id, file_type_id, None, "unknown_code", None
    for level in (3, 2, 1):
        lookup_key = (
            request.client_id,
            tool_id,
            file_type_id,
            1,
            "_".join([body["type"], body["sid"], body["cid"]][:level]),
        )
        matches = [
            s
            for s in tables.extract_settings
            if (s.client_id, s.tool_id, s.dest_file_id, s.erp_id, s.file_name_start)
            == lookup_key
        ]
        if matches:
            return (
                tool_id,
                file_type_id,
                level,
                *(
                    ("resolved", matches[0])
                    if len(matches) == 1
                    else ("ambiguous", None)
                ),
            )
    return tool_id, file_type_id, None, "no_settings", None


def request_runs(tables):
    feed_model = FeedModel(tables)
    for request, body in requests(tables):
        if body is None:
            yield request, None, None, Run("bad_request")
            continue
        *_, status, setting = resolve_request(tables, request, body)
        run = (
            feed_model.run(setting, extract_payload(body))
            if setting
            else Run(status.replace("ambiguous", "no_settings"))
        )
        file_name = f"{body['type']}_{body['sid']}_{body['cid']}_{request.received_at:%Y%m%d%H%M%S}.txt"
        yield request, setting, file_name if run.outcome == "processed" else None, run


@model
def scan_json_columns(tables):
    for request, body in requests(tables):
        header, records = extract_payload(body) if body else ([], [])
        for row_no, record in enumerate(records, 1):
            yield from (
                (request.request_id, row_no, name, cell)
                for name, cell in zip(header, record)
            )


@model
def resolve_api_settings(tables):
    for request, body in requests(tables):
        if body:
            *resolution, setting = resolve_request(tables, request, body)
            yield request.request_id, *resolution, setting and setting.settings_id


@model
def process_api_requests(tables):
    for request, _, file_name, run in request_runs(tables):
        yield request.request_id, run.outcome, (
            200 if file_name else 400
        ), run.response, file_name, len(run.rows)


@model
def deliver_api_extracts(tables):
    sorted_runs = sorted(
        request_runs(tables), key=lambda item: (item[0].received_at, item[0].request_id)
    )
    published_files = {
        (request.client_id, setting.tool_id, name): (request, run)
        for request, setting, name, run in sorted_runs
        if name
    }
    for file_key, (request, run) in published_files.items():
        yield from (
            (*file_key, line_no, request.request_id, line)
            for line_no, line in enumerate(run.lines())
        )


@model
def stream_api_requests(tables):
    for client_day, runs in group_by(
        request_runs(tables),
        lambda item: (item[0].client_id, item[0].received_at.date()),
    ).items():
        outcomes = Counter(run.outcome for *_, run in runs)
        rejected = outcomes["invalid"] + outcomes["rule_failed"]
        processed = outcomes["processed"]
        yield *client_day, len(runs) - rejected - processed, rejected, processed, sum(
            len(run.rows) for *_, run in runs
        )


@model
def upload_gl_json(tables):
    for request, body in requests(tables):
        if not body or body["type"] != "GLBALS":
            continue
        header, records = extract_payload(body)
        rows = [dict(zip(header, record)) for record in records]
        if not {
            "companycode",
            "ccy1amt",
            "fiscalyear",
            "accountdescription",
            "profitcenter",
        } <= set(header):
            continue
        if len({(row["companycode"], row["ccy1amt"]) for row in rows}) < len(rows):
            continue
        for row_no, row in enumerate(rows, 1):
            del row["fiscalyear"]
            row["accountdescription"] = row["accountdescription"] and row[
                "accountdescription"
            ].lstrip(WHITESPACE)
            row["profitcenter"] = (
                "0.00" if row["profitcenter"] is None else row["profitcenter"]
            )
            row["ccy1amt"] = row["ccy1amt"] and row["ccy1amt"].replace("-", "")
            yield from (
                (request.request_id, row_no, name, cell) for name, cell in row.items()
            )
