"""Reference implementations of the validation and cleansing queries on staged rows."""

from collections import Counter

from ledgersieve.sources.tables import FX_COLUMNS, LEDGER_COLUMNS
from tests.brute_force import cells, group_by, model
from tests.brute_force.cells import (
    WHITESPACE,
    collapse,
    is_money,
    no_special,
    number,
    three_letters,
    trim,
)


def files(tables, layouts=("ledger", "fx")):
    """Yield each file's (layout, source_file, ruleset_id) key, compatible rules or None, rows and row dicts."""
    stored_rules = cells.load_stored_rules(tables)
    for layout in layouts:
        rows, columns = (
            (tables.ledger_rows, LEDGER_COLUMNS)
            if layout == "ledger"
            else (tables.fx_rows, FX_COLUMNS)
        )
        sorted_rows = sorted(rows, key=lambda row: row.row_id)
        for (source_file, ruleset_id), file_rows in group_by(
            sorted_rows, lambda row: (row.source_file, row.ruleset_id)
        ).items():
            rules = stored_rules.get(ruleset_id)
            records = [
                {column: getattr(row, column) for column in columns}
                for row in file_rows
            ]
            yield (layout, source_file, ruleset_id), (
                rules if rules and rules.fits(columns) else None
            ), file_rows, records


def iter_accepted_files(tables):
    for (_, *file_key), rules, file_rows, records in files(tables, ["ledger"]):
        if rules and (run := rules.run(LEDGER_COLUMNS, records)).outcome == "processed":
            yield file_key, rules, file_rows, records, run


@model
def file_status(tables):
    for file_key, rules, file_rows, records in files(tables):
        run = rules.run(records[0], records) if rules else cells.Run("bad_config")
        yield *file_key, run.outcome, run.status, run.response, len(file_rows)


@model
def file_violations(tables):
    for file_key, rules, _, records in files(tables):
        for seq, (_, _, key, message, invalid_indices) in enumerate(
            rules.check(records) if rules else [], 1
        ):
            yield *file_key, seq, key, message, len(invalid_indices)


@model
def quarantine_bad_cells(tables):
    for (layout, source_file, _), rules, file_rows, records in files(tables):
        for check, column, _, _, invalid_indices in (
            rules.check(records) if rules else []
        ):
            yield from (
                (
                    layout,
                    file_rows[i].row_id,
                    source_file,
                    check,
                    column,
                    getattr(file_rows[i], column, None),
                )
                for i in invalid_indices
            )


@model
def apply_rulesets(tables):
    for file_key, _, file_rows, _, run in iter_accepted_files(tables):
        yield from (
            (row.row_id, *file_key, *map(cleaned.get, LEDGER_COLUMNS))
            for row, cleaned in zip(file_rows, run.rows)
        )


@model
def recheck_cleaned_files(tables):
    for file_key, rules, _, _, run in iter_accepted_files(tables):
        yield from (
            (*file_key, key, message, len(invalid_indices))
            for _, _, key, message, invalid_indices in rules.check(
                run.rows, run.columns
            )
        )


@model
def rule_impact(tables):
    counts_by_step = {}
    for (_, ruleset_id), rules, _, records, _ in iter_accepted_files(tables):
        columns = list(LEDGER_COLUMNS)
        rules.check(records)
        for step_no, (column, rule) in enumerate(rules.steps, 1):
            old_values = [row[column] for row in records]
            cells.apply_step(column, rule, columns, records)
            counts = counts_by_step.setdefault(
                (ruleset_id, step_no, column, rule.code_name), Counter()
            )
            for old_value, row in zip(old_values, records):
                counts.update(
                    cells=1,
                    changed=int(old_value != row.get(column)),
                    emptied=int(bool(old_value) and not row.get(column)),
                )
    return [
        (*step, counts["cells"], counts["changed"], counts["emptied"])
        for step, counts in counts_by_step.items()
    ]


@model
def revalidate_edited_rulesets(tables):
    sorted_edits = sorted(
        tables.config_edits, key=lambda edit: (edit.edited_at, edit.edit_id)
    )
    latest_edits = {
        edit.ruleset_id: edit
        for edit in sorted_edits
        if edit.edit_type == "save_ruleset"
    }
    for (_, source_file, ruleset_id), stored_rules, _, records in files(
        tables, ["ledger"]
    ):
        if edit := latest_edits.get(ruleset_id):
            failure_counts = [
                (
                    len(rules.check([dict(row) for row in records]))
                    if rules and rules.fits(LEDGER_COLUMNS)
                    else None
                )
                for rules in (stored_rules, cells.Rules(edit, tables.master_codes))
            ]
            statuses = (
                {None: "bad_config", 0: "valid"}.get(count, "invalid")
                for count in failure_counts
            )
            yield source_file, ruleset_id, edit.edit_id, *statuses, *failure_counts


@model
def stream_file_checks(tables):
    for source_file, rows in group_by(
        tables.ledger_rows, lambda row: row.source_file
    ).items():
        violation_counts = (
            len(rows)
            - len(
                {
                    (r.companycode, r.account, r.profitcenter, r.fiscalyear, r.period)
                    for r in rows
                }
            ),
            sum(not row.account for row in rows),
            sum(len(trim(row.fiscalyear) or "") > 4 for row in rows),
            sum(row.ccy1amt is not None and not is_money(row.ccy1amt) for row in rows),
        )
        yield source_file, len(rows), *violation_counts, (
            400 if any(violation_counts) else 200
        )


def apply_if_not_null(text, transform):
    return None if text is None else transform(text)


@model
def etl_gl_balances(tables):
    valid_files = {
        result[0] for result in stream_file_checks(tables) if result[-1] == 200
    }
    for row in tables.ledger_rows:
        if row.source_file in valid_files:
            yield (
                row.row_id,
                row.source_file,
                row.companycode,
                row.account.rstrip(WHITESPACE).rjust(10, "0"),
                row.profitcenter,
                apply_if_not_null(
                    row.accountdescription, lambda text: collapse(no_special(text))
                ),
                row.fiscalyear,
                row.period,
                (
                    "USD"
                    if row.ccy1 is None
                    else three_letters(row.ccy1.rstrip(WHITESPACE))
                ),
                apply_if_not_null(row.ccy1amt, lambda text: text.replace("-", "")),
            )


@model
def cleanse_fx_rates(tables):
    def is_valid(row):
        is_rate_valid = row.exchangerate is None or is_money(row.exchangerate)
        return (
            row.ratedate
            and row.fromcurrency
            and is_rate_valid
            and (row.typeid is None or cells.integer(row.typeid) is not None)
        )

    for source_file, rows in group_by(
        tables.fx_rows, lambda row: row.source_file
    ).items():
        for row in rows if all(map(is_valid, rows)) else []:
            passthrough_values = (
                row.tocurrency,
                row.exchangerate,
                row.typeid,
                row.customtext,
            )
            yield row.row_id, source_file, row.ratedate.lstrip(WHITESPACE), trim(
                row.fromcurrency
            ), *passthrough_values


@model
def clean_descriptions(tables):
    for row in tables.ledger_rows:
        if (text := row.accountdescription) is None:
            yield row.row_id, *[None] * 7
        else:
            whitespace_variants = (
                text.lstrip(WHITESPACE),
                text.rstrip(WHITESPACE),
                collapse(text),
            )
            yield row.row_id, *whitespace_variants, text.upper(), text.lower(), no_special(
                text
            ), collapse(
                no_special(text)
            ).upper()


@model
def normalize_accounts(tables):
    for row in tables.ledger_rows:
        if (text := row.account) is None:
            yield row.row_id, None, None, None
        else:
            yield row.row_id, text.lstrip("0"), text.rjust(10, "0"), trim(text).lstrip(
                "0"
            ).rjust(10, "0")


@model
def normalize_currencies(tables):
    for row in tables.ledger_rows:
        raw_codes = "USD" if row.ccy1 is None else row.ccy1, row.ccy2, row.ccy3
        codes = [apply_if_not_null(trim(code), str.upper) for code in raw_codes]
        num_invalid_length = sum(code is not None and len(code) != 3 for code in codes)
        yield row.row_id, *(
            apply_if_not_null(code, three_letters) for code in codes
        ), row.ccy1 is None, num_invalid_length


@model
def convert_amounts(tables):
    for row in tables.ledger_rows:
        for column in ("ccy1amt", "ccy2amt", "ccy3amt"):
            amount_text = (
                "0.00" if getattr(row, column) is None else getattr(row, column)
            )
            yield row.row_id, column, amount_text, amount_text.replace("-", ""), number(
                amount_text
            ), number(amount_text.replace("-", ""))


@model
def convert_rate_dates(tables):
    return [
        (
            row.row_id,
            cells.us_date(row.ratedate),
            *cells.split_and_pad(row.ratedate, "/", 3),
        )
        for row in tables.fx_rows
    ]


@model
def apply_regex_rules(tables):
    for rule in tables.master_codes:
        if (
            rule.kind == "rule"
            and rule.code_name not in cells.BUILT_IN_RULES
            and (pattern := cells.compile_rule_pattern(rule))
        ):
            for row in tables.ledger_rows:
                if (
                    row.accountdescription
                    and (text := pattern.sub("", row.accountdescription))
                    != row.accountdescription
                ):
                    yield rule.code_id, row.row_id, text
