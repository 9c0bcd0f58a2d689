"""Cell-by-cell reference implementations of value parsing, transformation rules, validation and full runs."""

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

import regex

SUCCESS_RESPONSE = "File processed successfully!!!!"
TYPES = ("", "string", "numeric", "currency", "date")

WHITESPACE = "".join(
    regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3100))))
)


def trim(text):
    return None if text is None else text.strip(WHITESPACE)


def integer(text):
    if (
        text is not None
        and regex.fullmatch(r"[+-]?[0-9]+", trim(text))
        and -(2**63) <= int(trim(text)) < 2**63
    ):
        return int(trim(text))
    return None


def number(text):
    if text is not None and regex.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(text)
    ):
        return float(trim(text))
    return None


def is_money(text):
    return number(text.replace("-", "").replace(",", "")) is not None


def parse_id(text):
    return int(text) if regex.fullmatch("[0-9]+", text) else None


def us_date(text):
    match = regex.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def parse_timestamp(text):
    match = regex.fullmatch("([0-9]{4})" + "([0-9]{2})" * 5, text or "")
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def amount(text):
    normalized = (trim(text) or "").replace(",", "")
    unsigned = (
        normalized[1:] if normalized.startswith("-") else normalized.removesuffix("-")
    )
    if not regex.fullmatch(r"[0-9]{1,15}(\.[0-9]{1,2})?", unsigned):
        return None
    return Decimal(unsigned) if unsigned == normalized else -Decimal(unsigned)


def split_and_pad(text, separator, count):
    return ([] if text is None else text.split(separator) + [None] * count)[:count] or [
        None
    ] * count


def collapse(text):
    return regex.sub(r"\p{White_Space}+", " ", trim(text))


def no_special(text):
    return regex.sub(r"[^\p{L}\p{N}_\p{White_Space}]+", " ", text)


def three_letters(text):
    return (
        text[:2] + text[3] if len(text) > 3 else text + "Z" if len(text) < 3 else text
    )


class RuleFailedError(Exception):
    pass


def to_decimal(text):
    if number(text) is None:
        raise RuleFailedError
    return repr(number(text))


TEXT_RULES = {
    "remove_leading_space": lambda text: text.lstrip(WHITESPACE),
    "remove_trailing_space": lambda text: text.rstrip(WHITESPACE),
    "remove_whitespace_between": collapse,
    "change_upper_case": str.upper,
    "change_to_uppercase": str.upper,
    "change_to_lowercase": str.lower,
    "remove_special_characters": no_special,
    "remove_leading_zero": lambda text: text.lstrip("0"),
    "add_leading_zeros": lambda text: text.rjust(10, "0"),
    "replace_values": lambda text: text.replace("-", ""),
    "make_to_decimal": to_decimal,
    "change_four_digit_currency_to_three": three_letters,
    "change_date_format": lambda text: us_date(text) and us_date(text).isoformat(),
}
BUILT_IN_RULES = (*TEXT_RULES, "empty_to_zero", "split_column_date", "remove_column")


def compile_rule_pattern(rule):
    try:
        return regex.compile(rule.rule_regexp) if rule.rule_regexp else None
    except regex.error:
        return None


def apply_step(column, rule, columns, rows):
    """Apply a rule to one column, mutating ``columns`` and ``rows`` in place."""
    rule_name = rule.code_name
    if column not in columns or (
        rule_name not in BUILT_IN_RULES and not compile_rule_pattern(rule)
    ):
        raise RuleFailedError
    if rule_name == "remove_column":
        columns.remove(column)
    if rule_name == "split_column_date":
        columns += [part for part in ("month", "day", "year") if part not in columns]
    for row in rows:
        value = row[column]
        if rule_name == "remove_column":
            del row[column]
        elif rule_name == "split_column_date":
            row.update(zip(("month", "day", "year"), split_and_pad(value, "/", 3)))
        elif rule_name == "empty_to_zero":
            row[column] = "0.00" if value is None else value
        elif value is not None:
            row[column] = (
                TEXT_RULES[rule_name](value)
                if rule_name in TEXT_RULES
                else compile_rule_pattern(rule).sub("", value)
            )


def items(text):
    return [trim(item) for item in text.split(",")] if text else []


@dataclass
class Run:
    outcome: str
    response: str | None = None
    columns: list = field(default_factory=list)
    rows: list = field(default_factory=list)
    failed_checks: list = field(default_factory=list)

    @property
    def status(self):
        return {"processed": 200, "bad_config": 401}.get(self.outcome, 400)

    def lines(self):
        def quote(text):
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set('\t"\r\n')
                else text
            )

        records = [
            self.columns,
            *([row[name] or "" for name in self.columns] for row in self.rows),
        ]
        return ["\t".join(map(quote, record)) for record in records]


class Rules:
    """A stored or submitted ruleset."""

    def __init__(self, ruleset, master_codes):
        rules_by_id = {
            code.code_id: code for code in master_codes if code.kind == "rule"
        }
        defaults = {
            "column_name": "",
            "column_type": "",
            "column_length": 0,
            "required": 0,
            "rules": "",
        }
        self.entries = [
            {
                key: (entry or {}).get(key) or default
                for key, default in defaults.items()
            }
            for entry in ruleset.details or []
        ]
        self.keys = items(ruleset.uniq_flds)
        self.first_entries = {}
        for entry in self.entries:
            self.first_entries.setdefault(entry["column_name"], entry)
        rule_refs = [
            (entry["column_name"], raw_id)
            for entry in self.entries
            for raw_id in items(entry["rules"])
        ]
        self.steps = [
            (column, rules_by_id.get(parse_id(raw_id))) for column, raw_id in rule_refs
        ]
        self.unknown_rules = {
            raw_id for _, raw_id in rule_refs if parse_id(raw_id) not in rules_by_id
        }
        self.unknown_types = {
            entry["column_type"]
            for entry in self.entries
            if entry["column_type"].lower() not in TYPES
        }
        self.named = {*self.keys, *self.first_entries}

    def fits(self, columns):
        return (
            self.named <= set(columns)
            and not self.unknown_rules
            and not self.unknown_types
        )

    def check(self, rows, columns=None):
        """Return the failed checks as (check, column, error key, message, invalid row indexes).

        Null ``ccy1`` values are filled in place if that column has a length check.
        """
        available_columns = self.named if columns is None else set(columns)
        failures, first_index_by_key = [], {}

        def run_check(check, column, error_key, message, is_invalid):
            if invalid_indexes := [
                index for index, row in enumerate(rows) if is_invalid(row[column])
            ]:
                failures.append((check, column, error_key, message, invalid_indexes))

        if self.keys and set(self.keys) <= available_columns:
            keys = [tuple(row[name] for name in self.keys) for row in rows]
            if duplicate_indexes := [
                index
                for index, key in enumerate(keys)
                if first_index_by_key.setdefault(key, index) != index
            ]:
                failures.append(
                    (
                        "unique",
                        "unique_columns",
                        "unique_columns",
                        "Duplicate rows found!",
                        duplicate_indexes,
                    )
                )
        for name, entry in self.first_entries.items():
            if name not in available_columns:
                continue
            max_length, required, column_type = (
                entry["column_length"],
                entry["required"],
                entry["column_type"].lower(),
            )
            if required:
                run_check(
                    "required", name, name, f"{name} is required.", lambda v: not v
                )
            if max_length:
                for row in rows:
                    if name == "ccy1" and row[name] is None:
                        row[name] = "USD"
                message = f"{name} length greater than {max_length}"
                run_check(
                    "length",
                    name,
                    f"{name}_length",
                    message,
                    lambda v: v is not None and len(trim(v)) > max_length,
                )
            if column_type == "numeric":
                message = f"Invalid type for {name} expected integer."
                run_check(
                    "type",
                    name,
                    f"{name}_",
                    message,
                    lambda v: integer(v) is None and (required or v is not None),
                )
            if column_type == "currency":
                message = f"Invalid type for {name} expected float."
                run_check(
                    "type",
                    name,
                    f"{name}_",
                    message,
                    lambda v: v is not None and not is_money(v),
                )
            if column_type == "date":
                message = f"Invalid format for {name} expected MM/DD/YYYY."
                run_check(
                    "type",
                    name,
                    f"{name}_",
                    message,
                    lambda v: v is not None and not us_date(v),
                )
        return failures

    def run(self, columns, rows):
        columns, rows = list(columns), [dict(row) for row in rows]
        if failures := self.check(rows):
            return Run(
                "invalid",
                "; ".join(message for _, _, _, message, _ in failures),
                failed_checks=failures,
            )
        for column, rule in self.steps:
            try:
                apply_step(column, rule, columns, rows)
            except RuleFailedError:
                return Run(
                    "rule_failed",
                    f"Unable to apply the rule {rule.code_name} on column {column}",
                )
        return Run("processed", SUCCESS_RESPONSE, columns, rows)


def load_stored_rules(tables):
    return {
        ruleset.ruleset_id: Rules(ruleset, tables.master_codes)
        for ruleset in tables.rulesets
    }
