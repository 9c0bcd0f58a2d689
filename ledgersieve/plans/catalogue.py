"""Load and parse stored rules and rulesets."""

from collections.abc import Mapping

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, flatten, struct, transform, try_element_at

from ledgersieve.functions.checks import is_known_type
from ledgersieve.functions.rules import BUILT_IN_RULES, Rule, pattern_rule
from ledgersieve.functions.text import split_comma_list
from ledgersieve.functions.values import to_id
from ledgersieve.operators.staging import collect_bounded, with_columns_evaluated_once
from ledgersieve.plans.codes import select_codes
from ledgersieve.plans.ruleset import Ruleset, Step, Validation

# Each rule a job uses adds a branch to its query plan, so the number of rules must be bounded.
MAX_RULES = 10_000

_ENTRIES = """
    transform(coalesce(details, array()), entry -> named_struct(
        'column', coalesce(entry.column_name, ''),
        'stored_type', coalesce(entry.column_type, ''),
        'type', lower(coalesce(entry.column_type, '')),
        'length', coalesce(entry.column_length, 0),
        'required', coalesce(entry.required, 0) != 0,
        'rules', entry.rules))"""

_FIRST_ENTRY_PER_COLUMN = """
    transform(
        filter(entries, (entry, index) -> array_position(entries.column, entry.column) = index + 1),
        entry -> struct(entry.column, entry.type, entry.length, entry.required))"""


def _is_valid_pattern(spark: SparkSession, pattern: str | None) -> bool:
    try:
        return (
            bool(pattern)
            and spark._jvm.java.util.regex.Pattern.compile(pattern) is not None
        )
    except IllegalArgumentException:
        return False


def load_rules(
    codes: DataFrame, implementations: Mapping[str, Rule] = BUILT_IN_RULES
) -> dict[int, Rule]:
    """Load stored rules keyed by id. Rules not in ``implementations`` fall back to removing matches of their regex."""
    stored_rules = select_codes(codes, "rule", name="code_name", pattern="rule_regexp")
    rules = {}
    for rule_id, name, pattern in collect_bounded(stored_rules, MAX_RULES, "rules"):
        if name in implementations:
            rules[rule_id] = implementations[name]
        elif _is_valid_pattern(codes.sparkSession, pattern):
            rules[rule_id] = pattern_rule(name, pattern)
        else:
            rules[rule_id] = Rule(name, transform=None)
    return rules


def parse_rulesets(rulesets: DataFrame, codes: DataFrame) -> DataFrame:
    """Parse the ``uniq_flds`` and ``details`` of stored or submitted rulesets, adding these columns:

    * ``unique_columns`` and ``named_columns`` (every column the ruleset references);
    * ``validations``: the checks from the first entry for each column;
    * ``steps``: ``column``, the raw ``item``, and ``rule_id`` and ``rule_name`` (null if unknown);
    * ``unknown_rules`` and ``unknown_types``, plus ``is_sound``, which is true if both are empty.
    """
    rule_names = select_codes(codes, "rule", name="code_name").selectExpr(
        "map_from_entries(collect_list(struct(rule_id, name)))"
    )

    def parse_steps(entry: Column) -> Column:
        def parse_step(item: Column) -> Column:
            rule_id = to_id(item)
            rule_name = try_element_at("rule_names", rule_id)
            return struct(
                entry["column"].alias("column"),
                item.alias("item"),
                rule_id.alias("rule_id"),
                rule_name.alias("rule_name"),
            )

        return transform(split_comma_list(entry["rules"]), parse_step)

    entries = with_columns_evaluated_once(rulesets, entries=expr(_ENTRIES)).withColumn(
        "rule_names", rule_names.scalar()
    )
    parsed_rulesets = with_columns_evaluated_once(
        entries,
        unique_columns=split_comma_list("uniq_flds"),
        validations=expr(_FIRST_ENTRY_PER_COLUMN),
        steps=flatten(transform("entries", parse_steps)),
        unknown_types=F.filter("entries", lambda entry: ~is_known_type(entry["type"]))[
            "stored_type"
        ],
    )
    return parsed_rulesets.selectExpr(
        "* EXCEPT (entries, rule_names)",
        "array_union(unique_columns, validations.column) AS named_columns",
        "filter(steps, step -> step.rule_name IS NULL).item AS unknown_rules",
        "size(unknown_rules) + size(unknown_types) = 0 AS is_sound",
    )


def get_valid_rulesets(rulesets: DataFrame, codes: DataFrame) -> DataFrame:
    """Return parsed rulesets, excluding those that reference an unknown rule or type."""
    valid_rulesets = parse_rulesets(rulesets, codes).where("is_sound")
    return valid_rulesets.select("ruleset_id", "unique_columns", "validations", "steps")


def row_to_ruleset(row: Mapping, rules: Mapping[int, Rule]) -> Ruleset:
    """Build a ``Ruleset`` from a row returned by :func:`get_valid_rulesets`."""
    return Ruleset(
        unique_columns=tuple(row["unique_columns"]),
        validations=tuple(
            Validation(**validation) for validation in row["validations"]
        ),
        steps=tuple(
            Step(step["column"], rules[step["rule_id"]]) for step in row["steps"]
        ),
    )
