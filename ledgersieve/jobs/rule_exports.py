"""Export the stored rulesets as JSON, and preview the user-defined rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from ledgersieve.functions.rules import BUILT_IN_RULES
from ledgersieve.operators.staging import create_local_table, stage
from ledgersieve.plans.catalogue import load_rules, parse_rulesets
from ledgersieve.reports.integrity import ruleset_problems
from ledgersieve.sinks.workspace import Workspace

# Emit one entry per step to preserve step order, even when a column is listed twice. Unknown
# rules are exported by id, so that loading the configuration fails with a searchable identifier.
_CONFIG_JSON_EXPR = """
    to_json(struct(
        ruleset_id,
        ruleset_name,
        unique_columns AS unique_column,
        validations AS validation_rules,
        transform(steps, step -> struct(step.column, array(coalesce(step.rule_name, step.item)) AS rules))
            AS transform_rules))"""

_PHASES_EXPR = """
    map(
        'key', transform(unique_columns, name -> struct(name AS column_name, CAST(NULL AS string) AS operation)),
        'check', flatten(transform(validations, check -> transform(
            array_compact(array(
                IF(check.required, 'required', NULL),
                'length:' || nullif(check.length, 0),
                'type:' || nullif(check.type, ''))),
            operation -> struct(check.column AS column_name, operation)))),
        'rule', transform(steps, step -> struct(step.column AS column_name, step.rule_name AS operation)))"""


def compile_rulesets(
    rulesets: DataFrame, codes: DataFrame, workspace: Workspace
) -> DataFrame:
    """List the key columns, checks and steps of every ruleset, each numbered within its ``phase``.

    Each ruleset is also written to ``ruleset_configs`` as a JSON line readable by ``Ruleset.from_config``.
    Unknown rule ids and types are reported in the ``ruleset_problems`` table.
    """
    parsed = stage(parse_rulesets(rulesets, codes))
    workspace.table("ruleset_configs").append_lines(
        parsed.selectExpr(f"{_CONFIG_JSON_EXPR} AS config")
    )
    workspace.table("ruleset_problems").append(ruleset_problems(parsed))
    return (
        parsed.selectExpr("ruleset_id", f"explode({_PHASES_EXPR}) AS (phase, items)")
        .selectExpr("ruleset_id", "phase", "posexplode(items) AS (position, item)")
        .selectExpr("ruleset_id", "phase", "position + 1 AS seq", "item.*")
    )


def preview_pattern_rules(
    df: DataFrame, column: str, codes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Apply each user-defined rule independently to a column, returning one row per rule and changed input row.

    Rules with a missing or invalid pattern are skipped and reported in the ``broken_rules`` table.
    """
    custom_rules = {
        rule_id: rule
        for rule_id, rule in load_rules(codes).items()
        if rule.name not in BUILT_IN_RULES
    }
    invalid_rules = [
        {"rule_id": rule_id, "rule_name": rule.name}
        for rule_id, rule in custom_rules.items()
        if not rule.transform
    ]
    workspace.table("broken_rules").append(
        create_local_table(
            workspace.spark, invalid_rules, "rule_id bigint, rule_name string"
        )
    )

    input_col = col(column)
    results = [
        struct(lit(rule_id), rule.transform(input_col))
        for rule_id, rule in custom_rules.items()
        if rule.transform
    ]
    exploded_results = inline(
        array(*results).cast("array<struct<rule_id bigint, cleaned string>>")
    )
    return (
        df.select("row_id", input_col, exploded_results)
        .where(col("cleaned") != input_col)
        .select("rule_id", "row_id", "cleaned")
    )
