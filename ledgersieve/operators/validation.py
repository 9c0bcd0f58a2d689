"""Validate files, each against its own ruleset, in a single pass over their rows.

Each row stores its values in the ``cells`` array and includes the columns from :func:`bind_checks`.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from ledgersieve.functions.checks import (
    CHECK_ERROR_BITS,
    UNIQUE_ERROR_KEY,
    UNIQUE_MESSAGE,
    cell_error_mask,
    failed_checks,
    get_error_messages,
)
from ledgersieve.functions.text import column_named
from ledgersieve.operators.cleaning import compiled
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import with_columns_evaluated_once, stage
from ledgersieve.plans.rulebook import ColumnLocator, Rulebook, bind_source_positions
from ledgersieve.plans.ruleset import Ruleset

SUCCESS_RESPONSE = "File processed successfully!!!!"
UNUSABLE_SETTING_RESPONSE = "The setting is not usable."

STATUS_OK = 200
STATUS_REJECTED = 400
STATUS_BAD_CONFIG = 401


def bind_checks(locate: ColumnLocator) -> dict[str, Column]:
    """Bind a ruleset's ``unique_columns`` and ``validations`` to positions in ``cells``.

    The first element of ``checks`` is a null placeholder that represents the whole row.
    """
    validations = transform(
        "validations",
        lambda check: check.withField("position", locate(check["column"])),
    )
    return {
        "key_positions": transform("unique_columns", locate),
        "checks": concat(array(lit(None)), validations),
    }


def bind_checks_and_steps(locate: ColumnLocator) -> dict[str, Column]:
    """Extend :func:`bind_checks` with the ``fallible_steps`` that validation must also evaluate."""
    return bind_checks(locate) | {
        "fallible_steps": bind_source_positions("fallible_steps", locate)
    }


def row_key() -> Column:
    """Return a row's unique key values, or null if its ruleset defines no key."""
    return expr(
        "IF(size(key_positions) > 0, transform(key_positions, position -> get(cells, position)), NULL)"
    )


def explode_failed_checks(
    rows: DataFrame, passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Emit each row once with ``check_no`` 0, plus once per failed validation.

    Besides ``passthrough_columns``, the output has the validation as ``check``, the raw ``value``, and
    ``faults``, a bitmask of the failed checks.
    """
    projected = rows.select(*passthrough_columns, "cells", "checks")
    cells = projected.selectExpr(
        "* EXCEPT (checks)", "posexplode_outer(checks) AS (check_no, check)"
    ).selectExpr(
        "* EXCEPT (cells, check_no)",
        "coalesce(check_no, 0) AS check_no",
        "get(cells, check.position) AS value",
    )
    return with_columns_evaluated_once(
        cells, faults=cell_error_mask(col("value"), col("check"))
    ).where("check_no = 0 OR faults != 0")


def aggregate_file_violations(
    rows: DataFrame, file_columns: Sequence[str], failed_step: Column | None = None
) -> DataFrame:
    """Return one row per file with ``row_count``, ``violations`` and the earliest ``failed_step``.

    ``violations`` lists the failed checks in order, each with ``error_key``, ``message`` and
    ``bad_rows``. An input row with null ``cells`` is a placeholder for an empty file.

    Only row keys are shuffled, and they are partitioned by key so a large file is distributed across
    all tasks. Everything else is aggregated before the shuffle.
    """
    failed_step = expr("CAST(NULL AS int)") if failed_step is None else failed_step
    is_row = expr("cells IS NOT NULL AS is_row")
    cells = explode_failed_checks(
        rows,
        [
            *file_columns,
            is_row,
            row_key().alias("key"),
            failed_step.alias("failed_step"),
        ],
    )
    min_failed_step = expr("min(failed_step) AS failed_step")

    per_key = (
        cells.where("is_row OR check_no = 0")
        .groupBy(
            *file_columns,
            expr("IF(check_no = 0, key, NULL) AS key"),
            expr("IF(check_no = 0, NULL, struct(check_no, check, faults)) AS finding"),
        )
        .agg(
            expr("count_if(is_row) AS rows"),
            expr("min(IF(is_row, failed_step, NULL)) AS failed_step"),
        )
    )
    per_check = per_key.groupBy(*file_columns, "finding.check_no", "finding.check").agg(
        expr("sum(IF(finding IS NULL, rows, 0)) AS row_count"),
        expr("sum(IF(key IS NULL, 0, greatest(rows - 1, 0))) AS repeats"),
        *(
            expr(f"sum(IF(finding.faults & {bit} != 0, rows, 0)) AS bad_{name}")
            for name, bit in CHECK_ERROR_BITS.items()
        ),
        min_failed_step,
    )
    candidate_violations = array(
        _build_violation(lit(UNIQUE_ERROR_KEY), lit(UNIQUE_MESSAGE), "repeats"),
        *(
            _build_violation(*key_and_message, f"bad_{name}")
            for name, key_and_message in get_error_messages(col("check")).items()
        ),
    )
    return (
        per_check.withColumn("found", array_compact(candidate_violations))
        .groupBy(*file_columns)
        .agg(
            expr("sum(row_count) AS row_count"),
            expr(
                "flatten(sort_array(collect_list(struct(check_no, found))).found) AS violations"
            ),
            min_failed_step,
        )
    )


def _build_violation(error_key: Column, message: Column, count_column: str) -> Column:
    violation = struct(
        error_key.alias("error_key"),
        message.alias("message"),
        expr(f"{count_column} AS bad_rows"),
    )
    return when(expr(f"{count_column} > 0"), violation)


def validate_with_ruleset(ruleset: Ruleset, rows: DataFrame) -> DataFrame:
    """Validate each ``source_file`` against one static ruleset, compiled to plain column expressions.

    Input values are regular columns rather than ``cells``. The result matches that of
    :func:`aggregate_file_violations` followed by :func:`with_verdicts`.
    """
    lineage = ruleset.trace()
    null_step = lit(None).cast("int")
    failed_step_exprs = [
        when(isnotnull(step_input) & ~step.rule.accepts(step_input), step_no)
        for step_no, (step, step_input) in enumerate(
            zip(ruleset.steps, map(compiled, lineage.step_inputs)), start=1
        )
        if step.rule.accepts
    ]
    failure_conditions = {}
    violations = [
        _build_violation(lit(UNIQUE_ERROR_KEY), lit(UNIQUE_MESSAGE), "repeats")
    ]
    for index, validation in enumerate(ruleset.validations):
        check = struct(
            *(lit(value).alias(field) for field, value in asdict(validation).items())
        )
        check_failures = failed_checks(column_named(validation.column), check)
        error_messages = get_error_messages(check)
        for name in validation.check_names:
            failure_conditions[f"bad_{name}_{index}"] = check_failures[name]
            violations.append(
                _build_violation(*error_messages[name], f"bad_{name}_{index}")
            )

    keys = (
        column_named(name).alias(f"key_{index}")
        for index, name in enumerate(ruleset.unique_columns)
    )
    per_key = rows.groupBy("source_file", *keys).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        F.min(coalesce(*failed_step_exprs, null_step)).alias("failed_step"),
    )
    per_file = per_key.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *failure_conditions)),
        expr("sum(row_count - 1)" if ruleset.unique_columns else "0L").alias("repeats"),
        F.min("failed_step").alias("failed_step"),
    )
    file_violations = per_file.select(
        "source_file",
        "row_count",
        array_compact(array(*violations)).alias("violations"),
        "failed_step",
        lit(lineage.broken_step).cast("int").alias("broken_step"),
        lit([step.failure_message for step in ruleset.steps])
        .cast("array<string>")
        .alias("step_failures"),
    )
    return _with_outcome(file_violations, refusal=lit(None))


def explode_violations(
    file_violations: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Return one row per file and violation, with a 1-based ``seq`` in check order."""
    exploded = file_violations.selectExpr(
        *file_columns, "posexplode(violations) AS (position, violation)"
    )
    return exploded.selectExpr(*file_columns, "position + 1 AS seq", "violation.*")


def find_invalid_cells(rows: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Return one row per ``row_id`` and failed check, with ``check_name``, ``column_name`` and ``bad_value``.

    Among rows with the same key, all but the one with the lowest id fail the uniqueness check.
    """
    cells = explode_failed_checks(
        rows, ["row_id", *file_columns, row_key().alias("key")]
    )
    check_results = stage(
        cells.select("row_id", *file_columns, "key", "faults", "check.column", "value")
    )

    key_columns = [*file_columns, "key"]
    keyed_rows = check_results.where("faults = 0 AND key IS NOT NULL").select(
        "row_id", *key_columns
    )
    duplicate_keys = (
        keyed_rows.groupBy(key_columns)
        .agg(expr("min(row_id) AS first_id"), expr("count(*) AS rows"))
        .where("rows > 1")
    )
    duplicate_rows = lookup_join(
        keyed_rows, duplicate_keys, key_columns, spread_by="row_id"
    ).where("row_id > first_id")

    check_names_sql = ", ".join(
        f"IF(faults & {bit} != 0, '{name}', NULL)"
        for name, bit in CHECK_ERROR_BITS.items()
    )
    invalid_cells = check_results.where("faults != 0").selectExpr(
        "row_id",
        *file_columns,
        f"explode(array_compact(array({check_names_sql}))) AS check_name",
        "column AS column_name",
        "value AS bad_value",
    )
    return invalid_cells.union(
        duplicate_rows.selectExpr(
            "row_id", *file_columns, "'unique'", f"'{UNIQUE_ERROR_KEY}'", "NULL"
        )
    )


def with_verdicts(
    file_violations: DataFrame, rulebook: Rulebook, refusal: Column
) -> DataFrame:
    """Add ``outcome``, ``status`` and ``response`` to per-file validation results that have a ``ruleset_id``.

    ``refusal`` overrides the outcome for files that could not be validated, and is null otherwise.
    """
    steps = rulebook.for_join(
        rulebook.table.select("ruleset_id", "broken_step", "step_failures")
    )
    return _with_outcome(file_violations.join(steps, "ruleset_id", "left"), refusal)


def _with_outcome(file_violations: DataFrame, refusal: Column) -> DataFrame:
    failed_step = "least(failed_step, broken_step)"
    outcome = f"""CASE WHEN size(violations) > 0 THEN 'invalid'
                       WHEN {failed_step} IS NOT NULL THEN 'rule_failed'
                       ELSE 'processed' END"""
    return file_violations.withColumn(
        "outcome", coalesce(refusal, expr(outcome))
    ).selectExpr(
        "* EXCEPT (failed_step, broken_step, step_failures)",
        f"""CASE outcome WHEN 'processed' THEN {STATUS_OK}
                             WHEN 'bad_config' THEN {STATUS_BAD_CONFIG}
                             ELSE {STATUS_REJECTED} END AS status""",
        f"""CASE outcome WHEN 'processed' THEN '{SUCCESS_RESPONSE}'
                             WHEN 'invalid' THEN array_join(violations.message, '; ')
                             WHEN 'rule_failed' THEN get(step_failures, {failed_step} - 1) END AS response""",
    )
