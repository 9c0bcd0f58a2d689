"""Validation and rule impact reports for staged files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline

from ledgersieve.operators.staged_files import (
    FILE_KEYS,
    LAYOUT_FILE_KEYS,
    StagedFiles,
    checkable_rows,
    validate_layouts,
)
from ledgersieve.operators.staging import stage
from ledgersieve.operators.validation import (
    aggregate_file_violations,
    explode_violations,
)


def file_status(layouts: Mapping[str, StagedFiles]) -> DataFrame:
    """Return one validation result per file in each layout."""
    return validate_layouts(layouts).select(
        *LAYOUT_FILE_KEYS, "outcome", "status", "response", "row_count"
    )


def file_violations(layouts: Mapping[str, StagedFiles]) -> DataFrame:
    """Return one row per file and failed check, numbered in check order."""
    return explode_violations(
        aggregate_file_violations(
            checkable_rows(layouts).where("fits"), LAYOUT_FILE_KEYS
        ),
        LAYOUT_FILE_KEYS,
    )


def violations_after_cleaning(files: StagedFiles) -> DataFrame:
    """Revalidate accepted files after cleaning, and return one row per file and failed check."""
    return files.violations_after_cleaning(stage(files.verdicts())).select(
        *FILE_KEYS, inline("violations")
    )


def rule_impact(files: StagedFiles) -> DataFrame:
    """Count the cells in accepted files that each ruleset step ``changed`` and ``emptied``."""
    step_keys = ["ruleset_id", "step_no"]
    counts = (
        files.step_effects(stage(files.verdicts()))
        .groupBy(step_keys)
        .agg(
            count("*").alias("cells"),
            expr("count_if(before IS DISTINCT FROM after) AS changed"),
            expr("count_if(before != '' AND coalesce(after, '') = '') AS emptied"),
        )
    )
    steps = files.rulebook.table.selectExpr("ruleset_id", "inline(steps)")
    return counts.join(files.rulebook.for_join(steps), step_keys).selectExpr(
        *step_keys, "column AS column_name", "rule_name", "cells", "changed", "emptied"
    )
