"""Jobs for files that are staged as rows of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgersieve.functions.text import column_named, tab_separated
from ledgersieve.operators.cleaning import build_cleaned_columns, remove_duplicates
from ledgersieve.operators.skew import lookup_join, ensure_min_parallelism
from ledgersieve.operators.staged_files import (
    LAYOUT_FILE_KEYS,
    StagedFiles,
    checkable_rows,
)
from ledgersieve.operators.staging import stage
from ledgersieve.operators.validation import find_invalid_cells, validate_with_ruleset
from ledgersieve.plans.ruleset import Ruleset
from ledgersieve.sinks.text_files import result_path, write_text_files
from ledgersieve.sinks.workspace import Workspace


def apply_own_rulesets(
    files: StagedFiles, workspace: Workspace, prefix: str
) -> DataFrame:
    """Route staged rows to the ``<prefix>_clean`` and ``<prefix>_rejected`` tables, and return the clean rows.

    Every row is written to exactly one table. Rejected rows are stored unchanged with the rejection
    reason. Verdicts are appended to ``<prefix>_status``.
    """
    verdicts = workspace.table(f"{prefix}_status").append(files.verdicts())
    clean_table = f"{prefix}_clean"
    rejected_table = f"{prefix}_rejected"
    target_table = when(col("outcome") == "processed", clean_table).otherwise(
        rejected_table
    )
    return workspace.route(
        files.judged_rows(verdicts), target_table, [clean_table, rejected_table]
    )[clean_table]


def apply_ruleset(
    df: DataFrame,
    columns: Sequence[str],
    ruleset: Ruleset,
    workspace: Workspace,
    prefix: str,
) -> DataFrame:
    """Validate and clean every file using one ruleset, and return the clean rows.

    ``df`` has ``row_id``, ``source_file`` and the string ``columns``. Each file's verdict is appended to
    ``<prefix>_status`` and the clean rows to ``<prefix>_clean``. Each valid file, regardless of size, is
    also written as a single TSV file under ``<prefix>_files``.
    """
    if missing_columns := [
        column for column in ruleset.named_columns if column not in columns
    ]:
        raise ValueError(
            f"the ruleset names columns that the rows lack: {missing_columns}"
        )
    verdicts = workspace.table(f"{prefix}_status").append(
        validate_with_ruleset(ruleset, df)
    )
    valid_files = verdicts.where("outcome = 'processed'")
    valid_files = valid_files.select(
        "source_file", result_path(col("source_file")).alias("_path")
    )

    df = (
        remove_duplicates(df, columns)
        if ruleset.remove_duplicates
        else ensure_min_parallelism(df, "row_id")
    )
    cleaned_columns = build_cleaned_columns(ruleset, columns)
    clean_rows = workspace.table(f"{prefix}_clean").append(
        lookup_join(df, valid_files, ["source_file"], spread_by="row_id").select(
            "_path",
            "row_id",
            "source_file",
            *(expr.alias(column) for column, expr in cleaned_columns.items()),
        )
    )
    headers = valid_files.select(
        "_path", lit(None), tab_separated([lit(column) for column in cleaned_columns])
    )
    records = clean_rows.select(
        "_path",
        "row_id",
        tab_separated([column_named(column) for column in cleaned_columns]),
    )
    lines = records.union(headers).toDF("path", "line_no", "line")
    workspace.table(f"{prefix}_files").commit(
        lambda folder: write_text_files(lines, folder)
    )
    return clean_rows.drop("_path")


def quarantine_bad_cells(
    files_by_layout: Mapping[str, StagedFiles], workspace: Workspace
) -> DataFrame:
    """Append each invalid row in full, with its ``reasons``, to ``<layout>_quarantine``.

    Returns one row per layout, row and failed check.
    """
    invalid_cells = stage(
        find_invalid_cells(checkable_rows(files_by_layout), LAYOUT_FILE_KEYS)
    )
    reasons = invalid_cells.groupBy("layout", "row_id").agg(
        F.expr(
            "sort_array(collect_list(struct(check_name, column_name, bad_value))) AS reasons"
        )
    )
    for layout, files in files_by_layout.items():
        layout_reasons = reasons.where(col("layout") == layout).drop("layout")
        workspace.table(f"{layout}_quarantine").append(
            files.rows.join(layout_reasons, "row_id")
        )
    return invalid_cells.select(
        "layout", "row_id", "source_file", "check_name", "column_name", "bad_value"
    )
