"""Apply one ruleset to plain delimited files of any size, preserving each file's own columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_except, col, expr, lit, size

from ledgersieve.filesystem import Folder
from ledgersieve.functions.text import tab_separated
from ledgersieve.operators.cleaning import (
    bind_recipes,
    apply_recipes,
    remove_duplicates,
    get_output_columns,
)
from ledgersieve.operators.ordering import OrderedGroups, RangePartitioning
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import with_columns_evaluated_once, stage
from ledgersieve.operators.validation import (
    bind_checks_and_steps,
    aggregate_file_violations,
    with_verdicts,
)
from ledgersieve.plans.rulebook import Rulebook, make_column_locator
from ledgersieve.plans.ruleset import Ruleset
from ledgersieve.session import get_shuffle_partitions
from ledgersieve.sinks.text_files import result_path, write_text_files
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.large_files import LargeFiles

# Approximate upper bound on the input bytes whose output rows a single task sorts.
RANGE_BYTES = 64 << 20

# Suffix duplicate header names with their column position so that no column is lost.
_UNIQUE_HEADER_EXPR = "transform(header, (name, i) -> IF(array_position(header, name) > i, name, name || '.' || (i + 1)))"


class TransformResult(NamedTuple):
    """Per-file verdicts, and each output ``line`` with its ``source_file`` and an increasing ``line_no``.

    For a single-file transform, ``ranges`` holds the range partitioning of the lines.
    """

    verdicts: DataFrame
    lines: DataFrame
    ranges: RangePartitioning | None = None

    def numbered_lines(self) -> DataFrame:
        """Return the lines numbered consecutively per file, starting at 0 for the header."""
        ordered_lines = OrderedGroups(
            self.lines, ["source_file"], ["line_no"], self.ranges
        )
        return ordered_lines.numbered("number", start=0).selectExpr(
            "source_file", "line", "number AS line_no"
        )


def transform_files(
    source: LargeFiles,
    ruleset: Ruleset,
    workspace: Workspace,
    columns: Sequence[str] = (),
) -> TransformResult:
    """Validate and clean the files, and write each valid file as TSV under ``transformed_files``.

    Verdicts are appended to ``transformed_status``. If ``columns`` is given, every file is conformed to that schema.
    """
    result = _transform(source, ruleset, workspace, columns)
    lines = result.lines.withColumn("path", result_path(col("source_file")))
    workspace.table("transformed_files").commit(
        lambda folder: write_text_files(lines, folder)
    )
    return result


def transform_file(
    source: LargeFiles, ruleset: Ruleset, workspace: Workspace, output_path: str
) -> TransformResult:
    """Transform a single file as in :func:`transform_files`, writing to ``output_path`` if it passes validation."""
    files = source.files.select("source_file").collect()
    if len(files) != 1:
        raise ValueError(
            f"one output path cannot take the results of {len(files)} files"
        )
    ranges = _get_offset_ranges(workspace.spark, files[0].source_file)
    result = _transform(source, ruleset, workspace, ())
    folder, _, file_name = Folder(workspace.spark, output_path).path.rpartition("/")
    write_text_files(
        result.lines.withColumn("path", lit(file_name)),
        Folder(workspace.spark, f"{folder}/"),
        ranges,
    )
    return TransformResult(result.verdicts, result.lines, ranges)


def _get_offset_ranges(spark: SparkSession, source_file: str) -> RangePartitioning:
    """Partition a file into equal byte ranges, the last one unbounded.

    ``line_no`` is a row id, which reflects the record's offset in the source file.
    """
    file_size = sum(file.size for file in Folder(spark, source_file).matching_files())
    # Deduplication skews the range sizes, so use at least two ranges per shuffle partition.
    num_ranges = max(2 * get_shuffle_partitions(spark), file_size // RANGE_BYTES + 1)
    return RangePartitioning(
        num_ranges,
        expr(
            f"int(least(line_no DIV {file_size // num_ranges + 1}, {num_ranges - 1}))"
        ),
    )


def _transform(
    source: LargeFiles, ruleset: Ruleset, workspace: Workspace, columns: Sequence[str]
) -> TransformResult:
    rulebook = Rulebook.of(workspace.spark, {0: ruleset})
    locate_column = make_column_locator("header")
    checks = bind_checks_and_steps(locate_column)
    files = source.files.withColumns(
        {"header": expr(_UNIQUE_HEADER_EXPR), "ruleset_id": expr("0L")}
    )
    target_columns = array_distinct(lit(list(columns))) if columns else col("header")
    file_plans = stage(
        rulebook.attach(files)
        .withColumns(
            {
                "result_columns": get_output_columns(target_columns),
                "missing": array_except("named_columns", target_columns),
            }
        )
        .withColumns(
            checks | {"outputs": bind_recipes("result_columns", locate_column)}
        )
        .select(
            *files.columns,
            *checks,
            "result_columns",
            "missing",
            "outputs",
            size("header").alias("width"),
        )
    )

    def get_records(selected_plans: DataFrame, *plan_columns: str) -> DataFrame:
        plan_lookup = selected_plans.select("source_file", "header_id", *plan_columns)
        return lookup_join(
            source.records, plan_lookup, ["source_file"], spread_by="row_id"
        ).where("row_id > header_id")

    records_to_validate = get_records(
        file_plans.where("fault IS NULL AND size(missing) = 0"), *checks
    )
    file_violations = aggregate_file_violations(
        records_to_validate, ["source_file"], rulebook.first_failing_step()
    )
    error_outcome = expr(
        "CASE WHEN fault IS NOT NULL THEN 'unreadable' WHEN size(missing) > 0 THEN 'bad_config' END"
    )
    verdicts = workspace.table("transformed_status").append(
        with_verdicts(
            file_plans.join(file_violations, "source_file", "left"),
            rulebook,
            error_outcome,
        ).selectExpr(
            "source_file",
            "outcome",
            "status",
            "coalesce(response, fault, 'Missing columns: ' || array_join(missing, ', ')) AS response",
            "zeroifnull(row_count) AS row_count",
            "violations",
        )
    )

    valid_files = file_plans.join(
        verdicts.where("outcome = 'processed'"), "source_file", "left_semi"
    )
    if ruleset.remove_duplicates:
        padded_cells = expr(
            "concat(cells, array_repeat(string(NULL), width - size(cells)))"
        )
        deduplicated = remove_duplicates(
            get_records(valid_files, "width").withColumn("cells", padded_cells),
            ["cells"],
        )
        records = lookup_join(
            deduplicated,
            valid_files.select("source_file", "outputs"),
            ["source_file"],
            spread_by="row_id",
        )
    else:
        records = get_records(valid_files, "outputs")
    cleaned = with_columns_evaluated_once(
        records, cells=apply_recipes(rulebook, "outputs")
    ).select("source_file", "row_id", "cells")
    output_rows = cleaned.union(
        valid_files.select("source_file", "header_id", "result_columns")
    )
    lines = output_rows.select(
        "source_file",
        expr("row_id AS line_no"),
        tab_separated(col("cells")).alias("line"),
    )
    return TransformResult(verdicts, stage(lines))
