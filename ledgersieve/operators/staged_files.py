"""Validate and clean files staged as table rows, already in their destination layout."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, transform, when

from ledgersieve.functions.text import quoted_name
from ledgersieve.operators.cleaning import bind_recipes, apply_recipes
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import with_columns_evaluated_once
from ledgersieve.operators.validation import (
    bind_checks,
    bind_checks_and_steps,
    aggregate_file_violations,
    with_verdicts,
)
from ledgersieve.plans.rulebook import (
    Rulebook,
    fits,
    bind_source_positions,
    make_column_locator,
)

FILE_KEYS = ["source_file", "ruleset_id"]
LAYOUT_FILE_KEYS = ["layout", *FILE_KEYS]


class StagedFiles:
    """Staged rows with ``row_id``, ``source_file``, ``ruleset_id`` and the string ``columns``.

    A file is identified by ``source_file`` and ``ruleset_id``. Files can be any size, because no
    operation here groups, sorts or joins a whole file in a single task.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], rulebook: Rulebook):
        self.rows = rows
        self.columns = list(columns)
        self.rulebook = rulebook
        self._layout = lit(self.columns).cast("array<string>")
        self._locate = make_column_locator(self._layout)
        self._fitting = rulebook.table.where(fits(self._layout))

    def checkable(self) -> DataFrame:
        """Return rows with ``cells`` and bound checks. ``fits`` is true if the ruleset matches the layout, else null."""
        bound_columns = bind_checks_and_steps(self._locate)
        rows = self._with_plan(
            self.rows, self._fitting, bound_columns | {"fits": lit(True)}
        )
        return rows.select("row_id", *FILE_KEYS, "fits", "cells", *bound_columns)

    def verdicts(self) -> DataFrame:
        """Return one row per file with ``row_count``, ``violations``, ``outcome``, ``status`` and ``response``."""
        return _validate_files(self.checkable(), FILE_KEYS, self.rulebook)

    def accepted_rows(self, verdicts: DataFrame) -> DataFrame:
        """Return the raw rows of files that passed validation."""
        accepted_files = verdicts.where("outcome = 'processed'").select(FILE_KEYS)
        return lookup_join(
            self.rows, accepted_files, FILE_KEYS, "left_semi", spread_by="row_id"
        )

    def judged_rows(self, verdicts: DataFrame) -> DataFrame:
        """Return every row with its file's ``outcome`` and ``response``, cleaning only accepted files.

        Columns dropped by a step are set to null, and columns added by a step are omitted.
        """
        rows_with_outcome = lookup_join(
            self.rows,
            verdicts.select(*FILE_KEYS, "outcome", "response"),
            FILE_KEYS,
            spread_by="row_id",
        )
        rows = self._with_plan(
            rows_with_outcome,
            self._fitting,
            {"outputs": bind_recipes(self._layout, self._locate)},
        )
        cells = when(
            expr("outcome = 'processed'"), apply_recipes(self.rulebook, "outputs")
        ).otherwise(col("cells"))
        cell_exprs = {
            name: f"cells[{index}] AS {quoted_name(name)}"
            for index, name in enumerate(self.columns)
        }
        columns = (
            cell_exprs.get(name, quoted_name(name)) for name in self.rows.columns
        )
        return with_columns_evaluated_once(rows, cells=cells).selectExpr(
            *columns, "outcome", "response"
        )

    def violations_under(self, rulesets: DataFrame, version_column: str) -> DataFrame:
        """Return each file's ``violations`` using the given parsed rulesets instead of the rulebook.

        Each file is validated against every compatible version of its ruleset, identified by
        ``version_column``. Cleaning steps are not evaluated.
        """
        bound_columns = bind_checks(self._locate)
        plans = (
            rulesets.where("is_sound")
            .where(fits(self._layout))
            .withColumns(bound_columns)
        )
        rows = lookup_join(
            self.rows,
            plans.select("ruleset_id", version_column, *bound_columns),
            ["ruleset_id"],
            spread_by="row_id",
        )
        return aggregate_file_violations(
            self._with_cells(rows), [*FILE_KEYS, version_column]
        )

    def violations_after_cleaning(self, verdicts: DataFrame) -> DataFrame:
        """Return each accepted file's ``violations`` after cleaning, skipping checks that need a dropped column."""
        pruned_rulesets = self._fitting.selectExpr(
            "* EXCEPT (unique_columns, validations)",
            "IF(arrays_overlap(unique_columns, dropped), array(), unique_columns) AS unique_columns",
            "filter(validations, check -> NOT array_contains(dropped, check.column)) AS validations",
        )
        bound_columns = bind_checks(self._locate) | {
            "outputs": bind_recipes(self._layout, self._locate)
        }
        rows = self._with_plan(
            self.accepted_rows(verdicts), pruned_rulesets, bound_columns
        )
        return aggregate_file_violations(
            with_columns_evaluated_once(
                rows, cells=apply_recipes(self.rulebook, "outputs")
            ),
            FILE_KEYS,
        )

    def step_effects(self, verdicts: DataFrame) -> DataFrame:
        """Return the ``before`` and ``after`` values for each accepted row and each ``step_no`` of its ruleset."""

        def build_step_input(step: Column) -> Column:
            return struct(step["step_no"], step["rule"], self.rulebook.make(step))

        rows = self._with_plan(
            self.accepted_rows(verdicts),
            self._fitting,
            {"steps": bind_source_positions("steps", self._locate)},
        )
        steps = rows.select(
            "ruleset_id",
            inline(transform("steps", build_step_input)).alias(
                "step_no", "rule", "before"
            ),
        )
        return with_columns_evaluated_once(
            steps, after=self.rulebook.apply(col("before"), col("rule"))
        )

    def _with_cells(self, rows: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(
            rows, cells=array(*map(quoted_name, self.columns)).cast("array<string>")
        )

    def _with_plan(
        self, rows: DataFrame, rulesets: DataFrame, plan_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``cells`` and join in ``plan_columns``, which are computed once per ruleset in the rulebook."""
        plans = self.rulebook.for_join(
            rulesets.withColumns(dict(plan_columns)).select("ruleset_id", *plan_columns)
        )
        return self._with_cells(rows).join(plans, "ruleset_id", "left")


def checkable_rows(layouts: Mapping[str, StagedFiles]) -> DataFrame:
    """Union the checkable rows of several layouts, tagging each row with its ``layout`` name."""
    tagged_dfs = (
        files.checkable().withColumn("layout", lit(name))
        for name, files in layouts.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def validate_layouts(layouts: Mapping[str, StagedFiles]) -> DataFrame:
    """Return a verdict for each file across several layouts, which must share one rulebook."""
    (rulebook,) = {files.rulebook for files in layouts.values()}
    return _validate_files(checkable_rows(layouts), LAYOUT_FILE_KEYS, rulebook)


def _validate_files(
    rows: DataFrame, file_columns: Sequence[str], rulebook: Rulebook
) -> DataFrame:
    file_violations = aggregate_file_violations(
        rows, [*file_columns, "fits"], rulebook.first_failing_step()
    )
    return with_verdicts(
        file_violations, rulebook, refusal=expr("IF(fits, NULL, 'bad_config')")
    ).drop("fits")
