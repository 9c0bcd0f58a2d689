"""Compile all rulesets into one lookup table so a single Spark plan can apply each row's ruleset.

A separate plan per ruleset would scan the data once per ruleset. Instead, rows are joined to this
table, which stores validations and transformation recipes as data, with rules encoded as integers.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_min,
    array_position,
    array_size,
    broadcast,
    call_function,
    get,
    isnotnull,
    lit,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.functions.rules import (
    BUILT_IN_RULES,
    DATE_PART_RULES,
    FILL_CURRENCY,
    Rule,
)
from ledgersieve.operators.staging import create_local_table, stage
from ledgersieve.plans.catalogue import row_to_ruleset, load_rules, get_valid_rulesets
from ledgersieve.plans.ruleset import Recipe, Ruleset

# Maximum number of rulesets to compile locally and broadcast. Larger sets are compiled on the executors.
MAX_LOCAL_RULESETS = 5_000

# Maps a column name to its index in a row's ``cells``, or to null or -1 if the column is missing.
ColumnLocator = Callable[[Column], Column]

_RULE_CHAIN_FIELDS = "source string, rules array<int>"
_STEPS_TYPE = f"array<struct<step_no int, column string, rule_name string, rule int, {_RULE_CHAIN_FIELDS}>>"
_SCHEMA = f"""
    ruleset_id bigint,
    named_columns array<string>,
    unique_columns array<string>,
    validations array<struct<column string, type string, length int, required boolean>>,
    steps {_STEPS_TYPE},
    fallible_steps {_STEPS_TYPE},
    broken_step int,
    step_failures array<string>,
    recipes map<string, struct<{_RULE_CHAIN_FIELDS}>>,
    dropped array<string>,
    appended array<string>"""


class Rulebook:
    """Compiled rulesets keyed by ID. ``table`` has one row per ruleset, including its ``Lineage`` fields.

    ``numbers`` maps each rule to its integer encoding in the table. ``upstream_rules`` contains the rules needed
    to compute the inputs of steps that can fail.
    """

    def __init__(
        self,
        table: DataFrame,
        numbers: Mapping[Rule, int],
        upstream_rules: Collection[Rule],
        is_local: bool,
    ):
        self.table = table
        self._numbers = numbers
        self._before_fallible = upstream_rules
        self.is_local = is_local

    @classmethod
    def of(cls, spark: SparkSession, rulesets: Mapping[int, Ruleset]) -> "Rulebook":
        """Build a rulebook from in-memory rulesets."""
        rule_counts: Counter[Rule] = Counter()
        upstream_rules: set[Rule] = set()
        for ruleset in rulesets.values():
            lineage = ruleset.trace()
            rule_counts.update(
                rule for recipe in lineage.recipes.values() for rule in recipe.rules
            )
            for step, step_input in zip(ruleset.steps, lineage.step_inputs):
                rule_counts.update([*step_input.rules, step.rule])
                upstream_rules.update(step_input.rules if step.rule.accepts else ())
        # Number rules by frequency so the most common ones come first in the dispatch CASE expression.
        numbers = {
            rule: number for number, (rule, _) in enumerate(rule_counts.most_common())
        }
        rows = [
            _ruleset_to_row(ruleset_id, ruleset, numbers)
            for ruleset_id, ruleset in rulesets.items()
        ]
        return cls(
            create_local_table(spark, rows, _SCHEMA),
            numbers,
            upstream_rules,
            is_local=True,
        )

    @classmethod
    def load(
        cls,
        rulesets: DataFrame,
        codes: DataFrame,
        rule_registry: Mapping[str, Rule] = BUILT_IN_RULES,
    ) -> "Rulebook":
        """Load any number of stored rulesets and their rules, skipping rulesets with an unknown rule or type."""
        valid_rulesets = get_valid_rulesets(rulesets, codes)
        local_rows = valid_rulesets.limit(MAX_LOCAL_RULESETS + 1).toArrow().to_pylist()
        if len(local_rows) <= MAX_LOCAL_RULESETS:
            rule_ids = ", ".join(
                {str(step["rule_id"]) for row in local_rows for step in row["steps"]}
                or {"NULL"}
            )
            rules = load_rules(codes.where(f"code_id IN ({rule_ids})"), rule_registry)
            return cls.of(
                rulesets.sparkSession,
                {row["ruleset_id"]: row_to_ruleset(row, rules) for row in local_rows},
            )

        rule_ids = valid_rulesets.selectExpr(
            "explode(steps.rule_id) AS code_id"
        ).distinct()
        rules = load_rules(codes.join(rule_ids, "code_id", "left_semi"), rule_registry)
        candidate_rules = dict.fromkeys(
            [*rules.values(), FILL_CURRENCY, *DATE_PART_RULES.values()]
        )
        numbers = {
            rule: number
            for number, rule in enumerate(candidate_rules)
            if rule.transform
        }
        schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

        def compile_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    _ruleset_to_row(
                        row["ruleset_id"], row_to_ruleset(row, rules), numbers
                    )
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

        return cls(
            stage(valid_rulesets.mapInArrow(compile_batches, _SCHEMA)),
            numbers,
            numbers,
            is_local=False,
        )

    def for_join(self, ruleset_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived from ``table`` if the rulebook was compiled locally."""
        return broadcast(ruleset_df) if self.is_local else ruleset_df

    def attach(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the rulebook table on ``ruleset_id``."""
        return df.join(self.for_join(self.table), "ruleset_id")

    def apply(self, text: Column, rule_number: Column) -> Column:
        """Apply the rule identified by ``rule_number`` to ``text``."""
        return self._pick(
            rule_number, {rule: rule.transform(text) for rule in self._numbers}, text
        )

    def make(self, recipe: Column, cells: Column | str = "cells") -> Column:
        """Apply a recipe's rules to the source cell at the recipe's ``position``."""
        return aggregate(recipe["rules"], get(cells, recipe["position"]), self.apply)

    def first_failing_step(self) -> Column:
        """Return the number of the first step to fail on ``cells``. ``fallible_steps`` must have bound positions."""

        def apply_upstream_rule(text: Column, rule_number: Column) -> Column:
            rules = (rule for rule in self._numbers if rule in self._before_fallible)
            return self._pick(
                rule_number, {rule: rule.transform(text) for rule in rules}, text
            )

        def get_step_no_if_failing(step: Column) -> Column:
            def check_input(value: Column) -> Column:
                checks = {
                    rule: rule.accepts(value) for rule in self._numbers if rule.accepts
                }
                return when(
                    isnotnull(value) & ~self._pick(step["rule"], checks, lit(True)),
                    step["step_no"],
                )

            return aggregate(
                step["rules"],
                get("cells", step["position"]),
                apply_upstream_rule,
                check_input,
            )

        return array_min(transform("fallible_steps", get_step_no_if_failing))

    def _pick(
        self, rule_number: Column, rule_exprs: Mapping[Rule, Column], default: Column
    ) -> Column:
        branches = (
            arg
            for rule, expr in rule_exprs.items()
            for arg in (lit(self._numbers[rule]), expr)
        )
        return (
            call_function("decode", rule_number, *branches, default)
            if rule_exprs
            else default
        )


def _ruleset_to_row(
    ruleset_id: int, ruleset: Ruleset, numbers: Mapping[Rule, int]
) -> dict:
    lineage = ruleset.trace()

    def serialize_recipe(recipe: Recipe) -> dict:
        return {
            "source": recipe.source,
            "rules": [numbers[rule] for rule in recipe.rules],
        }

    steps = [
        {
            "step_no": step_no,
            "column": step.column,
            "rule_name": step.rule.name,
            "rule": numbers[step.rule],
        }
        | serialize_recipe(step_input)
        for step_no, (step, step_input) in enumerate(
            zip(ruleset.steps, lineage.step_inputs), start=1
        )
    ]
    return {
        "ruleset_id": ruleset_id,
        "named_columns": ruleset.named_columns,
        "unique_columns": ruleset.unique_columns,
        "validations": [
            asdict(validation)
            for validation in ruleset.validations
            if validation.check_names
        ],
        "steps": steps,
        "fallible_steps": [
            row for row, step in zip(steps, ruleset.steps) if step.rule.accepts
        ],
        "broken_step": lineage.broken_step,
        "step_failures": [step.failure_message for step in ruleset.steps],
        "recipes": [
            (column, serialize_recipe(recipe))
            for column, recipe in lineage.recipes.items()
        ],
        "dropped": lineage.dropped,
        "appended": lineage.appended,
    }


def fits(layout_columns: Column | str) -> Column:
    """Return whether ``layout_columns`` contains every column referenced by the ruleset."""
    return array_size(array_except("named_columns", layout_columns)) == 0


def bind_source_positions(recipes: Column | str, locator: ColumnLocator) -> Column:
    """Add a ``position`` field holding the source column's index to each recipe or step."""
    return transform(
        recipes, lambda recipe: recipe.withField("position", locator(recipe["source"]))
    )


def make_column_locator(column_names: Column | str) -> ColumnLocator:
    """Build a locator for cells ordered as in ``column_names``. Duplicate names resolve to the first match."""
    return lambda name: (array_position(column_names, name) - 1).cast("int")
