"""Ruleset model: the unique key, validations and ordered transformation steps for a destination layout."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from ledgersieve.functions.checks import (
    CHECKED_TYPES,
    LOCAL_CURRENCY_COLUMN,
    UNCHECKED_TYPES,
)
from ledgersieve.functions.rules import (
    BUILT_IN_RULES,
    DATE_PART_RULES,
    FILL_CURRENCY,
    REMOVE_COLUMN,
    SPLIT_COLUMN_DATE,
    Rule,
)


@dataclass(frozen=True)
class Validation:
    """Validation checks for one column. An empty type or a length of 0 disables that check."""

    column: str
    type: str = ""
    length: int = 0
    required: bool = False

    def __post_init__(self) -> None:
        if self.type not in (*UNCHECKED_TYPES, *CHECKED_TYPES):
            raise ValueError(f"unknown type {self.type!r} for column {self.column!r}")

    @property
    def check_names(self) -> list[str]:
        """Names of the enabled checks, in reporting order."""
        enabled = {
            "required": self.required,
            "length": self.length != 0,
            "type": self.type in CHECKED_TYPES,
        }
        return [name for name in enabled if enabled[name]]


@dataclass(frozen=True)
class Step:
    """A transformation step that applies one rule to one column."""

    column: str
    rule: Rule

    @property
    def failure_message(self) -> str:
        """Error message reported when this step fails on a file."""
        return f"Unable to apply the rule {self.rule.name} on column {self.column}"


@dataclass(frozen=True)
class Recipe:
    """A chain of ``rules`` applied in order to the raw ``source`` column."""

    source: str
    rules: tuple[Rule, ...] = ()

    def then(self, rule: Rule) -> "Recipe":
        """Return a new recipe with ``rule`` appended."""
        return Recipe(self.source, (*self.rules, rule))


@dataclass
class Lineage:
    """Column-level lineage of a ruleset's transformation steps.

    The output schema is the input columns minus ``dropped``, followed by any ``appended`` columns
    not already present. Columns without an entry in ``recipes`` pass through unchanged.
    ``step_inputs`` holds the recipe for each step's input. It stops before ``broken_step``, the
    number of the first step that fails regardless of the data.
    """

    recipes: dict[str, Recipe] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    step_inputs: list[Recipe] = field(default_factory=list)
    broken_step: int | None = None

    def recipe_of(self, column: str) -> Recipe | None:
        """Return the recipe for a column, or None if the column has been dropped."""
        return self.recipes.get(
            column, None if column in self.dropped else Recipe(column)
        )


@dataclass(frozen=True)
class Ruleset:
    """Validations and transformation steps. A file must pass every check before the steps run in sequence."""

    unique_columns: tuple[str, ...] = ()
    validations: tuple[Validation, ...] = ()
    steps: tuple[Step, ...] = ()
    remove_duplicates: bool = False

    @classmethod
    def from_config(
        cls, config: Mapping | str, rules: Mapping[str, Rule] = BUILT_IN_RULES
    ) -> "Ruleset":
        """Build a ruleset from a JSON string or a parsed mapping.

        ``rules`` maps names to rules; extend it to register custom rules. Unknown rules and
        types raise ``ValueError``. Only the first validation for each column is used.
        """
        config = json.loads(config) if isinstance(config, str) else config
        validations: dict[str, Validation] = {}
        for entry in config.get("validation_rules") or ():
            column, type_name = entry["column"], (entry.get("type") or "").lower()
            validation = Validation(
                column, type_name, entry.get("length") or 0, bool(entry.get("required"))
            )
            validations.setdefault(column, validation)

        specs = [
            (entry["column"], name)
            for entry in config.get("transform_rules") or ()
            for name in entry["rules"]
        ]
        if unknown_rules := [name for _, name in specs if name not in rules]:
            raise ValueError(f"unknown rules: {unknown_rules}")
        return cls(
            unique_columns=tuple(config.get("unique_column") or ()),
            validations=tuple(validations.values()),
            steps=tuple(Step(column, rules[name]) for column, name in specs),
            remove_duplicates=bool(config.get("remove_duplicates")),
        )

    @property
    def named_columns(self) -> list[str]:
        """Distinct columns referenced by the ruleset. A compatible layout must contain all of them."""
        names = [
            *self.unique_columns,
            *(item.column for item in (*self.validations, *self.steps)),
        ]
        return list(dict.fromkeys(names))

    def trace(self) -> Lineage:
        """Resolve column lineage statically so Spark can compute each output column in a single expression."""
        lineage = Lineage()
        if any(
            check.column == LOCAL_CURRENCY_COLUMN and check.length
            for check in self.validations
        ):
            lineage.recipes[LOCAL_CURRENCY_COLUMN] = Recipe(LOCAL_CURRENCY_COLUMN).then(
                FILL_CURRENCY
            )

        for step_no, step in enumerate(self.steps, start=1):
            step_input = lineage.recipe_of(step.column)
            if step_input is None or step.rule.transform is None:
                lineage.broken_step = step_no
                break
            lineage.step_inputs.append(step_input)
            if step.rule == REMOVE_COLUMN:
                lineage.recipes.pop(step.column, None)
                lineage.dropped.append(step.column)
                lineage.appended = [
                    name for name in lineage.appended if name != step.column
                ]
            elif step.rule == SPLIT_COLUMN_DATE:
                lineage.recipes |= {
                    name: step_input.then(rule)
                    for name, rule in DATE_PART_RULES.items()
                }
                lineage.appended = list(
                    dict.fromkeys([*lineage.appended, *DATE_PART_RULES])
                )
            else:
                lineage.recipes[step.column] = step_input.then(step.rule)
        return lineage
