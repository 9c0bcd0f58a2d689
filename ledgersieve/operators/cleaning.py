"""Apply ruleset cleaning steps to validated rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    coalesce,
    count,
    expr,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgersieve.functions.text import column_named
from ledgersieve.plans.rulebook import ColumnLocator, Rulebook, bind_source_positions
from ledgersieve.plans.ruleset import Recipe, Ruleset


def get_output_columns(layout: Column | str) -> Column:
    """Return the ordered column names that result from applying a ruleset's steps to a layout."""
    return array_union(array_except(layout, "dropped"), "appended")


def bind_recipes(column_names: Column | str, locator: ColumnLocator) -> Column:
    """Bind each column's recipe from the row's ruleset to its source position. Dropped columns yield null."""

    def get_recipe(name: Column) -> Column:
        source = when(~array_contains("dropped", name), name)
        passthrough = struct(
            source.alias("source"), expr("CAST(array() AS array<int>) AS rules")
        )
        return coalesce(try_element_at("recipes", name), passthrough)

    return bind_source_positions(transform(column_names, get_recipe), locator)


def apply_recipes(
    rulebook: Rulebook, recipes: Column | str, cells: Column | str = "cells"
) -> Column:
    """Apply bound recipes to a row's cells and return the resulting values."""
    return transform(recipes, lambda recipe: rulebook.make(recipe, cells))


def compiled(recipe: Recipe) -> Column:
    """Compile a recipe into an expression that applies its rules to its source column."""
    return reduce(
        lambda text, rule: rule.transform(text),
        recipe.rules,
        column_named(recipe.source),
    )


def build_cleaned_columns(ruleset: Ruleset, layout: Sequence[str]) -> dict[str, Column]:
    """Build the ordered output column expressions for a single ruleset known at planning time."""
    lineage = ruleset.trace()
    output_columns = [
        *(name for name in layout if name not in lineage.dropped),
        *lineage.appended,
    ]
    return {name: compiled(lineage.recipe_of(name)) for name in output_columns}


def remove_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``source_file`` and ``columns``, keeping the lowest ``row_id`` and the row count as ``copies``."""
    dedup_keys = ["source_file", *map(column_named, columns)]
    deduped_df = df.groupBy(dedup_keys).agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    return deduped_df.select("row_id", *dedup_keys, "copies")
