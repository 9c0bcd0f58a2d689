"""Helpers for configuration edits submitted by administrators, using the ``config_edits`` schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from ledgersieve.operators.ordering import latest_per_group

EDIT_ORDER = ["edited_at", "edit_id"]


def filter_edits(
    edits: DataFrame, *edit_types: str, target: str | None = None
) -> DataFrame:
    """Filter edits to the given types. If ``target`` is set, also drop rows where that id column is null."""
    filtered_edits = edits.where(col("edit_type").isin(*edit_types))
    return filtered_edits.where(isnotnull(target)) if target else filtered_edits


def get_latest_edits(edits: DataFrame, *edit_types: str, target: str) -> DataFrame:
    """Return the latest edit of the given types for each ``target`` id."""
    return latest_per_group(
        filter_edits(edits, *edit_types, target=target), [target], EDIT_ORDER
    )
