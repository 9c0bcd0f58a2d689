"""Lookups for the reference data in ``master_codes``: ERPs, tools, file types and rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgersieve.operators.skew import broadcast_if_small

# Foreign key column that other tables use for each kind of code.
ID_COLUMNS = {
    "erp": "erp_id",
    "tool": "tool_id",
    "file_type": "dest_file_id",
    "rule": "rule_id",
}


def select_codes(codes: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Select codes of one kind, with the id under its foreign key name and ``columns`` given as ``alias=source``."""
    alias_exprs = (
        f"{source_column} AS {alias}" for alias, source_column in columns.items()
    )
    return codes.where(col("kind") == kind).selectExpr(
        f"code_id AS {ID_COLUMNS[kind]}", *alias_exprs
    )


def broadcast_codes(codes: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Return the result of :func:`select_codes`, with a broadcast hint if it is small."""
    return broadcast_if_small(select_codes(codes, kind, **columns))


def build_short_code_lookup(codes: DataFrame, kind: str, alias: str) -> DataFrame:
    """Map each short code (in column ``alias``) to its lowest id, with a broadcast hint if the result is small."""
    id_column = ID_COLUMNS[kind]
    short_codes = select_codes(codes, kind, **{alias: "short_code"})
    return broadcast_if_small(
        short_codes.groupBy(alias).agg(F.min(id_column).alias(id_column))
    )
