"""Prefix matching using equi-joins.

Joining on "starts with" compares every name with every prefix of the same client. Truncating each
name to the distinct prefix lengths yields a few exact join keys instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, struct

from ledgersieve.operators.skew import tiled_join


def explode_prefixes(df: DataFrame, text_column: str, prefixes: DataFrame) -> DataFrame:
    """Repeat each row per distinct ``prefix`` length that fits its text, adding the truncated text as ``beginning``."""
    prefix_lengths = prefixes.selectExpr("collect_set(length(prefix))").scalar()
    return (
        df.withColumn("_lengths", prefix_lengths)
        .withColumn("_length", explode("_lengths"))
        .where(f"_length <= length({text_column})")
        .selectExpr(
            "* EXCEPT (_lengths, _length)", f"left({text_column}, _length) AS beginning"
        )
    )


def find_overlapping_prefixes(
    prefixes: DataFrame, scope_keys: Sequence[str]
) -> DataFrame:
    """Find pairs of (``id``, ``prefix``) rows in the same scope where one prefix starts with the other.

    Each pair appears once, as the structs ``low`` and ``high``, ordered by id.
    """
    members = prefixes.select(
        *scope_keys, "prefix", struct("id", "prefix").alias("member")
    )
    longer_df = explode_prefixes(members, "prefix", prefixes).selectExpr(
        *scope_keys, "beginning", "member AS longer"
    )
    shorter_df = members.selectExpr(
        *scope_keys, "prefix AS beginning", "member AS shorter"
    )
    return (
        tiled_join(
            longer_df, shorter_df, [*scope_keys, "beginning"], spread_by="longer"
        )
        .where("longer.prefix != shorter.prefix OR longer.id > shorter.id")
        .selectExpr(
            *scope_keys,
            "least(longer, shorter) AS low",
            "greatest(longer, shorter) AS high",
        )
    )
