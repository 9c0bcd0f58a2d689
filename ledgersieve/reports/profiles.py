"""Data profiling reports over the staged ledger rows, to help with writing rulesets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    every,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    length,
    lit,
    when,
    xxhash64,
)

from ledgersieve.functions.checks import CHECKED_TYPES
from ledgersieve.functions.text import as_code, trimmed
from ledgersieve.functions.times import month_start
from ledgersieve.operators.typed_rows import FEED_KEYS, with_amount

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.04 percent, with 99 percent confidence.
_KLL_SKETCH_SIZE = 8192


def profile_columns(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts per feed and column, and infer each column's type, maximum length and required flag."""
    group_keys = [*FEED_KEYS, "column_name"]
    # Aggregate first so that each distinct value is type-checked only once.
    value_counts = (
        ledger.unpivot(FEED_KEYS, list(columns), "column_name", "cell")
        .groupBy(*group_keys, "cell")
        .agg(count("*").alias("n"))
        .withColumn("length", length(trimmed("cell")))
    )
    matching_types = (
        when(every(when(isnotnull("cell"), type_check("cell"))), name)
        for name, (type_check, _) in CHECKED_TYPES.items()
    )
    return value_counts.groupBy(group_keys).agg(
        expr("sum(n) AS row_count"),
        expr("sum(IF(cell IS NULL, n, 0)) AS null_cells"),
        expr("sum(IF(length = 0, n, 0)) AS blank_cells"),
        expr("count(cell) AS distinct_values"),
        expr("coalesce(max(length), 0) AS max_length"),
        expr("every(coalesce(cell, '') != '') AS can_require"),
        coalesce(*matching_types, lit("string")).alias("proposed_type"),
    )


def approx_distinct_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct accounts per file type and month, merging the monthly HLL sketches for rollup totals."""
    rollup_keys = ["dest_file_id", "received_month"]
    account_hash = xxhash64(
        "client_id", *map(as_code, ("companycode", "account", "profitcenter"))
    )
    return (
        ledger.withColumn("received_month", month_start(col("received_at")))
        .groupBy(rollup_keys)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(account_hash, _HLL_BITS).alias("sketch"),
        )
        .rollup(rollup_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"),
        )
    )


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quantiles of amounts per file type and currency.

    The sketch stores integer cents. ``percentile_approx`` uses doubles, which cannot represent every amount exactly.
    """
    sketches = (
        with_amount(ledger)
        .where("amount IS NOT NULL")
        .groupBy("dest_file_id", "currency")
        .agg(
            count("*").alias("amounts"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            expr(
                f"kll_sketch_agg_bigint(bigint(amount * 100), {_KLL_SKETCH_SIZE}) AS cents"
            ),
        )
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS decimal(18,2)) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return sketches.selectExpr("* EXCEPT (cents)", *quantile_exprs)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find each column's values that occur in at least ``min_percent`` percent of rows, with exact counts.

    The first pass builds a bounded candidate list per column, with no false negatives. The second
    counts only those candidates, so the long tail of rare values is never shuffled.
    """
    columns = list(columns)
    frequent_items = df.stat.freqItems(columns, support=min_percent / 200).toDF(
        *columns
    )
    candidates = frequent_items.unpivot([], columns, "column_name", "cells").selectExpr(
        "column_name", "explode(cells) AS cell"
    )
    return (
        df.unpivot([], columns, "column_name", "cell")
        .join(broadcast(candidates), ["column_name", "cell"], "left_semi")
        .groupBy("column_name", "cell")
        .agg(count("*").alias("occurrences"))
        .where(
            col("occurrences") * 100
            >= df.selectExpr(f"count(*) * {min_percent}").scalar()
        )
    )
