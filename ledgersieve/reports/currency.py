"""Currency conversion using client-specific exchange rates."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, sort_array, struct, when

from ledgersieve.operators.ordering import latest_per_group
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.operators.typed_rows import (
    RECENCY_ORDER,
    get_valid_fx_quotes,
    with_amount,
    with_line_keys,
)


def convert_balances(
    ledger: DataFrame, fx_rows: DataFrame, target: str = "USD"
) -> DataFrame:
    """Convert each balance to the ``target`` currency at its client's latest direct rate as of month end.

    The as-of join runs at monthly grain: balances and quotes are first aggregated to one row per
    client, currency and month, so the forward-fill window is bounded by the number of months.
    """
    month_keys = ["client_id", "currency", "fiscal_month"]
    balances = with_amount(
        with_line_keys(ledger).where("fiscal_month IS NOT NULL")
    ).where("amount IS NOT NULL")
    balances = stage(balances.select("row_id", *month_keys, "amount"))
    is_target = col("currency") == target

    direct_quotes = (
        get_valid_fx_quotes(fx_rows)
        .where(col("tocurrency") == target)
        .select(
            "client_id",
            expr("fromcurrency AS currency"),
            expr("trunc(rate_day, 'month') AS fiscal_month"),
            struct("rate_day", *RECENCY_ORDER, "rate").alias("quote"),
        )
    )
    forward_fill_window = Window.partitionBy("client_id", "currency").orderBy(
        "fiscal_month"
    )
    rates = (
        direct_quotes.unionByName(
            balances.where(~is_target).select(month_keys), allowMissingColumns=True
        )
        .groupBy(month_keys)
        .agg(F.max("quote").alias("quote"))
        .withColumn("quote", F.max("quote").over(forward_fill_window))
        .select(*month_keys, "quote.rate_day", "quote.rate")
    )
    return (
        lookup_join(balances, rates, month_keys, "left", spread_by="row_id")
        .withColumn("rate", when(is_target, 1.0).otherwise(col("rate")))
        .selectExpr(
            "row_id",
            "currency",
            "amount",
            "rate_day",
            "rate",
            "amount * rate AS converted",
        )
    )


def cross_rates(fx_rows: DataFrame, target: str = "USD") -> DataFrame:
    """Derive a ``rate`` to ``target`` for every currency reachable through a client's same-day quotes.

    Runs a breadth-first search over all clients and days at once, with one join per level. Most
    currencies are quoted directly, so later levels only process a small set of remaining edges.
    """
    day_keys = ["client_id", "rate_day"]
    node_keys = [*day_keys, "currency"]
    quotes = get_valid_fx_quotes(fx_rows).withColumn(
        "pair", sort_array(array("fromcurrency", "tocurrency"))
    )
    edges_expr = "stack(2, fromcurrency, tocurrency, rate, tocurrency, fromcurrency, 1 / rate) AS (currency, via, rate)"
    edges = latest_per_group(quotes, [*day_keys, "pair"], RECENCY_ORDER).selectExpr(
        *day_keys, edges_expr
    )
    edges = stage(edges.where(col("currency") != target))
    direct_rates = edges.where(col("via") == target).selectExpr(
        *node_keys, "1 AS hops", "via", "rate"
    )
    remaining_edges = stage(
        lookup_join(
            edges,
            direct_rates.select(node_keys),
            node_keys,
            "left_anti",
            spread_by="via",
        )
    )

    levels = [direct_rates]
    while True:
        frontier = levels[-1].selectExpr(
            *day_keys, "currency AS via", "rate AS via_rate"
        )
        # Edges are bidirectional, so any previously visited neighbor is in one of the last two levels.
        recently_visited = reduce(DataFrame.union, levels[-2:]).select(node_keys)
        next_level = stage(
            lookup_join(
                remaining_edges, frontier, [*day_keys, "via"], spread_by="currency"
            )
            .groupBy(node_keys)
            .agg(expr("min(struct(via, rate * via_rate AS rate)) AS best"))
            .join(recently_visited, node_keys, "left_anti")
            .selectExpr(*node_keys, f"{len(levels) + 1} AS hops", "best.*")
        )
        if next_level.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(next_level)
