"""Accounting controls over the staged ledger rows. All sums are exact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lag,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from ledgersieve.functions.rules import remove_leading_zero
from ledgersieve.operators.ordering import top_n_per_group
from ledgersieve.operators.similarity import find_similar_sets
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.operators.typed_rows import (
    RECENCY_ORDER,
    SNAPSHOT_KEYS,
    with_amount,
    with_line_keys,
)
from ledgersieve.plans.codes import build_short_code_lookup
from ledgersieve.sources.tables import LEDGER_COLUMNS

GENERAL_LEDGER = "GLBALS"
SUBLEDGERS = ("APBALS", "ARBALS")

_TOTAL_TYPE = "decimal(28,2)"


def control_totals(ledger: DataFrame) -> DataFrame:
    """Compute debit, credit, net and unsigned totals per file and currency."""
    total_exprs = {
        "debit_total": "debit",
        "credit_total": "credit",
        "net_total": "debit - credit",
        "unsigned_total": "debit + credit",
    }
    return (
        with_amount(ledger)
        .groupBy("source_file", "currency")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(*) - count(amount) AS unreadable_rows"),
            F.expr("sum(greatest(amount, 0)) AS debit"),
            F.expr("sum(greatest(-amount, 0)) AS credit"),
        )
        .selectExpr(
            "* EXCEPT (debit, credit)",
            *(
                f"CAST({expr} AS {_TOTAL_TYPE}) AS {name}"
                for name, expr in total_exprs.items()
            ),
        )
    )


def missing_periods(ledger: DataFrame) -> DataFrame:
    """Find missing months between the first and last fiscal month of each company's feed."""
    feed_keys = ["client_id", "dest_file_id", "companycode"]
    months = (
        with_line_keys(ledger)
        .where("fiscal_month IS NOT NULL AND companycode != ''")
        .select(SNAPSHOT_KEYS)
        .distinct()
    )
    # Window partitions stay small because a feed has only one row per delivered month.
    previous_month = lag("fiscal_month").over(
        Window.partitionBy(feed_keys).orderBy("fiscal_month")
    )
    missing_months_sql = "sequence(add_months(previous_month, 1), add_months(fiscal_month, -1), INTERVAL 1 MONTH)"
    return (
        months.withColumn("previous_month", previous_month)
        .where("add_months(previous_month, 1) < fiscal_month")
        .selectExpr(
            *feed_keys,
            f"explode({missing_months_sql}) AS missing_month",
            "previous_month",
        )
    )


def _get_latest_files(df: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` files per snapshot, ranked in ``place`` with 1 as the most recent."""
    files = df.groupBy(*SNAPSHOT_KEYS, "source_file").agg(
        F.max(struct(*RECENCY_ORDER)).alias("recent")
    )
    return top_n_per_group(files, SNAPSHOT_KEYS, [desc("recent")], n).drop("recent")


def redelivery_diff(ledger: DataFrame) -> DataFrame:
    """Return the lines added, removed or changed between the latest two files of each snapshot.

    Most snapshots are delivered only once and are filtered out before amounts are aggregated.
    """
    lines = with_line_keys(ledger).where("fiscal_month IS NOT NULL")
    redelivered = (
        _get_latest_files(lines, 2)
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            max_by("source_file", "place").alias("old_file"),
            min_by("source_file", "place").alias("new_file"),
        )
        .where("old_file != new_file")
    )
    lines_to_compare = lookup_join(
        lines, redelivered, SNAPSHOT_KEYS, spread_by="row_id"
    ).where("source_file IN (old_file, new_file)")
    change_kind_sql = """CASE WHEN every(source_file = new_file) THEN 'added'
                          WHEN every(source_file = old_file) THEN 'removed'
                          ELSE 'changed' END"""
    return (
        with_amount(lines_to_compare)
        .groupBy(*SNAPSHOT_KEYS, "account", "profitcenter", "old_file", "new_file")
        .agg(
            F.expr(change_kind_sql).alias("change_kind"),
            F.expr("sum(amount) FILTER (WHERE source_file = old_file) AS old_amount"),
            F.expr("sum(amount) FILTER (WHERE source_file = new_file) AS new_amount"),
        )
        .where("change_kind != 'changed' OR old_amount IS DISTINCT FROM new_amount")
    )


def reconcile_subledgers(ledger: DataFrame, codes: DataFrame) -> DataFrame:
    """Reconcile payables and receivables with the general ledger by account, using each snapshot's latest file."""
    lines = with_amount(with_line_keys(ledger).where("fiscal_month IS NOT NULL")).where(
        "amount IS NOT NULL"
    )
    # Aggregate per file first so that amounts are parsed only once.
    account_totals = stage(
        lines.withColumn("account", remove_leading_zero(col("account")))
        .groupBy(*SNAPSHOT_KEYS, "source_file", "account")
        .agg(
            F.sum("amount").alias("total"),
            F.max(struct(*RECENCY_ORDER)).alias("recent"),
        )
        .selectExpr("* EXCEPT (recent)", "recent.*")
    )
    latest_totals = lookup_join(
        account_totals,
        _get_latest_files(account_totals, 1),
        [*SNAPSHOT_KEYS, "source_file"],
        "left_semi",
        spread_by="row_id",
    )

    group_keys = ["client_id", "companycode", "fiscal_month", "account"]
    total_exprs = (
        F.expr(f"max(total) FILTER (WHERE book = '{book}') AS {book}")
        for book in (GENERAL_LEDGER, *SUBLEDGERS)
    )
    return (
        latest_totals.join(
            build_short_code_lookup(codes, "file_type", "book"), "dest_file_id"
        )
        .groupBy(group_keys)
        .agg(*total_exprs)
        .unpivot(
            [*group_keys, GENERAL_LEDGER], list(SUBLEDGERS), "subledger", "sub_total"
        )
        .where("sub_total IS NOT NULL")
        .selectExpr(
            *group_keys,
            "subledger",
            "sub_total",
            f"{GENERAL_LEDGER} AS gl_total",
            """CASE WHEN gl_total IS NULL THEN 'no_gl'
                    WHEN gl_total = sub_total THEN 'agrees'
                    ELSE 'differs' END AS verdict""",
        )
    )


def near_duplicate_files(ledger: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all file pairs whose sets of distinct rows have a Jaccard similarity of at least ``threshold``."""
    # xxhash64 skips nulls, so the position of every null is hashed as well.
    row_hash = xxhash64(*LEDGER_COLUMNS, *map(isnull, LEDGER_COLUMNS))
    file_row_hashes = ledger.select(
        col("source_file").alias("name"), row_hash.alias("item")
    )
    return find_similar_sets(file_row_hashes, threshold).toDF(
        "file_a", "file_b", "similarity"
    )
