"""Parse staged ledger and exchange-rate rows into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgersieve.functions.text import as_code, trimmed
from ledgersieve.functions.values import (
    to_amount,
    to_currency,
    to_double,
    to_fiscal_month,
    to_us_date,
)
from ledgersieve.operators.staging import with_columns_evaluated_once

# Identifies a feed: one client's ledger files of one type.
FEED_KEYS = ["client_id", "dest_file_id"]

# Identifies a snapshot: the unit that a ledger file delivers in full and a later file replaces.
SNAPSHOT_KEYS = [*FEED_KEYS, "fiscal_month", "companycode"]

# When rows conflict, the latest by these columns takes precedence.
RECENCY_ORDER = ["received_at", "row_id"]


def with_amount(ledger: DataFrame) -> DataFrame:
    """Add the local ``currency`` and ``amount``. Unparseable amounts are null."""
    return with_columns_evaluated_once(ledger, amount=to_amount("ccy1amt")).withColumn(
        "currency", to_currency("ccy1")
    )


def with_snapshot_keys(ledger: DataFrame) -> DataFrame:
    """Add ``fiscal_month`` (null if it cannot be derived) and normalize the company code."""
    ledger_with_month = with_columns_evaluated_once(
        ledger, fiscal_month=to_fiscal_month("fiscalyear", "period")
    )
    return ledger_with_month.withColumn("companycode", as_code("companycode"))


def with_line_keys(ledger: DataFrame) -> DataFrame:
    """Apply :func:`with_snapshot_keys` and also normalize the account and profit center."""
    return with_snapshot_keys(ledger).withColumns(
        {name: as_code(name) for name in ("account", "profitcenter")}
    )


def get_valid_fx_quotes(fx_rows: DataFrame) -> DataFrame:
    """Return quotes with a valid ``rate_day`` and a positive, finite ``rate`` between two different currencies."""
    parsed_quotes = with_columns_evaluated_once(
        fx_rows,
        rate_day=to_us_date(trimmed("ratedate")),
        fromcurrency=trimmed("fromcurrency"),
        tocurrency=trimmed("tocurrency"),
        rate=to_double("exchangerate"),
    )
    return parsed_quotes.where(
        expr(
            """rate_day IS NOT NULL AND rate > 0 AND rate < double('Infinity')
               AND fromcurrency != '' AND tocurrency != '' AND fromcurrency != tocurrency"""
        )
    ).select(
        "client_id", "rate_day", "fromcurrency", "tocurrency", "rate", *RECENCY_ORDER
    )
