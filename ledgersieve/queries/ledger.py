"""Entry points for balances, accounting controls and data profiling on staged ledger and exchange-rate rows."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import balances
from ledgersieve.operators.typed_rows import SNAPSHOT_KEYS
from ledgersieve.queries.inputs import fx_rows, ledger_rows
from ledgersieve.reports import currency, ledger, profiles, unique_keys
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.tables import LEDGER_COLUMNS, read_table


def upsert_current_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = 2,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Upsert deliveries into a typed table of current balances in ``loads`` incremental batches."""
    run_workspace = Workspace(spark, workspace, run_id)
    for batch, batch_workspace in balances.split_loads_by_arrival(
        ledger_rows(spark, data_dir), loads, run_workspace
    ):
        balances.merge_balances(batch, batch_workspace)
    return balances.current_balances(run_workspace)


def replace_period_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = 2,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Load files as snapshots, where a newer snapshot overwrites all rows for its company and month."""
    run_workspace = Workspace(spark, workspace, run_id)
    for batch, batch_workspace in balances.split_loads_by_arrival(
        ledger_rows(spark, data_dir), loads, run_workspace
    ):
        balances.replace_snapshots(batch, batch_workspace)
    return balances.current_snapshots(run_workspace).select(
        "row_id", *SNAPSHOT_KEYS, "source_file", "account", "ccy1amt"
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact debit and credit totals per file and currency."""
    return ledger.control_totals(ledger_rows(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that were added, removed or changed when a month was redelivered."""
    return ledger.redelivery_diff(ledger_rows(spark, data_dir))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each company's feed."""
    return ledger.missing_periods(ledger_rows(spark, data_dir))


def reconcile_subledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payables and receivables against the general ledger by account."""
    return ledger.reconcile_subledgers(
        ledger_rows(spark, data_dir), read_table(spark, data_dir, "master_codes")
    )


def near_duplicate_files(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate files, such as corrected redeliveries or deliveries to the wrong client."""
    return ledger.near_duplicate_files(
        read_table(spark, data_dir, "ledger_rows"), threshold
    )


def convert_balances_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local balances to USD using the client's latest rate as of each fiscal month end."""
    converted = currency.convert_balances(
        ledger_rows(spark, data_dir), fx_rows(spark, data_dir)
    )
    return converted.withColumnRenamed("converted", "usd_amount")


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a USD rate per client, date and quoted currency, using intermediate currencies where needed."""
    return currency.cross_rates(fx_rows(spark, data_dir)).withColumnRenamed(
        "rate", "usd_rate"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's columns, and suggest a type, length and required flag for its ruleset."""
    return profiles.profile_columns(ledger_rows(spark, data_dir), LEDGER_COLUMNS)


def discover_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's minimal candidate keys that would not reject any of its historical files."""
    return unique_keys.discover_unique_keys(ledger_rows(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct account count per file type and month, and overall."""
    return profiles.approx_distinct_accounts(read_table(spark, data_dir, "ledger_rows"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance quantiles per file type and currency, as a basis for outlier thresholds."""
    return profiles.approx_amount_quantiles(read_table(spark, data_dir, "ledger_rows"))


def frequent_values(
    spark: SparkSession, data_dir: str, *, percent: int = 1
) -> DataFrame:
    """Find frequent values in each ledger column, such as defaults, placeholders and their padded variants."""
    return profiles.frequent_values(
        ledger_rows(spark, data_dir), LEDGER_COLUMNS, percent
    )
