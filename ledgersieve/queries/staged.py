"""Validation, cleaning and rule previews for ledger and exchange rate files staged as rows."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import rule_exports, staged
from ledgersieve.operators import cleaning
from ledgersieve.operators.staged_files import StagedFiles
from ledgersieve.plans.fixed_rulesets import FX_RATES, GL_BALANCES
from ledgersieve.plans.rulebook import Rulebook
from ledgersieve.queries.inputs import (
    load_ledger_files,
    ledger_rows,
    load_staged_layouts,
)
from ledgersieve.reports import file_checks, pending_edits, rule_previews
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.tables import (
    FX_COLUMNS,
    LEDGER_COLUMNS,
    read_table,
    read_tables,
)


def etl_gl_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Validate ledger balance files against a fixed ruleset, reject invalid files and clean the rest."""
    rows = read_table(spark, data_dir, "ledger_rows")
    cleaned = staged.apply_ruleset(
        rows,
        LEDGER_COLUMNS,
        GL_BALANCES,
        Workspace(spark, workspace, run_id),
        "gl_balances",
    )
    return cleaned.select(
        "row_id",
        "source_file",
        *(name for name in LEDGER_COLUMNS if name in GL_BALANCES.named_columns)
    )


def cleanse_fx_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Validate exchange rate files against a fixed ruleset, and strip extra whitespace from valid files."""
    rows = read_table(spark, data_dir, "fx_rows")
    return staged.apply_ruleset(
        rows, FX_COLUMNS, FX_RATES, Workspace(spark, workspace, run_id), "fx_rates"
    )


def apply_rulesets(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Validate and clean each ledger file with its assigned ruleset, and quarantine files with any failure."""
    files = load_ledger_files(spark, data_dir, workspace)
    cleaned = staged.apply_own_rulesets(
        files, Workspace(spark, workspace, run_id), "ledger"
    )
    return cleaned.select("row_id", "source_file", "ruleset_id", *LEDGER_COLUMNS)


def file_status(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return each staged file's validation result and response, which determine whether it is accepted."""
    return file_checks.file_status(load_staged_layouts(spark, data_dir, workspace))


def file_violations(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Report each failed check per staged file, with its message and invalid row count."""
    return file_checks.file_violations(load_staged_layouts(spark, data_dir, workspace))


def quarantine_bad_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Identify the rows and values that caused file rejections, and quarantine those rows."""
    return staged.quarantine_bad_cells(
        load_staged_layouts(spark, data_dir, workspace),
        Workspace(spark, workspace, run_id),
    )


def recheck_cleaned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted files that fail validation after cleaning, e.g. when trimming creates duplicate keys."""
    return file_checks.violations_after_cleaning(load_ledger_files(spark, data_dir))


def revalidate_edited_rulesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run pending ruleset edits on the ledger files to see which validation results would change."""
    files = StagedFiles(
        ledger_rows(spark, data_dir), LEDGER_COLUMNS, Rulebook.of(spark, {})
    )
    return pending_edits.revalidate(
        files, *read_tables(spark, data_dir, "rulesets", "config_edits", "master_codes")
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells changed by each configured step, to find no-op and destructive rules."""
    return file_checks.rule_impact(load_ledger_files(spark, data_dir))


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows within each ledger file, keeping the first occurrence."""
    return cleaning.remove_duplicates(
        read_table(spark, data_dir, "ledger_rows"), LEDGER_COLUMNS
    )


def apply_regex_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Preview the effect of each user-defined regex rule on the account descriptions."""
    ledger, codes = read_tables(spark, data_dir, "ledger_rows", "master_codes")
    return rule_exports.preview_pattern_rules(
        ledger, "accountdescription", codes, Workspace(spark, workspace, run_id)
    )


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the text rules to the account descriptions."""
    return rule_previews.clean_descriptions(ledger_rows(spark, data_dir))


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and pad leading zeros in account numbers to make them comparable across ERPs."""
    return rule_previews.normalize_accounts(read_table(spark, data_dir, "ledger_rows"))


def normalize_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize currency codes to three uppercase characters, with a default for a missing local currency."""
    return rule_previews.normalize_currencies(
        read_table(spark, data_dir, "ledger_rows")
    )


def convert_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the amount rules: fill missing amounts with zero, drop minus signs and cast to double."""
    return rule_previews.convert_amounts(ledger_rows(spark, data_dir))


def convert_rate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exchange rate date strings and split them into month, day and year."""
    return rule_previews.convert_rate_dates(read_table(spark, data_dir, "fx_rows"))
