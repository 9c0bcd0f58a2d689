"""Entry points for processing, publishing and inspecting delivered files.

If ``inbox_root`` is set, files are read from its subdirectories instead of the ``inbox_files``
table. Runs use the current configuration, including any edits saved in their ``workspace``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import inbox, raw
from ledgersieve.operators.runs import RESULT_KEYS, RUN_KEYS, format_tsv_lines
from ledgersieve.operators.validation import explode_violations
from ledgersieve.plans.feeds import Configuration
from ledgersieve.queries.defaults import AS_OF
from ledgersieve.reports import deliveries, layouts
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.folders import read_inbox_folders
from ledgersieve.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str, inbox_root: str | None) -> DataFrame:
    return (
        read_inbox_folders(spark, inbox_root)
        if inbox_root
        else read_table(spark, data_dir, "inbox_files")
    )


def _read_files_and_settings(
    spark: SparkSession, data_dir: str, inbox_root: str | None
) -> tuple[DataFrame, DataFrame]:
    return _files(spark, data_dir, inbox_root), read_table(
        spark, data_dir, "extract_settings"
    )


def _build_inbox(
    spark: SparkSession,
    data_dir: str,
    inbox_root: str | None,
    workspace: str | None,
    run_id: str | None,
) -> inbox.Inbox:
    tables = CurrentTables(spark, data_dir, workspace)
    run_workspace = Workspace(spark, workspace, run_id)
    return inbox.Inbox(
        _files(spark, data_dir, inbox_root),
        Configuration.of(tables),
        run_workspace,
        tables.history(),
    )


def process_inbox_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settings_id: int | None = None,
    inbox_root: str | None = None,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Read, map, validate, clean, publish and log every file for each setting it matches.

    A file that fails is rejected in full and its client is notified. Returns one result row per file
    and setting. Pass ``settings_id`` to process only that setting.
    """
    clients = CurrentTables(spark, data_dir, workspace)["erp_clients"]
    results = inbox.process_files(
        _build_inbox(spark, data_dir, inbox_root, workspace, run_id),
        clients,
        settings_id,
    )
    return results.selectExpr(
        "delivery_id AS file_id",
        "settings_id",
        "outcome",
        "status",
        "response",
        "rows_written",
    )


def deliver_clean_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_root: str | None = None,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the latest valid delivery for each file name as TSV, and return the lines written."""
    job = _build_inbox(spark, data_dir, inbox_root, workspace, run_id)
    return format_tsv_lines(job.publish(job.judge(job.runs()), keep=True)).select(
        *RESULT_KEYS, "line_no", "line"
    )


def run_due_schedules(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    inbox_root: str | None = None,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Process all inbox files for the schedules due at ``as_of``, and return a summary per schedule."""
    schedules = CurrentTables(spark, data_dir, workspace)["run_schedules"]
    return inbox.run_schedules(
        _build_inbox(spark, data_dir, inbox_root, workspace, run_id), schedules, as_of
    )


def resume_inbox_run(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_root: str | None = None,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Resume the inbox job from the run log: skip completed files, retry failures and process new files."""
    results = inbox.process_pending_files(
        _build_inbox(spark, data_dir, inbox_root, workspace, run_id)
    )
    return results.selectExpr(
        "delivery_id AS file_id",
        "settings_id",
        "attempts",
        "decision",
        "outcome",
        "rows_written",
    )


def scan_delimited(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_root: str | None = None,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load files with any header and separator as string cells, and quarantine unreadable files."""
    return raw.load_files(
        *_read_files_and_settings(spark, data_dir, inbox_root),
        Workspace(spark, workspace, run_id),
    )


def discover_files(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """List each file with its matching settings and separator, including unmatched files."""
    return deliveries.discover_files(
        *_read_files_and_settings(spark, data_dir, inbox_root)
    )


def diagnose_unmatched_files(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Report why a file matches no setting: case mismatch, wrong extension, wrong tool directory or unknown name."""
    return deliveries.diagnose_unmatched_files(
        *_read_files_and_settings(spark, data_dir, inbox_root)
    )


def inbox_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_root: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Dry-run the inbox job and list each file's failed checks and invalid rows, without publishing or logging."""
    job = _build_inbox(spark, data_dir, inbox_root, workspace, None)
    violations = explode_violations(job.verdicts(job.runs()), RUN_KEYS)
    return violations.withColumnRenamed("delivery_id", "file_id")


def parse_file_names(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Parse each file name into file type, system, configuration and timestamp."""
    return deliveries.parse_file_names(_files(spark, data_dir, inbox_root))


def duplicate_deliveries(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Checksum every file, and flag duplicates of earlier deliveries from the same client, regardless of name."""
    return deliveries.duplicate_deliveries(_files(spark, data_dir, inbox_root))


def header_catalogue(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """List the source columns of every file."""
    return layouts.header_catalogue(
        *_read_files_and_settings(spark, data_dir, inbox_root)
    )


def infer_column_types(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Infer the column types of every readable file from all of its values."""
    return layouts.infer_column_types(
        *_read_files_and_settings(spark, data_dir, inbox_root)
    )


def map_columns(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Map every file to the destination layout of its settings, without validating or transforming values."""
    mappings = read_table(spark, data_dir, "column_mappings")
    return layouts.map_columns(
        *_read_files_and_settings(spark, data_dir, inbox_root), mappings
    )


def mapping_coverage(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Compare headers with mappings to find unmapped columns and missing columns that silently become null."""
    mappings = read_table(spark, data_dir, "column_mappings")
    return layouts.mapping_coverage(
        *_read_files_and_settings(spark, data_dir, inbox_root), mappings
    )


def header_drift(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Detect schema drift by comparing the headers of a feed's consecutive deliveries."""
    return layouts.header_drift(*_read_files_and_settings(spark, data_dir, inbox_root))


def layout_families(
    spark: SparkSession, data_dir: str, *, inbox_root: str | None = None
) -> DataFrame:
    """Cluster files with similar headers that could share a column mapping."""
    return layouts.layout_families(
        *_read_files_and_settings(spark, data_dir, inbox_root)
    )
