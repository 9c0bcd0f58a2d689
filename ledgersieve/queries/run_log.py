"""Dashboards, exports and diagnostics from the run log.

If ``workspace`` is set, the queries also include its logged runs and apply its configuration edits.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import notifications
from ledgersieve.operators.paging import paginate_descending
from ledgersieve.queries.defaults import AS_OF
from ledgersieve.reports import run_history
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.current import CurrentTables


def dashboard_counts(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Count the clients, file types, schedules, and successful and rejected runs."""
    tables = CurrentTables(spark, data_dir, workspace).read(
        "erp_clients", "master_codes", "run_schedules", "run_log"
    )
    return run_history.dashboard_counts(*tables)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Rebuild the four charts: runs by file type, by client, by status and by execution type."""
    tables = CurrentTables(spark, data_dir, workspace)
    return run_history.dashboard_charts(
        *tables.read("run_log", "master_codes", "erp_clients")
    )


def activity_events(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export one JSON event per logged run for a log collector."""
    tables = CurrentTables(spark, data_dir, workspace).read(
        "run_log", "erp_clients", "master_codes"
    )
    return notifications.write_activity_events(
        *tables, Workspace(spark, workspace, run_id)
    )


def failure_report(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write client failure notifications with the recipient, rejected file and rejection reason."""
    tables = CurrentTables(spark, data_dir, workspace).read("run_log", "erp_clients")
    return notifications.write_failure_notices(
        *tables, Workspace(spark, workspace, run_id)
    )


def latest_run_per_setting(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return the most recently logged run for each feed."""
    return run_history.latest_run_per_setting(
        CurrentTables(spark, data_dir, workspace)["run_log"]
    )


def error_hotspots(
    spark: SparkSession, data_dir: str, *, top: int = 5, workspace: str | None = None
) -> DataFrame:
    """Find the most frequent errors in the logged responses, per client and file type."""
    return run_history.error_hotspots(
        CurrentTables(spark, data_dir, workspace)["run_log"], top
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Find each feed's streaks of consecutive failed runs and their time to recovery."""
    return run_history.failure_streaks(
        CurrentTables(spark, data_dir, workspace)["run_log"]
    )


def reprocessed_files(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Report redundant runs of files left in the inbox after successful processing."""
    return run_history.reprocessed_files(
        CurrentTables(spark, data_dir, workspace)["run_log"]
    )


def overdue_schedules(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 35,
    workspace: str | None = None,
) -> DataFrame:
    """List the due schedules whose feed has had no successful run for more than ``days`` days."""
    tables = CurrentTables(spark, data_dir, workspace).read(
        "run_schedules", "extract_settings", "run_log"
    )
    return run_history.overdue_schedules(*tables, as_of, timedelta(days=days))


def monthly_run_summary(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Summarize run volume and success rate by month, client and file type, with subtotals."""
    return run_history.monthly_run_summary(
        CurrentTables(spark, data_dir, workspace)["run_log"]
    )


def page_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    pages: Sequence[str] = ("1", "7", "abc", "0", "999999999"),
    page_size: int = 20,
    workspace: str | None = None,
) -> DataFrame:
    """Paginate the run log, newest first. Invalid page numbers fall back to the first or last page."""
    run_log = CurrentTables(spark, data_dir, workspace)["run_log"].select(
        "etl_id", "rec_file_name", "status"
    )
    return paginate_descending(run_log, "etl_id", pages, page_size)
