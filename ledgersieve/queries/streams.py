"""Entry points for the streaming jobs.

Each job processes new files in its source tables, stops once all available data is consumed, and returns
the table it maintains. Rerun it with the same ``workspace`` to resume, or pass a trigger interval
such as ``every="1 minute"`` to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.runs import RESULT_KEYS
from ledgersieve.sinks.out_folders import OutputFolders
from ledgersieve.sinks.run_log import RunLog
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.tables import read_table_stream
from ledgersieve.streaming import deliveries, monitoring, staged


def _watch_inbox(
    spark: SparkSession,
    data_dir: str,
    inbox_root: str | None,
    every: str | None,
    workspace: str | None,
) -> Workspace:
    run_workspace = Workspace(spark, workspace)
    tables = CurrentTables(spark, data_dir, workspace)
    if inbox_root:
        deliveries.watch_inbox_folders(inbox_root, tables, run_workspace, every)
    else:
        deliveries.watch_inbox(
            read_table_stream(spark, data_dir, "inbox_files"),
            tables,
            run_workspace,
            every,
        )
    return run_workspace


def stream_inbox(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_root: str | None = None,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Process new files as they arrive, then list the published files in the output folders."""
    published = OutputFolders(
        _watch_inbox(spark, data_dir, inbox_root, every, workspace)
    ).contents.read()
    return published.selectExpr(
        *RESULT_KEYS,
        "delivery_id AS file_id",
        "settings_id",
        "result_columns",
        "rows_written",
    )


def stream_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_root: str | None = None,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Process new files as they arrive, then return the run log, which has exactly one row per run."""
    run_log = RunLog(
        _watch_inbox(spark, data_dir, inbox_root, every, workspace)
    ).table.read()
    return run_log.selectExpr(
        "delivery_id AS file_id",
        "settings_id",
        "etl_id",
        "client_id",
        "tool_id",
        "dest_file_id",
        "exec_method",
        "exec_type",
        "rec_file_name",
        "status",
        "summary AS response",
    )


def stream_api_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Process each JSON request exactly once, and maintain daily outcome counts per client."""
    requests = read_table_stream(spark, data_dir, "api_requests")
    tables = CurrentTables(spark, data_dir, workspace)
    return deliveries.serve_requests(
        requests, tables, Workspace(spark, workspace), every
    )


def stream_hourly_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Maintain run and failure counts per hour and execution type."""
    return monitoring.count_hourly_runs(
        read_table_stream(spark, data_dir, "run_log"),
        Workspace(spark, workspace),
        every,
    )


def stream_run_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Sessionize each client's runs as they are logged."""
    return monitoring.track_run_sessions(
        read_table_stream(spark, data_dir, "run_log"),
        Workspace(spark, workspace),
        every,
    )


def stream_pickup_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Join deliveries to logged runs to track which files were picked up within a day."""
    files = read_table_stream(spark, data_dir, "inbox_files")
    run_log = read_table_stream(spark, data_dir, "run_log")
    return monitoring.track_pickups(files, run_log, Workspace(spark, workspace), every)


def stream_file_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Validate ledger files incrementally as rows arrive, detecting duplicate keys across micro-batches."""
    return staged.validate_incoming_files(
        read_table_stream(spark, data_dir, "ledger_rows"),
        Workspace(spark, workspace),
        every,
    )


def stream_latest_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Maintain the latest exchange rate per client and currency pair, handling corrections and late files."""
    return staged.track_latest_rates(
        read_table_stream(spark, data_dir, "fx_rows"),
        Workspace(spark, workspace),
        every,
    )
