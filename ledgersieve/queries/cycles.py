"""End-to-end workflows that apply edits, process deliveries and build reports in one workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgersieve.jobs import cycles
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.current import CurrentTables


def run_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Process pending files and all requests, log the runs, and rebuild the dashboard from the full run history."""
    run_workspace = Workspace(spark, workspace, run_id)
    return cycles.run_and_report(
        CurrentTables(spark, data_dir, run_workspace.folder.path), run_workspace
    )


def run_saved_configuration(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Save all edits, process every delivery with the updated configuration, and summarize each remaining setting.

    Settings created by an edit are identified by ``edit_id``, and all others by ``settings_id``.
    """
    run_workspace = Workspace(spark, workspace, run_id)
    tables = CurrentTables(spark, data_dir, run_workspace.folder.path)
    cycles.save_all_edits(tables, run_workspace)
    summary = cycles.run_all_deliveries(tables, run_workspace)
    return summary.withColumn(
        "settings_id", expr("IF(edit_id IS NULL, settings_id, NULL)")
    )
