"""End-to-end processing cycles in which each job reads the persisted output of upstream jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgersieve.functions.values import to_id
from ledgersieve.jobs import maintenance
from ledgersieve.jobs.admission import admit_settings
from ledgersieve.jobs.inbox import Inbox, process_pending_files
from ledgersieve.jobs.requests import RequestBatch
from ledgersieve.operators.skew import lookup_join
from ledgersieve.plans.feeds import Configuration
from ledgersieve.reports.run_history import dashboard_charts
from ledgersieve.sinks.run_log import RunLog
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.current import CurrentTables, get_workspace_table

_ID_UPPER_BOUND = 2**62


def _get_step_workspace(workspace: Workspace, step_name: str) -> Workspace:
    """Return a step's workspace, deriving its run id from the cycle's so that the cycle can be resumed."""
    return workspace.for_run(f"{workspace.run_id}.{step_name}")


def _run_requests(
    tables: CurrentTables, config: Configuration, workspace: Workspace
) -> DataFrame:
    """Publish or quarantine every request, then log and return the verdicts of those with a usable setting."""
    requests = RequestBatch(tables["api_requests"], workspace)
    verdicts = requests.judge(config)
    requests.quarantine(verdicts)
    requests.publish(verdicts, config.rulebook)
    runs = verdicts.where("settings_id IS NOT NULL AND outcome != 'bad_config'")
    RunLog(workspace, tables.history()).append(runs, "API", "API")
    return runs


def run_and_report(tables: CurrentTables, workspace: Workspace) -> DataFrame:
    """Process pending files and requests, and return updated run log charts with this cycle's ``new_runs``."""
    config = Configuration.of(tables)
    step_workspaces = [
        _get_step_workspace(workspace, name) for name in ("files", "requests")
    ]
    process_pending_files(
        Inbox(tables["inbox_files"], config, step_workspaces[0], tables.history())
    )
    _run_requests(tables, config, step_workspaces[1])

    lookup_tables = tables.read("master_codes", "erp_clients")
    new_runs = DataFrame.union(
        *(RunLog(step).table.of_this_run() for step in step_workspaces)
    )
    new_counts = dashboard_charts(new_runs, *lookup_tables).selectExpr(
        "chart AS new_chart", "item AS new_item", "runs AS new_runs"
    )
    return (
        dashboard_charts(tables["run_log"], *lookup_tables)
        .join(new_counts, expr("chart = new_chart AND item <=> new_item"), "left")
        .selectExpr("chart", "item", "runs", "zeroifnull(new_runs) AS new_runs")
    )


def save_all_edits(tables: CurrentTables, workspace: Workspace) -> None:
    """Apply all edits to the workspace configuration. Deleted clients are purged last, including their new settings."""
    edits = tables["config_edits"]
    client_tables = tables.read(
        "erp_clients", "extract_settings", "column_mappings", "run_schedules"
    )
    clients, settings, mappings, schedules = client_tables
    maintenance.merge_ruleset_edits(tables["rulesets"], edits, workspace)
    maintenance.merge_client_edits(clients, edits, workspace)
    # Reserve ids that schedules reference, so a dangling reference cannot trigger a new setting.
    referenced_ids = schedules.select(to_id("file_name_start").alias("id")).where(
        col("id") < _ID_UPPER_BOUND
    )
    admit_settings(
        settings,
        mappings,
        edits,
        workspace,
        last_id=referenced_ids.agg(F.max("id")).first()[0] or 0,
    )
    maintenance.apply_schedule_edits(schedules, edits, workspace)
    maintenance.purge_deleted_clients(
        edits, *client_tables, _get_step_workspace(workspace, "purge")
    )


def run_all_deliveries(tables: CurrentTables, workspace: Workspace) -> DataFrame:
    """Process, publish and log all files and requests with the stored configuration; return a summary per setting."""
    config = Configuration.of(tables)
    inbox = Inbox(
        tables["inbox_files"],
        config,
        _get_step_workspace(workspace, "files"),
        tables.history(),
    )
    file_runs = inbox.judge(inbox.runs())
    inbox.publish(file_runs)
    inbox.log(file_runs, "MANUAL")
    request_runs = _run_requests(
        tables, config, _get_step_workspace(workspace, "requests")
    )

    outcome_exprs = [
        "settings_id",
        "outcome = 'processed' AS is_processed",
        "rows_written",
    ]
    facts = [
        file_runs.where("outcome != 'bad_config'").selectExpr(
            *outcome_exprs, "'file' AS fact"
        ),
        request_runs.selectExpr(*outcome_exprs, "'request' AS fact"),
        config.usable_feeds().selectExpr("settings_id", "'usable' AS fact"),
        tables["run_schedules"]
        .where("active = 'Y'")
        .select(
            to_id("file_name_start").alias("settings_id"), lit("schedule").alias("fact")
        ),
    ]
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), facts)
        .groupBy("settings_id")
        .agg(
            expr("any(fact = 'usable') AS is_usable"),
            expr("count_if(fact = 'schedule') AS active_schedules"),
            expr("count_if(is_processed AND fact = 'file') AS files_processed"),
            expr("count_if(is_processed AND fact = 'request') AS requests_processed"),
            expr("count_if(NOT is_processed) AS runs_failed"),
            expr("sum(rows_written) AS rows_written"),
        )
    )
    settings = (
        get_workspace_table(workspace, "extract_settings")
        .read()
        .where("NOT is_deleted")
    )
    clients = tables["erp_clients"].select("client_id", "client_short")
    return (
        lookup_join(settings, clients, ["client_id"], "left", spread_by="settings_id")
        .select("settings_id", "edit_id", "client_short")
        .join(totals, "settings_id", "left")
        .fillna({"is_usable": False} | dict.fromkeys(totals.columns[2:], 0))
    )
