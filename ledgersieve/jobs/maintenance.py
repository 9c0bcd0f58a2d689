"""Apply submitted edits to the workspace's copies of the configuration tables.

Each copy is seeded from its source table on first use. Stored rows track the edit that produced
them, and deleted rows remain as tombstones. The tables therefore converge to the same state even if
edits arrive late, are batched differently or are replayed. Lists such as a ruleset's entries are
nested in the parent row and updated with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    lit,
    sort_array,
    struct,
)

from ledgersieve.functions.values import to_id
from ledgersieve.operators.ordering import latest_per_group
from ledgersieve.operators.skew import lookup_join
from ledgersieve.plans.edits import EDIT_ORDER, filter_edits, get_latest_edits
from ledgersieve.sinks.workspace import KeyedTable, Workspace
from ledgersieve.sources.current import EDITABLE_TABLE_KEYS, get_workspace_table

_NULL_EDIT_COLUMNS = [
    "CAST(NULL AS timestamp_ntz) AS edited_at",
    "CAST(NULL AS bigint) AS edit_id",
]

# Audit columns added to the source rows when each table is seeded.
_AUDIT_COLUMNS = {
    "rulesets": _NULL_EDIT_COLUMNS,
    "erp_clients": [*_NULL_EDIT_COLUMNS, "true AS was_stored"],
    "extract_settings": _NULL_EDIT_COLUMNS,
    "column_mappings": [],
    "run_schedules": ["active AS first_active", "0L AS toggles"],
}


def get_or_create_config_table(
    workspace: Workspace, name: str, seed_df: DataFrame
) -> KeyedTable:
    """Return the workspace's copy of a configuration table, creating it from ``seed_df`` if it does not exist."""
    table = get_workspace_table(workspace, name)
    table.seed(seed_df.selectExpr("*", *_AUDIT_COLUMNS[name], "false AS is_deleted"))
    return table


def merge_ruleset_edits(
    rulesets: DataFrame, edits: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert and delete whole rulesets with last-write-wins semantics. Returns the remaining rulesets."""
    changes = get_latest_edits(
        edits, "save_ruleset", "delete_ruleset", target="ruleset_id"
    ).selectExpr(
        "ruleset_id",
        "new_name AS ruleset_name",
        "tool_id",
        "dest_file_id",
        "uniq_flds",
        "details",
        "edited_at AS entry_date",
        *EDIT_ORDER,
        "edit_type = 'delete_ruleset' AS is_deleted",
    )
    table = get_or_create_config_table(workspace, "rulesets", rulesets)
    table.merge(
        changes, lambda versions: latest_per_group(versions, ["ruleset_id"], EDIT_ORDER)
    )
    return table.read().where("NOT is_deleted")


def merge_client_edits(
    clients: DataFrame, edits: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert clients and their ERP and tool ids with last-write-wins semantics. Deletes are permanent.

    Returns the remaining clients, with a ``change_kind`` relative to ``clients``.
    """
    latest_save = F.max(
        struct(*EDIT_ORDER, "client_name", "client_short", "erp_ids", "tool_ids")
    ).alias("last")
    preserved_columns = ["client_email", "is_deleted", "was_stored"]

    def merge_versions(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy("client_id")
            .agg(
                latest_save,
                F.min("entry_date").alias("entry_date"),
                *(F.max(name).alias(name) for name in preserved_columns),
            )
            .select("client_id", "last.*", "entry_date", *preserved_columns)
        )

    changes = filter_edits(
        edits, "save_client", "delete_client", target="client_id"
    ).selectExpr(
        "*",
        "new_name AS client_name",
        "CAST(NULL AS string) AS client_email",
        "edited_at AS entry_date",
        "edit_type = 'delete_client' AS is_deleted",
        "false AS was_stored",
    )
    table = get_or_create_config_table(workspace, "erp_clients", clients)
    table.merge(merge_versions(changes), merge_versions)
    change_kind = "CASE WHEN NOT was_stored THEN 'inserted' WHEN edit_id IS NULL THEN 'kept' ELSE 'updated' END"
    return (
        table.read()
        .where("NOT is_deleted")
        .withColumns(
            {column: _normalize_ids(column) for column in ("erp_ids", "tool_ids")}
        )
        .withColumn("change_kind", expr(change_kind))
    )


def _normalize_ids(column: str) -> Column:
    return sort_array(array_distinct(array_compact(coalesce(column, array()))))


def apply_schedule_edits(
    schedules: DataFrame, edits: DataFrame, workspace: Workspace
) -> DataFrame:
    """Toggle and delete schedules. Returns the remaining schedules with their ``toggles`` count.

    Toggling is not idempotent, so edits are first upserted into an edit log by id. The ``active`` flag
    is then derived from its initial value and that log, so a restart cannot double-count a toggle.
    """
    schedule_edits = filter_edits(
        edits, "toggle_schedule", "delete_schedule", target="scheduler_id"
    )
    edit_log = workspace.keyed_table("schedule_edits", ["edit_id"])
    edit_log.upsert(schedule_edits.select("edit_id", "scheduler_id", "edit_type"))
    edit_summary = (
        edit_log.read()
        .groupBy("scheduler_id")
        .agg(
            expr("count_if(edit_type = 'toggle_schedule') AS toggles"),
            expr("any(edit_type = 'delete_schedule') AS has_delete"),
        )
    )
    active = """CASE WHEN toggles = 0 THEN first_active
                     WHEN (first_active = 'Y') = (toggles % 2 = 0) THEN 'Y'
                     ELSE 'N' END"""

    table = get_or_create_config_table(workspace, "run_schedules", schedules)
    affected_schedules = (
        table.read(keys_of=schedule_edits)
        .drop("toggles")
        .join(edit_summary, "scheduler_id")
    )
    changes = {"active": expr(active), "is_deleted": expr("is_deleted OR has_delete")}
    table.upsert(affected_schedules.withColumns(changes).drop("has_delete"))
    return table.read().where("NOT is_deleted")


def purge_deleted_clients(
    edits: DataFrame,
    clients: DataFrame,
    settings: DataFrame,
    mappings: DataFrame,
    schedules: DataFrame,
    workspace: Workspace,
) -> dict[str, DataFrame]:
    """Delete clients, cascading to their settings, mappings and schedules. Returns the remaining rows by table name.

    Only tombstones for the deleted rows are written, so repeated purges still leave one copy of each table.
    """
    seed_dfs = {
        "erp_clients": clients,
        "extract_settings": settings,
        "column_mappings": mappings,
        "run_schedules": schedules,
    }
    tables = {
        name: get_or_create_config_table(workspace, name, df)
        for name, df in seed_dfs.items()
    }

    def read_matching_rows(name: str, ids: DataFrame, join_key: Column) -> DataFrame:
        df = tables[name].read().withColumn("_id", join_key)
        return lookup_join(
            df,
            ids.toDF("_id"),
            ["_id"],
            "left_semi",
            spread_by=EDITABLE_TABLE_KEYS[name],
        ).drop("_id")

    deleted_client_ids = (
        filter_edits(edits, "delete_client", target="client_id")
        .select("client_id")
        .distinct()
    )
    to_delete = {
        name: read_matching_rows(name, deleted_client_ids, col("client_id"))
        for name in seed_dfs
        if name != "column_mappings"
    }
    deleted_settings_ids = to_delete["extract_settings"].select("settings_id")
    to_delete["column_mappings"] = read_matching_rows(
        "column_mappings", deleted_settings_ids, col("settings_id")
    )
    dependent_schedules = read_matching_rows(
        "run_schedules", deleted_settings_ids, to_id("file_name_start")
    )
    to_delete["run_schedules"] = (
        to_delete["run_schedules"].union(dependent_schedules).distinct()
    )

    for name, df in to_delete.items():
        tables[name].upsert(
            df.where("NOT is_deleted").withColumn("is_deleted", lit(True))
        )
    return {
        name: tables[name].read().where("NOT is_deleted").select(df.columns)
        for name, df in seed_dfs.items()
    }
