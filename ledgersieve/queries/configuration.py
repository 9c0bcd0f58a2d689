"""Entry points for editing, listing, searching and auditing the configuration.

Edits are saved to a ``workspace`` and are visible to jobs and listings that use the same workspace.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersieve.jobs import admission, maintenance, rule_exports
from ledgersieve.operators.staging import stage
from ledgersieve.reports import integrity, listings, pending_edits
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.tables import read_table, read_tables


def merge_ruleset_edits(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply ruleset upserts and deletes, and return the entries of the resulting rulesets."""
    tables = read_tables(spark, data_dir, "rulesets", "config_edits")
    return (
        maintenance.merge_ruleset_edits(*tables, Workspace(spark, workspace, run_id))
        .selectExpr("*", "posexplode_outer(details) AS (position, entry)")
        .selectExpr(
            "ruleset_id",
            "coalesce(position + 1, 0) AS ordinal",
            "ruleset_name",
            "uniq_flds",
            "entry.*",
            "edit_id",
        )
    )


def merge_client_edits(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert saved clients and their links into the client master, and remove deleted clients."""
    tables = read_tables(spark, data_dir, "erp_clients", "config_edits")
    clients = maintenance.merge_client_edits(
        *tables, Workspace(spark, workspace, run_id)
    )
    return clients.select(
        "client_id", "client_name", "client_short", "erp_ids", "tool_ids", "change_kind"
    )


def admit_new_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Save submitted settings in order, rejecting any whose prefix overlaps a stored or already accepted prefix."""
    tables = read_tables(
        spark, data_dir, "extract_settings", "column_mappings", "config_edits"
    )
    return admission.admit_settings(
        *tables, Workspace(spark, workspace, run_id)
    ).select("edit_id", "verdict", "blockers")


def explain_refused_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the submitted settings, and list the conflicting prefixes for each one that would be rejected."""
    resolution = admission.resolve_prefix_conflicts(
        *read_tables(spark, data_dir, "extract_settings", "config_edits")
    )
    return admission.blocking_prefixes(*map(stage, resolution))


def apply_schedule_edits(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Enable, disable or delete schedules according to the submitted edits."""
    tables = read_tables(spark, data_dir, "run_schedules", "config_edits")
    return maintenance.apply_schedule_edits(
        *tables, Workspace(spark, workspace, run_id)
    ).select("scheduler_id", "active", "toggles")


def purge_deleted_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Cascade client deletes to their settings, mappings and schedules, and list the remaining IDs."""
    tables = read_tables(
        spark,
        data_dir,
        "config_edits",
        "erp_clients",
        "extract_settings",
        "column_mappings",
        "run_schedules",
    )
    remaining = maintenance.purge_deleted_clients(
        *tables, Workspace(spark, workspace, run_id)
    )
    id_dfs = (
        df.selectExpr(f"'{name}' AS table_name", f"{df.columns[0]} AS kept_id")
        for name, df in remaining.items()
    )
    return reduce(DataFrame.union, id_dfs)


def compile_rulesets(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Compile every ruleset into its ordered key columns, validations and steps, and export it as JSON."""
    tables = read_tables(spark, data_dir, "rulesets", "master_codes")
    return rule_exports.compile_rulesets(*tables, Workspace(spark, workspace, run_id))


def client_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links to add or remove to match each client's latest edit."""
    return pending_edits.client_link_changes(
        *read_tables(spark, data_dir, "erp_clients", "config_edits")
    )


def number_new_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the column lists of submitted settings into numbered mapping rows."""
    return pending_edits.numbered_mappings(read_table(spark, data_dir, "config_edits"))


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted client short codes and ruleset names already used by another stored record."""
    return pending_edits.name_conflicts(
        *read_tables(spark, data_dir, "config_edits", "erp_clients", "rulesets")
    )


def client_listing(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return a paginated list of clients with their contact and settings count."""
    return listings.client_listing(
        *CurrentTables(spark, data_dir, workspace).read(
            "erp_clients", "extract_settings"
        )
    )


def ruleset_listing(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """List each ruleset with its tool, file type and the number of settings that use it."""
    current = CurrentTables(spark, data_dir, workspace)
    return listings.ruleset_listing(
        *current.read("rulesets", "master_codes", "extract_settings")
    )


def settings_listing(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """List the settings with the names of their client, ERP, tool, file type and ruleset."""
    current = CurrentTables(spark, data_dir, workspace)
    tables = current.read("extract_settings", "erp_clients", "master_codes", "rulesets")
    return listings.settings_listing(*tables)


def schedule_listing(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return a paginated list of schedules with display names and the prefix of each scheduled setting."""
    current = CurrentTables(spark, data_dir, workspace)
    tables = current.read(
        "run_schedules", "extract_settings", "erp_clients", "master_codes"
    )
    return listings.schedule_listing(*tables)


def _filter_by_ids(df: DataFrame, **ids: int | None) -> DataFrame:
    return reduce(
        DataFrame.where,
        (col(name) == value for name, value in ids.items() if value is not None),
        df,
    )


def mapping_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    settings_id: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List column mappings in destination order, optionally filtered by ``settings_id``."""
    tables = CurrentTables(spark, data_dir, workspace).read(
        "extract_settings", "column_mappings"
    )
    return listings.mapping_listing(
        *(_filter_by_ids(df, settings_id=settings_id) for df in tables)
    )


def prefix_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    client_id: int | None = None,
    erp_id: int | None = None,
    tool_id: int | None = None,
    dest_file_id: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List the file name prefixes of runnable settings, optionally filtered by client, ERP, tool and file type."""
    settings, mappings = CurrentTables(spark, data_dir, workspace).read(
        "extract_settings", "column_mappings"
    )
    filtered = _filter_by_ids(
        settings,
        client_id=client_id,
        erp_id=erp_id,
        tool_id=tool_id,
        dest_file_id=dest_file_id,
    )
    return listings.prefix_listing(filtered, mappings)


def cascade_options(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Precompute the cascading options for starting a run: each client's ERPs, and their tools and file types."""
    return listings.cascade_options(
        *CurrentTables(spark, data_dir, workspace).read(
            "extract_settings", "master_codes"
        )
    )


def client_links(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """List the names of the ERPs and tools linked to each client."""
    return listings.client_links(
        *CurrentTables(spark, data_dir, workspace).read("erp_clients", "master_codes")
    )


def search_masters(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = ("ledger", "BALS", "%"),
) -> DataFrame:
    """Search ERPs, tools and file types by substring."""
    return listings.search_masters(read_table(spark, data_dir, "master_codes"), terms)


def search_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = "ledger",
    workspace: str | None = None,
) -> DataFrame:
    """Search clients by name, code, or linked ERP or tool."""
    return listings.search_clients(
        *CurrentTables(spark, data_dir, workspace).read("erp_clients", "master_codes"),
        term,
    )


def prefix_conflicts(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Find stored settings with overlapping prefixes that could match the same file."""
    return integrity.prefix_conflicts(
        CurrentTables(spark, data_dir, workspace)["extract_settings"]
    )


def deletable_parents(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """List unreferenced file types and rulesets that are safe to delete."""
    current = CurrentTables(spark, data_dir, workspace)
    return integrity.deletable_parents(
        *current.read("master_codes", "rulesets", "extract_settings")
    )


def config_integrity(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Audit the configuration for orphaned records, missing links, and invalid mappings, rulesets and schedules."""
    table_names = (
        "extract_settings",
        "column_mappings",
        "rulesets",
        "master_codes",
        "erp_clients",
        "run_schedules",
    )
    return integrity.config_integrity(
        *CurrentTables(spark, data_dir, workspace).read(*table_names)
    )
