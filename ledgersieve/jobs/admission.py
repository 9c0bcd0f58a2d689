"""Admit submitted settings in order, rejecting any whose prefix overlaps one already in use.

The rule is sequential, but it has a set-based equivalent that avoids looping over a client's edits.
After excluding edits blocked by stored settings, define a *leader* as an edit that is the earliest
among all edits whose prefix starts with its own. An edit is admitted if and only if it is a leader
and no proper prefix of its own prefix has a leader.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgersieve.jobs.maintenance import get_or_create_config_table
from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.prefixes import explode_prefixes
from ledgersieve.operators.skew import lookup_join, tiled_join
from ledgersieve.operators.staging import stage
from ledgersieve.plans.edits import EDIT_ORDER, filter_edits
from ledgersieve.reports.pending_edits import numbered_mappings
from ledgersieve.sinks.workspace import KeyedTable, Workspace

SCOPE_KEYS = ["client_id", "tool_id", "dest_file_id"]

_NODE_KEYS = [*SCOPE_KEYS, "beginning"]
_EDIT_ORDER_EXPR = "struct(edited_at, edit_id) AS turn"


def admit_settings(
    settings: DataFrame,
    mappings: DataFrame,
    edits: DataFrame,
    workspace: Workspace,
    last_id: int = 0,
) -> DataFrame:
    """Evaluate the submitted settings that no previous run has processed, and return their verdicts.

    Admitted settings are inserted into the workspace's ``extract_settings``, and their mappings into
    ``column_mappings``, with previously unused ids. New settings ids are also greater than ``last_id``. The
    ``blocking_prefixes`` table records why the other settings were rejected.
    """
    settings_table = get_or_create_config_table(workspace, "extract_settings", settings)
    mapping_table = get_or_create_config_table(workspace, "column_mappings", mappings)
    verdict_table = workspace.table("settings_verdicts")
    stored = settings_table.read(with_this_run=False).where("NOT is_deleted")
    submitted = filter_edits(edits, "save_settings")
    if (previous_verdicts := verdict_table.before_this_run()) is not None:
        submitted = submitted.join(previous_verdicts, "edit_id", "left_anti")

    verdicts, conflicts = resolve_prefix_conflicts(stored, submitted)
    verdicts = verdict_table.append(verdicts)
    workspace.table("blocking_prefixes").append(conflicts)

    admitted = submitted.join(
        verdicts.where("verdict = 'admitted'"), "edit_id", "left_semi"
    )
    admitted = admitted.selectExpr(
        "*", "'' AS file_name_format", "edited_at AS entry_date"
    )
    inserted = _insert_with_new_ids(
        settings_table, admitted, "settings_id", EDIT_ORDER, last_id
    )
    new_mappings = numbered_mappings(submitted).join(
        inserted.select("edit_id", "settings_id", "entry_date"), "edit_id"
    )
    _insert_with_new_ids(
        mapping_table, new_mappings, "detail_id", ["settings_id", "ordinal"]
    )
    return verdicts


def _insert_with_new_ids(
    table: KeyedTable,
    df: DataFrame,
    id_column: str,
    order_by: list[str],
    last_id: int = 0,
) -> DataFrame:
    """Insert rows with new sequential ids assigned in ``order_by`` order, and return the inserted rows."""
    existing = table.read(with_this_run=False)
    next_id = max(existing.agg(F.max(id_column)).first()[0] or 0, last_id) + 1
    numbered = OrderedGroups(df, [], order_by).numbered(id_column, next_id)
    return table.upsert(
        numbered.withColumn("is_deleted", lit(False)).select(existing.columns)
    )


def resolve_prefix_conflicts(
    settings: DataFrame, edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each submitted setting's ``verdict`` and ``blockers`` count, and the underlying conflicts.

    Conflicts are listed once per requested prefix, regardless of how many edits request it.
    """
    requested = filter_edits(edits, "save_settings").selectExpr(
        *SCOPE_KEYS, "file_name_start AS prefix", _EDIT_ORDER_EXPR
    )
    nodes = _build_prefix_nodes(
        requested.dropna(),
        settings.selectExpr(*SCOPE_KEYS, "file_name_start AS prefix"),
    )
    blockers = stage(
        nodes.where("turn IS NULL").unionByName(
            nodes.join(_find_admitted_edits(nodes), "turn", "left_semi")
        )
    )
    verdicts = requested.join(
        _count_blockers(nodes, blockers), "turn", "left"
    ).selectExpr(
        "turn.edit_id",
        "CASE WHEN blockers = 0 THEN 'admitted' WHEN blockers > 0 THEN 'refused' ELSE 'incomplete' END AS verdict",
        "coalesce(blockers, 0) AS blockers",
        *requested.columns,
    )
    return verdicts, _find_conflicts_by_prefix(nodes, blockers)


def blocking_prefixes(verdicts: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return one row per rejected edit and ``blocking_prefix``."""
    return (
        tiled_join(
            verdicts.where("verdict = 'refused'"),
            conflicts,
            [*SCOPE_KEYS, "prefix"],
            spread_by="edit_id",
        )
        .where("since IS NULL OR since < turn")
        .select("edit_id", "prefix", "blocking_prefix")
    )


def _build_prefix_nodes(requested: DataFrame, stored: DataFrame) -> DataFrame:
    """Explode each prefix into its leading substrings (``beginning``). Stored prefixes have a null ``turn``.

    Two prefixes overlap if they share a leading substring that equals one of them.
    """
    prefixes = requested.unionByName(stored, allowMissingColumns=True)
    return stage(
        explode_prefixes(prefixes, "prefix", prefixes).selectExpr(
            "*", "beginning = prefix AS is_whole"
        )
    )


def _find_admitted_edits(nodes: DataFrame) -> DataFrame:
    """Return the ordering key (``turn``) of each admitted edit."""
    requested = nodes.where("turn IS NOT NULL")
    stored = (
        nodes.where("turn IS NULL")
        .groupBy(_NODE_KEYS)
        .agg(expr("any(is_whole) AS is_stored"))
    )
    blocked = lookup_join(requested, stored, _NODE_KEYS, spread_by="turn").where(
        "is_whole OR is_stored"
    )
    candidates = stage(requested.join(blocked.select("turn"), "turn", "left_anti"))

    leaders = (
        candidates.groupBy(_NODE_KEYS)
        .agg(expr("min(struct(turn, is_whole)) AS earliest"))
        .where("earliest.is_whole")
        .selectExpr(*_NODE_KEYS, "earliest.turn AS leader")
    )
    return (
        lookup_join(candidates, leaders, _NODE_KEYS, spread_by="turn")
        .groupBy("turn")
        .agg(expr("every(leader = turn) AS is_admitted"))
        .where("is_admitted")
    )


def _count_blockers(nodes: DataFrame, blockers: DataFrame) -> DataFrame:
    """Count the overlapping blockers that precede each edit, using running totals."""
    counts = blockers.groupBy(*_NODE_KEYS, "turn").agg(
        expr("count(*) AS passes"), expr("count_if(is_whole) AS ends")
    )
    events = nodes.where("turn IS NOT NULL").unionByName(
        counts, allowMissingColumns=True
    )
    # A requested prefix has a null count, so it sorts before its own admission and does not block itself.
    return (
        OrderedGroups(events, _NODE_KEYS, ["turn", "passes"])
        .with_totals_before(passing=col("passes"), ending=col("ends"))
        .where("passes IS NULL")
        .groupBy("turn")
        .agg(expr("sum(IF(is_whole, passing, ending)) AS blockers"))
    )


def _find_conflicts_by_prefix(nodes: DataFrame, blockers: DataFrame) -> DataFrame:
    """Pair each requested ``prefix`` with every overlapping ``blocking_prefix`` and when it took effect (``since``)."""
    requested = nodes.where("turn IS NOT NULL").select(*_NODE_KEYS, "prefix").distinct()
    blocking = blockers.selectExpr(
        *_NODE_KEYS, "prefix AS blocking_prefix", "turn AS since"
    ).distinct()
    shorter_or_equal = lookup_join(
        requested,
        blocking.where("beginning = blocking_prefix"),
        _NODE_KEYS,
        spread_by="prefix",
    )
    longer = lookup_join(
        blocking.where("beginning != blocking_prefix"),
        requested.where("beginning = prefix"),
        _NODE_KEYS,
        spread_by="blocking_prefix",
    )
    return shorter_or_equal.unionByName(longer).drop("beginning")
