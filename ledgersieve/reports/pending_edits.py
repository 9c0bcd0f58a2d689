"""Reports that preview the impact of pending edits before they are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgersieve.operators.ordering import top_n_per_group
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staged_files import FILE_KEYS, StagedFiles
from ledgersieve.operators.staging import stage
from ledgersieve.plans.catalogue import parse_rulesets
from ledgersieve.plans.edits import filter_edits, get_latest_edits


def client_link_changes(clients: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the ERP and tool links to add or remove to match each client's latest ``save_client`` edit."""
    links_sql = "struct(erp_ids AS erp, tool_ids AS tool)"
    requested_links = get_latest_edits(
        edits, "save_client", target="client_id"
    ).selectExpr("client_id", f"{links_sql} AS requested")
    diff_exprs = [
        f"'{kind}', '{change}', array_except({left}.{kind}, coalesce({right}.{kind}, array()))"
        for kind in ("erp", "tool")
        for change, left, right in (
            ("add", "requested", "stored"),
            ("remove", "stored", "requested"),
        )
    ]
    return (
        requested_links.join(
            clients.selectExpr("client_id", f"{links_sql} AS stored"),
            "client_id",
            "left",
        )
        .selectExpr(
            "client_id",
            f"stack(4, {', '.join(diff_exprs)}) AS (link_kind, change_kind, ids)",
        )
        .selectExpr(
            "client_id",
            "link_kind",
            "explode(array_compact(ids)) AS link_id",
            "change_kind",
        )
    )


def numbered_mappings(edits: DataFrame) -> DataFrame:
    """Explode submitted settings into mapping rows, pairing source and destination columns by position."""
    pairs_sql = "slice(arrays_zip(source_cols, dest_cols), 1, least(size(source_cols), size(dest_cols)))"
    return (
        filter_edits(edits, "save_settings")
        .selectExpr(
            "edit_id",
            "size(dest_cols) <= size(source_cols) AS is_complete",
            f"posexplode({pairs_sql}) AS (position, pair)",
        )
        .selectExpr(
            "edit_id",
            "position + 1 AS ordinal",
            "pair.source_cols AS source_column",
            "pair.dest_cols AS dest_column",
            "is_complete",
        )
    )


def name_conflicts(
    edits: DataFrame, clients: DataFrame, rulesets: DataFrame
) -> DataFrame:
    """Find edits whose client short code or ruleset name is already used by another stored row.

    If several rows conflict, the lowest id is reported.
    """
    name_keys = ["entity", "wanted"]
    client_edits = filter_edits(edits, "save_client").selectExpr(
        "edit_id", "'client' AS entity", "client_short AS wanted", "client_id AS own_id"
    )
    ruleset_edits = filter_edits(edits, "save_ruleset").selectExpr(
        "edit_id", "'ruleset'", "new_name", "ruleset_id"
    )
    existing_names = clients.selectExpr(
        "'client' AS entity", "client_short AS wanted", "client_id AS holder_id"
    ).union(rulesets.selectExpr("'ruleset'", "ruleset_name", "ruleset_id"))
    # At most one match is the edited row itself, so the two lowest ids per name are enough.
    conflict_candidates = top_n_per_group(existing_names, name_keys, ["holder_id"], 2)
    return (
        lookup_join(
            client_edits.union(ruleset_edits),
            conflict_candidates,
            name_keys,
            spread_by="edit_id",
        )
        .where("holder_id IS DISTINCT FROM own_id")
        .groupBy("edit_id", *name_keys)
        .agg(F.min("holder_id").alias("holder_id"))
    )


def revalidate(
    files: StagedFiles, rulesets: DataFrame, edits: DataFrame, codes: DataFrame
) -> DataFrame:
    """Validate each file whose ruleset has a pending edit against both the stored and the edited version.

    Both versions are checked in one pass. Edits scale with the number of clients, so they stay in a DataFrame.
    """
    ruleset_columns = ["ruleset_id", "uniq_flds", "details"]
    latest_edits = get_latest_edits(edits, "save_ruleset", target="ruleset_id").select(
        *ruleset_columns, "edit_id"
    )
    stored_rulesets = rulesets.join(latest_edits, "ruleset_id", "left_semi").selectExpr(
        *ruleset_columns, "'before' AS version"
    )
    versions = stage(
        parse_rulesets(
            stored_rulesets.union(latest_edits.selectExpr(*ruleset_columns, "'after'")),
            codes,
        ).drop("details", "steps")
    )
    violation_counts = (
        files.violations_under(versions, "version")
        .groupBy(FILE_KEYS)
        .agg(
            *(
                expr(
                    f"max(size(violations)) FILTER (WHERE version = '{v}') AS failed_{v}"
                )
                for v in ("before", "after")
            )
        )
    )
    affected_files = lookup_join(
        files.rows.select(FILE_KEYS).distinct(),
        latest_edits.select("ruleset_id", "edit_id"),
        ["ruleset_id"],
        spread_by="source_file",
    )
    verdict_exprs = (
        f"CASE WHEN failed_{v} > 0 THEN 'invalid' WHEN failed_{v} = 0 THEN 'valid' ELSE 'bad_config' END AS verdict_{v}"
        for v in ("before", "after")
    )
    return affected_files.join(violation_counts, FILE_KEYS, "left").selectExpr(
        *FILE_KEYS, "edit_id", *verdict_exprs, "failed_before", "failed_after"
    )
