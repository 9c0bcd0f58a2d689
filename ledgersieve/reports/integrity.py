"""Integrity checks for the stored configuration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ledgersieve.operators.matching import FEED_IDS, join_schedule_settings
from ledgersieve.operators.prefixes import find_overlapping_prefixes
from ledgersieve.operators.skew import broadcast_if_small, lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.plans.catalogue import parse_rulesets
from ledgersieve.plans.codes import broadcast_codes, select_codes


def _explode_problems(df: DataFrame, id_column: str, **detail_exprs: str) -> DataFrame:
    """Explode each problem's array of details into one row per distinct non-null detail."""
    map_args = ", ".join(
        f"'{problem}', {expression}" for problem, expression in detail_exprs.items()
    )
    return df.selectExpr(
        id_column, f"explode(map({map_args})) AS (problem, details)"
    ).selectExpr(
        "problem",
        f"{id_column} AS subject_id",
        "explode(array_except(details, array(NULL))) AS detail",
    )


def ruleset_problems(parsed_rulesets: DataFrame) -> DataFrame:
    """Find unknown rule IDs and types in parsed rulesets."""
    return _explode_problems(
        parsed_rulesets,
        "ruleset_id",
        unknown_rule="unknown_rules",
        unknown_type="unknown_types",
    )


def config_integrity(
    settings: DataFrame,
    mappings: DataFrame,
    rulesets: DataFrame,
    codes: DataFrame,
    clients: DataFrame,
    schedules: DataFrame,
) -> DataFrame:
    """Return every ``problem`` in the settings, rulesets and schedules. A valid configuration yields no rows."""
    parsed_rulesets = stage(
        parse_rulesets(rulesets, codes).drop("details", "validations", "steps")
    )
    orphaned_schedules = join_schedule_settings(schedules, settings, "left_anti")
    return (
        _find_setting_problems(settings, mappings, parsed_rulesets, codes, clients)
        .union(ruleset_problems(parsed_rulesets))
        .union(
            _explode_problems(
                orphaned_schedules, "scheduler_id", no_setting="array(file_name_start)"
            )
        )
    )


def _find_setting_problems(
    settings: DataFrame,
    mappings: DataFrame,
    parsed_rulesets: DataFrame,
    codes: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    client_links = clients.selectExpr(
        "client_id", "true AS has_client_id", "erp_ids", "tool_ids"
    )
    required_columns = parsed_rulesets.selectExpr(
        "ruleset_id", "true AS has_ruleset_id", "named_columns"
    )
    mapped_columns = (
        mappings.groupBy("settings_id", "dest_column")
        .agg(count("*").alias("uses"))
        .groupBy("settings_id")
        .agg(
            expr("collect_list(dest_column) AS mapped"),
            expr("collect_list(dest_column) FILTER (WHERE uses > 1) AS repeated"),
        )
    )
    enriched_settings = (
        lookup_join(
            settings, client_links, ["client_id"], "left", spread_by="settings_id"
        )
        .join(broadcast_if_small(required_columns), "ruleset_id", "left")
        .join(broadcast_codes(codes, "erp", has_erp_id="true"), "erp_id", "left")
        .join(broadcast_codes(codes, "tool", has_tool_id="true"), "tool_id", "left")
        .join(
            broadcast_codes(codes, "file_type", has_dest_file_id="true"),
            "dest_file_id",
            "left",
        )
        .join(mapped_columns, "settings_id", "left")
    )
    dangling_refs = ", ".join(
        f"IF(has_{name}, NULL, '{name}')" for name in (*FEED_IDS, "ruleset_id")
    )
    unlinked_refs = ", ".join(
        f"IF(array_contains({name}s, {name}), NULL, '{name}')"
        for name in ("erp_id", "tool_id")
    )
    return _explode_problems(
        enriched_settings,
        "settings_id",
        unknown_reference=f"array({dangling_refs})",
        unlinked=f"IF(has_client_id, array({unlinked_refs}), NULL)",
        no_mapping="array(IF(mapped IS NULL, '', NULL))",
        repeated_destination="repeated",
        unmapped_column="array_except(named_columns, mapped)",
    )


def prefix_conflicts(settings: DataFrame) -> DataFrame:
    """Find pairs of settings with the same client, tool and file type that could match the same file."""
    group_keys = ["client_id", "tool_id", "dest_file_id"]
    prefixes = settings.selectExpr(
        *group_keys, "settings_id AS id", "file_name_start AS prefix"
    )
    return find_overlapping_prefixes(prefixes, group_keys).selectExpr(
        "low.id AS low_id",
        "high.id AS high_id",
        "client_id",
        "low.prefix AS low_prefix",
        "high.prefix AS high_prefix",
    )


def deletable_parents(
    codes: DataFrame, rulesets: DataFrame, settings: DataFrame
) -> DataFrame:
    """Find file types not referenced by any ruleset, and rulesets not referenced by any setting."""
    unused_types = select_codes(codes, "file_type", name="code_name").join(
        rulesets, "dest_file_id", "left_anti"
    )
    unused_rulesets = rulesets.join(
        settings.select("ruleset_id").distinct(), "ruleset_id", "left_anti"
    )
    return unused_types.selectExpr(
        "'file_type' AS entity", "dest_file_id AS parent_id", "name AS parent_name"
    ).union(unused_rulesets.selectExpr("'ruleset'", "ruleset_id", "ruleset_name"))
