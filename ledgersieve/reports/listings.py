"""Configuration listings and searches, with ids resolved to names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    count,
    explode,
    explode_outer,
    expr,
    lit,
)

from ledgersieve.functions.text import any_contains
from ledgersieve.operators.matching import FEED_IDS, join_schedule_settings
from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.skew import broadcast_if_small, lookup_join
from ledgersieve.plans.codes import broadcast_codes, select_codes

CLIENTS_PER_PAGE = 5
SCHEDULES_PER_PAGE = 15


def _with_feed_names(
    df: DataFrame, clients: DataFrame, codes: DataFrame, spread_by: str
) -> DataFrame:
    """Join in the client, ERP, tool and file type names, dropping rows with any unmatched id."""
    return (
        lookup_join(
            df,
            clients.select("client_id", "client_name"),
            ["client_id"],
            spread_by=spread_by,
        )
        .join(broadcast_codes(codes, "erp", erp_name="code_name"), "erp_id")
        .join(broadcast_codes(codes, "tool", tool_name="code_name"), "tool_id")
        .join(
            broadcast_codes(
                codes, "file_type", dest_file_name="code_name", dest_short="short_code"
            ),
            "dest_file_id",
        )
    )


def client_listing(clients: DataFrame, settings: DataFrame) -> DataFrame:
    """List clients with their settings counts, paginated in id order."""
    settings_counts = settings.groupBy("client_id").agg(
        count("*").alias("settings_count")
    )
    contact_columns = ["client_name", "client_short", "client_email"]
    return (
        OrderedGroups(
            clients.select("client_id", *contact_columns).join(
                settings_counts, "client_id", "left"
            ),
            [],
            ["client_id"],
        )
        .numbered("place", start=0)
        .fillna({"settings_count": 0})
        .selectExpr(
            "client_id",
            f"place div {CLIENTS_PER_PAGE} + 1 AS page_no",
            *contact_columns,
            "settings_count",
        )
    )


def ruleset_listing(
    rulesets: DataFrame, codes: DataFrame, settings: DataFrame
) -> DataFrame:
    """List rulesets whose tool and file type exist, with the number of settings that use each."""
    settings_counts = settings.groupBy("ruleset_id").agg(
        count("*").alias("settings_count")
    )
    return (
        rulesets.join(broadcast_codes(codes, "tool", tool_name="code_name"), "tool_id")
        .join(
            broadcast_codes(codes, "file_type", dest_file_name="code_name"),
            "dest_file_id",
        )
        .join(settings_counts, "ruleset_id", "left")
        .fillna({"settings_count": 0})
        .select(
            "ruleset_id",
            "ruleset_name",
            "tool_name",
            "dest_file_name",
            "settings_count",
        )
    )


def settings_listing(
    settings: DataFrame, clients: DataFrame, codes: DataFrame, rulesets: DataFrame
) -> DataFrame:
    """List settings whose client, ERP, tool, file type and ruleset all exist."""
    return (
        _with_feed_names(settings, clients, codes, "settings_id")
        .join(
            broadcast_if_small(rulesets.select("ruleset_id", "ruleset_name")),
            "ruleset_id",
        )
        .select(
            "settings_id",
            "client_name",
            "erp_name",
            "tool_name",
            "dest_file_name",
            "ruleset_name",
            "file_name_start",
        )
    )


def schedule_listing(
    schedules: DataFrame, settings: DataFrame, clients: DataFrame, codes: DataFrame
) -> DataFrame:
    """List schedules that match a setting and whose own foreign keys all resolve, paginated in id order."""
    enriched_schedules = _with_feed_names(
        join_schedule_settings(schedules, settings), clients, codes, "scheduler_id"
    )
    return (
        OrderedGroups(enriched_schedules, [], ["scheduler_id"])
        .numbered("place", start=0)
        .selectExpr(
            "scheduler_id",
            f"place div {SCHEDULES_PER_PAGE} + 1 AS page_no",
            "client_name",
            "erp_name",
            "tool_name",
            "dest_short",
            "settings_id",
            "setting.file_name_start AS prefix",
            "date_from",
            "active",
        )
    )


def mapping_listing(settings: DataFrame, mappings: DataFrame) -> DataFrame:
    """List each setting's mappings, numbered by ``column_no``. An unmapped setting gets one row numbered 0."""
    feeds = settings.select("settings_id", *FEED_IDS, "file_name_start")
    numbered = OrderedGroups(
        mappings.drop("entry_date"), ["settings_id"], ["ordinal", "detail_id"]
    ).numbered("place")
    mapped = lookup_join(numbered, feeds, ["settings_id"], spread_by="detail_id")
    unmapped = feeds.join(
        mappings.select("settings_id").distinct(), "settings_id", "left_anti"
    )
    return mapped.unionByName(unmapped, allowMissingColumns=True).selectExpr(
        "settings_id",
        "int(zeroifnull(place)) AS column_no",
        *feeds.columns[1:],
        "source_column",
        "dest_column",
    )


def prefix_listing(settings: DataFrame, mappings: DataFrame) -> DataFrame:
    """List each setting's client, ERP, tool and file type ids, file name prefix and ``mapped_columns`` count."""
    mapping_counts = mappings.groupBy("settings_id").count()
    return settings.join(mapping_counts, "settings_id", "left").selectExpr(
        *FEED_IDS,
        "settings_id",
        "file_name_start",
        "zeroifnull(count) AS mapped_columns",
    )


def cascade_options(settings: DataFrame, codes: DataFrame) -> DataFrame:
    """List the cascading options for starting a run: each client's ERPs, then each ERP's tools and file types."""
    options = settings.selectExpr(
        "client_id",
        "settings_id",
        """stack(3, 'erp', NULL, erp_id, 'tool', erp_id, tool_id, 'file_type', erp_id, dest_file_id)
           AS (option_kind, erp_id, option_id)""",
    )
    group_keys = ["client_id", "option_kind", "erp_id", "option_id"]
    name_lookup = codes.selectExpr(
        "kind AS option_kind", "code_id AS option_id", "code_name AS option_name"
    )
    return (
        options.groupBy(group_keys)
        .agg(F.min("settings_id").alias("settings_id"))
        .join(broadcast_if_small(name_lookup), ["option_kind", "option_id"])
        .select(*group_keys, "option_name", "settings_id")
    )


def client_links(clients: DataFrame, codes: DataFrame) -> DataFrame:
    """List the ERPs and tools linked to each client, ignoring unknown ids."""
    name_lookup = codes.selectExpr(
        "kind AS link_kind", "code_id AS link_id", "code_name AS link_name"
    )
    return (
        clients.selectExpr(
            "client_id",
            "stack(2, 'erp', erp_ids, 'tool', tool_ids) AS (link_kind, ids)",
        )
        .withColumn("link_id", explode(array_distinct("ids")))
        .join(broadcast_if_small(name_lookup), ["link_kind", "link_id"])
        .select("client_id", "link_kind", "link_id", "link_name")
    )


def search_masters(codes: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Find ERPs, tools and file types that match a search term. File types also match on their tool's name."""
    search_columns = [
        "code_name",
        expr("IF(kind = 'file_type', tool_name, description)"),
        expr("IF(kind = 'erp', NULL, short_code)"),
    ]
    return (
        codes.join(
            broadcast_codes(codes, "tool", tool_name="code_name"), "tool_id", "left"
        )
        .where(
            "kind IN ('erp', 'tool') OR kind = 'file_type' AND tool_name IS NOT NULL"
        )
        .withColumn("term", explode(array_distinct(lit(list(terms)))))
        .where(any_contains(search_columns, "term"))
        .select("term", "code_id", "kind", "code_name")
    )


def search_clients(clients: DataFrame, codes: DataFrame, term: str) -> DataFrame:
    """Find each client's linked (ERP, tool) pairs where the client, ERP or tool name contains ``term``.

    A client without links has one pair of nulls. The size of the master data bounds the number of pairs.
    """
    pairs = clients
    for kind in ("erp", "tool"):
        name_lookup = select_codes(codes, kind, **{f"{kind}_name": "code_name"})
        pairs = (
            pairs.withColumn(
                "known", name_lookup.selectExpr(f"collect_list({kind}_id)").scalar()
            )
            .withColumn(
                f"{kind}_id", explode_outer(array_intersect(f"{kind}_ids", "known"))
            )
            .join(broadcast_if_small(name_lookup), f"{kind}_id", "left")
        )
    search_columns = ["client_name", "client_short", "erp_name", "tool_name"]
    return pairs.where(any_contains(search_columns, lit(term))).select(
        "client_id", "erp_id", "tool_id", *search_columns
    )
