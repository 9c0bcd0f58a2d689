"""Feed configuration: extract settings combined with their column mappings and rulesets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from ledgersieve.operators.skew import anti_join
from ledgersieve.plans.rulebook import Rulebook, fits
from ledgersieve.sources.current import CurrentTables

# Sentinel source column name that maps to an empty destination column.
BLANK_SOURCE = "[BLANK]"

MAPPED_SOURCE = f"nullif(source_column, '{BLANK_SOURCE}') AS source_column"


@dataclass(frozen=True)
class Configuration:
    """Configuration for reading, validating and cleaning delivered files."""

    settings: DataFrame
    mappings: DataFrame
    codes: DataFrame
    rulebook: Rulebook

    @classmethod
    def of(cls, tables: CurrentTables) -> "Configuration":
        """Load the configuration from the current tables."""
        settings, mappings, codes = tables.read(
            "extract_settings", "column_mappings", "master_codes"
        )
        return cls(settings, mappings, codes, Rulebook.load(tables["rulesets"], codes))

    def usable_feeds(self) -> DataFrame:
        """Return ``settings_id``, ``ruleset_id`` and the parallel arrays ``dest_columns`` and ``source_columns``.

        A setting is usable if it has a file extension, mappings with distinct, non-null destinations, and a
        compatible ruleset. Invalid mappings are filtered out first, which bounds each array to one header's size.
        """
        # Wrap the join key in a struct to make the join null-safe.
        keyed_mappings = self.mappings.withColumn("setting", struct("settings_id"))
        is_invalid = expr("count(*) > size(collect_set(dest_column)) AS is_unclear")
        invalid_settings = (
            keyed_mappings.groupBy("setting").agg(is_invalid).where("is_unclear")
        )
        valid_mappings = anti_join(
            keyed_mappings, invalid_settings, ["setting"], spread_by="detail_id"
        ).selectExpr(
            "settings_id",
            f"struct(ordinal, detail_id, dest_column, {MAPPED_SOURCE}) AS mapping",
        )
        setting_rulesets = self.settings.where("data_format IS NOT NULL").select(
            "settings_id", "ruleset_id"
        )
        feeds = (
            valid_mappings.unionByName(setting_rulesets, allowMissingColumns=True)
            .groupBy("settings_id")
            .agg(
                expr("max(ruleset_id) AS ruleset_id"),
                expr("sort_array(collect_list(mapping)) AS mappings"),
            )
            .where("size(mappings) > 0")
            .selectExpr(
                "settings_id",
                "ruleset_id",
                "mappings.dest_column AS dest_columns",
                "mappings.source_column AS source_columns",
            )
        )
        required_columns = self.rulebook.for_join(
            self.rulebook.table.selectExpr("ruleset_id AS id", "named_columns")
        )
        return feeds.join(
            required_columns,
            expr("ruleset_id = id") & fits("dest_columns"),
            "left_semi",
        )
