"""Find the settings that apply to an inbox file, a JSON request or a schedule."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct

from ledgersieve.functions.times import timestamp_literal
from ledgersieve.functions.values import to_id
from ledgersieve.operators.prefixes import explode_prefixes
from ledgersieve.operators.skew import prepare_for_broadcast, lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.plans.codes import build_short_code_lookup
from ledgersieve.sources.delimited import DEFAULT_SEPARATOR, resolve_separator

# JSON requests are matched only against this ERP's settings.
API_ERP_ID = 1

FEED_IDS = ["client_id", "erp_id", "tool_id", "dest_file_id"]

# Checking a file name against up to this many settings is cheap compared with shuffling it.
FEW_SETTINGS = 64

_FOLDER_KEYS = ["client_id", "tool_id"]


def match_files(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Match regular files to their folder's settings by prefix and extension, returning one row per match.

    Adds ``settings_id``, ``dest_file_id`` and ``separator``. File contents are not read.
    """
    patterns = settings.select(
        *_FOLDER_KEYS,
        "file_name_start",
        col("file_name_start").alias("prefix"),
        "data_format",
        "settings_id",
        "dest_file_id",
        resolve_separator(col("column_delimiter")).alias("separator"),
    )
    file_names = files.where("is_regular").select(
        "file_id", *_FOLDER_KEYS, "file_name", "modified_at"
    )
    patterns, can_broadcast = prepare_for_broadcast(patterns)
    if can_broadcast:
        probes = explode_prefixes(file_names, "file_name", patterns)
    else:
        probes, patterns = _add_prefix_join_keys(file_names, patterns)
    return (
        lookup_join(
            probes.withColumnRenamed("beginning", "prefix"),
            patterns,
            [*_FOLDER_KEYS, "prefix"],
            spread_by="file_id",
        )
        .where("left(file_name, length(file_name_start)) = file_name_start")
        .where(
            "endswith(substr(file_name, length(file_name_start) + 1), '.' || data_format)"
        )
        .drop("prefix", "file_name_start", "data_format")
    )


def _add_prefix_join_keys(
    file_names: DataFrame, patterns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the file names with join key ``beginning`` and the patterns with join key ``prefix``.

    In folders with few settings both keys are empty, so each name is shuffled once and compared with them all.
    In folders with many settings, where that would be quadratic, each name is shuffled once per prefix length.
    """
    folder_flags = patterns.groupBy(_FOLDER_KEYS).agg(
        (count("*") > FEW_SETTINGS).alias("is_crowded")
    )
    large_folders = stage(folder_flags.where("is_crowded"))
    patterns = lookup_join(
        patterns, large_folders, _FOLDER_KEYS, "left", spread_by="settings_id"
    )
    patterns = patterns.withColumn("prefix", expr("IF(is_crowded, prefix, '')")).drop(
        "is_crowded"
    )
    probes = explode_prefixes(
        lookup_join(
            file_names, large_folders, _FOLDER_KEYS, "left", spread_by="file_id"
        ),
        "file_name",
        patterns,
    )
    return probes.where("is_crowded OR beginning = ''").drop("is_crowded"), patterns


def with_first_matching_setting(
    files: DataFrame, settings: DataFrame, content: DataFrame | None = None
) -> DataFrame:
    """Add ``separator`` and ``dest_file_id`` to each regular file from the matching setting with the lowest id.

    Unmatched files get the default separator and a null file type. If ``content`` is given,
    the columns are added to its rows (one per ``file_id``) instead of those of ``files``.
    """
    first_matches = (
        match_files(files, settings)
        .groupBy("file_id")
        .agg(
            *(
                min_by(name, "settings_id").alias(name)
                for name in ("separator", "dest_file_id")
            )
        )
    )
    content = files.where("is_regular") if content is None else content
    return content.join(first_matches, "file_id", "left").fillna(
        {"separator": DEFAULT_SEPARATOR}
    )


def resolve_requests(
    requests: DataFrame, settings: DataFrame, codes: DataFrame
) -> DataFrame:
    """Resolve the short codes in parsed requests and find the most specific setting for each.

    Adds ``tool_id``, ``dest_file_id``, ``match_level`` (3 for the prefix ``type_sid_cid``, 2 for
    ``type_sid``, 1 for ``type``), ``verdict`` and ``settings_id``. A request with multiple settings
    at its best level is ambiguous and does not fall back to a lower level.
    """
    scope_keys = ["client_id", "tool_id", "dest_file_id"]
    requests_with_ids = requests.join(
        build_short_code_lookup(codes, "tool", "aid"), "aid", "left"
    ).join(build_short_code_lookup(codes, "file_type", "type"), "type", "left")
    settings_lookup = (
        settings.where(col("erp_id") == API_ERP_ID)
        .groupBy(*scope_keys, col("file_name_start").alias("prefix"))
        .agg(expr("IF(count(*) = 1, min(settings_id), NULL) AS settings_id"))
    )
    probes = requests_with_ids.selectExpr(
        "delivery_id",
        *scope_keys,
        "stack(3, 3, concat_ws('_', type, sid, cid), 2, concat_ws('_', type, sid), 1, type) AS (match_level, prefix)",
    )
    best_matches = (
        lookup_join(
            probes, settings_lookup, [*scope_keys, "prefix"], spread_by="delivery_id"
        )
        .groupBy("delivery_id")
        .agg(
            F.max("match_level").alias("match_level"),
            max_by("settings_id", "match_level").alias("settings_id"),
        )
    )
    verdict_sql = """CASE WHEN tool_id IS NULL OR dest_file_id IS NULL THEN 'unknown_code'
                      WHEN match_level IS NULL THEN 'no_settings'
                      WHEN settings_id IS NULL THEN 'ambiguous'
                      ELSE 'resolved' END"""
    return requests_with_ids.join(best_matches, "delivery_id", "left").withColumn(
        "verdict", expr(verdict_sql)
    )


def join_schedule_settings(
    schedules: DataFrame, settings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join schedules to settings, parsing each schedule's ``file_name_start`` as the setting id.

    Adds ``settings_id`` and a ``setting`` struct with the setting's ids and prefix.
    """
    keyed_schedules = schedules.withColumn("settings_id", to_id("file_name_start"))
    settings_lookup = settings.select(
        "settings_id", struct(*FEED_IDS, "file_name_start").alias("setting")
    )
    return lookup_join(
        keyed_schedules, settings_lookup, ["settings_id"], how, spread_by="scheduler_id"
    )


def get_due_schedules(
    schedules: DataFrame, settings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the active schedules that reference an existing setting and have started by ``as_of``."""
    return join_schedule_settings(
        schedules.where("active = 'Y'").where(
            col("date_from") <= timestamp_literal(as_of)
        ),
        settings,
    )
