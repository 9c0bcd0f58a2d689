"""File-level reports on deliveries: file names, matching settings and checksums."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, endswith, expr, startswith, when

from ledgersieve.functions.text import ascii_lower, get_split_part
from ledgersieve.functions.times import parse_compact_timestamp
from ledgersieve.operators.matching import match_files
from ledgersieve.operators.prefixes import explode_prefixes
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage

NAME_PARTS = ("type_code", "system_code", "config_code", "stamp_text")


def discover_files(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each file to all of its matching settings, keeping unmatched files."""
    matches = match_files(files, settings).select("file_id", "settings_id", "separator")
    match_counts = matches.groupBy("file_id").agg(count("*").alias("match_count"))
    return (
        files.where("is_regular")
        .join(matches.join(match_counts, "file_id"), "file_id", "left")
        .selectExpr(
            "file_id",
            "settings_id",
            "file_name",
            "separator",
            "coalesce(match_count, 0) AS match_count",
        )
    )


def diagnose_unmatched_files(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Return files that match no setting, with the most likely ``reason`` and the closest setting."""
    patterns = settings.select(
        "client_id",
        ascii_lower("file_name_start").alias("prefix"),
        expr(
            "struct(settings_id, tool_id, file_name_start, '.' || data_format AS ending) AS setting"
        ),
    )
    file_names = files.where("is_regular").select(
        "file_id", "client_id", "tool_id", "file_name"
    )
    prefixes = explode_prefixes(
        file_names.withColumn("folded", ascii_lower("file_name")), "folded", patterns
    )

    suffix = expr("substr(file_name, length(prefix) + 1)")
    same_tool = expr("tool_id = setting.tool_id")
    same_prefix = startswith("file_name", "setting.file_name_start")
    same_ext = endswith(suffix, "setting.ending")
    distance = (
        when(same_tool & same_prefix & same_ext, 0)
        .when(
            same_tool & endswith(ascii_lower(suffix), ascii_lower("setting.ending")), 1
        )
        .when(same_tool & same_prefix, 2)
        .when(same_prefix & same_ext, 3)
    )
    closest_matches = (
        lookup_join(
            prefixes.withColumnRenamed("beginning", "prefix"),
            patterns,
            ["client_id", "prefix"],
            spread_by="file_id",
        )
        .withColumn("distance", distance)
        .where("distance IS NOT NULL")
        .groupBy("file_id")
        .agg(expr("min(struct(distance, setting.settings_id)) AS nearest"))
    )
    reason_expr = "coalesce(elt(nearest.distance, 'letter_case', 'extension', 'other_tool'), 'unknown_name') AS reason"
    unmatched = file_names.join(closest_matches, "file_id", "left").where(
        "nearest.distance IS DISTINCT FROM 0"
    )
    return unmatched.selectExpr(*file_names.columns, reason_expr, "nearest.settings_id")


def parse_file_names(files: DataFrame) -> DataFrame:
    """Parse each file name into the components of ``TYPE_SYSTEM_CONFIG_yyyyMMddHHmmss.ext``."""
    names = files.where("is_regular").selectExpr(
        "file_id",
        "IF(contains(file_name, '.'), substring_index(file_name, '.', -1), NULL) AS extension",
        "left(file_name, length(file_name) - coalesce(length(extension) + 1, 0)) AS stem",
    )
    parts = (
        get_split_part("stem", "_", index).alias(name)
        for index, name in enumerate(NAME_PARTS)
    )
    return names.select("file_id", "stem", "extension", *parts).withColumn(
        "stamped_at", parse_compact_timestamp("stamp_text")
    )


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return each file's MD5 ``checksum`` and the same client's earliest file with identical content.

    File contents are read once and never shuffled. Duplicates are detected with SHA-256, because
    MD5 collisions are easy to construct.
    """
    digests = stage(
        files.where("is_regular AND file_text IS NOT NULL").selectExpr(
            "file_id",
            "client_id",
            "modified_at",
            "md5(file_text) AS checksum",
            "bigint(octet_length(file_text)) AS size_bytes",
            "unhex(sha2(file_text, 256)) AS content",
        )
    )
    content_keys = ["client_id", "content"]
    originals = (
        digests.groupBy(content_keys)
        .agg(
            expr("min(struct(modified_at, file_id)).file_id AS first_id"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return lookup_join(
        digests, originals, content_keys, "left", spread_by="file_id"
    ).selectExpr(
        "file_id",
        "checksum",
        "size_bytes",
        "coalesce(first_id, file_id) AS original_file_id",
        "original_file_id != file_id AS is_duplicate",
    )
