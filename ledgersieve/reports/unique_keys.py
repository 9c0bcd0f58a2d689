"""Find the minimal column sets that uniquely identify the distinct rows within every file of a feed.

Column sets are encoded as bitmasks. Testing every set would shuffle each row dozens of times, so a first
pass prunes the search per feed: a column is required (``needed``) in every key if the other columns together
are not unique, and only columns that vary within some file (``varying``) can be in a minimal key. A second
pass tests the few sets between these two bounds.

Rows are compared only within a file, so they are repartitioned by file before being exploded per column set,
with the partition count scaled to the workload. Large files are split into shards, whose group counts are then summed.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.operators.typed_rows import FEED_KEYS
from ledgersieve.session import get_shuffle_partitions

KEY_CANDIDATES = (
    "companycode",
    "account",
    "profitcenter",
    "costcenter",
    "fiscalyear",
    "period",
)

# Target number of rows a task aggregates in memory. Each row counts once per column set tested.
ROWS_PER_TASK = 400_000

# Files with more rows than this are split into shards of about this size.
ROWS_PER_SHARE = 5_000

_FILE_KEYS = [*FEED_KEYS, "source_file"]
_SHARD_KEYS = [*_FILE_KEYS, "_share"]


def discover_unique_keys(
    ledger: DataFrame, candidate_columns: Sequence[str] = KEY_CANDIDATES
) -> DataFrame:
    """Return one row per feed and minimal unique key, with ``key_columns`` in ``candidate_columns`` order."""
    column_bits = {name: 1 << index for index, name in enumerate(candidate_columns)}
    row_count = ledger.count()
    # These rows compress to a few bytes each. Staging small files limits how many rows one scan task reads.
    distinct_rows = stage(
        _repartition_by_shard(
            _assign_shards(ledger, candidate_columns), row_count * len(column_bits)
        ).distinct()
    )

    candidate_predicate = (
        "mask & needed = needed AND mask & varying = mask AND mask NOT IN (0, varying)"
    )
    feed_masks = stage(
        _find_varying_columns(
            _repartition_by_shard(distinct_rows, row_count), column_bits
        )
        .join(_find_required_key_columns(distinct_rows, column_bits), FEED_KEYS, "left")
        .fillna({"needed": 0})
        .selectExpr(
            *FEED_KEYS,
            "varying",
            f"filter(sequence(0, varying), mask -> {candidate_predicate}) AS masks",
        )
    )
    rows_with_id = distinct_rows.withColumn(
        "identity", struct("source_file", *candidate_columns)
    )
    non_unique_masks = _find_non_unique_masks(
        lookup_join(
            rows_with_id,
            feed_masks.where("size(masks) > 0"),
            FEED_KEYS,
            spread_by="identity",
        ),
        column_bits,
    )

    # The set of all varying columns is always a unique key. If no column varies, any single column is one.
    trivial_keys = when(col("varying") == 0, lit(list(column_bits.values()))).otherwise(
        array("varying")
    )
    minimal_keys_sql = "filter(keys, key -> NOT exists(keys, part -> part != key AND part & key = part))"
    column_names_sql = ", ".join(
        f"IF(mask & {bit} != 0, '{name}', NULL)" for name, bit in column_bits.items()
    )
    return (
        feed_masks.join(non_unique_masks, FEED_KEYS, "left")
        .withColumn(
            "keys",
            concat(
                expr("array_except(masks, coalesce(non_keys, array()))"), trivial_keys
            ),
        )
        .selectExpr(*FEED_KEYS, f"explode({minimal_keys_sql}) AS mask")
        .selectExpr(
            *FEED_KEYS,
            f"concat_ws(',', {column_names_sql}) AS key_columns",
            "bit_count(mask) AS key_size",
        )
    )


def _assign_shards(ledger: DataFrame, candidate_columns: Sequence[str]) -> DataFrame:
    """Return each row's file keys, candidate columns and shard id (``_share``), which is null for unsharded files."""
    shard_counts = ledger.groupBy(_FILE_KEYS).agg(
        F.ceil(count("*") / ROWS_PER_SHARE).alias("shares")
    )
    hashed_rows = ledger.select(
        *_FILE_KEYS, *candidate_columns, xxhash64(*candidate_columns).alias("identity")
    )
    joined = lookup_join(
        hashed_rows,
        shard_counts.where("shares > 1"),
        _FILE_KEYS,
        "left",
        spread_by="identity",
    )
    return joined.select(
        *_FILE_KEYS, *candidate_columns, pmod("identity", "shares").alias("_share")
    )


def _repartition_by_shard(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition by shard, with enough partitions to aggregate ``estimated_rows`` rows."""
    return df.repartition(
        max(
            get_shuffle_partitions(df.sparkSession),
            ceil(estimated_rows / ROWS_PER_TASK),
        ),
        *_SHARD_KEYS,
    )


def _find_non_unique_masks(df: DataFrame, column_bits: dict[str, int]) -> DataFrame:
    """For each feed, collect the ``masks`` that produce duplicate keys within any file."""
    exploded_row_count = df.agg(F.sum(size("masks"))).first()[0] or 0
    masked_columns = (
        expr(f"IF(mask & {bit} != 0, {name}, NULL) AS {name}")
        for name, bit in column_bits.items()
    )
    partial_counts = (
        _repartition_by_shard(df, exploded_row_count)
        .withColumn("mask", explode("masks"))
        .groupBy(*_SHARD_KEYS, "mask", *masked_columns)
        .count()
    )
    key_counts = (
        partial_counts.where("count > 1 OR _share IS NOT NULL")
        .groupBy(*_FILE_KEYS, "mask", *column_bits)
        .agg(F.sum("count").alias("count"))
    )
    return (
        key_counts.where("count > 1")
        .groupBy(FEED_KEYS)
        .agg(collect_set("mask").alias("non_keys"))
    )


def _find_required_key_columns(df: DataFrame, column_bits: dict[str, int]) -> DataFrame:
    full_mask = sum(column_bits.values())
    leave_one_out = df.withColumn(
        "masks", lit([full_mask - bit for bit in column_bits.values()])
    )
    required_mask_sql = (
        f"aggregate(non_keys, 0, (needed, mask) -> needed + {full_mask} - mask)"
    )
    return _find_non_unique_masks(leave_one_out, column_bits).selectExpr(
        *FEED_KEYS, f"{required_mask_sql} AS needed"
    )


def _find_varying_columns(df: DataFrame, column_bits: dict[str, int]) -> DataFrame:
    varying_mask_sql = " + ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), {bit}, 0)"
        for name, bit in column_bits.items()
    )
    file_masks = df.groupBy(_FILE_KEYS).agg(expr(varying_mask_sql).alias("varying"))
    return file_masks.groupBy(FEED_KEYS).agg(bit_or("varying").alias("varying"))
