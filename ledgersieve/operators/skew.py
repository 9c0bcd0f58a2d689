"""Join and partitioning helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from ledgersieve.operators.staging import stage
from ledgersieve.session import get_shuffle_partitions

# Keys with an estimated workload below this many rows are not worth salting.
MIN_SHARE = 5_000

# Maximum on-disk size at which a fixed-size table is broadcast, regardless of session settings.
FIXED_TABLE_BYTES = 1024 * 1024

# Spark compares its broadcast threshold with compressed sizes. This is the in-memory expansion that the
# threshold is assumed to allow for.
_EXPANSION_FACTOR = 8

# Number of 64-bit words in the key hash bitmap. Three million keys set less than a tenth of its bits.
BITMAP_WORDS = 2**19

# Target uncompressed size of a hash join's build side, per task.
HASHED_BYTES_PER_TASK = 4 << 20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measure_size_bytes(df: DataFrame) -> int:
    row_bytes = f"octet_length(string(struct(*))) + {8 * len(df.columns)}"
    return df.selectExpr(f"sum({row_bytes})").first()[0] or 0


def prepare_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it can be broadcast, staging it unless it is well below the threshold.

    Repetitive rows compress so well that an on-disk size near the threshold is unreliable. In that
    case the uncompressed size is measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _estimate_size_bytes(df) * _EXPANSION_FACTOR <= threshold:
        return df, True
    df = stage(df)
    return (
        df,
        _estimate_size_bytes(df) <= threshold
        and _measure_size_bytes(df) <= threshold * _EXPANSION_FACTOR,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a fixed-size table. If it is unexpectedly large, defer to the planner."""
    return broadcast(df) if _estimate_size_bytes(df) <= FIXED_TABLE_BYTES else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key, avoiding straggler tasks.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted by the hash
    of the ``spread_by`` column, and their lookup rows are replicated for each salt value.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    lookup_df, can_broadcast = prepare_for_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how, spread_by)


def anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Run a ``left_anti`` :func:`lookup_join` optimized for wide rows that mostly have no match.

    If the lookup table is too large to broadcast, a fixed-size bitmap of its key hashes is broadcast instead.
    Only possible matches are shuffled and compared by key. The other rows bypass the shuffle in a separate scan.
    """
    keys = list(keys)
    lookup_df, can_broadcast = prepare_for_broadcast(lookup_df.select(keys))
    if can_broadcast:
        return df.join(broadcast(lookup_df), keys, "left_anti")
    key_hash = _key_hash(df, keys)
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS)
    bit_mask = call_function("shiftleft", expr("1L"), pmod(key_hash, 64).cast("int"))
    bitmap = broadcast(
        stage(
            lookup_df.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )
    )
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    false_positives = _salted_join(
        df.join(bitmap, might_match, "left_semi"),
        lookup_df,
        keys,
        "left_anti",
        spread_by,
    )
    return false_positives.unionByName(df.join(bitmap, might_match, "left_anti"))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, spread_by: str
) -> DataFrame:
    key_hash = _key_hash(df, keys)
    work_per_key = df.groupBy(key_hash).agg(count("*").alias("work"))
    df, lookup_df = _salt(df, lookup_df, key_hash, work_per_key, spread_by)
    return df.join(lookup_df.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def hash_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run an inner shuffle hash join that streams the wide rows of ``df`` without sorting them.

    ``lookup_df`` has few rows per key. Each task holds one partition of it in memory, so the number of
    partitions grows with its size.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        _measure_size_bytes(lookup_df) // HASHED_BYTES_PER_TASK + 1,
    )
    return df.repartition(num_partitions, key).join(
        lookup_df.repartition(num_partitions, key).hint("shuffle_hash"), key
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join, salting keys with a large output to split them into tiles.

    Intended for inherently pairwise results. ``spread_by`` is a column of ``left``.
    """
    keys = list(keys)
    key_hash = _key_hash(left, keys)
    tagged_keys = left.select(key_hash, expr("1D AS is_left")).union(
        right.select(key_hash, lit(0.0))
    )
    work_per_key = tagged_keys.groupBy("_key").agg(
        expr("sum(is_left) * sum(1 - is_left) AS work")
    )
    left, right = _salt(left, right, key_hash, work_per_key, spread_by)
    # An explicit partition count stops AQE from coalescing tiles with small input but large output.
    tiles = left.repartition(get_shuffle_partitions(left.sparkSession), *keys, "_salt")
    return tiles.join(right.hint("merge"), [*keys, "_salt"]).drop("_salt")


def _key_hash(df: DataFrame, keys: list[str]) -> Column:
    """Return a null-safe hash of the join keys that is consistent across both sides of a join."""
    return xxhash64(
        *(col(key).cast(df.schema[key].dataType.simpleString()) for key in keys)
    ).alias("_key")


def _salt(
    left: DataFrame,
    right: DataFrame,
    key: Column,
    work_per_key: DataFrame,
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, splitting each hot key into buckets of a quarter of a task's workload."""
    max_buckets = 4 * get_shuffle_partitions(left.sparkSession)
    bucket_size = work_per_key.selectExpr(
        f"greatest(sum(work) / {max_buckets}, {MIN_SHARE})"
    ).scalar()
    hot_keys = work_per_key.select(
        "_key", ceil(col("work") / bucket_size).alias("_shares")
    ).where("_shares > 1")
    # Fewer than max_buckets keys can exceed bucket_size, so this is safe to collect. Collecting ensures
    # that both sides see the same hot keys, even if a lost task is recomputed.
    hot_keys_arrow = hot_keys.toArrow()
    if not hot_keys_arrow.num_rows:
        return left.withColumn("_salt", lit(0)), right.withColumn("_salt", lit(0))
    broadcast_hot_keys = broadcast(
        left.sparkSession.createDataFrame(hot_keys_arrow, hot_keys.schema)
    )
    num_buckets = coalesce("_shares", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key)
            .join(broadcast_hot_keys, "_key", "left")
            .withColumn("_salt", salt)
            .drop("_key", "_shares")
        )

    hashed_salt = pmod(xxhash64(spread_by), num_buckets)
    exploded_salt = explode(sequence(lit(0), num_buckets - 1))
    return add_salt(left, hashed_salt), add_salt(right, exploded_salt)


def ensure_min_parallelism(df: DataFrame, spread_by: str) -> DataFrame:
    """Repartition a file scan only if it has too few splits to keep the cores busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, spread_by)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
