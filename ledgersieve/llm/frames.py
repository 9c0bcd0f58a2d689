"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgersieve.llm.arrays import BYTES_PER_BATCH, iter_text_batches

# Broadcast threshold: tens of megabytes for a table with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column(name), lit("")))


def hash_128(*names: str) -> Column:
    """Hash the named columns to 128 bits, which makes collisions negligible at any corpus size."""
    return struct(
        *(
            xxhash64(lit(half), *map(column, names)).alias(half)
            for half in ("high", "low")
        )
    )


def map_texts(
    text: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It is called once per task, on batches of bounded size.

    Only the text is sent to Python; the other columns stay in the JVM. Sets the session's Arrow batch byte
    limit if it is not already configured, since both sides hold several copies of each batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 2 * BYTES_PER_BATCH)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in func(
            texts for batch in batches for texts in iter_text_batches(batch)
        ):
            yield result
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, result_type)(text)


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def with_fields(df: DataFrame, **fields: Column) -> DataFrame:
    """Add or replace columns in a way that keeps downstream filters from recomputing them."""
    values = struct(*(value.alias(name) for name, value in fields.items()))
    return df.select(*columns_except(df, list(fields)), inline(array(values)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is small, otherwise a sort-merge join. Assumes a narrow table."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def is_sample_candidate(sample_hash: Column, sample_size: int, total: Column) -> Column:
    """Flag the lowest of ``total`` 64-bit hashes: almost surely at least ``sample_size``, typically about twice that."""
    return sample_hash / 2.0**64 + 0.5 <= lit(2 * sample_size + 50) / greatest(
        total, lit(1)
    )


def seeded_sample(df: DataFrame, sample_hash: Column, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest hash. Prefiltering keeps each task from sending that many rows."""
    return (
        df.where(is_sample_candidate(sample_hash, count, lit(df.count())))
        .orderBy(sample_hash)
        .limit(count)
    )


def salt_skewed_keys(df: DataFrame, key: str) -> Column:
    """Return a salt: the input partition ID for the 1,000 most frequent keys with at least 1,000 rows, otherwise 0.

    Hashing it with the key spreads even identical rows, while all other keys stay independent of the partitioning.
    """
    key_hash = xxhash64(column(key))
    hot_keys_df = (
        df.groupBy(key_hash.alias("hash"))
        .count()
        .where("count >= 1000")
        .orderBy(desc("count"), "hash")
    )
    return when(
        key_hash.isin([row["hash"] for row in hot_keys_df.take(1000)]),
        spark_partition_id(),
    ).otherwise(0)
