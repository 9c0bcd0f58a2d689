"""Split deliveries into chunks of records so that large deliveries can be processed in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, posexplode_outer

from ledgersieve.session import get_shuffle_partitions

RECORDS_PER_CHUNK = 500


def split_into_chunks(
    deliveries: DataFrame,
    keep_columns: Sequence[str],
    record_count: str,
    record: str,
    spread: bool,
) -> DataFrame:
    """Return one row per delivery and chunk, with ``keep_columns``, ``chunk_no`` and ``records``.

    ``record_count`` and ``record`` are SQL expressions; ``record`` selects the record at the 0-based ``index``.
    An empty delivery yields one row with null ``records``. If ``spread`` is set, the chunks are
    repartitioned evenly across tasks. Otherwise each delivery's chunks stay together and in order.
    """
    chunks_sql = f"""
        transform(
            IF({record_count} > 0, sequence(0, {record_count} - 1, {RECORDS_PER_CHUNK}), NULL),
            first -> transform(
                sequence(first, least(first + {RECORDS_PER_CHUNK}, {record_count}) - 1),
                index -> {record}))"""
    chunks = deliveries.selectExpr(
        *keep_columns, f"posexplode_outer({chunks_sql}) AS (chunk_no, records)"
    )
    return (
        chunks.repartition(
            get_shuffle_partitions(deliveries.sparkSession), "delivery_id", "chunk_no"
        )
        if spread
        else chunks
    )


def explode_records(chunks: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode chunks into one row per record, with ``keep_columns``, a 1-based ``record_no`` and ``cells``.

    An empty delivery yields one row with null ``record_no`` and ``cells``.
    """
    records = chunks.select(
        *keep_columns, "chunk_no", posexplode_outer("records").alias("offset", "cells")
    )
    return records.select(
        *keep_columns,
        expr(f"chunk_no * {RECORDS_PER_CHUNK}L + offset + 1 AS record_no"),
        "cells",
    )


def explode_cells(
    records: DataFrame, keep_columns: Sequence[str], names_column: str
) -> DataFrame:
    """Unpivot records to one row per column name: ``keep_columns``, 1-based ``column_no``, ``column_name``, ``cell``."""
    exploded_df = records.select(
        *keep_columns,
        "cells",
        posexplode_outer(names_column).alias("position", "column_name"),
    )
    return exploded_df.where("position IS NOT NULL").select(
        *keep_columns,
        expr("position + 1 AS column_no"),
        "column_name",
        get("cells", "position").alias("cell"),
    )
