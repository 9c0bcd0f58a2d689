"""Vector table utilities and tiled top-k search."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.llm.frames import column, seeded_sample
from ledgersieve.operators.ordering import top_n_per_group

# A task holds one index shard and one query block, each with about this many rows.
ROWS_PER_TILE = 16_384

# Takes an index shard sorted by id and a query block. Returns the matching shard row indices and scores per query.
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the ``id`` and ``vector``, cast to doubles, of each row that is valid for search.

    Rows with a null id, a null vector or a null or non-finite component are dropped. The rest are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    typed_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def max_list_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of the longest list in the columns."""
    return max(pc.max(pc.list_value_length(lists)).as_py() or 0 for lists in columns)


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros(
        (len(lengths), max(width or 0, max_list_length(lists))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def sample_matrix(vectors: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Collect a seeded sample of at most ``sample_size`` vectors as a matrix."""
    return as_matrix(
        seeded_sample(vectors, xxhash64(lit(seed), "id"), sample_size).toArrow()[
            "vector"
        ]
    )


def search_in_tiles(
    index: DataFrame,
    queries: DataFrame,
    search_fn: TileSearch,
    score_type: str,
    score_order: Column,
    k: int,
    rows_per_tile: int,
) -> DataFrame:
    """Search every index shard with every query block and merge the top ``k`` results per query.

    Shards and blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
    Returns ``query_id``, a 1-based ``rank``, ``id`` and ``score``; ties go to the smaller id.
    """
    num_shards, num_blocks = (
        max(1, -(-df.count() // rows_per_tile)) for df in (index, queries)
    )
    schema = StructType.fromDDL(f"query_id bigint, id bigint, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def group_by_tile(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        replica_id = explode(
            sequence(lit(0).cast("bigint"), lit(num_replicas - 1))
        ).alias(replica_column)
        return df.select(
            "*", pmod(xxhash64("id"), num_buckets).alias(bucket_column), replica_id
        ).groupBy("shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return arrow_schema.empty_table()
        shard = shard.sort_by("id")
        row_indices, scores = zip(*search_fn(shard, block))
        query_ids = np.repeat(
            block["id"].to_numpy(), [len(matches) for matches in row_indices]
        )
        return pa.table(
            [
                query_ids,
                shard["id"].take(np.concatenate(row_indices)),
                np.concatenate(scores),
            ],
            arrow_schema,
        )

    tiles = group_by_tile(index, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    top_k_df = top_n_per_group(
        tiles.applyInArrow(search_tile, schema), ["query_id"], [score_order, "id"], k
    )
    return top_k_df.selectExpr("query_id", "place AS rank", "id", "score")
