"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected within its edge partition, and the merged nodes
form a smaller graph. Nodes are randomly re-ranked in each iteration, which shrinks
even a long chain by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Edges are hash-partitioned, so high-degree nodes do not cause skew.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each bigint ``node`` in edges (``a``, ``b``) to its ``component`` representative, ignoring self-loops."""
    mappings: list[DataFrame] = []
    for seed in count():
        edges = stage(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        num_partitions = max(1, -(-edges.count() // edges_per_task))
        mapping = stage(
            _merge_within_partitions(edges.repartition(num_partitions, "a", "b"), seed)
        )
        mappings.append(mapping)
        if num_partitions == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, spread_by="b"),
            "b",
            mapping,
            spread_by="a",
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = stage(
            _relabel_nodes(mapping, "component", components, spread_by="node")
        )
    return components


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in a column with the node it was merged into."""
    lookup_df = mapping.selectExpr(f"node AS {column}", "component AS merged_into")
    joined_df = lookup_join(df, lookup_df, [column], "left", spread_by=spread_by)
    return joined_df.withColumn(column, coalesce("merged_into", column)).select(
        df.columns
    )


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (edge_batches := list(batches)):
            return
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes, (a, b) = np.concatenate([a, b])[first_indices], np.split(endpoints, 2)

        # Union-find: link each edge's higher root to its lower root, then apply path compression.
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "root_rank": ranks[root]}
        )

    # xxhash64 is a permutation on a single bigint, so node ranks never collide.
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    roots = ranked_edges.mapInArrow(
        merge_partition, "node bigint, root bigint, root_rank bigint"
    )
    return roots.groupBy("node").agg(min_by("root", "root_rank").alias("component"))
