"""Approximate nearest neighbour search with a pivot permutation index.

Nearby vectors rank a set of pivots in a similar order. An inverted index maps each pivot to the vectors that have it
among their nearest, along with its rank. A query reads the posting lists of its own nearest pivots to get its Spearman
footrule distance to every vector, and exact distances are computed in that order (Amato, Gennaro and Savino, "MI-File:
using inverted files for scalable approximate similarity search", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc

from ledgersieve.llm.arrays import lengths_to_offsets
from ledgersieve.llm.vectors import (
    ROWS_PER_TILE,
    as_matrix,
    max_list_length,
    sample_matrix,
    search_in_tiles,
)
from ledgersieve.operators.staging import stage

_ROWS_PER_PRODUCT = 512


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``pivots`` and ``rows``.

    Each row has ``id``, ``vector`` and ``nearest``, which lists its ``prefix`` nearest pivots in order of distance.
    """

    pivots: np.ndarray
    prefix: int
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 2048, prefix: int = 128, seed: int = 0
    ) -> "PermutationIndex":
        """Index ``vectors``, as returned by ``filter_valid_vectors``, using at most ``pivots`` of them as pivots.

        The pivots are selected from a sample of twice as many vectors.
        """
        pivot_matrix = _select_farthest_pivots(sample_matrix(vectors, 2 * pivots, seed))
        prefix = min(prefix, len(pivot_matrix))

        def rank_pivots(batch: pa.Array) -> pa.Array:
            pivot_ids = nearest_pivots(
                as_matrix(batch, pivot_matrix.shape[1]), pivot_matrix, prefix
            )
            return pa.ListArray.from_arrays(
                np.arange(len(pivot_ids) + 1) * prefix, pivot_ids.ravel()
            )

        return cls(
            pivot_matrix,
            prefix,
            stage(
                vectors.withColumn(
                    "nearest", arrow_udf(rank_pivots, "array<int>")("vector")
                )
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_factor: int = 10,
        rows_per_tile: int = ROWS_PER_TILE,
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours, with the exact Euclidean distance as ``score``.

        Each shard is reranked in rounds. The first covers ``rerank_factor * k`` candidates, each later round
        doubles the depth, and reranking stops once a round brings no improvement. A query never matches its own id.
        Shorter vectors are zero-padded. See ``search_in_tiles`` for the output schema.
        """
        pivots, prefix = self.pivots, self.prefix

        def search_tile(
            shard: pa.Table, query_block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            dim = max(
                max_list_length(shard["vector"], query_block["vector"]), pivots.shape[1]
            )
            vectors = as_matrix(shard["vector"], dim)
            query_vectors = as_matrix(query_block["vector"], dim)
            ids = shard["id"].to_numpy()
            inverted_file = InvertedFile(as_matrix(shard["nearest"]), len(pivots))
            permutations = nearest_pivots(
                query_vectors[:, : pivots.shape[1]], pivots, prefix
            )
            for query_id, query, permutation in zip(
                query_block["id"].to_numpy(), query_vectors, permutations
            ):
                candidates = np.argsort(
                    inverted_file.footrule(permutation), kind="stable"
                )
                yield _rerank(
                    candidates[ids[candidates] != query_id],
                    vectors,
                    query,
                    k,
                    rerank_factor * k,
                )

        return search_in_tiles(
            self.rows, queries, search_tile, "double", asc("score"), k, rows_per_tile
        )


def _select_farthest_pivots(sample: np.ndarray) -> np.ndarray:
    """Select half the sample by farthest-first traversal, since pivots from one cluster would fill whole prefixes."""
    sq_norms = np.square(sample).sum(axis=1)
    min_sq_dists = np.full(len(sample), np.inf)
    selected = []
    while 2 * len(selected) < len(sample):
        selected.append(farthest := min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms - 2 * (sample @ sample[farthest]) + sq_norms[farthest],
        )
    return sample[selected]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    half_sq_norms = np.square(pivots).sum(axis=1) / 2
    nearest = np.empty((len(vectors), prefix), np.int32)
    for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
        rows = slice(start, start + _ROWS_PER_PRODUCT)
        sort_keys = half_sq_norms - vectors[rows] @ pivots.T
        closest = np.argpartition(sort_keys, prefix - 1, axis=1)[:, :prefix]
        nearest[rows] = np.take_along_axis(
            closest, np.take_along_axis(sort_keys, closest, 1).argsort(axis=1), 1
        )
    return nearest


class InvertedFile:
    """An inverted index from each pivot to the rows that have it in their prefix, with its rank in each."""

    def __init__(self, nearest: np.ndarray, pivot_count: int):
        self._row_count, self._prefix = nearest.shape
        self._farthest = self._prefix * (self._prefix + 1)
        # NumPy uses a linear-time radix sort for integers of up to 16 bits.
        self._type = np.min_scalar_type(self._farthest)
        rows, ranks = np.divmod(
            np.argsort(nearest, axis=None, kind="stable"), self._prefix
        )
        self._lengths = np.bincount(nearest.ravel(), minlength=pivot_count)
        offsets = lengths_to_offsets(self._lengths)[1:-1]
        self._rows, self._places = np.split(rows, offsets), np.split(
            ranks.astype(self._type), offsets
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance. A pivot missing from a prefix is ranked just past its end."""
        pivots = permutation.tolist()
        rows, ranks = (
            np.concatenate([postings[pivot] for pivot in pivots])
            for postings in (self._rows, self._places)
        )
        query_ranks = np.repeat(
            np.arange(self._prefix, dtype=self._type), self._lengths[permutation]
        )
        distances = np.full(self._row_count, self._farthest, self._type)
        np.subtract.at(
            distances, rows, 2 * (self._prefix - np.maximum(ranks, query_ranks))
        )
        return distances


def _rerank(
    candidates: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    best_rows = candidates[:0]
    distances = np.empty(0)
    start = 0
    while start < len(candidates):
        batch = candidates[start:depth]
        differences = vectors[batch]
        differences -= query
        batch_distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        is_near = batch_distances <= (distances[-1] if len(best_rows) == k else np.inf)
        rows = np.concatenate([best_rows, batch[is_near]])
        distances = np.concatenate([distances, batch_distances[is_near]])
        top_k = np.lexsort((rows, distances))[:k]
        has_converged = top_k.max() < len(best_rows)
        best_rows = rows[top_k]
        distances = distances[top_k]
        start = depth
        depth = 2 * depth
        if has_converged:
            break
    return best_rows, distances
