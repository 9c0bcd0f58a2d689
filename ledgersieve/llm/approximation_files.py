"""Exact top-k inner product search using vector approximation files (VA-files).

Each vector component is quantized to a grid cell index. Scanning the cells gives lower and upper bounds
on every score and prunes most vectors. The remaining candidates are scored in descending order of upper
bound until none can displace the kth result (Weber, Schek and Blott, "A quantitative analysis
and performance study for similarity-search methods in high-dimensional spaces", 1998).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, posexplode

from ledgersieve.llm.vectors import (
    ROWS_PER_TILE,
    as_matrix,
    sample_matrix,
    search_in_tiles,
)
from ledgersieve.operators.staging import stage

_QUERIES_PER_SCAN = 128
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Cells are widened by this relative tolerance, which exceeds any rounding error in the bounds.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index: per-dimension cell boundaries (``marks``) and ``rows`` of ``id``, ``vector`` and ``cells``."""

    marks: np.ndarray
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, sample_size: int = 4096, seed: int = 0
    ) -> "ApproximationFile":
        """Quantize ``vectors``, which must have unique ids and bigint components, to ``bits`` per component.

        Inner cell boundaries are quantiles of at most ``sample_size`` vectors. The outer boundaries cover
        the full range of the data, so sampling only affects how many vectors a search reads.
        """
        if not 1 <= bits <= 8:
            raise ValueError(f"a cell number has 1 to 8 bits, not {bits}")
        dimension_ranges = (
            vectors.select(posexplode("vector"))
            .groupBy("pos")
            .agg(F.min("col"), F.max("col"))
        )
        _, min_values, max_values = (
            values.to_numpy()
            for values in dimension_ranges.toArrow().sort_by("pos").columns
        )
        boundaries = np.zeros((len(min_values), 2**bits + 1))
        if (sample := sample_matrix(vectors, sample_size, seed).astype(float)).size:
            boundaries[: sample.shape[1]] = np.quantile(
                sample, np.linspace(0, 1, 2**bits + 1), axis=0
            ).T
        # The grid must include zero because shorter vectors are zero-padded.
        boundaries[:, 0], boundaries[:, -1] = np.minimum(min_values, 0), np.maximum(
            max_values, 0
        )

        def encode_cells(values: pa.Array) -> pa.Array:
            return pa.array(
                [
                    row.tobytes()
                    for row in quantize_vectors(
                        as_matrix(values, len(boundaries)), boundaries
                    )
                ],
                pa.binary(),
            )

        return cls(
            boundaries,
            stage(
                vectors.withColumn("cells", arrow_udf(encode_cells, "binary")("vector"))
            ),
        )

    def search(
        self, queries: DataFrame, k: int = 10, rows_per_tile: int = ROWS_PER_TILE
    ) -> DataFrame:
        """Find the top ``k`` vectors for each query by inner product, returned as ``score``.

        The query's own id is excluded. Shorter vectors are zero-padded, and scores that overflow
        64 bits are clamped to the bigint range. See ``search_in_tiles`` for the output schema.
        """
        boundaries = self.marks

        def search_tile(
            shard: pa.Table, query_block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            vectors = as_matrix(shard["vector"], len(boundaries))
            query_vectors = as_matrix(query_block["vector"], len(boundaries))
            cells = np.frombuffer(
                b"".join(shard["cells"].to_pylist()), np.uint8
            ).reshape(vectors.shape)
            ids = shard["id"].to_numpy()
            for query_id, query, (lower, upper) in zip(
                query_block["id"].to_numpy(),
                query_vectors,
                compute_score_bounds(cells, boundaries, query_vectors),
            ):
                candidates = np.flatnonzero(ids != query_id)
                if len(candidates) > k:
                    candidates = candidates[
                        upper[candidates] >= np.partition(lower[candidates], -k)[-k]
                    ]
                yield refine_top_k(
                    candidates[np.argsort(-upper[candidates], kind="stable")],
                    upper,
                    vectors,
                    query,
                    k,
                )

        return search_in_tiles(
            self.rows, queries, search_tile, "bigint", desc("score"), k, rows_per_tile
        )


def quantize_vectors(vectors: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Map each vector component to its cell index."""
    cells = np.empty(vectors.shape, np.uint8)
    for dimension, edges in enumerate(boundaries):
        cells[:, dimension] = edges[1:-1].searchsorted(
            vectors[:, dimension], side="right"
        )
    return cells


def compute_score_bounds(
    cells: np.ndarray, boundaries: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield lower and upper bounds on the score of every quantized vector."""
    dimensions = np.arange(len(boundaries))
    low = boundaries[:, :-1][dimensions, cells]
    high = boundaries[:, 1:][dimensions, cells]
    midpoints = (low + high) / 2
    radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high))
    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        query_batch = queries[start : start + _QUERIES_PER_SCAN].astype(float)
        estimates = query_batch @ midpoints.T
        margins = np.abs(query_batch) @ radii.T
        yield from zip(
            *np.clip(
                [estimates - margins, estimates + margins],
                float(_LOWEST),
                float(_HIGHEST),
            )
        )


def refine_top_k(
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and exact scores. ``candidates`` must be sorted by descending upper bound."""
    top_rows = candidates[:0]
    scores = np.empty(0, np.int64)
    num_scored = 0
    while num_scored < len(candidates) and (
        len(top_rows) < k or upper_bounds[candidates[num_scored]] >= scores[-1]
    ):
        # Grow the batch size so that a large number of ties takes only a few iterations.
        batch = candidates[num_scored : num_scored + max(k, num_scored // 2)]
        rows = np.concatenate([top_rows, batch])
        scores = np.concatenate([scores, _exact_inner_products(vectors[batch], query)])
        top_indices = np.lexsort((rows, ~scores))[:k]
        top_rows = rows[top_indices]
        scores = scores[top_indices]
        num_scored = num_scored + len(batch)
    return top_rows, scores


def _exact_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    ).max() < _HIGHEST / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LOWEST, _HIGHEST
    ).astype(np.int64)
