import math

import numpy as np
import pytest

from ledgersieve.llm.approximation_files import (
    ApproximationFile,
    quantize_vectors,
    compute_score_bounds,
)
from ledgersieve.llm.permutation_index import InvertedFile, PermutationIndex
from ledgersieve.llm.queries import nearest_neighbours
from ledgersieve.llm.vectors import filter_valid_vectors
from tests.llm.samples import sample_rows


def compute_recall(result, vectors):
    """Return recall@10 against the exact nearest neighbours. Also validate every score and rank."""
    neighbours = {}
    for query_id, rank, neighbour_id, score in sorted(result.collect()):
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[neighbour_id]), rel=1e-12
        )
        neighbours.setdefault(query_id, []).append((score, neighbour_id))
        assert rank == len(neighbours[query_id])
    assert all(len(rows) == 10 and rows == sorted(rows) for rows in neighbours.values())
    assert list(neighbours) == list(range(0, len(vectors), 100))
    ground_truth = {
        query: np.argsort(np.linalg.norm(vectors - vectors[query], axis=1))[1:11]
        for query in neighbours
    }
    return np.mean(
        [
            neighbour_id in ground_truth[query]
            for query, rows in neighbours.items()
            for _, neighbour_id in rows
        ]
    )


def test_inverted_file_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *rows = (rng.permutation(12)[:5] for _ in range(30))

    def get_rank(permutation, pivot):
        return [*permutation, pivot].index(pivot)

    expected = [
        sum(abs(get_rank(row, pivot) - get_rank(query, pivot)) for pivot in range(12))
        for row in rows
    ]
    assert InvertedFile(np.array(rows), 12).footrule(query).tolist() == expected


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = sorted(sample_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            nearest_neighbours(spark, large_dir),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.95
    )


@pytest.mark.parametrize("near_copies", [0, 4_000])
def test_recall_on_random_vectors_with_and_without_near_duplicates(table, near_copies):
    matrix = np.random.default_rng(1).normal(size=(12_000, 48))
    matrix[:near_copies] = matrix[0] + matrix[:near_copies] / 100
    vectors = table(list(enumerate(matrix.tolist())), "id bigint, vector array<double>")
    neighbours = PermutationIndex.build(vectors).search(
        vectors.where("id % 100 = 0"), rows_per_tile=7_000
    )
    assert compute_recall(neighbours, matrix) >= 0.95


def test_permutation_index_handles_edge_case_vectors_and_ties(table):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 0.0]),
        (4, [-math.inf, 0.0]),
        (None, [1.0, 0.0]),
    ]
    tied_rows = [(n, [1.0, 3.0]) for n in range(20, 50)]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [1.0]),
        (6, [1.0, 0.0, 2.0]),
        (7, [1.0, 1.0]),
        (7, [9.0]),
        (8, []),
    ]
    vectors = filter_valid_vectors(
        table(rows + invalid_rows + tied_rows, "k bigint, v array<double>, id string"),
        "k",
        "v",
    )
    neighbours = PermutationIndex.build(vectors, pivots=4).search(
        vectors.where("id = 0"), k=6, rows_per_tile=8
    )
    assert sorted(neighbours.collect()) == [
        (0, rank, *row)
        for rank, row in enumerate(
            [(5, 0), (7, 1), (8, 1), (6, 2), (20, 3), (21, 3)], 1
        )
    ]
    query_only = vectors.where("id = 0")
    assert not PermutationIndex.build(query_only).search(query_only).collect()


def compute_exact_top_k(vectors, query_ids, k):
    def score(a, b):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    for query_id in query_ids:
        ranked = sorted(
            (-score(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("bits", "spread"), [(1, 2), (6, 500)])
def test_approximation_file_returns_exact_top_k(table, bits, spread):
    rows = dict(
        enumerate(
            np.random.default_rng(bits).integers(-spread, spread + 1, (600, 6)).tolist()
        )
    )
    rows |= {0: [0] * 6, 10: [], 20: [1] * 9, 21: [-1, 0, 0, 0, 0, 0, 0, 0, 10**6]}
    vectors = table(list(rows.items()), "id bigint, vector array<bigint>")
    index = ApproximationFile.build(vectors, bits, sample_size=50)
    neighbours = index.search(vectors.where("id % 10 = 0"), rows_per_tile=45)
    assert sorted(neighbours.collect()) == list(
        compute_exact_top_k(rows, range(0, 600, 10), 10)
    )


def test_large_scores_are_exact_or_clamped_to_bigint_range(table):
    rows = {
        0: [2**62, 2**62],
        1: [2**62, 1 - 2**62],
        2: [2**62, 2**62],
        3: [-(2**63), 0],
        4: [1, 0],
        5: [3, 3],
    }
    vectors = table(list(rows.items()), "id bigint, vector array<bigint>")
    assert sorted(
        ApproximationFile.build(vectors).search(vectors, k=3).collect()
    ) == list(compute_exact_top_k(rows, rows, 3))


def test_score_bounds_hold_and_prune_most_vectors():
    vectors = np.random.default_rng(2).normal(0, 128, (5_000, 64)).round()
    bin_edges = np.quantile(vectors, np.linspace(0, 1, 65), axis=0).T
    for query, (lower, upper) in zip(
        vectors,
        compute_score_bounds(
            quantize_vectors(vectors, bin_edges), bin_edges, vectors[:5]
        ),
    ):
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()
        assert np.mean(upper >= np.sort(vectors @ query)[-10]) < 0.02
