import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from ledgersieve.llm.flow import LEVELS_PER_EPOCH, solve_min_cost_flow
from ledgersieve.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    compute_source_sizes,
    collect_pattern_stats,
)
from ledgersieve.llm.queries import source_mix
from tests.llm.samples import collect_by_key, sample_rows

SCHEMA = "doc_id bigint, sources array<string>, size bigint"


def compute_repetition_cost(size, tokens_used):
    """Sum the token costs, where each token costs the index of the repetition level it falls in."""
    return sum(
        -(-token * LEVELS_PER_EPOCH // size) for token in range(1, tokens_used + 1)
    )


@pytest.mark.parametrize("seed", range(25))
def test_solver_maximizes_flow_then_minimizes_cost(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 3)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_allocation(amounts):
        used, allocated = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            used[pattern] += amount
            allocated[source] += amount
        is_feasible = all(used[p] <= 2 * sizes[p] for p in sizes) and all(
            allocated[s] <= quotas[s] for s in quotas
        )
        return (
            is_feasible,
            sum(amounts),
            -sum(compute_repetition_cost(sizes[p], used[p]) for p in sizes),
        )

    flows = solve_min_cost_flow(sizes, quotas, 2)
    best_score = max(
        map(
            score_allocation,
            product(*(range(quotas[source] + 1) for _, source in arcs)),
        )
    )
    assert (
        score_allocation([flows[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 1000, "c": 100, None: 0, "d": 5}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert compute_capped_targets(sizes, weights, 600, 2) == {
        "a": 20,
        "b": 380,
        "c": 200,
        None: 0,
        "d": 0,
    }


def test_allocates_shared_documents_to_minimize_repetition(table):
    rng = random.Random(1)
    patterns = [["web"]] * 6 + [["web", "law", "web"], ["law"], [None]]
    docs = table(
        [(n, patterns[n % 9], rng.randint(1, 200)) for n in range(1800)], SCHEMA
    )
    pattern_stats = collect_pattern_stats(docs)
    sizes = compute_source_sizes(pattern_stats)
    assert list(sizes) == ["law", "web", None]
    targets = {
        "law": 0.9 * sizes["law"],
        "web": 0.3 * sizes["web"],
        None: 1.5 * sizes[None],
    }

    def mix(df, seed):
        return collect_by_key(
            mix_sources(df, pattern_stats, targets, seed=seed, tokens_per_lot=30_000)
        )

    mixed = mix(docs, 0)
    for source, target in targets.items():
        assert sum(
            row.size * row.taken_for.count(source) for row in mixed.values()
        ) == pytest.approx(target, rel=0.01)
    assert all(set(row.taken_for) <= set(row.sources) for row in mixed.values())
    assert all(
        len(row.taken_for) in ((1, 2) if row.sources == [None] else (0, 1))
        for row in mixed.values()
    )
    assert mix(docs.repartition(5), 0) == mixed != mix(docs, 1)


def test_repeats_long_document_instead_of_short_ones_to_meet_target(table):
    docs = table(
        [(n, ["a"], size) for n, size in enumerate([1000, 100, 100, 50])], SCHEMA
    )
    mixed = mix_sources(docs, collect_pattern_stats(docs), {"a": 2250}).collect()
    assert {row.doc_id: len(row.taken_for) for row in mixed} == {0: 2, 1: 1, 2: 1, 3: 1}


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (None, ["a"], 5),
        (1, ["a"], 5),
        (1, ["a"], 5),
        (2, None, 9),
        (3, ["a"], None),
        (4, ["b"], 0),
        (5, [], -1),
    ]
    docs = table([*rows, (6, ["c"], 10**10)], SCHEMA).withColumns(
        {n: lit("old") for n in ("row", "taken_for")}
    )
    mixed = mix_sources(
        docs, collect_pattern_stats(docs), {"a": 1000, "b": 7, "c": 10**10, "gone": 3}
    ).collect()
    assert Counter(
        (row.doc_id, row.row, len(row.taken_for)) for row in mixed
    ) == Counter(
        (doc_id, "old", copies)
        for doc_id, copies in zip([None, 1, 1, 2, 3, 4, 5, 6], [2, 2, 2, 0, 0, 0, 0, 1])
    )


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    rows = collect_by_key(source_mix(spark, sample_dir))
    sizes = Counter()
    sampled_tokens = Counter()
    for doc in sample_rows(sample_dir, "documents"):
        row = rows[doc["doc_id"]]
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[doc["source"]] += row.size
        sampled_tokens[doc["source"]] += row.taken
    targets = {row.source: row.target for row in rows.values()}
    assert all(
        row.source_size == sizes[row.source] and row.target <= 2 * row.source_size
        for row in rows.values()
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.02)
