"""Mix possibly overlapping data sources according to target weights.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow allocates
tokens from each pattern to each source, so a shared document never counts towards two sources unless it is
sampled twice. Whole documents are then sampled in seeded order, within buckets ("lots") of bounded size.

The input must have the columns ``sources`` (a list of names) and ``size``. Null is a valid source name,
a null list is treated as empty, and a null or negative size is treated as 0.
"""

import json
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from ledgersieve.llm.flow import Pattern, Source, solve_min_cost_flow
from ledgersieve.llm.frames import column, columns_except, salt_skewed_keys
from ledgersieve.operators.staging import collect_bounded, create_local_table

# Per-row memory overhead excluding the text, in tokens.
_ROW_TOKENS = 100
# A shortfall of up to this fraction of a quota does not justify repeating a document.
_TOLERANCE = 0.01

# A document's size and the sources it has been assigned to.
_Document = tuple[int, list[Source]]


class PatternStats(NamedTuple):
    """Total size and document count of a membership pattern. ``key`` is Spark's JSON encoding of the pattern."""

    key: str
    size: int
    documents: int


def _pattern_key() -> Column:
    return to_json(
        sort_array(
            array_distinct(coalesce(col("sources").cast("array<string>"), array()))
        )
    )


def _size() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))


def collect_pattern_stats(
    docs: DataFrame, max_patterns: int = 1_000_000
) -> dict[Pattern, PatternStats]:
    """Aggregate documents by membership pattern. Raises an error if there are more than ``max_patterns`` patterns."""
    totals_df = docs.groupBy(_pattern_key()).agg(F.sum(_size()), count("*"))
    pattern_stats = sorted(
        PatternStats(*row)
        for row in collect_bounded(totals_df, max_patterns, "membership patterns")
    )
    return {tuple(json.loads(stats.key)): stats for stats in pattern_stats}


def compute_source_sizes(
    pattern_stats: Mapping[Pattern, PatternStats],
) -> dict[Source, int]:
    """Return the size of each source, including shared documents, sorted by name with null last."""
    sizes: Counter[Source] = Counter()
    for pattern, stats in pattern_stats.items():
        sizes.update(dict.fromkeys(pattern, stats.size))
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda name: (name is None, name))
    }


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def mix_sources(
    docs: DataFrame,
    pattern_stats: Mapping[Pattern, PatternStats],
    targets: Mapping[Source, float],
    *,
    max_epochs: int = 2,
    key: str = "doc_id",
    seed: int = 0,
    tokens_per_lot: int = 2_000_000,
) -> DataFrame:
    """Add ``taken_for``, which lists the source that each sampled copy of the document counts towards.

    If the ``targets`` cannot all be met, sources get as close as their shared documents allow. A document is
    sampled at most ``max_epochs`` times, and never if its size is 0. Every row is treated as a document, even
    with a null or duplicate key. The sample depends on the seed, the keys and the sizes, and on the
    partitioning only if a key is heavily skewed. An existing ``taken_for`` column is replaced.
    """
    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_min_cost_flow(
        {pattern: stats.size for pattern, stats in pattern_stats.items()},
        quotas,
        max_epochs,
    )
    allocations = {
        stats.key: (max(stats.size, 1), flows[pattern])
        for pattern, stats in pattern_stats.items()
    }
    bucket_counts = [
        {
            "pattern": stats.key,
            "lots": -(-(stats.size + _ROW_TOKENS * stats.documents) // tokens_per_lot),
        }
        for stats in pattern_stats.values()
    ]

    def sample_bucket(group_key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        """Sample documents to fill this bucket's proportional share of the pattern's allocation to each source."""
        pattern_size, flow = allocations[group_key[0].as_py()]
        bucket = bucket.sort_by("draw")
        sizes = bucket["size"].to_pylist()
        bucket_quotas = {
            source: round(Fraction(amount * sum(sizes), pattern_size))
            for source, amount in flow.items()
        }
        assignments = pa.array(
            _fill_quotas(sizes, bucket_quotas, max_epochs), pa.list_(pa.string())
        )
        return bucket.select(["row"]).append_column("taken_for", assignments)

    keyed_df = docs.select(
        struct(*columns_except(docs, ["taken_for"])).alias("row"),
        _pattern_key().alias("pattern"),
        _size().alias("size"),
        xxhash64(lit(seed), column(key), _size(), salt_skewed_keys(docs, key)).alias(
            "draw"
        ),
    )
    return (
        keyed_df.join(
            broadcast(
                create_local_table(
                    docs.sparkSession, bucket_counts, "pattern string, lots bigint"
                )
            ),
            "pattern",
        )
        .withColumn("lot", pmod(xxhash64("draw"), "lots"))
        .groupBy("pattern", "lot")
        .applyInArrow(
            sample_bucket,
            keyed_df.select("row").schema.add("taken_for", ArrayType(StringType())),
        )
        .select("row.*", "taken_for")
    )


def _fill_quotas(
    sizes: list[int], quotas: Mapping[Source, int], max_epochs: int
) -> list[list[Source]]:
    """Greedily fill each source's quota with documents that fit, least-used first and otherwise in input order."""
    assignments: list[list[Source]] = [[] for _ in sizes]
    candidates = [(size, sources) for size, sources in zip(sizes, assignments) if size]
    for source, quota in quotas.items():
        gap, selected = quota, []
        for epoch in range(max_epochs):
            for size, sources in candidates:
                if len(sources) == epoch and size <= gap:
                    sources.append(source)
                    selected.append((size, sources))
                    gap -= size
            if gap <= _TOLERANCE * quota and any(
                len(sources) <= epoch for _, sources in candidates
            ):
                break
        else:
            if available := [
                (size, sources)
                for size, sources in candidates
                if len(sources) < max_epochs
            ]:
                _swap_to_reduce_gap(
                    min(available, key=itemgetter(0)), selected, source, gap
                )
    return assignments


def _swap_to_reduce_gap(
    candidate: _Document, selected: list[_Document], source: Source, gap: int
) -> None:
    """Swap the most recent selections for a document larger than the gap, if that gets closer to the quota."""
    candidate_size, candidate_sources = candidate
    excess, to_unassign = candidate_size - gap, []
    for size, sources in reversed(selected):
        if size <= excess:
            to_unassign.append(sources)
            excess -= size
    if excess < gap:
        candidate_sources.append(source)
        for sources in to_unassign:
            sources.remove(source)
