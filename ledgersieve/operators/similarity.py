"""Exact set similarity join using prefix filtering.

Items are ordered globally, rarest first. Two sets with Jaccard similarity of at least t must share an
item within the first 1 - t fraction of each (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
search", 2007). Only these prefix items are used as join keys, so frequent items generate no candidates.
Identical sets are deduplicated first, and every candidate pair is verified. No set is ever collected
into a single row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from ledgersieve.operators.skew import lookup_join, tiled_join
from ledgersieve.operators.staging import stage

# Items are ordered by class: first by log2 of their frequency, then by one of this many hash
# buckets. This limits a set to a few thousand classes, regardless of its size.
_NUM_SLICES = 64


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return the set pairs ``a`` < ``b`` with a Jaccard ``similarity`` of at least ``threshold``.

    Each row of ``members`` has a set ``name`` and one ``item``, a 64-bit hash. Duplicate rows are ignored.
    """
    members = stage(members.select("name", "item").distinct())
    fingerprint = "struct(count(*) AS size, bit_xor(item) AS low, bit_xor(xxhash64(item)) AS high) AS content"
    sets = stage(members.groupBy("name").agg(expr(fingerprint)))
    distinct_sets = sets.groupBy("content").agg(
        F.min("name").alias("name"), count("*").alias("copies")
    )
    items = lookup_join(
        members, distinct_sets.select("name", "content"), ["name"], spread_by="item"
    ).drop("name")

    # Drop items that occur in only one set: they sort first and can never match.
    frequencies = (
        items.groupBy("item").agg(count("*").alias("holders")).where("holders > 1")
    )
    shared_items = stage(
        lookup_join(items, frequencies, ["item"], spread_by="content").selectExpr(
            "content",
            "item",
            f"int(log2(holders)) * {_NUM_SLICES} + pmod(item, {_NUM_SLICES}) AS class",
        )
    )
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(shared_items, threshold), shared_items, threshold
    ).union(distinct_sets.where("copies > 1").selectExpr("content", "content", "1D"))

    named_pairs = tiled_join(
        sets.selectExpr("content AS x", "name AS a"),
        stage(similar_pairs),
        ["x"],
        spread_by="a",
    )
    return (
        tiled_join(
            stage(named_pairs),
            sets.selectExpr("content AS y", "name AS b"),
            ["y"],
            spread_by="a",
        )
        .where("x != y OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
    )


def _generate_candidate_pairs(shared_items: DataFrame, threshold: float) -> DataFrame:
    """Return fingerprint pairs ``x`` < ``y`` for sets of comparable size whose prefixes share an item."""
    suffix_window = Window.partitionBy("content").orderBy(desc("class"))
    cutoffs = (
        shared_items.groupBy("content", "class")
        .count()
        .withColumn("remaining", F.sum("count").over(suffix_window))
        .where(f"remaining >= content.size * {threshold}")
        .groupBy("content")
        .agg(F.max("class").alias("last_class"))
    )
    prefixes = stage(
        lookup_join(shared_items, cutoffs, ["content"], spread_by="item").where(
            "class <= last_class"
        )
    )
    return (
        tiled_join(
            prefixes.selectExpr("item", "content AS x"),
            prefixes.selectExpr("item", "content AS y"),
            ["item"],
            spread_by="x",
        )
        .where(f"x < y AND x.size >= y.size * {threshold}")
        .select("x", "y")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shared_items: DataFrame, threshold: float
) -> DataFrame:
    """Compute each candidate pair's exact Jaccard similarity and keep those that meet ``threshold``."""
    return (
        tiled_join(
            shared_items.selectExpr("content AS x", "item"),
            stage(candidates),
            ["x"],
            spread_by="item",
        )
        .join(
            shared_items.selectExpr("content AS y", "item"), ["y", "item"], "left_semi"
        )
        .groupBy("x", "y")
        .agg(
            expr("count(*) AS in_both"), expr("x.size + y.size - count(*) AS in_either")
        )
        .where(f"in_both >= in_either * {threshold}")
        .selectExpr("x", "y", "in_both / in_either AS similarity")
    )
