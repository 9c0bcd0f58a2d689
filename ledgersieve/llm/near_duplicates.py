"""Cluster near-duplicate documents with an inverted-index join on their MinHash signatures.

1. Deduplicate documents with identical shingle sets, and index one representative by each (coordinate, value)
   pair of its signature.
2. Apply prefix filtering. A pair with enough collisions must share one of the rarest values of both
   documents, so only that prefix is kept. This prunes the long posting lists caused by boilerplate.
3. Group the remaining posting lists by their head, the most representative member. The lists of a duplicate
   cluster share a head, so each document is shuffled about once rather than once per list.
4. Count collisions and verify candidate pairs against the full shingle sets. Tasks emit only edges that merge
   components, so a cluster of n duplicates produces about n edges rather than all pairs.

A candidate group that is too large for one task is split into blocks, each containing the head. Nodes left outside
the group's largest component are then compared with every block, so no connection is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgersieve.llm.arrays import NON_WHITESPACE_PATTERN, WordSplitter
from ledgersieve.llm.frames import (
    broadcast_if_small,
    column,
    map_texts,
    sanitize_text,
    hash_128,
)
from ledgersieve.llm.minhash import MinHash
from ledgersieve.operators.components import connected_components
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage

SHINGLES_PER_BLOCK = 500_000

# Per-document overhead in a task on top of the shingle set, measured in shingles.
_ROW_SHINGLES = 400


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_hash``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. ``component_id`` is the smallest key
    in the connected component, and exactly one row per component, one with that key, is marked ``kept``. Null or
    blank texts match nothing. Every row is treated as a document, even with a duplicate or null key; null keys
    sort last. ``row_hash`` is a hash of the key and text. Other columns are dropped.
    """
    rows = docs.select(
        column(key).alias("doc_id"),
        column(text).alias("text"),
        hash_128(key, text).alias("row_hash"),
    )
    sketch = _sketch(minhash, with_set=False)
    sketches = stage(
        rows.select("doc_id", "row_hash", inline(array(sketch))).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    non_empty = sketches.where("n_shingles > 0")
    exact_edges = stage(_link_identical_sets(non_empty))
    deduplicated = non_empty.join(
        broadcast_if_small(exact_edges.selectExpr("a AS node"), exact_edges.count()),
        "node",
        "left_anti",
    )

    costs = sketches.selectExpr(
        "node", "row_hash", f"n_shingles + {_ROW_SHINGLES} AS cost"
    )
    members = stage(_build_candidate_groups(deduplicated, minhash).join(costs, "node"))
    candidate_keys = broadcast_if_small(
        members.select("node", "row_hash").distinct(), members.count()
    )
    texts = rows.join(candidate_keys, "row_hash").dropDuplicates(["node"])
    shingle_sets = stage(
        texts.select("node", inline(array(_sketch(minhash, with_set=True))))
    )
    near_edges = _link_candidate_groups(
        members.drop("row_hash"), shingle_sets, minhash, shingles_per_block
    )

    nodes = sketches.select("node", "doc_id", "row_hash", "n_shingles")
    nodes = stage(
        nodes.join(connected_components(exact_edges.union(near_edges)), "node", "left")
    )
    representative = F.min(
        struct(isnull("doc_id"), "doc_id", "row_hash", "node")
    ).alias("first")
    representatives = (
        nodes.where("component IS NOT NULL").groupBy("component").agg(representative)
    )
    nodes = nodes.withColumn("component", coalesce("component", "node"))
    return lookup_join(
        nodes, representatives, ["component"], "left", spread_by="node"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(first IS NULL, doc_id, first.doc_id) AS component_id",
        "first IS NULL OR first.node = node AS kept",
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated by key and text."""
    duplicate_status = stage(
        find_near_duplicates(docs, minhash, key=key, text=text)
        .groupBy("row_hash")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )
    affected_count, kept_count = duplicate_status.agg(
        count("*"), count_if("kept")
    ).first()
    rows = docs.select(struct("*").alias("row"), hash_128(key, text).alias("row_hash"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_status, affected_count), "row_hash", "left_anti"
    )
    if kept_count:
        duplicates = rows.join(
            broadcast_if_small(duplicate_status.where("kept"), kept_count),
            "row_hash",
            "left_semi",
        )
        deduplicated = deduplicated.union(duplicates.dropDuplicates(["row_hash"]))
    return deduplicated.select("row.*")


def _sketch(minhash: MinHash, with_set: bool) -> Column:
    """Compute the shingle count, ``signature`` and ``content`` of ``text``.

    ``content`` holds the shingle set if ``with_set`` is true, and its fingerprint otherwise.
    """

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split_words = WordSplitter(NON_WHITESPACE_PATTERN)
        for texts in batches:
            sets = minhash.shingle_sets(split_words(pc.ascii_lower(texts)))
            offsets = np.arange(len(sets) + 1) * minhash.coordinates
            fields = {
                "n_shingles": pa.array([len(shingles) for shingles in sets]),
                "signature": pa.ListArray.from_arrays(
                    offsets, minhash.signatures(sets).ravel()
                ),
                "content": pa.array(
                    map(
                        np.ndarray.tobytes if with_set else xxhash.xxh3_128_digest, sets
                    ),
                    pa.binary(),
                ),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        sanitize_text("text"),
        sketch_batches,
        "struct<n_shingles bigint, signature array<bigint>, content binary>",
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate ``a`` to the smallest node ``b`` with the same shingle set."""
    groups = (
        sketches.groupBy("content")
        .agg(F.min("node").alias("b"), count("*").alias("n"))
        .where("n > 1")
    )
    edges = lookup_join(
        sketches.selectExpr("node AS a", "content"), groups, ["content"], spread_by="a"
    )
    return edges.where("a != b").select("a", "b")


def _build_candidate_groups(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each ``node`` with the ``head`` of every prefix posting list it shares with another node.

    Posting lists are only counted, using partial aggregation, and never collected. The joins back to the postings
    are written so that adaptive query execution can split a skewed key.
    """
    postings = sketches.select("node", explode("signature").alias("value"))
    posting_counts = (
        postings.groupBy("value").agg(count("*").alias("length")).where("length > 1")
    )
    # Values unique to a document are the rarest, so they implicitly fill the first positions of its prefix.
    prefixes = stage(
        postings.join(stage(posting_counts).hint("merge"), "value")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("length", "value"))).alias("shared"),
            F.sum("length").alias("reach"),
        )
        .where(size("shared") >= minhash.min_collisions)
        .selectExpr(
            "node",
            "reach",
            f"inline(slice(shared, 1, size(shared) - {minhash.min_collisions} + 1))",
        )
    )
    heads = (
        prefixes.groupBy("value")
        .agg(
            F.max(struct("reach", "node"))["node"].alias("head"),
            count("*").alias("members"),
        )
        .where("members > 1")
    )
    return (
        prefixes.join(stage(heads).hint("merge"), "value")
        .select("head", "node")
        .distinct()
    )


def _link_candidate_groups(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return edges connecting the near-duplicates in each group, with at most about two blocks per task."""
    block_counts = members.groupBy("head").agg(
        ceil(F.sum("cost") / block_size).alias("blocks")
    )
    oversized = stage(block_counts.where("blocks > 1"))
    oversized = broadcast_if_small(oversized, oversized_count := oversized.count())
    # Small candidate groups are bucketed into shared tiles.
    shared_tile_count = (members.agg(F.sum("cost")).first()[0] or 0) // block_size + 1
    tiles_sql = f"""
        CASE WHEN blocks IS NULL THEN array(pmod(xxhash64(head), {shared_tile_count}))
             WHEN node = head THEN transform(sequence(0, blocks - 1), block -> xxhash64(head, block))
             ELSE array(xxhash64(head, pmod(xxhash64(node), blocks))) END"""
    tiled = members.join(oversized, "head", "left").selectExpr(
        "node", "node AS component", f"explode({tiles_sql}) AS tile"
    )
    edges = stage(_link_within_tiles(tiled, shingle_sets, minhash))
    if not oversized_count:
        return edges

    split_members = members.join(oversized, "head", "left_semi").join(
        connected_components(edges), "node", "left"
    )
    split_members = stage(
        split_members.withColumn("component", coalesce("component", "node"))
    )
    return edges.union(
        _link_within_tiles(
            _build_cross_component_tiles(split_members, block_size),
            shingle_sets,
            minhash,
        )
    )


def _build_cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each node outside its group's largest component with every other node in the group.

    Those nodes are assigned to the first blocks. Blocks of the largest component need no comparison with each other.
    """
    layouts = (
        members.groupBy("head", "component")
        .agg(F.sum("cost").alias("cost"))
        .groupBy("head")
        .agg(
            F.max(struct("cost", "component"))["component"].alias("largest"),
            ceil((F.sum("cost") - F.max("cost")) / block_size).alias("outer_blocks"),
            ceil(F.max("cost") / block_size).alias("inner_blocks"),
        )
        .where("outer_blocks > 0")
    )
    block_sql = "IF(component = largest, outer_blocks + pmod(hash, inner_blocks), pmod(hash, outer_blocks))"
    max_block_sql = "outer_blocks - 1 + IF(component = largest, 0, inner_blocks)"
    return (
        lookup_join(members, layouts, ["head"], spread_by="node")
        .withColumn("hash", xxhash64("node"))
        .selectExpr(
            "head",
            "node",
            "component",
            f"{block_sql} AS block",
            f"explode(sequence(0, {max_block_sql})) AS other",
        )
        .where("block != other")
        .selectExpr(
            "node",
            "component",
            "xxhash64(head, least(block, other), greatest(block, other)) AS tile",
        )
    )


def _link_within_tiles(
    tiled: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        signatures = (
            pc.list_flatten(tile["signature"])
            .to_numpy()
            .reshape(len(tile), minhash.coordinates)
        )
        tile_sets = [
            np.frombuffer(content, np.uint64) for content in tile["content"].to_pylist()
        ]
        pairs = np.fromiter(
            minhash.links(signatures, tile_sets, tile["component"].to_numpy()),
            (np.intp, 2),
        )
        a, b = tile["node"].to_numpy()[pairs].T
        return pa.table({"a": a, "b": b})

    return (
        tiled.distinct()
        .join(shingle_sets.hint("merge"), "node")
        .groupBy("tile")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
