"""Pack tokenized documents into training sequences with little padding.

A document is split into chunks only if it exceeds the sequence length. Chunks are hash-partitioned into groups of
bounded size, and each group is packed independently with first-fit decreasing. A tournament tree finds the
first bin with enough free space in logarithmic time (Johnson, "Fast algorithms for bin packing", 1974).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgersieve.llm.frames import column, salt_skewed_keys, sanitize_text
from ledgersieve.llm.tokens import ID_TYPE, token_ids

# Per-chunk memory overhead on top of the token ids, measured in bytes of text.
_ROW_BYTES = 64


class TournamentTree:
    """A binary tree over bins in which each internal node stores the maximum free space in its subtree."""

    def __init__(self, bin_count: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(bin_count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and the item's offset."""
        free_space, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack items in the given order and return the bin index and offset of each."""
    tree = TournamentTree(len(lengths), capacity)
    return [tree.place(length) for length in lengths]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bytes_per_group: int = 4 << 20,
) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence and offset.

    Each chunk has its document's key as ``doc_id``, the ``start`` and ``length`` of its ``ids`` within the
    ``doc_tokens``, a ``sequence_id`` and its ``offset`` in that sequence. A null or empty text yields only ``end_id``.
    Every row is treated as a document, even with a null or duplicate key, and other columns are dropped. If a row
    occurs twice, its identical chunks never share a sequence. Ties in length are broken by a seeded hash, so the
    result depends on the input partitioning only if a key is skewed.
    """
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length(column(text))) + _ROW_BYTES)).first()[0]
        or 1
    )
    group_count = -(-total_bytes // bytes_per_group)

    def pack_chunks(group_key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        bins, offsets = _pack_group(
            chunks["length"].to_numpy(), chunks["draw"].to_numpy(), capacity
        )
        packed = chunks.drop_columns(["group", "draw"]).append_column(
            "sequence_id", [bins * group_count + group_key[0].as_py()]
        )
        return packed.append_column("offset", [offsets])

    bytes_per_id = ID_TYPE.itemsize
    ids = token_ids(sanitize_text(text), tokenizer_file, end_id)
    salt = salt_skewed_keys(docs, key)
    chunks = (
        docs.select(column(key).alias("doc_id"), ids.alias("ids"), salt.alias("salt"))
        .selectExpr("*", f"length(ids) div {bytes_per_id} AS doc_tokens")
        .selectExpr("*", f"explode(sequence(0, doc_tokens - 1, {capacity})) AS start")
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int(start * {bytes_per_id} + 1), {capacity * bytes_per_id})"
            ),
        )
        .withColumn(
            "draw", xxhash64(lit(seed), "doc_id", "start", "doc_tokens", "ids", "salt")
        )
        .selectExpr(
            "doc_id",
            "start",
            f"length(ids) div {bytes_per_id} AS length",
            "ids",
            "doc_tokens",
            "draw",
        )
    )
    schema = chunks.selectExpr(
        "* EXCEPT (draw)", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    return (
        chunks.withColumn("group", pmod(xxhash64("draw"), group_count))
        .groupBy("group")
        .applyInArrow(pack_chunks, schema)
    )


def _pack_group(
    lengths: np.ndarray, hashes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin and offset. Chunks that duplicate an earlier hash go into a separate set of bins."""
    order = np.lexsort((hashes, -lengths))
    is_duplicate = np.concatenate([[False], np.diff(hashes[order]) == 0])
    bins = np.full_like(lengths, -1)
    offsets = np.zeros_like(lengths)
    for indices in (order[~is_duplicate], order[is_duplicate]):
        local_bins, offsets[indices] = (
            np.array(first_fit(lengths[indices].tolist(), capacity), int)
            .reshape(-1, 2)
            .T
        )
        bins[indices] = local_bins + bins.max() + 1
    return bins, offsets


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks, in order.

    Sequences are padded to ``capacity`` unless their length is a power of two, which can be batched without padding.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_count = col("tokens")
    ids = expr("aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))")
    padded = rpad(
        ids, lit(capacity * ID_TYPE.itemsize), lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            when(bit_count(token_count) == 1, ids).otherwise(padded).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
