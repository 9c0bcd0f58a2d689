import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ledgersieve.llm.packing import assemble_sequences, first_fit, pack_documents
from ledgersieve.llm.queries import TOKENIZER_FILE, packed_pieces
from ledgersieve.llm.tokens import token_ids
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, sample_rows


def encode_full_text(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 64, 65, 300])
def test_first_fit_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 21), k=count)
    loads = [0] * count
    expected = []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(loads) if load + length <= 20
        )
        expected.append((bin_index, loads[bin_index]))
        loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(documents, tokenizer_dir, name):
    rng = random.Random(0)
    parts = [
        *"aAs'. \n\t\x0b\x1c\x85\xa0\u0301ΣİßＡ1日😀\x00",
        "<|endoftext|>",
        "<|Endoftext|>",
        "'ll",
        "e\u0301",
    ]
    parts += [" Word", "word,", " J\u030c", " 'Re", "..."]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(parts, k=12)) for _ in range(2_000)),
    ]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    tokenized = (
        documents(texts)
        .coalesce(1)
        .select("text", token_ids(col("text"), f"{tokenizer_dir}/{name}", 1))
    )
    assert all(
        ids == encode_full_text(tokenizer, text) for text, ids in tokenized.collect()
    )


def test_edge_case_rows_round_trip_through_packed_sequences(table, tokenizer_dir):
    path = f"{tokenizer_dir}/{TOKENIZER_FILE}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        *((n, generate_text(n, n % 40)) for n in range(20, 300)),
    ]
    docs = table(
        rows, "doc_id bigint, text string, ids string, start string, group string"
    )

    def pack(docs):
        return pack_documents(
            docs, path, end_id=1, capacity=96, bytes_per_group=100_000
        )

    pieces = pack(docs.coalesce(2))
    assert Counter(pieces.collect()) == Counter(pack(docs.repartition(3)).collect())
    unpacked = Counter()
    for row in assemble_sequences(pieces, pad_id=7, capacity=96).collect():
        num_tokens = sum(row.lengths)
        assert row.ids[4 * num_tokens :] == (
            b"" if num_tokens.bit_count() == 1 else b"\7\0\0\0" * (96 - num_tokens)
        )
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        ):
            unpacked[doc_id, row.ids[4 * (end - length) : 4 * end]] += 1
    tokenizer = Tokenizer.from_file(path)
    encoded = [(doc_id, encode_full_text(tokenizer, text)) for doc_id, text in rows]
    assert unpacked == Counter(
        (key, ids[pos : pos + 384])
        for key, ids in encoded
        for pos in range(0, len(ids), 384)
    )


def test_packs_sample_contiguously_with_low_padding(spark, sample_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    ids_by_doc = {
        doc["doc_id"]: encode_full_text(tokenizer, doc["text"])
        for doc in sample_rows(sample_dir, "documents")
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        encoded = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(encoded) // 4,
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            encoded[4 * piece.start : 4 * doc_offsets[piece.doc_id]]
        )
    assert doc_offsets == {
        doc_id: len(encoded) // 4 for doc_id, encoded in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= 2048 and sum(
        seq_lengths.values()
    ) > 0.99 * 2048 * len(seq_lengths)


def test_separates_duplicate_rows_and_spreads_hot_keys_across_sequences(
    spark, documents, tokenizer_dir
):
    def pack(docs):
        return pack_documents(
            docs, f"{tokenizer_dir}/{TOKENIZER_FILE}", end_id=1, bytes_per_group=1_000
        )

    docs = documents([generate_text(n, 10) for n in range(50)])
    assert (
        pack(docs.union(docs).coalesce(2))
        .select("doc_id", "sequence_id")
        .distinct()
        .count()
        == 100
    )
    hot_key_pieces = pack(
        spark.range(0, 2_000, 1, 4).selectExpr("7L AS doc_id", "'' AS text")
    )
    assert Counter(
        row["count"] for row in hot_key_pieces.groupBy("sequence_id").count().collect()
    ) == {1: 4, 499: 4}
