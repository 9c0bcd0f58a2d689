import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgersieve.llm import frames
from ledgersieve.llm.arrays import NON_WHITESPACE_PATTERN, WordSplitter
from ledgersieve.llm.minhash import MinHash
from ledgersieve.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import session_settings


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{rng.random()}"
    return " ".join(words)


def cluster_by_brute_force(texts, shingle_size, threshold):
    """Return (ID, shingle count, minimum ID in its connected component, keep flag) for each text."""
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingles[n]), component, component == n)
        for n, component in enumerate(components)
    ]


def near_duplicate_texts():
    """Generate near-threshold duplicates, a chain of incremental edits, shared boilerplate and two similar clusters."""
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    chain = [generate_text(3, 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 1, step))
    texts = [
        *(apply_random_edits(base, n % 6, n) for n in range(90)),
        *chain,
        *(f"{boilerplate} {generate_text(100 + n, n % 25)}" for n in range(60)),
        *(
            apply_random_edits(
                apply_random_edits(generate_text(4, 150), 2, n % 2), 1, 500 + n
            )
            for n in range(60)
        ),
        *["a b", "A\tb ", "a", "a b c", "É b", "é b", "x x x", "x x x x x x"],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "threshold", "block"),
    [(3, 0.85, 500_000), (3, 0.85, 4_000), (5, 0.8, 4_000)],
)
def test_components_match_brute_force(
    spark, documents, monkeypatch, size, threshold, block
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = near_duplicate_texts()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components = find_near_duplicates(
            documents(texts), MinHash(size, threshold), shingles_per_block=block
        )
        assert sorted(components.drop("row_hash").collect()) == cluster_by_brute_force(
            texts, size, threshold
        )


def find_duplicate_links(texts, minhash):
    shingles = minhash.shingle_sets(
        WordSplitter(NON_WHITESPACE_PATTERN)(pa.array(texts))
    )
    return list(
        minhash.links(minhash.signatures(shingles), shingles, np.arange(len(texts)))
    )


def test_links_pairs_at_threshold_but_not_below():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(length))
        for pair in range(500)
        for length in (22, 19, 16)
    ]
    assert find_duplicate_links(texts, MinHash(3, 0.85)) == [
        (3 * pair + 1, 3 * pair) for pair in range(500)
    ]


def test_cluster_produces_one_link_per_duplicate():
    assert (
        len(
            find_duplicate_links(
                [apply_random_edits(generate_text(1, 300), 1, n) for n in range(400)],
                MinHash(),
            )
        )
        == 399
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(table):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (9, apply_random_edits(text, 1, 0)),
        (None, text),
        (5, other_text),
        (None, "no id"),
        (None, "NO ID"),
    ]
    docs = table([*rows, (1, None), (2, None)], "doc_id bigint, text string")
    deduplicated = drop_near_duplicates(
        docs.withColumns({name: lit("old") for name in ("row", "row_hash", "kept")})
    )
    assert Counter(
        (row.doc_id, row.text and row.text.lower(), *row[2:])
        for row in deduplicated.collect()
    ) == Counter(
        (*row, "old", "old", "old")
        for row in [(5, text), (5, other_text), (None, "no id"), (1, None), (2, None)]
    )
