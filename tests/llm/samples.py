"""Synthetic text samples and test helpers."""

import random

import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34",
    "\x00",
    "é",
    "😀 日本語\xa0x",
    "a" * 50_000,
    "word " * 30_000,
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_key(df, key="doc_id"):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
