"""The documents, languages and email addresses in this module are synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, mean

import corpus_pipeline
from ledgersieve.operators.staging import stage
from tests.llm.samples import generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu"],
    "bb": ["sch", "ü", "tz", "er"],
    "cc": ["да", "ны", "ко", "ле"],
}
EMAIL_ADDRESS = "jo@example.org"


def test_each_stage_handles_edge_case_rows(spark, table):
    languages = list(SYLLABLES) * 20
    clean = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang, f"source {n % 4}", 0)
        for n, lang in enumerate(languages)
    ]
    multilingual_text = " ".join(
        generate_text(0, 20, syllables) for syllables in SYLLABLES.values()
    )
    rejected = [
        (100, None, "aa"),
        (101, "", "aa"),
        (102, "12 34"),
        (103, multilingual_text),
    ]
    duplicates = [clean[0], (104, f"{clean[1][1]} tzer", "bb")]
    edge_cases = [
        (None, generate_text(200, 20_000, SYLLABLES["aa"])),
        (105, f"{generate_text(201, 50, SYLLABLES['aa'])} {EMAIL_ADDRESS}"),
    ]
    docs = table(clean + rejected + duplicates + edge_cases, "documents")
    docs = docs.withColumns(
        {name: lit("old") for name in ("row", "score", "pii", "size", "taken_for")}
    )

    input_dtypes, results = docs.dtypes, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(apply_stage(spark, docs, ""))
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"] == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert {
        row.lang for row in results["language_id"] if row.doc_id in (None, 105)
    } == {"aa"}
    assert (
        id_counts["near_dedup"]
        == id_counts["pii"]
        == Counter(row[0] for row in clean + edge_cases)
    )
    (rewritten,) = set(results["pii"]) - set(results["near_dedup"])
    assert (
        rewritten.doc_id == 105
        and EMAIL_ADDRESS not in rewritten.text
        and rewritten.n_chars == len(rewritten.text)
    )
    assert (
        set(results["mixing"]) <= set(results["pii"])
        and max(id_counts["mixing"].values()) == 2
    )
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.start == 0)
        == id_counts["mixing"]
    )


def test_packs_sample_into_nearly_full_sequences(spark, sample_dir):
    seq_lengths = (
        corpus_pipeline.run(spark, sample_dir)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"))
    )
    max_tokens, mean_tokens = seq_lengths.agg(F.max("tokens"), mean("tokens")).first()
    assert max_tokens == 2048 and mean_tokens > 0.98 * 2048


def test_empty_input_returns_no_pieces(spark, table, tmp_path):
    table([], "documents").write.parquet(str(tmp_path / "documents.parquet"))
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
