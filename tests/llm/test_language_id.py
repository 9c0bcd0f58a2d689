import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgersieve.llm.crf import CHAIN_WORDS, chain_bounds, forward_backward
from ledgersieve.llm.language_id import fit_language_model, identify_languages
from ledgersieve.llm.queries import document_languages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    sample_rows,
)

# Three synthetic languages. The first two share the word "anan".
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "an"],
    "bb": ["sch", "ü", "tz", "an"],
    "cc": ["да", "ны", "ко"],
}


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    return fit_language_model(
        table(
            [*rows, (None, "dd"), ("123", "dd"), ("kalo", None)],
            "text string, lang string",
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 10))
    transitions = rng.normal(size=(3, 3))
    bounds = np.array([0, 1, 6, 8, 10])
    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros_like(transitions)
    for start, end in pairwise(bounds):
        word_indices, label_sequences = range(start, end), list(
            product(range(3), repeat=end - start)
        )
        weights = np.exp(
            [
                scores[y, word_indices].sum()
                + sum(transitions[pair] for pair in pairwise(y))
                for y in label_sequences
            ]
        )
        for labels, probability in zip(label_sequences, weights / weights.sum()):
            expected_marginals[labels, word_indices] += probability
            for pair in pairwise(labels):
                expected_counts[pair] += probability
    actual = forward_backward(scores, transitions, bounds)
    assert actual.marginals == pytest.approx(
        expected_marginals
    ) and actual.transition_counts == pytest.approx(expected_counts)


def test_chains_cover_every_word():
    text_bounds = np.array([0, 0, 3, 3, 5 + CHAIN_WORDS])
    assert chain_bounds(text_bounds).tolist() == [
        0,
        3,
        4 + CHAIN_WORDS // 2,
        5 + CHAIN_WORDS,
    ]


def test_detects_language_switches_and_labels_ambiguous_word_by_context(
    documents, model
):
    aa_text = "kalo mika loka anan lomi kami"
    bb_text = "schü tzü ütz anan ütz tzsch schü"
    row = identify_languages(
        documents([f"{aa_text}. {bb_text.upper()} — даны кода!"]), model
    ).first()
    assert model.languages == ("aa", "bb", "cc")
    assert row.spans == [(0, 6, "aa"), (6, 7, "bb"), (13, 2, "cc")]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(7 / 15, abs=0.05))


def test_prediction_uses_full_text(documents, model):
    text = f"{generate_text(1, 3_000, SYLLABLES['aa'])} {generate_text(2, 9_000, SYLLABLES['cc'])}"
    row = identify_languages(documents([text]), model).first()
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.75, abs=0.01))


def test_handles_edge_case_rows_and_column_name_collisions(documents, model):
    docs_df = documents([*EDGE_CASE_TEXTS, "\u0301"]).withColumns(
        {"score": lit("old"), "SPANS": lit("old")}
    )
    rows = identify_languages(docs_df.union(docs_df), model).collect()
    assert len(rows) == 2 * docs_df.count()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages, row.score > 0, bool(row.spans)) == (
            has_letter,
        ) * 3
        assert row.score <= 1 and (has_letter or row.lang_pred == "und")


def test_predicts_undetermined_without_training_labels(documents):
    docs_df = documents(["kalo mika"])
    assert identify_languages(docs_df, fit_language_model(docs_df)).first()[-3:] == (
        "und",
        0,
        [],
    )


def test_held_out_accuracy(spark, large_dir):
    predictions = collect_by_key(document_languages(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out_docs = [
        doc
        for doc in sample_rows(large_dir, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.99
    )
