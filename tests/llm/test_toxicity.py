"""The abusive sentences in this module are synthetic test data."""

import zlib

import pytest
from pyspark.sql.functions import lit

from ledgersieve.llm.abuse_grammar import AbuseGrammar, Lexicon
from ledgersieve.llm.queries import toxicity_scores
from ledgersieve.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ledgersieve.llm.transducers import Arc, Transducer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    sample_rows,
)


def test_composition_feeds_output_to_next_transducer():
    swap = Transducer.explore(
        "ab", 0, lambda state, symbol: Arc(0, "b" if symbol == "a" else "a", 0.5)
    )
    odd_count_of_b = Transducer.explore(
        "ab", 0, lambda n, symbol: Arc(n ^ (symbol == "b"), symbol, 3), lambda n: n
    )
    composed = swap.compose(odd_count_of_b)
    assert composed.total_weight([{"a": 1}, {"b": 1}]) == 1.5**2
    assert composed.total_weight([{"a": 1}, {"a": 1}]) == 0
    assert composed.total_weight([{"a": 1, "b": 2}, {"a": 1, "b": 1}]) == 1.5**2 * (
        1 + 2
    )


@pytest.mark.parametrize(
    ("clause", "insult", "threat"),
    [
        ("you are an idiot", 1, 0),
        ("what an idiot", 0.5, 0),
        ("you idiots, you morons", 2, 0),
        ("you are not an idiot", 0.1, 0),
        ("you aren't an idiot", 0.1, 0),
        ("no, you idiot", 1, 0),
        ("you are not an idiot but a moron", 1.1, 0),
        ("someone said you are an idiot", 0.3, 0),
        ("someone said you are not an idiot", 0.03, 0),
        ('the word "idiot" is rude, you moron', 1.3, 0),
        ("i will kill you", 0, 1),
        ("i'll find you and hurt you", 0, 1),
        ("i will never hurt you", 0, 0.1),
        ("the note said i will kill you", 0, 0.3),
        ("this will kill the process", 0, 0),
        ("did it hurt you", 0, 0),
        ("you will kill the process", 0, 0),
        ("du bist kein trottel", 0.1, 0),
        ("ich werde dich morgen töten", 0, 1),
        ("ich werde dich anrufen, bakterien töten", 0, 0),
        ("tu es un connard", 1, 0),
        ("je ne vais pas te tuer", 0, 0.1),
        ("te voy a matar", 0, 1),
        ("dijo: voy a matarte", 0, 0.3),
        ("voy a matar el tiempo", 0, 0),
        ("", 0, 0),
    ],
)
def test_clause_weights_depend_on_context(clause, insult, threat):
    assert AbuseGrammar(ToxicityModel().lexicon).weigh(clause) == pytest.approx(
        (insult, threat)
    )


def test_handles_edge_case_rows_and_column_name_collisions(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "You are not. Idiots, all of you!",
        "word " * 30_000 + "YOU IDIOT",
    ]
    docs = documents(texts).withColumns(
        {"Score": lit("old"), "evidence": lit("old"), "a.b": lit(1)}
    )
    scored = score_toxicity(docs.union(docs), ToxicityModel())
    assert scored.columns[-4:] == ["a.b", "clauses", "evidence", "score"]
    rows = scored.collect()
    assert len(rows) == 2 * len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id: row.evidence for row in rows if row.clauses} == {
        len(texts) - 2: 1,
        len(texts) - 1: 1,
    }


def test_fit_learns_toxic_stems_and_ignores_context_words(documents, table):
    toxic = [
        f"{generate_text(n, 30)} Grumb{generate_text(n, 1)} {generate_text(-n, 5)} grumb{generate_text(n + 99, 1)}."
        for n in range(1, 21)
    ]
    near_duplicates = [f"{toxic[0]} quixotic {generate_text(n, 1)}" for n in range(15)]
    clean = [f"{generate_text(n, 40)} Take out the trash." for n in range(100, 300)]
    labels = table(
        [(n, 1, int(n < 35)) for n in range(235)]
        + [(None, 1, 1), (40, 1, None), (999, 1, 1)],
        "labels",
    )
    prior = ToxicityModel(Lexicon.of("en"))
    model = fit_toxicity(
        documents([*toxic, *near_duplicates, *clean]), labels, prior=prior
    )
    assert model.lexicon.roles == prior.lexicon.roles
    assert model.lexicon.insults.keys() - prior.lexicon.insults.keys() == {"grumb*"}
    assert model.lexicon.insults["trash"] < 0.05
    scores = collect_by_key(
        score_toxicity(
            documents(["grumbish kalo grumbly", "kalo trash mira trash"]), model
        )
    )
    assert scores[0].score > 0.5 > scores[1].score


@pytest.mark.parametrize("labels", [[], [(0, 1, 1)], [(0, 1, 0)]])
def test_fit_returns_default_model_when_a_class_is_missing(documents, table, labels):
    assert (
        fit_toxicity(documents([None, "text"]), table(labels, "labels"))
        == ToxicityModel()
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    rows = collect_by_key(toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = [
        label
        for label in sample_rows(large_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    outcomes = [(label["toxic"], rows[label["doc_id"]].predicted) for label in labels]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )
