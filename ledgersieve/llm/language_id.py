"""Identify the language of each word in a text, and the dominant language of the text.

Corpora are labelled by document, not by word. Training therefore splices word segments from documents in
different languages into synthetic code-switched sequences, so the CRF also learns its transitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from ledgersieve.llm.arrays import TokenizedTexts, WordSplitter, offsets_to_segment_ids
from ledgersieve.llm.crf import ChainModel
from ledgersieve.llm.frames import (
    broadcast_if_small,
    column,
    is_sample_candidate,
    map_texts,
    sanitize_text,
    with_fields,
)
from ledgersieve.operators.ordering import top_n_per_group
from ledgersieve.operators.staging import stage

UNDETERMINED = "und"

_WORD_CHARACTER_PATTERN = r"[\p{L}\p{M}]"
_LETTER_PATTERN = r"\p{L}"
_LABELS_SCHEMA = "lang_pred string, score double, spans array<struct<first_word bigint, n_words bigint, lang string>>"

_LEXICON_WORDS = 20_000
_PASSAGES_PER_STEP = 64
_WORDS_PER_RUN = 20
_TRAINING_CHAIN_WORDS = 48
# Adagrad learning rates for the weights and the transitions, respectively.
_LEARNING_RATES = (0.05, 0.5)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification CRF whose labels index into ``languages``."""

    languages: tuple[str, ...]
    chains: ChainModel


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its expected fraction of the words as ``score``, and the ``spans`` of each language.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Every row is labelled, including duplicates, and existing
    columns with these names are replaced. No shuffle is required.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = WordSplitter(_WORD_CHARACTER_PATTERN)
        for texts in batches:
            is_classifiable = pc.and_(
                pc.match_substring_regex(texts, _LETTER_PATTERN), bool(model.languages)
            )
            yield _label_words(
                tokenize(pc.utf8_lower(pc.if_else(is_classifiable, texts, ""))), model
            )

    prediction = map_texts(
        sanitize_text(text), predict_batches, f"struct<{_LABELS_SCHEMA}>"
    )
    return with_fields(
        docs,
        lang_pred=prediction["lang_pred"],
        score=prediction["score"],
        spans=prediction["spans"],
    )


def _label_words(tokens: TokenizedTexts, model: LanguageModel) -> pa.StructArray:
    names = pa.array([*model.languages, UNDETERMINED])
    marginals = model.chains.marginals(tokens)
    text_ids = offsets_to_segment_ids(tokens.bounds)
    lengths = np.diff(tokens.bounds)
    scores = (
        np.array([np.bincount(text_ids, row, len(lengths)) for row in marginals])
        / np.maximum(lengths, 1)
    ).round(9)
    languages = names.take(
        np.where(lengths > 0, scores.argmax(axis=0), len(model.languages))
    )

    labels = marginals.argmax(axis=0)
    starts = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1))
    flat_spans = pa.StructArray.from_arrays(
        [
            starts - tokens.bounds[text_ids[starts]],
            np.diff(starts, append=len(labels)),
            names.take(labels[starts]),
        ],
        ["first_word", "n_words", "lang"],
    )
    spans = pa.ListArray.from_arrays(starts.searchsorted(tokens.bounds), flat_spans)
    return pa.StructArray.from_arrays(
        [languages, scores.max(axis=0), spans], ["lang_pred", "score", "spans"]
    )


def fit_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    passages_per_language: int = 1_000,
    max_passages: int = 20_000,
    passage_chars: int = 800,
    steps: int = 120,
    seed: int = 0,
) -> LanguageModel:
    """Train on a seeded sample, using one passage of at most ``passage_chars`` from each sampled document.

    The sample is capped at ``passages_per_language`` for each language and ``max_passages`` overall. Rows with
    a null language or text, or whose passage has no letters, are ignored. Duplicates count once.
    """
    labelled_df = docs.select(
        column(language).cast("string").alias("lang"), column(text).alias("text")
    )
    counts = stage(labelled_df.groupBy("lang").count())
    labelled_df = (
        labelled_df.dropna()
        .withColumn("draw", xxhash64(lit(seed), "text"))
        .join(broadcast_if_small(counts, counts.count()), "lang")
        .where(is_sample_candidate(col("draw"), passages_per_language, col("count")))
    )
    start = (
        pmod("draw", greatest(length("text") - passage_chars, lit(0)) + 1).cast("int")
        + 1
    )
    passages_df = with_fields(
        labelled_df, text=make_valid_utf8(substring("text", start, passage_chars))
    )
    passages_df = passages_df.where(col("text").rlike(_LETTER_PATTERN)).distinct()
    sampled_df = top_n_per_group(passages_df, ["lang"], ["draw"], passages_per_language)
    sample = sampled_df.orderBy("place", "lang").limit(max_passages).toArrow()

    languages = sorted(sample["lang"].unique().to_pylist())
    tokens = WordSplitter(_WORD_CHARACTER_PATTERN)(
        pc.utf8_lower(sample["text"].combine_chunks())
    )
    counts = np.bincount(tokens.ids)
    top_word_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    model = ChainModel.untrained(
        tokens.vocabulary.take(top_word_ids[counts[top_word_ids] > 1]),
        max(len(languages), 1),
    )
    if languages:
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[
            offsets_to_segment_ids(tokens.bounds)
        ]
        _train(model, tokens, labels, steps, np.random.default_rng(seed))
    return LanguageModel(tuple(languages), model)


def _train(
    model: ChainModel,
    tokens: TokenizedTexts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with Adagrad, maximizing the conditional likelihood of code-switched sequences."""
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(steps):
        gradients = model.gradients(*_simulate_code_switching(tokens, labels, rng))
        for parameter, accumulator, gradient, learning_rate in zip(
            parameters, accumulators, gradients, _LEARNING_RATES
        ):
            accumulator += np.square(gradient)
            parameter += learning_rate * gradient / np.sqrt(accumulator)


def _simulate_code_switching(
    tokens: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> tuple[TokenizedTexts, np.ndarray]:
    """Build a labelled minibatch by splitting sampled passages into random-length segments and shuffling them."""
    segments = []
    for passage_id in rng.integers(len(tokens.bounds) - 1, size=_PASSAGES_PER_STEP):
        positions = np.arange(tokens.bounds[passage_id], tokens.bounds[passage_id + 1])
        segments += np.split(
            positions, np.flatnonzero(rng.random(len(positions)) < 1 / _WORDS_PER_RUN)
        )
    positions = np.concatenate(
        [segments[index] for index in rng.permutation(len(segments))]
    )
    vocab_ids, token_ids = np.unique(tokens.ids[positions], return_inverse=True)
    offsets = np.append(
        np.arange(0, len(positions), _TRAINING_CHAIN_WORDS), len(positions)
    )
    return (
        TokenizedTexts(tokens.vocabulary.take(vocab_ids), token_ids, offsets),
        labels[positions],
    )
