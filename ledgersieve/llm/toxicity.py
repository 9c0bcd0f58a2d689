"""Score texts for toxicity based on the abusive clauses they contain.

The grammar is fixed; see ``abuse_grammar``. Training on labels learns additional insults, in any
language, and how much matched weight makes a text of a given length toxic. Scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    exp,
    explode,
    expr,
    length,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    xxhash64,
    zeroifnull,
)

from ledgersieve.llm.abuse_grammar import (
    SUFFIX_WILDCARD,
    CLAUSE_END_PATTERN,
    WORD_PATTERN,
    STEM_LENGTHS,
    AbuseGrammar,
    Lexicon,
)
from ledgersieve.llm.frames import (
    column,
    map_texts,
    seeded_sample,
    sanitize_text,
    with_fields,
)
from ledgersieve.operators.staging import create_local_table, stage

# A toxic example is fully explained once this many of its distinct words are known insults.
_CUES_PER_EXAMPLE = 3
# Minimum log-likelihood gain to add a lexicon entry: roughly the log of the number of entries tried.
_MIN_GAIN = 14.0
# Prior strengths, as pseudo-counts, for the entry weights and the logistic coefficients.
_ENTRY_PRIOR = 2.0
_COEFFICIENT_PRIOR = 0.05

_CLAUSE_ARROW_TYPE = pa.struct(
    {"clause": pa.string(), "insult": pa.float64(), "threat": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression ``coefficients`` for the intercept, matched weight and text length.

    The default works for English, French, German and Spanish without any labels.
    """

    lexicon: Lexicon = Lexicon.of("en", "de", "es", "fr")
    coefficients: tuple[float, float, float] = (-4.0, 8.0, -0.5)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add the ``clauses`` matched in each full text, their total weight as ``evidence``, and a ``score``.

    Scores range from 0 to 1. A null or empty text has no clauses and is scored like any other text
    without evidence. Every row is scored, including duplicates. Existing columns with these names are replaced.
    """
    matched_df = with_fields(
        docs, clauses=_match_clauses(sanitize_text(text), model.lexicon)
    )
    matched_df = with_fields(
        matched_df,
        evidence=expr("aggregate(clauses, 0D, (sum, c) -> sum + c.insult + c.threat)"),
    )
    logit = sum(
        feature * weight for feature, weight in zip(_features(text), model.coefficients)
    )
    return with_fields(matched_df, score=1 / (1 + exp(-logit)))


def _features(text: str) -> list[Column]:
    return [
        lit(1.0),
        log1p("evidence"),
        log1p(zeroifnull(octet_length(column(text))) / 2000),
    ]


def _match_clauses(text: Column, lexicon: Lexicon) -> Column:
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = AbuseGrammar(lexicon)
        cue_pattern = lexicon.cue_pattern()
        for texts in batches:
            # Prefilter on cue words: texts and clauses without one have no accepting path in the transducers.
            lowercased = pc.utf8_lower(texts)
            candidate_indices = pc.indices_nonzero(
                pc.match_substring_regex(lowercased, cue_pattern)
            )
            clauses = pc.split_pattern_regex(
                lowercased.take(candidate_indices), CLAUSE_END_PATTERN
            )
            has_cue = pc.match_substring_regex(clauses.flatten(), cue_pattern)
            row_indices = candidate_indices.take(
                pc.list_parent_indices(clauses)
            ).filter(has_cue)
            matches = [[] for _ in range(len(texts))]
            for row_index, clause in zip(
                row_indices.to_pylist(), clauses.flatten().filter(has_cue).to_pylist()
            ):
                if any(weights := grammar.weigh(clause)):
                    matches[row_index].append((clause.strip(), *weights))
            yield pa.array(matches, pa.list_(_CLAUSE_ARROW_TYPE))

    return map_texts(
        text,
        match_batches,
        "array<struct<clause string, insult double, threat double>>",
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    prior: ToxicityModel = ToxicityModel(),
    max_examples: int = 10_000,
    max_candidates: int = 2_000,
) -> ToxicityModel:
    """Refine the ``prior`` model on the documents for a seeded sample of at most ``max_examples`` labelled keys.

    The ``max_candidates`` words and stems most associated with toxic examples are considered for the lexicon.
    Labels with a null key or value are ignored, a key or text with conflicting labels counts as toxic,
    and texts are deduplicated. Returns the prior unchanged unless both classes are present.
    """
    valid_labels = labels.select(
        column(key).alias("key"), column(label).cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels = seeded_sample(
        valid_labels.groupBy("key").agg(F.max("toxic").alias("toxic")),
        xxhash64("key"),
        max_examples,
    )
    examples = stage(
        docs.select(column(key).alias("key"), column(text).alias("text"))
        .join(broadcast(sampled_labels), "key")
        .groupBy(sanitize_text("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", xxhash64("text"))
    )
    label_table = (
        examples.select("example", "toxic")
        .orderBy("example")
        .limit(max_examples)
        .toArrow()
    )
    example_ids = label_table["example"].to_numpy()
    is_toxic = label_table["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return prior

    examples = examples.where(col("example") <= int(example_ids[-1]))
    entries, hits = _count_candidate_hits(
        examples,
        example_ids,
        is_toxic.mean(),
        list(prior.lexicon.insults),
        max_candidates,
    )
    lexicon = replace(
        prior.lexicon, insults=_choose_insults(entries, hits, is_toxic, prior.lexicon)
    )
    training_df = score_toxicity(examples, ToxicityModel(lexicon)).select(
        col("toxic").cast("double"), *_features("text")
    )
    targets, *features = (values.to_numpy() for values in training_df.toArrow().columns)
    return ToxicityModel(
        lexicon, _fit_logistic(np.column_stack(features), targets, prior.coefficients)
    )


def _count_candidate_hits(
    examples: DataFrame,
    example_ids: np.ndarray,
    toxic_rate: float,
    seed_entries: list[str],
    max_candidates: int,
) -> tuple[list[str], np.ndarray]:
    """Return candidate entries, longest first, and capped counts of the distinct words each matches per example."""
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    )
    words = examples.select("example", "toxic", explode(distinct_words).alias("word"))
    stems = (
        expr(f"IF(length(word) > {n}, left(word, {n}) || '{SUFFIX_WILDCARD}', NULL)")
        for n in STEM_LENGTHS
    )
    entry_col = explode(array("word", *stems)).alias("entry")
    candidates = (
        words.groupBy("word")
        .agg(F.sum(col("toxic").cast("int") - (1 + toxic_rate) / 2).alias("lean"))
        .select(entry_col, "lean")
        .groupBy("entry")
        .agg(F.round(F.sum("lean"), 6).alias("lean"))
        .where("entry IS NOT NULL AND lean > 0")
        .orderBy(desc("lean"), length("entry").desc(), "entry")
        .limit(max_candidates)
    )
    entries = {*candidates.toArrow()["entry"].to_pylist(), *seed_entries}
    entries = sorted(
        entries, key=lambda entry: (-len(entry.removesuffix(SUFFIX_WILDCARD)), entry)
    )

    rows = [{"entry": entry, "number": index} for index, entry in enumerate(entries)]
    entry_lookup = broadcast(
        create_local_table(examples.sparkSession, rows, "entry string, number int")
    )
    counts_df = (
        words.select("example", entry_col)
        .join(entry_lookup, "entry")
        .groupBy("number", "example")
        .count()
    )
    entry_indices, hit_example_ids, hit_counts = (
        values.to_numpy() for values in counts_df.toArrow().columns
    )
    hits = np.zeros((len(entries), len(example_ids)), np.int8)
    hits[entry_indices, example_ids.searchsorted(hit_example_ids)] = np.minimum(
        hit_counts, _CUES_PER_EXAMPLE
    )
    return entries, hits


def _choose_insults(
    entries: list[str], hits: np.ndarray, is_toxic: np.ndarray, seed_lexicon: Lexicon
) -> dict[str, float]:
    """Greedily add the entry with the highest log-likelihood gain on the toxic examples not yet fully explained.

    This excludes rare words that appear only incidentally in toxic texts, or in many near-duplicates of one.
    """
    toxic_hits = hits[:, is_toxic]
    clean_hits = hits[:, ~is_toxic].sum(axis=1)
    unexplained = np.full(is_toxic.sum(), _CUES_PER_EXAMPLE, np.int8)
    priors = dict(seed_lexicon.insults)
    while unexplained.any():
        base_rate = unexplained.sum() / (
            unexplained.sum() + _CUES_PER_EXAMPLE * (~is_toxic).sum()
        )
        explained = np.minimum(toxic_hits, unexplained).sum(axis=1)
        precision = np.clip(
            explained / np.maximum(explained + clean_hits, 1), base_rate, 1 - 1e-9
        )
        gain = explained * np.log(precision / base_rate) + clean_hits * np.log(
            (1 - precision) / (1 - base_rate)
        )
        if gain[best_index := gain.argmax()] < _MIN_GAIN:
            break
        priors.setdefault(entries[best_index], 0.5)
        unexplained -= np.minimum(toxic_hits[best_index], unexplained)

    entry_counts = zip(entries, toxic_hits.sum(axis=1).tolist(), clean_hits.tolist())
    return {
        entry: (toxic_count + _ENTRY_PRIOR * priors[entry])
        / (toxic_count + clean_count + _ENTRY_PRIOR)
        for entry, toxic_count, clean_count in entry_counts
        if entry in priors
    }


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the ``prior`` coefficients."""
    weights = np.array(prior)
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (predicted - targets) + _COEFFICIENT_PRIOR * (
            weights - prior
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _COEFFICIENT_PRIOR * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return tuple(weights.round(6).tolist())
