"""Detect license text in documents using n-gram matching and diagonal voting.

Each word n-gram in a text is hashed and joined to an index of template n-grams. A hit votes for its diagonal:
its position in the text minus its position in the template. A verbatim copy puts all its votes on one
diagonal, while an insertion or deletion shifts the remaining votes to a nearby one. Nearby diagonals are
merged into spans, and each span with enough votes is compared with its template.

The scan uses only Spark expressions. Each diagonal carries as many words as its template can cover, so spans are
compared without joining back to the texts. A text is shuffled only if the caller keeps it in the result.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    contains,
    count_if,
    expr,
    format_string,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgersieve.functions.text import ascii_lower
from ledgersieve.llm.frames import (
    broadcast_if_small,
    column,
    columns_except,
    hash_128,
    with_fields,
)
from ledgersieve.llm.license_templates import TEMPLATES, Template
from ledgersieve.operators.staging import create_local_table, stage

NGRAM_SIZE = 3
# Texts are split into overlapping passages with this stride, so that no n-gram row carries a long text.
PASSAGE_WORDS = 512

# Equivalent word patterns for Python and Java. Java matches named classes several times faster than ranges.
_WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"
_JAVA_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Minimum fraction of a template's n-grams that a span must contain to be scored as a fuzzy match.
_MIN_VOTE_RATIO = 0.3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text: str = "text",
    *,
    max_drift: int = 6,
    min_similarity: float = 0.8,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words`` and the ``licenses`` matched anywhere in each text, ordered by position.

    Each match has a zero-based ``first_word``, ``n_words``, a ``template`` index, a ``label`` and a
    ``similarity`` (1 minus the normalized Levenshtein distance). Words are split on ASCII punctuation and
    whitespace, and only A to Z are lowercased. Diagonals up to ``max_drift`` words apart are merged. Matches
    may overlap. A null or empty text has no words. Every row is scanned, including duplicates, and existing
    columns with the two output names are replaced. If ``keep_text`` is false, the text column is dropped.
    """
    lengths = [len(re.findall(_WORD_PATTERN, template.text)) for template in templates]
    if not (lengths and all(lengths)):
        raise ValueError("a scan needs templates, and each of them a word")
    excluded_cols = ["n_words", "licenses"] + ([] if keep_text else [text])
    texts_df = docs.select(
        struct(*columns_except(docs, excluded_cols)).alias("row"),
        coalesce(column(text), lit("")).alias("text"),
        hash_128(text).alias("text_hash"),
    )
    ngram_sizes = sorted({min(length, NGRAM_SIZE) for length in lengths})
    index_df = _build_template_index(
        docs.sparkSession, templates, lengths, ngram_sizes, max_drift
    )
    hits_df = _hash_ngrams(
        texts_df, "text_hash", ngram_sizes, max(lengths) + max_drift
    ).join(broadcast(index_df), ["size", "gram"])
    matches_df = _add_template_similarity(
        _select_candidate_spans(hits_df), templates
    ).where(col("similarity") >= min_similarity)

    # Matches per template are bounded by the text's word count. They are staged because adaptive query execution
    # splits partitions skewed by duplicate texts only if both sides of the join come directly from a shuffle.
    match_struct = struct("first_word", "n_words", "template", "label", "similarity")
    licenses_df = stage(
        matches_df.groupBy("text_hash").agg(
            sort_array(collect_list(match_struct)).alias("licenses")
        )
    )
    match_count = licenses_df.agg(F.sum(F.size("licenses"))).first()[0] or 0
    return (
        texts_df.select(
            "row",
            "text_hash",
            F.size(_extract_words("text")).cast("bigint").alias("n_words"),
        )
        .join(broadcast_if_small(licenses_df, match_count), "text_hash", "left")
        .select("row.*", "n_words", coalesce("licenses", array()).alias("licenses"))
    )


def _add_template_similarity(
    spans_df: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Add each span's template ``label`` and ``similarity``, which is null without an exact or key phrase match."""

    def lookup_by_template(values: list[str | None]) -> Column:
        return lit(values).cast("array<string>")[col("template")]

    span_text = col("wording")
    template_text = lookup_by_template(
        [_normalize_text(template.text) for template in templates]
    )
    key_phrase = lookup_by_template(
        [
            template.key and f" {_normalize_text(template.key)} "
            for template in templates
        ]
    )
    fuzzy_score = 1 - levenshtein(span_text, template_text) / greatest(
        F.length(span_text), F.length(template_text)
    )
    similarity = when(span_text == template_text, 1.0).when(
        contains(format_string(" %s ", span_text), key_phrase), fuzzy_score
    )
    return with_fields(
        spans_df,
        label=lookup_by_template([template.label for template in templates]),
        similarity=similarity,
    )


def _normalize_text(text: str) -> str:
    return " ".join(re.findall(_WORD_PATTERN, text.translate(_LOWER_CASE)))


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_JAVA_WORD_PATTERN), 0)


def _hash_ngrams(
    df: DataFrame, passthrough_col: str, ngram_sizes: list[int], overlap: int
) -> DataFrame:
    """Explode ``text`` into word n-grams, each with its hash (``gram``), ``size`` and start position (``place``).

    Each row also carries the ``words`` of its passage, which overlaps the next passage by ``overlap`` words.
    """
    starts = sequence(lit(0), F.size("words"), lit(PASSAGE_WORDS))
    passages = transform(
        starts, lambda start: F.slice("words", start + 1, PASSAGE_WORDS + overlap)
    )
    shifted_words = (
        F.slice("words", shift + 1, PASSAGE_WORDS).alias(f"word_{shift}")
        for shift in range(ngram_sizes[-1])
    )
    ngrams = (
        struct(
            lit(size).alias("size"),
            xxhash64(*(f"run.word_{shift}" for shift in range(size))).alias("gram"),
        )
        for size in ngram_sizes
    )
    return (
        df.select(passthrough_col, _extract_words(ascii_lower("text")).alias("words"))
        .select(passthrough_col, posexplode(passages).alias("passage", "words"))
        .select("*", posexplode(arrays_zip(*shifted_words)).alias("offset", "run"))
        .select(
            passthrough_col,
            "words",
            expr(f"passage * {PASSAGE_WORDS} + offset AS place"),
            inline(array(*ngrams)),
        )
    )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[Template],
    lengths: list[int],
    ngram_sizes: list[int],
    max_drift: int,
) -> DataFrame:
    """Return one row per template n-gram, with its position (``template_place``) and the template's voting rules."""
    rows = []
    for template_id, (template, length) in enumerate(zip(templates, lengths)):
        size = min(length, NGRAM_SIZE)
        num_ngrams = length - size + 1
        drift, min_votes = (
            (max_drift, _MIN_VOTE_RATIO * num_ngrams)
            if template.key
            else (0, num_ngrams)
        )
        rows.append(
            {
                "text": template.text,
                "rules": (template_id, size, num_ngrams, drift, min_votes),
            }
        )
    schema = "text string, rules struct<template int, size int, grams int, drift int, quorum double>"
    return (
        _hash_ngrams(
            create_local_table(spark, rows, schema).coalesce(1),
            "rules",
            ngram_sizes,
            NGRAM_SIZE,
        )
        .where("size = rules.size AND place < rules.grams")
        .selectExpr("gram", "place AS template_place", "rules.*")
    )


def _select_candidate_spans(hits_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return the span and text (``wording``) of each band with enough votes.

    The first hits of adjacent diagonals are less than the template length plus the drift apart, so taking that
    many words from the first hit of each diagonal covers the whole span.
    """
    diagonal_window = Window.partitionBy("text_hash", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    trim_overlap_sql = "(part, number) -> slice(part.words, 1, coalesce(get(parts, number + 1).start, end) - part.start)"
    return (
        hits_df.withColumn(
            "words",
            expr(
                f"slice(words, place % {PASSAGE_WORDS} + 1, grams + size - 1 + drift)"
            ),
        )
        .groupBy(
            "text_hash",
            "template",
            "drift",
            "quorum",
            expr("place - template_place AS diagonal"),
        )
        .agg(
            expr("collect_set(template_place) AS votes"),
            expr("min(struct(place AS start, words)) AS part"),
            expr("max(place + size) AS end"),
        )
        .withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("text_hash", "template", "quorum", "band")
        .agg(
            expr("size(array_distinct(flatten(collect_list(votes)))) AS votes"),
            expr("sort_array(collect_list(part)) AS parts"),
            expr("max(end) AS end"),
        )
        .where("votes >= quorum")
        .selectExpr(
            "text_hash",
            "template",
            "parts[0].start AS first_word",
            "end - parts[0].start AS n_words",
            f"array_join(flatten(transform(parts, {trim_overlap_sql})), ' ') AS wording",
        )
    )
