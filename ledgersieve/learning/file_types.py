"""Classify files by type based on their content."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
)

from ledgersieve.functions.times import timestamp_literal
from ledgersieve.learning.naive_bayes import classify, fill_with_majority_label
from ledgersieve.operators.matching import with_first_matching_setting
from ledgersieve.operators.staging import with_columns_evaluated_once, stage

_WORD_PATTERN = r"\p{L}{2,}+"
_NUMBER_PATTERN = r"[0-9.]{4,}+"
_INTEGER_PATTERN = r"^0*+([1-9][0-9]{3,}+)$"

# Account numbers have no fixed length, so assume they are the integers with the most digits in a file.
_ACCOUNT_RANGES_EXPR = "array_distinct(transform(filter(numbers, number -> length(number) = widest), n -> left(n, 2)))"

# Weight per token kind. Words are numerous and mostly reflect the sender's ERP and terminology,
# whereas account number prefixes identify the ledger. The combination of account classes also
# captures which ones are absent: a subledger has one class, while a general ledger has many.
_WEIGHTS = {
    "header": 1.0,
    "width": 1.0,
    "name": 0.1,
    "word": 0.3,
    "range": 3.0,
    "classes": 1.0,
}

_SMOOTHING = 0.001


def classify_files(
    files: DataFrame, settings: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Train on files that match a setting and predate ``training_cutoff``, and predict the type of the rest.

    The only features are the distinct tokens in the full text of each file.
    """
    tokenized = _add_tokens(files.where("is_regular AND file_text != ''"))
    is_training = isnotnull("dest_file_id") & (
        col("modified_at") < timestamp_literal(training_cutoff)
    )
    examples = stage(
        with_first_matching_setting(files, settings, content=tokenized).select(
            col("file_id").alias("example"),
            "dest_file_id",
            is_training.alias("is_past"),
            "tokens",
        )
    )
    training = examples.where("is_past").withColumnRenamed("dest_file_id", "label")
    to_predict = examples.where("NOT is_past")
    predictions = classify(
        _explode_weighted_tokens(training, "label"),
        _explode_weighted_tokens(to_predict, "example"),
        _SMOOTHING,
    )
    return fill_with_majority_label(
        to_predict.join(predictions, "example", "left"), training
    ).selectExpr(
        "example AS file_id",
        "dest_file_id AS known_type_id",
        "label AS predicted_type_id",
        "confidence",
    )


def _add_tokens(files: DataFrame) -> DataFrame:
    """Add a ``tokens`` struct column with the distinct tokens of each kind."""

    def extract_distinct_tokens(
        text: Column, pattern: str, normalize: Callable[[Column], Column]
    ) -> Column:
        matches = array_distinct(regexp_extract_all(text, lit(pattern), 0))
        return array_except(transform(matches, normalize), lit([""]))

    first_line = regexp_extract("file_text", r"^[\r\n]*+[^\r\n]*+", 0)
    body = substr("file_text", length(first_line) + 1)
    numbers = extract_distinct_tokens(
        body,
        _NUMBER_PATTERN,
        lambda number: regexp_extract(number, _INTEGER_PATTERN, 1),
    )
    files = with_columns_evaluated_once(
        with_columns_evaluated_once(files, numbers=numbers),
        widest=array_max(transform("numbers", length)),
    )
    account_classes = expr(
        "array_join(sort_array(array_distinct(transform(ranges, range -> left(range, 1)))), '')"
    )
    tokens = struct(
        array(md5(lower(first_line))).alias("header"),
        array(regexp_count(first_line, lit(r"[\t|,;]")).cast("string")).alias("width"),
        extract_distinct_tokens(first_line, _WORD_PATTERN, lower).alias("name"),
        extract_distinct_tokens(body, _WORD_PATTERN, lower).alias("word"),
        col("ranges").alias("range"),
        array(account_classes).alias("classes"),
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(files, ranges=expr(_ACCOUNT_RANGES_EXPR)),
        tokens=tokens,
    )


def _explode_weighted_tokens(examples: DataFrame, key_column: str) -> DataFrame:
    """Explode ``tokens`` into rows of ``key_column``, ``token`` and ``weight``."""
    kind_structs = ", ".join(
        f"struct('{kind}', {weight}D, tokens.{kind} AS texts)"
        for kind, weight in _WEIGHTS.items()
    )
    return (
        examples.selectExpr(
            key_column, f"inline(array({kind_structs})) AS (kind, weight, texts)"
        )
        .withColumn("text", explode("texts"))
        .selectExpr(key_column, "kind || ' ' || text AS token", "weight")
    )
