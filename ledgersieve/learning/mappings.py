"""Suggest destination columns for source column names."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, lower, regexp_replace

from ledgersieve.functions.times import timestamp_literal
from ledgersieve.learning.naive_bayes import classify, fill_with_majority_label
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import with_columns_evaluated_once, stage
from ledgersieve.plans.feeds import BLANK_SOURCE

# An example is a source column name combined with the file type of its setting.
_EXAMPLE_KEYS = ["source_column", "file_type"]

_SMOOTHING = 0.05
_FILE_TYPE_WEIGHT = 3


def suggest_mappings(
    mappings: DataFrame, settings: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Train on mappings created before ``training_cutoff``, and suggest a destination for each later one.

    Known names get their most frequent destination, preferring mappings of the same file type. Unseen
    names are classified by character trigrams, which are robust to prefixes, typos and different separators.
    """
    file_types = settings.select("settings_id", "dest_file_id")
    non_blank_mappings = mappings.where(col("source_column") != BLANK_SOURCE)
    enriched_mappings = lookup_join(
        non_blank_mappings, file_types, ["settings_id"], "left", spread_by="detail_id"
    ).withColumn("file_type", expr("coalesce(string(dest_file_id), '')"))
    is_training = col("entry_date") < timestamp_literal(training_cutoff)
    training = enriched_mappings.where(is_training).selectExpr(
        *_EXAMPLE_KEYS, "dest_column AS label"
    )
    to_predict = enriched_mappings.where(~is_training).select(
        "detail_id", *_EXAMPLE_KEYS
    )
    usage_counts = stage(
        training.groupBy(*_EXAMPLE_KEYS, "label").agg(count("*").alias("uses"))
    )
    examples = stage(to_predict.select(_EXAMPLE_KEYS).distinct())

    def get_most_frequent_label(keys: list[str], output_column: str) -> DataFrame:
        prediction = expr(
            "struct(min(struct(-uses, label)).label AS label, max(uses) / (sum(uses) + 1) AS confidence)"
        )
        return (
            usage_counts.groupBy(*keys, "label")
            .agg(F.sum("uses").alias("uses"))
            .groupBy(keys)
            .agg(prediction.alias(output_column))
        )

    unseen_examples = examples.join(
        usage_counts, "source_column", "left_anti"
    ).selectExpr("*", "struct(*) AS example", "1 AS uses")
    trigram_predictions = classify(
        _extract_tokens(usage_counts), _extract_tokens(unseen_examples), _SMOOTHING
    ).selectExpr("example.*", "struct(label, confidence) AS guess")
    predictions = (
        examples.join(
            get_most_frequent_label(_EXAMPLE_KEYS, "in_file_type"),
            _EXAMPLE_KEYS,
            "left",
        )
        .join(
            get_most_frequent_label(["source_column"], "anywhere"),
            "source_column",
            "left",
        )
        .join(trigram_predictions, _EXAMPLE_KEYS, "left")
        .selectExpr(*_EXAMPLE_KEYS, "coalesce(in_file_type, anywhere, guess) AS answer")
        .select(*_EXAMPLE_KEYS, "answer.*")
    )
    return lookup_join(
        to_predict,
        fill_with_majority_label(predictions, training),
        _EXAMPLE_KEYS,
        spread_by="detail_id",
    ).selectExpr("detail_id", "source_column", "label AS suggested", "confidence")


def _extract_tokens(examples: DataFrame) -> DataFrame:
    """Extract trigram and file type tokens, with log-scaled weights so that rare spellings still contribute."""
    normalized_name = concat(
        lit("^"),
        regexp_replace(lower("source_column"), r"[^\p{L}\p{N}]+", ""),
        lit("$"),
    )
    trigrams_expr = "transform(sequence(1, greatest(length(letters) - 2, 1)), at -> struct(substr(letters, at, 3), 1))"
    return (
        with_columns_evaluated_once(examples, letters=normalized_name)
        .selectExpr(
            "*",
            f"inline(array_append({trigrams_expr}, struct('#' || file_type, {_FILE_TYPE_WEIGHT}))) AS (token, stress)",
        )
        .withColumn("weight", expr("stress * (1 + log(uses))"))
    )
