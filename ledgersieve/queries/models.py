"""Suggestions, predictions and anomaly scores from models trained on historical data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.learning import failures, file_types, mappings, outliers
from ledgersieve.queries import defaults
from ledgersieve.queries.inputs import load_ledger_files
from ledgersieve.sources.tables import read_table, read_tables


def suggest_column_mappings(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: datetime = defaults.LEARN_MAPPINGS_BEFORE
) -> DataFrame:
    """Train on historical source column names and suggest a destination column for each newer mapping row."""
    return mappings.suggest_mappings(
        *read_tables(spark, data_dir, "column_mappings", "extract_settings"),
        learn_before
    )


def classify_file_types(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: datetime = defaults.LEARN_FILE_TYPES_BEFORE
) -> DataFrame:
    """Predict file types from content, to route misnamed files that match no setting."""
    return file_types.classify_files(
        *read_tables(spark, data_dir, "inbox_files", "extract_settings"), learn_before
    )


def predict_run_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: datetime = defaults.LEARN_FAILURES_BEFORE
) -> DataFrame:
    """Predict each run's failure probability from its feed's history, so that support can act early."""
    return failures.predict_failures(
        read_table(spark, data_dir, "run_log"), learn_before
    )


def score_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid ledger files by how far they deviate from their feed in size, missing values or amounts."""
    return outliers.score_files(load_ledger_files(spark, data_dir))
