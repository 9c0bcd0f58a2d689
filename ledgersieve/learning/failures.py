"""Predict whether a run will fail from the history of its feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from ledgersieve.functions.times import timestamp_literal
from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.reports.run_history import SUCCEEDED_PREDICATE

# Ordered from most to least predictive. Each has low cardinality, which bounds the model size.
_FEATURES = ["last_failed", "past_rate", "is_scheduled"]
_RATE_BANDS = 10

# Prior strength: the run count at which a feature group's own failure rate and its parent's have equal weight.
_PRIOR_RUNS = 50


def predict_failures(log: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on runs logged before ``training_cutoff``, and predict the failure ``risk`` of the remaining runs.

    All features are known before a run starts: whether the feed's last run failed, the feed's historical
    failure rate, and whether the run is scheduled. The risk is the training failure rate of that feature
    group, smoothed toward the rate of its parent group (one feature fewer) when data is sparse.
    """
    runs = stage(_build_run_features(log))
    is_training = col("entry_date") < timestamp_literal(training_cutoff)
    training_counts = runs.groupBy(_FEATURES).agg(
        count_if(is_training).alias("runs"),
        count_if(is_training & col("failed")).alias("failures"),
    )
    risk_expr = "(sum(failures) OVER () + 1) / (sum(runs) OVER () + 2)"
    for depth in range(1, len(_FEATURES) + 1):
        window = f"OVER (PARTITION BY {', '.join(_FEATURES[:depth])})"
        risk_expr = f"(sum(failures) {window} + {_PRIOR_RUNS} * {risk_expr}) / (sum(runs) {window} + {_PRIOR_RUNS})"
    risk_lookup = broadcast(
        training_counts.selectExpr(*_FEATURES, f"{risk_expr} AS risk")
    )
    return (
        runs.where(~is_training)
        .join(risk_lookup, _FEATURES)
        .select("etl_id", "failed", "risk")
    )


def _build_run_features(log: DataFrame) -> DataFrame:
    """Build each run's features from strictly earlier log rows, avoiding leakage between runs with the same timestamp."""
    group_keys = ["settings_id", "entry_date"]
    runs = log.selectExpr(
        "etl_id",
        *group_keys,
        f"NOT {SUCCEEDED_PREDICATE} AS failed",
        "exec_type = 'SCHEDULER' AS is_scheduled",
    )
    run_counts = runs.groupBy(group_keys).agg(
        count("*").alias("runs"), count_if("failed").alias("failures")
    )
    ordered_counts = OrderedGroups(run_counts, ["settings_id"], ["entry_date"])
    history = ordered_counts.with_totals_before(
        past_runs=col("runs"), past_failures=col("failures")
    ).join(
        ordered_counts.with_previous(last_failed=expr("int(2 * failures >= runs)")),
        group_keys,
    )
    features = history.selectExpr(
        *group_keys,
        "coalesce(last_failed, -1) AS last_failed",
        f"int({_RATE_BANDS} * (past_failures + 1) / (past_runs + 5)) AS past_rate",
    )
    return lookup_join(runs, features, group_keys, spread_by="etl_id")
