"""A naive Bayes classifier over DataFrames of tokens.

The model is itself a DataFrame, trained with an aggregation and applied with a join. Unlike a dense model,
it needs no limit on vocabulary size or label count, and an example does not have to fit in a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage


def classify(training: DataFrame, examples: DataFrame, smoothing: float) -> DataFrame:
    """Predict the most likely ``label`` and its ``confidence`` for each ``example`` that has a known token.

    ``training`` has ``label``, ``token`` and ``weight``; ``examples`` has ``example``, ``token`` and ``weight``.
    Jelinek-Mercer smoothing interpolates a token's per-label likelihood with its overall likelihood, giving
    the latter a weight of ``smoothing``. Unseen (label, token) pairs then contribute equally to every label,
    so only the observed pairs need to be stored and joined.
    """
    counts = stage(
        training.groupBy("label", "token").agg(F.sum("weight").alias("weight"))
    )
    label_totals = counts.groupBy("label").agg(F.sum("weight").alias("label_weight"))
    token_totals = counts.groupBy("token").agg(F.sum("weight").alias("token_weight"))
    lift_expr = "(weight / label_weight) / (token_weight / total_weight)"
    model = (
        lookup_join(
            lookup_join(counts, label_totals, ["label"], spread_by="token"),
            token_totals,
            ["token"],
            spread_by="label",
        )
        .withColumn("total_weight", counts.selectExpr("sum(weight)").scalar())
        .selectExpr(
            "token",
            "label",
            f"log1p({(1 - smoothing) / smoothing}D * {lift_expr}) AS evidence",
            "log(label_weight / total_weight) AS prior",
        )
    )
    # Decimal sums are exact, so identical examples get identical predictions regardless of row order.
    scores = (
        lookup_join(examples, model, ["token"], spread_by="example")
        .groupBy("example", "label")
        .agg(
            expr("max(prior) + sum(CAST(weight * evidence AS decimal(18,9))) AS score")
        )
    )
    return (
        scores.withColumn(
            "odds", expr("exp(score - max(score) OVER (PARTITION BY example))")
        )
        .groupBy("example")
        .agg(
            expr("min(struct(-score, label)).label AS label"),
            expr("1D / sum(CAST(odds AS decimal(18,12))) AS confidence"),
        )
    )


def fill_with_majority_label(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Fill null labels with the most frequent label in ``training``, using its relative frequency as confidence."""
    majority_label = (
        training.groupBy("label")
        .count()
        .selectExpr(
            "struct(min(struct(-count, label)).label AS label, max(count) / sum(count) AS confidence)"
        )
    )
    return predictions.withColumn("commonest", majority_label.scalar()).selectExpr(
        "* EXCEPT (label, confidence, commonest)",
        "coalesce(label, commonest.label) AS label",
        "coalesce(confidence, commonest.confidence) AS confidence",
    )
