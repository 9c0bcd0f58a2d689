"""Rank files that pass validation but are outliers within their feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staged_files import FILE_KEYS, StagedFiles
from ledgersieve.operators.staging import stage
from ledgersieve.operators.typed_rows import FEED_KEYS, with_amount

# Maps each feature to its SQL expression and minimum spread. The minimum prevents false positives from
# tiny deviations in feeds whose files are nearly identical. Sizes are compared on a log scale.
FEATURES = {
    "size": ("log(row_count)", 0.15),
    "empty_share": ("empty_share", 0.03),
    "amounts": ("log1p(typical_amount)", 0.3),
    "credit_share": ("credit_share", 0.1),
}

# Grouping keys for each peer group. The ruleset distinguishes a client's feeds of the same file type.
_PEER_GROUP_KEYS = {"of_feed": [*FEED_KEYS, "ruleset_id"], "of_type": ["dest_file_id"]}

# Weight of the feed baseline versus the file type baseline: 0 for a feed with one file, close to 1 for ten.
_FEED_WEIGHT_EXPR = "1 - 2 / (2 + pow(of_feed.files - 1, 2))"

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def score_files(files: StagedFiles) -> DataFrame:
    """Score each accepted file by its robust z-score against a baseline.

    The baseline blends the feed and file type medians, which are robust to outliers. ``score`` is the largest
    absolute z-score of any feature and ``reason`` names that feature. ``place`` 1 is the most anomalous file.
    """
    empty_count_expr = " + ".join(
        f"int(coalesce(trim({name}), '') = '')" for name in files.columns
    )
    file_metrics = stage(
        with_amount(files.accepted_rows(stage(files.verdicts())))
        .groupBy(*FILE_KEYS, *FEED_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.expr(f"avg({empty_count_expr}) / {len(files.columns)} AS empty_share"),
            F.expr(
                "coalesce(expm1(avg(CAST(log1p(abs(amount)) AS decimal(8,6)))), 0) AS typical_amount"
            ),
            F.expr("count_if(amount < 0) / count(*) AS credit_share"),
        )
    )
    with_baselines = file_metrics
    for name, keys in _PEER_GROUP_KEYS.items():
        with_baselines = lookup_join(
            with_baselines,
            _compute_baselines(file_metrics, keys, name),
            keys,
            spread_by="source_file",
        )

    def blend_baselines(statistic: str) -> str:
        return f"(weight * of_feed.{statistic} + (1 - weight) * of_type.{statistic})"

    z_score_structs = ", ".join(
        f"""struct(abs({expr} - {blend_baselines(f"{feature}.median")}) / greatest({blend_baselines(f"{feature}.spread")}, {min_spread})
                   AS score, '{feature}' AS reason)"""
        for feature, (expr, min_spread) in FEATURES.items()
    )
    scored = (
        with_baselines.withColumn("weight", F.expr(_FEED_WEIGHT_EXPR))
        .withColumn("worst", F.expr(f"greatest({z_score_structs})"))
        .selectExpr(
            *file_metrics.columns,
            "of_feed.files AS feed_files",
            "worst.*",
            "-worst.score AS order",
        )
    )
    return (
        OrderedGroups(scored, [], ["order", *FILE_KEYS, *FEED_KEYS])
        .numbered("place")
        .drop("order")
    )


def _compute_baselines(
    file_metrics: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Compute a struct per group with its number of ``files`` and each feature's ``median`` and ``spread``."""
    medians = file_metrics.groupBy(keys).agg(
        *(
            F.expr(f"percentile_approx({expr}, 0.5) AS median_{feature}")
            for feature, (expr, _) in FEATURES.items()
        )
    )
    feature_structs = ", ".join(
        f"""struct(max(median_{feature}) AS median,
                   {_MAD_TO_SIGMA} * percentile_approx(abs({expr} - median_{feature}), 0.5) AS spread) AS {feature}"""
        for feature, (expr, _) in FEATURES.items()
    )
    with_medians = lookup_join(file_metrics, medians, keys, spread_by="source_file")
    return with_medians.groupBy(keys).agg(
        F.expr(f"struct(count(*) AS files, {feature_structs}) AS {output_column}")
    )
