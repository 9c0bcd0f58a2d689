"""Streaming jobs over staged ledger and exchange-rate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgersieve.functions.checks import exceeds_max_length, is_missing
from ledgersieve.functions.values import is_money
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.operators.typed_rows import RECENCY_ORDER, get_valid_fx_quotes
from ledgersieve.operators.validation import STATUS_OK, STATUS_REJECTED
from ledgersieve.plans.fixed_rulesets import GL_BALANCES, YEAR_LENGTH
from ledgersieve.sinks.workspace import KeyedTable, Workspace
from ledgersieve.streaming.runner import upsert_stream, run_stream


def validate_incoming_files(
    ledger: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Maintain each file's general-ledger validation error counts and status in ``file_checks``.

    Previously seen keys are partitioned by ``cohort``, the batch in which their file first appeared. A batch
    therefore looks up keys only for files continued from earlier batches, and reads only their partitions.
    Keys are distributed by value, so a very large file does not skew the work onto a single task.
    """
    error_conditions = {
        "missing_accounts": is_missing("account"),
        "long_years": exceeds_max_length("fiscalyear", YEAR_LENGTH),
        "bad_amounts": ~is_money("ccy1amt"),
    }
    count_columns = ["row_count", "distinct_keys", *error_conditions]

    def aggregate_checks(counts_df: DataFrame) -> DataFrame:
        is_valid = greatest("repeated_keys", *error_conditions) == 0
        return (
            counts_df.groupBy("source_file", "cohort")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
            .withColumn("repeated_keys", expr("row_count - distinct_keys"))
            .withColumn("status", when(is_valid, STATUS_OK).otherwise(STATUS_REJECTED))
        )

    def get_checks_table(target_workspace: Workspace) -> KeyedTable:
        return target_workspace.keyed_table("file_checks", ["source_file"])

    def process_batch(batch_df: DataFrame, run_workspace: Workspace) -> None:
        checks_table = get_checks_table(run_workspace)
        keys_table = run_workspace.table("file_keys", col("cohort"))
        counts_df = batch_df.groupBy("source_file").agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in error_conditions),
        )
        cohort = lit(len(checks_table.run_ids()))
        if checks_table.exists():
            counts_df = counts_df.join(
                checks_table.read(keys_of=batch_df).select("source_file", "cohort"),
                "source_file",
                "left",
            )
            cohort = coalesce("cohort", cohort)
        counts_df = stage(counts_df.withColumn("cohort", cohort))

        keys_df = batch_df.select("source_file", "key").distinct()
        if (
            seen_keys_df := keys_table.before_this_run(keys_table.parts_of(counts_df))
        ) is not None:
            keys_df = keys_df.join(seen_keys_df, keys_df.columns, "left_anti")
        keys_df = keys_table.append(
            lookup_join(
                keys_df,
                counts_df.select("source_file", "cohort"),
                ["source_file"],
                spread_by="key",
            )
        )
        new_key_counts_df = keys_df.groupBy("source_file", "cohort").agg(
            count("*").alias("distinct_keys")
        )
        checks_table.merge(
            aggregate_checks(
                counts_df.unionByName(new_key_counts_df, allowMissingColumns=True)
            ),
            aggregate_checks,
        )

    unique_key = struct(*GL_BALANCES.unique_columns).alias("key")
    flagged_df = ledger.select(
        "source_file",
        unique_key,
        *(condition.alias(name) for name, condition in error_conditions.items()),
    )
    run_stream(flagged_df, process_batch, workspace, "file_checks", every)
    return (
        get_checks_table(workspace)
        .read()
        .select(
            "source_file", "row_count", "repeated_keys", *error_conditions, "status"
        )
    )


def track_latest_rates(
    fx_rows: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Maintain the latest quote by rate date for each client and currency pair in ``latest_rates``."""
    keys = ["client_id", "fromcurrency", "tocurrency"]
    rates_df = (
        get_valid_fx_quotes(fx_rows)
        .groupBy(keys)
        .agg(
            F.max(struct("rate_day", *RECENCY_ORDER, "rate")).alias("latest"),
            count("*").alias("quotes"),
        )
        .select(*keys, "latest.rate_day", "latest.rate", "latest.row_id", "quotes")
    )
    return upsert_stream(rates_df, keys, workspace, "latest_rates", every)
