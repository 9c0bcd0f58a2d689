"""Dashboards and diagnostics over the run log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    extract,
    greatest,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    when,
)

from ledgersieve.functions.times import timestamp_literal, month_start, seconds_between
from ledgersieve.operators.matching import get_due_schedules
from ledgersieve.operators.ordering import OrderedGroups, top_n_per_group
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.operators.validation import STATUS_OK, STATUS_REJECTED
from ledgersieve.plans.codes import broadcast_codes, select_codes

LOG_ORDER = ["entry_date", "etl_id"]

SUCCEEDED_PREDICATE = f"status = {STATUS_OK}"
REJECTED_PREDICATE = f"status = {STATUS_REJECTED}"

_RULE_FAILURE_PREFIX = "Unable to apply the rule "
_LOGGED_VIOLATION_PATTERN = r"\{'[^']*+': '([^']*+)'\}"


def dashboard_counts(
    clients: DataFrame, codes: DataFrame, schedules: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return the dashboard's summary counts as a single row."""
    run_counts = run_log.selectExpr(
        f"count_if({SUCCEEDED_PREDICATE}) AS success_count",
        f"count_if({REJECTED_PREDICATE}) AS failed_count",
    )
    return run_counts.select(
        clients.selectExpr("count(*)").scalar().alias("client_count"),
        select_codes(codes, "file_type")
        .selectExpr("count(*)")
        .scalar()
        .alias("file_type_count"),
        schedules.selectExpr("count(*)").scalar().alias("schedule_count"),
        "*",
    )


def dashboard_charts(
    run_log: DataFrame, codes: DataFrame, clients: DataFrame
) -> DataFrame:
    """Count runs by file type, client, status and execution type in a single scan of the log."""
    dimensions = ["dest_file_id", "client_id", "status", "exec_type"]
    run_counts = run_log.groupingSets([[dim] for dim in dimensions], *dimensions).agg(
        count("*").alias("runs")
    )
    return (
        run_counts.join(
            broadcast_codes(
                codes, "file_type", dest_short="short_code", is_file_type="true"
            ),
            "dest_file_id",
            "left",
        )
        .join(clients.select("client_id", "client_short"), "client_id", "left")
        .selectExpr(
            """CASE WHEN is_file_type THEN 'file_type'
                    WHEN client_short IS NOT NULL THEN 'client'
                    WHEN status IS NOT NULL THEN 'status'
                    WHEN exec_type IS NOT NULL THEN 'exec_type' END AS chart""",
            "coalesce(dest_short, client_short, string(status), exec_type) AS item",
            f"CASE WHEN status IS NULL THEN item WHEN {SUCCEEDED_PREDICATE} THEN 'Success' ELSE 'Fail' END AS label",
            "runs",
        )
        .where("chart IS NOT NULL")
        .groupBy("chart", "item", "label")
        .agg(F.sum("runs").alias("runs"))
    )


def latest_run_per_setting(run_log: DataFrame) -> DataFrame:
    """Return the log row with the highest ``etl_id`` for each setting, along with the setting's run count."""
    latest_run = F.max(
        struct(
            "etl_id", "client_id", "rec_file_name", "status", "response", "entry_date"
        )
    )
    setting_stats = run_log.groupBy("settings_id").agg(
        latest_run.alias("latest"), count("*").alias("runs")
    )
    return setting_stats.select("settings_id", "latest.*", "runs")


def error_hotspots(run_log: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent error messages per client and file type."""
    messages = when(
        col("response").startswith(_RULE_FAILURE_PREFIX), array("response")
    ).otherwise(
        array_distinct(regexp_extract_all("response", lit(_LOGGED_VIOLATION_PATTERN)))
    )
    feed_keys = ["client_id", "dest_file_id"]
    error_counts = (
        run_log.where(REJECTED_PREDICATE)
        .select(*feed_keys, "entry_date", explode(messages).alias("message"))
        .groupBy(*feed_keys, "message")
        .agg(count("*").alias("runs"), F.max("entry_date").alias("last_seen_at"))
    )
    ranked = top_n_per_group(error_counts, feed_keys, [desc("runs"), "message"], top_n)
    return ranked.select(*feed_keys, "place", "message", "runs", "last_seen_at")


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per setting by grouping failures on the next successful run."""
    sort_key = struct(*LOG_ORDER)
    ordered_runs = OrderedGroups(
        run_log.select("settings_id", *LOG_ORDER, "status"), ["settings_id"], LOG_ORDER
    )
    return (
        ordered_runs.with_next(recovery=when(expr(SUCCEEDED_PREDICATE), sort_key))
        .where(f"NOT {SUCCEEDED_PREDICATE}")
        .groupBy("settings_id", "recovery")
        .agg(F.min(sort_key).alias("start"), count("*").alias("failures"))
        .selectExpr(
            "settings_id",
            "start.etl_id AS first_etl_id",
            "start.entry_date AS started_at",
            "failures",
            "recovery.entry_date AS recovered_at",
        )
        .withColumn(
            "seconds_down", seconds_between(col("started_at"), col("recovered_at"))
        )
    )


def reprocessed_files(run_log: DataFrame) -> DataFrame:
    """Find files processed more than once, with run counts before and after the first success."""
    file_keys = ["settings_id", "rec_file_name"]
    runs = run_log.where("exec_method = 'File'").select(
        *file_keys, "status", struct(*LOG_ORDER).alias("place")
    )
    file_stats = stage(
        runs.groupBy(file_keys)
        .agg(
            count("*").alias("runs"),
            expr(f"min(place) FILTER (WHERE {SUCCEEDED_PREDICATE}) AS first_success"),
            max_by("status", "place").alias("last_status"),
        )
        .where("runs > 1")
    )
    initial_failures = (
        lookup_join(
            runs.where(f"NOT {SUCCEEDED_PREDICATE}"),
            file_stats.select(*file_keys, "first_success").dropna(),
            file_keys,
            spread_by="place",
        )
        .groupBy(file_keys)
        .agg(expr("count_if(place < first_success) AS early_failures"))
    )
    return file_stats.join(initial_failures, file_keys, "left").selectExpr(
        *file_keys,
        "runs",
        "first_success.entry_date AS first_success_at",
        "IF(first_success IS NULL, runs, coalesce(early_failures, 0)) AS runs_before",
        "greatest(runs - runs_before - 1, 0) AS runs_after",
        "last_status",
    )


def overdue_schedules(
    schedules: DataFrame,
    settings: DataFrame,
    run_log: DataFrame,
    as_of: datetime,
    grace_period: timedelta,
) -> DataFrame:
    """Find due schedules that have gone longer than ``grace_period`` without a successful run."""
    last_runs = (
        run_log.where(col("entry_date") <= timestamp_literal(as_of))
        .groupBy("settings_id")
        .agg(
            F.max("entry_date").alias("last_run_at"),
            expr(
                f"max(entry_date) FILTER (WHERE {SUCCEEDED_PREDICATE}) AS last_success_at"
            ),
        )
    )
    waiting_since = greatest("date_from", "last_success_at")
    days_waiting = extract(lit("DAY"), timestamp_literal(as_of) - waiting_since)
    return (
        lookup_join(
            get_due_schedules(schedules, settings, as_of),
            last_runs,
            ["settings_id"],
            "left",
            spread_by="scheduler_id",
        )
        .where(waiting_since < timestamp_literal(as_of - grace_period))
        .select(
            "scheduler_id",
            "settings_id",
            "last_run_at",
            "last_success_at",
            days_waiting.alias("days_waiting"),
        )
    )


def monthly_run_summary(run_log: DataFrame) -> DataFrame:
    """Count runs, successes and distinct feeds by month, client and file type, with subtotals."""
    rollup_keys = ["run_month", "client_id", "dest_file_id"]
    # Pre-aggregate to one row per feed and month, because the rollup replicates its input for each level.
    monthly_feed_counts = (
        run_log.withColumn("run_month", month_start(col("entry_date")))
        .groupBy(*rollup_keys, "settings_id")
        .agg(
            count("*").alias("runs"),
            expr(f"count_if({SUCCEEDED_PREDICATE}) AS successes"),
        )
    )
    return (
        monthly_feed_counts.rollup(rollup_keys)
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'file_type', 'client', 'month', 'all') AS grain"
            ),
            F.sum("runs").alias("runs"),
            F.sum("successes").alias("successes"),
            count_distinct("settings_id").alias("feeds"),
        )
        .selectExpr(
            "grain",
            *rollup_keys,
            "runs",
            "successes",
            "feeds",
            "successes / runs AS success_rate",
        )
    )
