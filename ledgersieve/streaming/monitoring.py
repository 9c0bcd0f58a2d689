"""Streaming jobs that monitor the run log."""

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, struct

from ledgersieve.functions.times import (
    parse_compact_timestamp,
    seconds_between,
    time_bucket_start,
    epoch_weeks,
)
from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.reports.run_history import LOG_ORDER, SUCCEEDED_PREDICATE
from ledgersieve.sinks.workspace import KeyedTable, Workspace
from ledgersieve.streaming.runner import upsert_stream, run_stream

SESSION_GAP_MINUTES = 30

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"


def count_hourly_runs(
    run_log: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Maintain run counts by start hour and execution type in ``hourly_runs``."""
    keys = ["hour_start", "exec_type"]
    counts_df = (
        run_log.withColumn(
            "hour_start",
            time_bucket_start(
                coalesce(parse_compact_timestamp("p_timestamp"), "entry_date"), 60
            ),
        )
        .groupBy(keys)
        .agg(
            count("*").alias("runs"),
            expr(f"count_if({SUCCEEDED_PREDICATE}) AS successes"),
            expr(f"count_if(NOT {SUCCEEDED_PREDICATE}) AS failures"),
        )
    )
    return upsert_stream(counts_df, keys, workspace, "hourly_runs", every)


def track_run_sessions(
    run_log: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Sessionize each client's runs into ``run_sessions``, grouping consecutive runs within the session gap.

    Spark's session windows require a watermark and drop late rows. Instead, each batch is pre-aggregated into
    gap-sized time buckets, so no bucket spans two sessions, and the buckets are merged with adjacent stored
    sessions. Sessions are partitioned by end week, and partitions that predate the batch are pruned.
    """

    def process_batch(batch_df: DataFrame, run_workspace: Workspace) -> None:
        table = _get_sessions_table(run_workspace)
        runs_df = batch_df.selectExpr(
            "client_id",
            "entry_date AS started_at",
            f"struct({', '.join(LOG_ORDER)}, status) AS last",
            "1L AS runs",
            f"IF(NOT {SUCCEEDED_PREDICATE}, 1L, 0L) AS failures",
        )
        buckets_df = stage(
            _aggregate_sessions(
                runs_df.withColumn(
                    "burst", time_bucket_start(col("started_at"), SESSION_GAP_MINUTES)
                )
            )
        )
        if not table.exists():
            table.upsert(_merge_adjacent_sessions(buckets_df))
            return
        bounds_df = buckets_df.groupBy("client_id").agg(
            expr(f"min(started_at) - {_SESSION_GAP_INTERVAL} AS earliest"),
            expr(f"max(ended_at) + {_SESSION_GAP_INTERVAL} AS latest"),
        )
        first_week = bounds_df.agg(
            coalesce(F.min(epoch_weeks(col("earliest"))), lit(sys.maxsize))
        ).first()[0]
        recent_df = table.read(parts=range(first_week, sys.maxsize)).where(
            "NOT is_absorbed"
        )
        adjacent_df = recent_df.join(bounds_df, "client_id").where(
            "ended_at >= earliest AND started_at <= latest"
        )
        sessions_df = stage(
            _merge_adjacent_sessions(
                buckets_df.union(adjacent_df.select(buckets_df.columns))
            )
        )
        tombstones_df = adjacent_df.join(
            sessions_df, ["client_id", "ended_at"], "left_anti"
        ).withColumn("is_absorbed", lit(True))
        table.upsert(sessions_df.union(tombstones_df.select(sessions_df.columns)))

    run_stream(
        run_log.select("client_id", *LOG_ORDER, "status"),
        process_batch,
        workspace,
        "run_sessions",
        every,
    )
    sessions_df = _get_sessions_table(workspace).read().where("NOT is_absorbed")
    return sessions_df.selectExpr(
        "client_id",
        "started_at",
        "ended_at",
        "runs",
        "failures",
        "last.status AS last_status",
    )


def _get_sessions_table(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "run_sessions", ["client_id", "ended_at"], epoch_weeks(col("ended_at"))
    )


def _aggregate_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per client and ``burst``."""
    totals_df = partial_sessions_df.groupBy("client_id", "burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("last").alias("last"),
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
    )
    return totals_df.selectExpr(
        "* EXCEPT (burst)", "last.entry_date AS ended_at", "false AS is_absorbed"
    )


def _merge_adjacent_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each client's partial sessions that are no more than the session gap apart.

    Window partitions stay small at any run volume: a client has at most two rows per time bucket the batch spans.
    """
    window = Window.partitionBy("client_id").orderBy("started_at", "last")
    gap = col("started_at") - F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions_df.withColumn(
        "starts_anew", gap > expr(_SESSION_GAP_INTERVAL)
    )
    return _aggregate_sessions(
        flagged_df.withColumn("burst", count_if("starts_anew").over(window))
    )


def track_pickups(
    files: DataFrame, run_log: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Maintain ``pickups``, matching each delivery to the first run with the same file name within 24 hours.

    A stream-stream outer join requires watermarks and matches every delivery to every run with that file name.
    Instead, both streams are appended to one event table partitioned by week. Each batch reads only the affected
    partitions and recomputes only the affected file names and days, matching each delivery to the next run.
    """
    file_keys = ["client_id", "tool_id", "file_name"]
    deliveries_df = files.where("is_regular").selectExpr(
        *file_keys, "modified_at AS at", "file_id"
    )
    runs_df = run_log.selectExpr(
        "client_id",
        "tool_id",
        "rec_file_name AS file_name",
        "entry_date AS at",
        "etl_id",
        "status",
    )
    events_df = deliveries_df.unionByName(runs_df, allowMissingColumns=True).withColumn(
        "day", expr("date(at)")
    )

    def process_batch(batch_df: DataFrame, run_workspace: Workspace) -> None:
        events_table = run_workspace.table("pickup_events", epoch_weeks(col("day")))
        events_table.append(batch_df)
        # A new run can match deliveries from the same or the previous day. Recomputing those deliveries
        # requires runs up to the following day.
        affected_days_df = stage(
            batch_df.selectExpr(*file_keys, "day", "explode(array(-1, 0, 1)) AS shift")
            .groupBy(*file_keys, expr("date_add(day, shift) AS day"))
            .agg(expr("any(shift <= 0) AS is_reopened"))
        )
        history_df = events_table.before_this_run(
            events_table.parts_of(affected_days_df)
        )
        combined_df = (
            batch_df if history_df is None else batch_df.union(history_df)
        ).withColumn("ids", struct("etl_id", "file_id"))
        candidates_df = lookup_join(
            combined_df, affected_days_df, [*file_keys, "day"], spread_by="ids"
        )
        # A delivery has a null etl_id, so it sorts before a run with the same timestamp.
        ordered_events = OrderedGroups(candidates_df, file_keys, ["at", "ids"])
        pickups_df = (
            ordered_events.with_next(
                run=expr("IF(etl_id IS NULL, NULL, struct(at, etl_id, status))")
            )
            .where("file_id IS NOT NULL AND is_reopened")
            .withColumn("run", expr("IF(run.at <= at + INTERVAL 24 HOURS, run, NULL)"))
            .select(
                "file_id",
                "run.etl_id",
                "run.status",
                seconds_between(col("at"), col("run.at")).alias("delay_seconds"),
            )
        )
        run_workspace.keyed_table("pickups", ["file_id"]).upsert(pickups_df)

    run_stream(events_df, process_batch, workspace, "pickups", every)
    return workspace.keyed_table("pickups", ["file_id"]).read()
