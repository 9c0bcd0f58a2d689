"""Incrementally update balance tables from batches of ledger rows.

Each batch is a separate run. Rows are deduplicated by id, so the final tables are the same regardless
of batch boundaries, arrival order or redelivery. Tables are partitioned by fiscal month, and each
batch reads and writes only the partitions it affects.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from ledgersieve.functions.times import timestamp_literal
from ledgersieve.operators.increments import filter_new_rows
from ledgersieve.operators.skew import anti_join
from ledgersieve.operators.staging import stage
from ledgersieve.operators.typed_rows import (
    RECENCY_ORDER,
    SNAPSHOT_KEYS,
    with_amount,
    with_line_keys,
    with_snapshot_keys,
)
from ledgersieve.sinks.workspace import KeyedTable, Workspace

BALANCE_KEYS = [*SNAPSHOT_KEYS, "account", "profitcenter"]

_DELIVERY_KEYS = [*SNAPSHOT_KEYS, "source_file"]
_VERSION_COLUMNS = [*RECENCY_ORDER, "currency", "amount", "source_file"]
_REJECT_REASON_EXPR = """CASE WHEN fiscal_month IS NULL THEN 'no fiscal month'
                     WHEN amount IS NULL THEN 'no amount'
                     WHEN account = '' THEN 'no account' END"""


def split_loads_by_arrival(
    ledger: DataFrame, num_batches: int, workspace: Workspace
) -> Iterator[tuple[DataFrame, Workspace]]:
    """Split a backlog into ``num_batches`` batches covering equal intervals of ``received_at``.

    Each batch is yielded with its target workspace, whose run id is derived from that of ``workspace``.
    """
    received_at = col("received_at")
    min_ts, max_ts = (
        ts or datetime.min
        for ts in ledger.agg(F.min(received_at), F.max(received_at)).first()
    )
    interval = (max_ts - min_ts) // num_batches + timedelta(microseconds=1)
    for index in range(num_batches):
        start = min_ts + index * interval
        batch = ledger.where(
            (received_at >= timestamp_literal(start))
            & (received_at < timestamp_literal(start + interval))
        )
        yield batch, workspace.for_run(
            f"{workspace.run_id}.{index + 1}-of-{num_batches}"
        )


def _month_partition() -> Column:
    return expr("year(fiscal_month) * 100 + month(fiscal_month)")


def _get_balances_table(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table("current_balances", BALANCE_KEYS, _month_partition())


def merge_balances(batch: DataFrame, workspace: Workspace) -> None:
    """Upsert a batch into ``current_balances``, keeping the latest row for each balance line.

    Rows with no fiscal month, account or amount are quarantined unchanged in ``balances_set_aside``.
    """
    # A row counts as merged only after its run commits the balances, which is the final write.
    merged_ids = workspace.table("balances_row_ids")
    committed_run_ids = set(_get_balances_table(workspace).run_ids())
    commits = [
        path
        for run_id, path in merged_ids.commits().items()
        if run_id in committed_run_ids
    ]
    batch = filter_new_rows(
        batch, "row_id", merged_ids.read(commits) if commits else None
    )
    typed = with_amount(with_line_keys(batch.selectExpr("*", "struct(*) AS raw")))
    staged = stage(
        typed.withColumn("reason", expr(_REJECT_REASON_EXPR)).selectExpr(
            *BALANCE_KEYS,
            *_VERSION_COLUMNS,
            "reason",
            "IF(reason IS NULL, NULL, raw) AS raw",
        )
    )
    merged_ids.append(staged.select("row_id"))
    workspace.table("balances_set_aside").append(
        staged.where("reason IS NOT NULL").select("raw.*", "reason")
    )

    def merge_versions(versions: DataFrame) -> DataFrame:
        latest = F.max(struct(*_VERSION_COLUMNS))
        balances = versions.groupBy(BALANCE_KEYS).agg(
            latest.alias("latest"), F.sum("versions").alias("versions")
        )
        return balances.select(*BALANCE_KEYS, "latest.*", "versions")

    _get_balances_table(workspace).merge(
        merge_versions(staged.where("reason IS NULL").withColumn("versions", lit(1))),
        merge_versions,
    )


def current_balances(workspace: Workspace) -> DataFrame:
    """Return one row per balance line, with the number of ``versions`` received."""
    return _get_balances_table(workspace).read().drop(*RECENCY_ORDER)


def _get_snapshots_table(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "current_snapshots", ["fiscal_month", "row_id"], _month_partition()
    )


def replace_snapshots(batch: DataFrame, workspace: Workspace) -> None:
    """Store a batch and overwrite each affected snapshot with the rows from its latest source file.

    Superseded rows are removed from ``current_snapshots`` but retained in ``snapshot_rows``, since a
    late-arriving row can make their file the latest again.
    """
    history_table = workspace.table("snapshot_rows", _month_partition())
    df = with_snapshot_keys(batch).where("fiscal_month IS NOT NULL")
    existing = history_table.before_this_run(history_table.parts_of(df))
    df = history_table.append(filter_new_rows(df, "row_id", existing))
    df = df if existing is None else df.unionByName(existing)

    current = anti_join(
        df.dropna(subset=_DELIVERY_KEYS),
        _find_superseded_files(df),
        _DELIVERY_KEYS,
        spread_by="row_id",
    )
    _get_snapshots_table(workspace).replace_parts(current)


def _find_superseded_files(df: DataFrame) -> DataFrame:
    """Return every ``source_file`` except the latest for each snapshot."""
    files = stage(
        df.groupBy(_DELIVERY_KEYS).agg(F.max(struct(*RECENCY_ORDER)).alias("latest"))
    )
    latest_files = files.groupBy(SNAPSHOT_KEYS).agg(
        expr("max(struct(latest, source_file)).source_file AS source_file")
    )
    return files.join(latest_files.hint("merge"), _DELIVERY_KEYS, "left_anti")


def current_snapshots(workspace: Workspace) -> DataFrame:
    """Return the rows from each snapshot's latest source file."""
    return _get_snapshots_table(workspace).read()
