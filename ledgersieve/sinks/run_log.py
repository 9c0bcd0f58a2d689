"""Run log sink. Writes one row per run, following the ``run_log`` table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit

from ledgersieve.functions.times import timestamp_literal, format_compact_timestamp
from ledgersieve.operators.staging import create_local_table
from ledgersieve.operators.validation import (
    STATUS_OK,
    STATUS_REJECTED,
    UNUSABLE_SETTING_RESPONSE,
)
from ledgersieve.session import get_shuffle_partitions
from ledgersieve.sinks.workspace import Workspace, utc_now
from ledgersieve.sources.tables import SCHEMAS

SYSTEM_USER_ID = 1

# Failed checks are logged as [{'KEY': 'MESSAGE'}, ...] so that the error reports can parse them.
_LOGGED_RESPONSE_SQL = """
    CASE outcome
        WHEN 'invalid' THEN '[' || array_join(
            transform(violations, found -> format_string("{'%s': '%s'}", found.error_key, found.message)), ', '
        ) || ']'
        ELSE coalesce(response, fault)
    END"""


class RunLog:
    """A workspace's run log, optionally continuing from an existing ``history``.

    ``history`` is read-only. In addition to the sixteen log columns, new rows store their ``delivery_id``,
    their ``outcome`` and the human-readable response as ``summary``.
    """

    def __init__(self, workspace: Workspace, history: DataFrame | None = None):
        self._workspace = workspace
        self._history = history
        self.table = workspace.table("run_log")

    def before_this_run(self) -> DataFrame:
        """Return the union of the history and the rows logged in the workspace by earlier runs."""
        entries = create_local_table(self._workspace.spark, [], SCHEMAS["run_log"])
        for df in (self._history, self.table.before_this_run()):
            entries = (
                entries if df is None else entries.union(df.select(entries.columns))
            )
        return entries

    def append(
        self,
        run_results: DataFrame,
        exec_method: str,
        exec_type: str,
        user_id: int = SYSTEM_USER_ID,
    ) -> DataFrame:
        """Append the runs with ids greater than all existing ones, and return the new rows."""
        # Partition p of n assigns id offsets p, p + n, p + 2n and so on, which avoids a sort and a count.
        num_partitions = get_shuffle_partitions(run_results.sparkSession)
        row_index_sql = "(monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33))"
        entries = run_results.coalesce(num_partitions).select(
            expr(
                f"{self._last_id() + 1}L + {row_index_sql} * {num_partitions} + spark_partition_id() AS etl_id"
            ),
            format_compact_timestamp(
                timestamp_literal(self._workspace.started_at)
            ).alias("p_timestamp"),
            lit(exec_method).alias("exec_method"),
            lit(exec_type).alias("exec_type"),
            "client_id",
            "dest_file_id",
            "tool_id",
            "settings_id",
            expr("file_name AS rec_file_name"),
            expr("'' AS rec_file_checksum"),
            expr("file_name AS trans_file_name"),
            expr("'' AS trans_file_checksum"),
            expr(
                f"IF(outcome = 'processed', {STATUS_OK}, {STATUS_REJECTED}) AS status"
            ),
            coalesce(expr(_LOGGED_RESPONSE_SQL), lit(UNUSABLE_SETTING_RESPONSE)).alias(
                "response"
            ),
            lit(user_id).cast("bigint").alias("user_id"),
            # Guard against sender clock skew: a run's timestamp must never precede its delivery.
            greatest(timestamp_literal(utc_now()), "delivered_at").alias("entry_date"),
            "delivery_id",
            "outcome",
            run_results["response"].alias("summary"),
        )
        return self.table.append(entries)

    def _last_id(self) -> int:
        """Return the highest ``etl_id`` across the history and the workspace, where ids increase with each commit."""
        max_history_id = (
            0
            if self._history is None
            else self._history.agg(F.max("etl_id")).first()[0] or 0
        )
        for path in reversed(self.table.commits().values()):
            if (
                max_committed_id := self.table.read([path])
                .agg(F.max("etl_id"))
                .first()[0]
            ) is not None:
                return max(max_committed_id, max_history_id)
        return max_history_id
