"""Process files and requests as they arrive, using the current configuration for each micro-batch."""

from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.jobs.inbox import Inbox
from ledgersieve.jobs.requests import RequestBatch
from ledgersieve.operators.staging import scratch_scope
from ledgersieve.plans.feeds import Configuration
from ledgersieve.sinks.workspace import Workspace, new_run_id
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.folders import read_inbox_folders
from ledgersieve.sources.tables import read_file_stream
from ledgersieve.streaming.runner import run_stream

_CLIENT_DAY_KEYS = ["client_id", "request_day"]
_OUTCOME_COUNT_EXPRS = {
    "refused": "int(outcome NOT IN ('invalid', 'rule_failed', 'processed'))",
    "rejected": "int(outcome IN ('invalid', 'rule_failed'))",
    "processed": "int(outcome = 'processed')",
    "rows_written": "rows_written",
}


def watch_inbox(
    files: DataFrame,
    tables: CurrentTables,
    workspace: Workspace,
    every: str | None = None,
) -> None:
    """Process each new file with its matching settings, updating the output folders and the run log."""

    def process_batch(batch_df: DataFrame, run_workspace: Workspace) -> None:
        inbox = Inbox(
            batch_df, Configuration.of(tables), run_workspace, tables.history()
        )
        results_df = inbox.judge(inbox.runs())
        inbox.publish(results_df)
        inbox.log(results_df, "SCHEDULER")

    run_stream(files, process_batch, workspace, "inbox", every)


def watch_inbox_folders(
    root: str, tables: CurrentTables, workspace: Workspace, every: str | None = None
) -> None:
    """Run :func:`watch_inbox` on the folders under ``root``.

    Spark's file source processes each path only once, so it would miss redelivered files. Instead, each poll
    appends new deliveries to the ``arrived_files`` table, which serves as the streaming source.
    """
    spark = workspace.spark
    folder = workspace.folder / "arrived_files"
    folder.create()
    while True:
        arrivals_table = workspace.for_run(new_run_id()).table("arrived_files")
        with scratch_scope(spark):
            new_files_df = read_inbox_folders(
                spark, root, known=arrivals_table.before_this_run()
            ).where("is_regular")
            if not new_files_df.isEmpty():
                arrivals_table.append(new_files_df)
        watch_inbox(
            read_file_stream(
                spark, folder.path, "inbox_files", recursiveFileLookup=True
            ),
            tables,
            workspace,
        )
        if every is None:
            return
        sleep(
            spark.range(1)
            .select(F.expr(f"INTERVAL {every}"))
            .first()[0]
            .total_seconds()
        )


def serve_requests(
    requests: DataFrame,
    tables: CurrentTables,
    workspace: Workspace,
    every: str | None = None,
) -> DataFrame:
    """Process each request once and return outcome counts per client and day.

    Requests are deduplicated against the stored results, which avoids unbounded streaming state.
    """

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(_CLIENT_DAY_KEYS).agg(
            *(F.sum(name).alias(name) for name in _OUTCOME_COUNT_EXPRS)
        )

    def process_batch(batch_df: DataFrame, run_workspace: Workspace) -> None:
        config = Configuration.of(tables)
        new_requests = RequestBatch(
            batch_df,
            run_workspace,
            skip=run_workspace.table("request_runs").before_this_run(),
        )
        results_df = new_requests.judge(config)
        new_requests.quarantine(results_df)
        new_requests.publish(results_df, config.rulebook)
        counts_df = results_df.selectExpr(
            "client_id",
            "date(delivered_at) AS request_day",
            *(f"{expr} AS {name}" for name, expr in _OUTCOME_COUNT_EXPRS.items()),
        )
        run_workspace.keyed_table("request_tallies", _CLIENT_DAY_KEYS).merge(
            sum_counts(counts_df), sum_counts
        )

    run_stream(requests, process_batch, workspace, "requests", every)
    return workspace.keyed_table("request_tallies", _CLIENT_DAY_KEYS).read()
