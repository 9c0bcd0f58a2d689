"""Write streams to a workspace with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.staging import scratch_scope, stage
from ledgersieve.session import get_shuffle_partitions
from ledgersieve.sinks.workspace import Workspace

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Workspace], None],
    workspace: Workspace,
    name: str,
    every: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``process_batch``, blocking until the stream terminates.

    The stream stops once it has caught up, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    Progress is checkpointed in the workspace, so a restart resumes where it left off. Each batch is
    a separate run with a deterministic ID, which makes replays idempotent.
    """
    spark = workspace.spark
    checkpoint = workspace.folder / "checkpoints" / name

    def run_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        with scratch_scope(spark):
            # Consuming the whole batch commits the streaming state even when a replay has nothing to write.
            process_batch(
                stage(batch_df, reader=spark), workspace.for_run(f"{name}-{batch_id}")
            )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _override_shuffle_partitions(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint / "commits").names():
        # No data has arrived yet. Process an empty batch so the output tables are still created.
        run_batch(spark.createDataFrame([], stream_df.schema).limit(0), "start")


@contextmanager
def _override_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count, unless it is already configured.

    A stream's state partition count is permanently fixed on first start, so it should not use Spark's default.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def upsert_stream(
    aggregated_df: DataFrame,
    keys: list[str],
    workspace: Workspace,
    name: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into the table ``name`` and return that table.

    No watermark is set, so late rows are never dropped and the state store retains one row per group.
    """
    run_stream(
        aggregated_df,
        lambda updates_df, run_workspace: run_workspace.keyed_table(name, keys).upsert(
            updates_df
        ),
        workspace,
        name,
        every,
    )
    return workspace.keyed_table(name, keys).read()
