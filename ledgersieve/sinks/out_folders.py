"""Output folder sink. Writes one file per result to ``<workspace>/out/<client_id>/<tool_id>/<file name>``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct

from ledgersieve.operators.ordering import latest_per_group
from ledgersieve.operators.runs import (
    RESULT_KEYS,
    ChunkReader,
    clean_chunks,
    get_processed_runs,
    format_tsv_lines,
)
from ledgersieve.operators.staging import stage
from ledgersieve.plans.rulebook import Rulebook
from ledgersieve.sinks.text_files import (
    safe_name,
    write_consecutive_lines,
    write_text_files,
)
from ledgersieve.sinks.workspace import Workspace

_RECENCY_ORDER = ["delivered_at", "delivery_id", "settings_id"]


class OutputFolders:
    """Sink for published results. The ``contents`` table tracks each result's ``path`` and source run."""

    def __init__(self, workspace: Workspace):
        self.folder = workspace.folder / "out"
        self.contents = workspace.keyed_table("published_results", RESULT_KEYS)

    def publish(
        self,
        run_results: DataFrame,
        read: ChunkReader,
        rulebook: Rulebook,
        keep: bool = False,
    ) -> DataFrame:
        """Clean and write the processed runs, and return the cleaned chunks that were written.

        Only the latest delivery per result key is written, and only if no newer one is already
        published. Set ``keep`` to materialize the chunks and avoid recomputation if they are reused.
        """
        latest_runs = stage(
            self._not_superseded(
                latest_per_group(
                    get_processed_runs(run_results, rulebook),
                    RESULT_KEYS,
                    _RECENCY_ORDER,
                )
            )
        )
        chunks = clean_chunks(latest_runs, read, rulebook)
        chunks = stage(chunks) if keep else chunks
        if not self.contents.is_committed():
            path = concat_ws(
                "/", "client_id", "tool_id", safe_name(col("file_name"))
            ).alias("path")
            write_files = write_text_files if keep else write_consecutive_lines
            write_files(format_tsv_lines(chunks).withColumn("path", path), self.folder)
            self.contents.upsert(
                latest_runs.select(
                    *RESULT_KEYS,
                    *_RECENCY_ORDER,
                    "result_columns",
                    "rows_written",
                    path
                )
            )
        return chunks

    def _not_superseded(self, runs: DataFrame) -> DataFrame:
        if not self.contents.exists():
            return runs
        published = self.contents.read(keys_of=runs).select(
            *RESULT_KEYS, struct(*_RECENCY_ORDER).alias("held")
        )
        return (
            runs.join(published, RESULT_KEYS, "left")
            .where(isnull("held") | (struct(*_RECENCY_ORDER) >= col("held")))
            .drop("held")
        )
