"""Read the current state of the input tables, including changes committed to a workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersieve.filesystem import Folder
from ledgersieve.sinks.workspace import KeyedTable, Workspace
from ledgersieve.sources.tables import SCHEMAS, read_table

# Primary key column of each editable table.
EDITABLE_TABLE_KEYS = {
    "rulesets": "ruleset_id",
    "erp_clients": "client_id",
    "extract_settings": "settings_id",
    "column_mappings": "detail_id",
    "run_schedules": "scheduler_id",
}


def get_workspace_table(workspace: Workspace, name: str) -> KeyedTable:
    """Return the workspace's copy of an editable table. Rows are soft-deleted via ``is_deleted``."""
    return workspace.keyed_table(name, [EDITABLE_TABLE_KEYS[name]])


class CurrentTables:
    """The tables of a data directory with workspace changes applied, or unchanged if ``workspace`` is None.

    Edited tables are read from the workspace, and the workspace's runs are appended to the run log.
    """

    def __init__(self, spark: SparkSession, data_dir: str, workspace: str | None):
        self._spark, self._data_dir = spark, data_dir
        self._workspace = workspace and Workspace(spark, workspace)

    def __getitem__(self, name: str) -> DataFrame:
        if not (
            self._workspace
            and name in (*EDITABLE_TABLE_KEYS, "run_log")
            and self._workspace.table(name).commits()
        ):
            return read_table(self._spark, self._data_dir, name)
        columns = StructType.fromDDL(SCHEMAS[name]).names
        if name in EDITABLE_TABLE_KEYS:
            return (
                get_workspace_table(self._workspace, name)
                .read()
                .where("NOT is_deleted")
                .select(columns)
            )
        history_df = self.history()
        new_runs_df = self._workspace.table(name).read().select(columns)
        return new_runs_df if history_df is None else history_df.union(new_runs_df)

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables in the given order."""
        return [self[name] for name in names]

    def history(self) -> DataFrame | None:
        """Read the data directory's run log without workspace runs, or return None if it does not exist."""
        has_run_log = Folder(self._spark, f"{self._data_dir}/run_log.parquet").exists()
        return (
            read_table(self._spark, self._data_dir, "run_log") if has_run_log else None
        )
