"""The workspace directory where jobs store their tables.

A table is plain partitioned data with one ``commit=`` directory per run that wrote to it. Commits are
atomic: each is written to a hidden directory and then renamed. They are also idempotent: a rerun
with the same run id writes no duplicates. Data is never overwritten or deleted. Each table
supports a single writer at a time.

A table with a ``part`` expression, an integer computed from each row, is also partitioned by it. Readers
can then prune partitions, without listing or opening the files of those they don't need.
"""

import re
import uuid
from collections.abc import Callable, Container, Sequence
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersieve.filesystem import Folder
from ledgersieve.operators.ordering import latest_per_group
from ledgersieve.operators.staging import new_scratch_path

# A keyed table compacts a partition once readers would have to merge more commits than this.
MAX_LIVE_COMMITS = 64

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_COMMIT_DIR_PATTERN = re.compile(r"commit=v(?P<number>[0-9]+)-(?P<run_id>.+)")
_PARTITION_DIR_PATTERN = re.compile(r"part=(?P<number>-?[0-9]+)")
# An empty commit stores its schema in this sentinel partition, which no row maps to.
_SENTINEL_PARTITION_DIR = f"part={-(2**63)}"
_SEED = "seed"
_COMPACTION_PREFIX = "compaction-"
# Extract only the commit version and writer task number. The full path would be larger than most rows.
_FILE_METADATA_EXPRS = (
    "bigint(left(substring_index(_metadata.file_path, '/commit=v', -1), 10)) AS _commit",
    "split_part(_metadata.file_name, '-', 2) AS _writer",
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_id() -> str:
    """Generate a unique run id."""
    return f"{utc_now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


class Workspace:
    """A workspace directory scoped to one run.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. To resume an interrupted
    run, restart it with the same ``run_id`` and the same input.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark))
        self.started_at = utc_now()
        self.run_id = run_id or new_run_id()
        if not _RUN_ID_PATTERN.fullmatch(self.run_id):
            raise ValueError(
                f"a run id holds only letters, digits, '_', '.' and '-': {self.run_id!r}"
            )

    def for_run(self, run_id: str) -> "Workspace":
        """Return the same workspace scoped to another run."""
        return Workspace(self.spark, self.folder.path, run_id)

    def table(self, name: str, part: Column | None = None) -> "Table":
        """Return the named append-only table."""
        return Table(self, name, part)

    def keyed_table(
        self, name: str, keys: Sequence[str], part: Column | None = None
    ) -> "KeyedTable":
        """Return the named table with one current row per key. ``part`` must depend only on the key columns."""
        return KeyedTable(self, name, keys, part)

    def route(
        self, df: DataFrame, target_table: Column, table_names: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``target_table``, evaluating ``df`` only once.

        ``table_names`` must list every possible target. Returns this run's rows for each table.
        """
        staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
        if not all(self.table(name).is_committed() for name in table_names):
            df.withColumn("routed_to", target_table).write.partitionBy(
                "routed_to"
            ).parquet(staging_dir.path)
        for partition_dir in staging_dir.names():
            if (name := partition_dir.removeprefix("routed_to=")) in table_names:
                self.table(name).commit((staging_dir / partition_dir).rename_to)
        staging_dir.remove()
        return {name: self.table(name).append(df.limit(0)) for name in table_names}


class Table:
    """An append-only table."""

    def __init__(self, workspace: Workspace, name: str, part: Column | None):
        self._workspace = workspace
        self._name = name
        self._part = part
        self._folder = workspace.folder / name

    def commits(self) -> dict[str, str]:
        """Return commit paths keyed by run id, oldest first."""
        return {
            match["run_id"]: f"{self._folder.path}/{match.string}"
            for match in self._commit_names()
        }

    def is_committed(self) -> bool:
        """Return whether this run has already committed to the table."""
        return self._workspace.run_id in self.commits()

    def commit(self, write_fn: Callable[[Folder], None]) -> str:
        """Create this run's commit with ``write_fn`` unless it already exists, and return its path."""
        run_id = self._workspace.run_id
        commits = self.commits()
        if run_id in commits:
            return commits[run_id]
        staging_dir = self._folder / f"_pending-{uuid.uuid4().hex}"
        version = max(
            (int(match["number"]) + 1 for match in self._commit_names()), default=0
        )
        commit_dir = self._folder / f"commit=v{version:010d}-{run_id}"
        self._folder.create()
        write_fn(staging_dir)
        staging_dir.rename_to(commit_dir)
        return commit_dir.path

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists."""
        if not self.commits():
            self._workspace.for_run(_SEED).table(self._name, self._part).append(df)

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as this run's commit and return the committed rows."""

        def write_parquet(folder: Folder) -> None:
            if self._part is None:
                df.write.parquet(folder.path)
                return
            df.withColumn("part", self._part).hint(
                "rebalance", "part"
            ).write.partitionBy("part").parquet(folder.path)
            if not self._part_folders(folder.path):
                df.limit(0).write.parquet((folder / _SENTINEL_PARTITION_DIR).path)

        return self.read([self.commit(write_parquet)], df.schema)

    def append_lines(self, lines: DataFrame) -> None:
        """Write a single string column to text files as this run's commit."""
        self.commit(lambda folder: lines.write.text(folder.path))

    def read(
        self,
        commit_paths: Sequence[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the commits at the given paths, or all commits by default."""
        paths = commit_paths or self.commits().values()
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        reader = self._workspace.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def of_this_run(self) -> DataFrame:
        """Read the rows committed by this run."""
        return self.read([self.commits()[self._workspace.run_id]])

    def before_this_run(self, parts: Container[int] | None = None) -> DataFrame | None:
        """Read the snapshot preceding this run, which is stable across reruns. Return None if there is none."""
        prior_paths = [path for _, _, path in self.folders(parts, with_this_run=False)]
        return self.read(prior_paths) if prior_paths else None

    def parts_of(self, df: DataFrame) -> set[int] | None:
        """Return the distinct partition values of ``df``, or None if the table is unpartitioned."""
        return (
            None
            if self._part is None
            else {part for (part,) in df.select(self._part).distinct().collect()}
        )

    def folders(
        self, parts: Container[int] | None, with_this_run: bool = True
    ) -> list[tuple[str, int, str]]:
        """List (run id, partition, path) per data directory, oldest first. Unpartitioned tables use partition 0."""
        current_run_id = self._workspace.run_id
        commits = list(
            takewhile(
                lambda commit: with_this_run or commit[0] != current_run_id,
                self.commits().items(),
            )
        )
        if not (commits and self._part_folders(commits[0][1])):
            return [(run_id, 0, path) for run_id, path in commits]
        partition_dirs = (
            (run_id, *entry)
            for run_id, path in commits
            for entry in self._part_folders(path).items()
        )
        return [
            (run_id, part, path)
            for run_id, part, path in partition_dirs
            if parts is None or part in parts
        ]

    def _part_folders(self, commit_path: str) -> dict[int, str]:
        matches = map(
            _PARTITION_DIR_PATTERN.fullmatch,
            Folder(self._workspace.spark, commit_path).names(),
        )
        return {
            int(match["number"]): f"{commit_path}/{match.string}"
            for match in matches
            if match
        }

    def _commit_names(self) -> list[re.Match]:
        return [
            match
            for name in self._folder.names()
            if (match := _COMMIT_DIR_PATTERN.fullmatch(name))
        ]


class KeyedTable:
    """A merge-on-read table with one current row per non-null key.

    A commit contains only changed rows, so write cost scales with the size of the change rather
    than the table. Reads return each key's row from the latest commit that contains it.
    """

    def __init__(
        self, workspace: Workspace, name: str, keys: Sequence[str], part: Column | None
    ):
        self._keys = list(keys)
        self._changes = workspace.table(name, part)
        self._rewrites = workspace.for_run(_COMPACTION_PREFIX + workspace.run_id).table(
            name, part
        )

    def run_ids(self) -> list[str]:
        """Return the ids of the runs that have committed to the table, oldest first."""
        return list(self._changes.commits())

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._changes.commits())

    def is_committed(self) -> bool:
        """Return whether this run has already committed to the table."""
        return self._changes.is_committed()

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists."""
        self._changes.seed(df)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace rows by key and return the committed rows."""
        committed_df = self._changes.append(df)
        if parts_to_compact := {
            part
            for part, paths in self._live_folders().items()
            if len(paths) > MAX_LIVE_COMMITS
        }:
            self.compact(parts_to_compact)
        return committed_df

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``merge_fn`` to the union of ``df`` and the existing rows for its keys, then upsert the result.

        Both ``df`` and the output of ``merge_fn`` must have one row per key.
        """
        if self.exists():
            df = merge_fn(df.unionByName(self.read(keys_of=df)))
        self.upsert(df)

    def read(
        self,
        keys_of: DataFrame | None = None,
        parts: Container[int] | None = None,
        with_this_run: bool = True,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``keys_of`` or the partitions in ``parts``."""
        live_dirs = self._live_folders(
            parts if keys_of is None else self._changes.parts_of(keys_of), with_this_run
        )
        if not live_dirs:
            return self._changes.read(
                list(self._changes.commits().values())[-1:]
            ).limit(0)
        df = self._changes.read(
            [path for paths in live_dirs.values() for path in paths]
        )
        columns = df.columns
        df = df.selectExpr("*", *_FILE_METADATA_EXPRS)
        if keys_of is not None:
            df = df.join(keys_of.select(self._keys).distinct(), self._keys, "left_semi")
        if any(len(paths) > 1 for paths in live_dirs.values()):
            # Repartition first: keys have few versions, so a pre-shuffle sort saves little and would make each
            # scan task buffer all the rows of its highly compressed files.
            df = latest_per_group(
                df.repartition(*self._keys), self._keys, ["_commit", "_writer"]
            )
        return df.select(columns)

    def replace_parts(self, df: DataFrame) -> None:
        """Logically overwrite the partitions present in ``df``. Readers skip earlier commits for these partitions."""
        self._rewrites.append(df)

    def compact(self, parts: Container[int] | None = None) -> None:
        """Rewrite the current rows of the given partitions (all by default) as a single commit."""
        self.replace_parts(self.read(parts=parts))

    def _live_folders(
        self, parts: Container[int] | None = None, with_this_run: bool = True
    ) -> dict[int, list[str]]:
        """Map each partition to the paths of its latest rewrite and all subsequent commits."""
        live_dirs: dict[int, list[str]] = {}
        for run_id, part, path in self._changes.folders(parts, with_this_run):
            live_dirs[part] = (
                [path]
                if run_id.startswith(_COMPACTION_PREFIX)
                else [*live_dirs.get(part, ()), path]
            )
        return live_dirs
