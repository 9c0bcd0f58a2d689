"""Helpers to write test tables, read them back as plain rows, and compare results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.queries import sql_statements
from ledgersieve.sources.tables import SCHEMAS
from tests.brute_force.all_models import MODELS


def add_rows(data_dir, name, rows):
    """Append rows to a table as a new Parquet file and return its path. Missing columns are null."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, path)
    return path


def write_tables(data_dir, **tables):
    """Write all tables, empty where no rows are given."""
    for name in SCHEMAS:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


class _LazyTables:
    def __init__(self, data_dir):
        self._data_dir = data_dir

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self._data_dir}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows


@cache
def plain_tables(data_dir):
    """Return an object whose attributes are the tables in ``data_dir``, each lazily loaded as a list of rows."""
    return _LazyTables(data_dir)


def expected_rows(name, data_dir):
    """Compute a query's expected rows with its brute-force model, falling back to its SQL statement in DuckDB."""
    if name in MODELS:
        return list(MODELS[name](plain_tables(data_dir)))
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql_statements()[name]).fetchall()


def collect_rows(df: DataFrame):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows in any order. Duplicates count, and floats are compared exactly."""

    def to_multiset(rows):
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:4]}\n{len(missing)} lacking: {missing[:4]}"


def get_workspace_args(workspace):
    """Return the keyword arguments that make an entry point use this workspace and its run ID."""
    return {"workspace": workspace.folder.path, "run_id": workspace.run_id}


def to_local_path(uri):
    return Path(unquote(urlparse(uri).path))


def read_stored_texts(workspace, name, with_times=False):
    """Return the text of every file under a workspace folder, keyed by relative path."""
    folder = to_local_path((workspace.folder / name).uri)
    files = {
        str(path.relative_to(folder)): path
        for path in folder.rglob("*")
        if path.is_file()
    }
    texts = {key: path.read_bytes().decode() for key, path in files.items()}
    return (
        {key: (text, files[key].stat().st_mtime_ns) for key, text in texts.items()}
        if with_times
        else texts
    )


def read_stored_lines(workspace, name):
    return [
        line
        for (line,) in collect_rows(
            workspace.spark.read.text((workspace.folder / name).path).select("value")
        )
    ]


@contextmanager
def session_settings(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counted_rows(spark):
    """Yield a counter of the rows ``read`` and ``shuffled`` by the block's Spark jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = Counter()
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        counts.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
