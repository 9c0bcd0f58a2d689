"""Helpers that avoid recomputation: scratch tables, small local tables and once-per-row expressions."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, expr, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.filesystem import Folder

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` directory."""
    scope = _scratch_scope.get()
    return f"{scope.path if scope else _get_checkpoint_dir(spark)}/ledgersieve-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated directory and delete it on exit."""
    scratch_dir = Folder(spark, new_scratch_path(spark))
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize the rows as a shared Parquet scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also enables column pruning
    downstream and gives the planner an accurate size. Pass ``reader`` to read it in another session.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a fixed-size table. Raise ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_local_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating each expensive expression once per row.

    The optimizer inlines a projected expression into every filter and lambda that uses it. Generator
    output is never inlined, so the expressions are wrapped in a single-row generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    replaced_columns = ", ".join(name for name in rows.columns if name in columns)
    return rows.select(
        expr(f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"),
        inline(array(values)),
    )
