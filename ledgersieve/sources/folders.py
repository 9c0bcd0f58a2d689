"""Read inbox folders, laid out as ``<root>/<client_id>/<tool_id>/<file name>``, as inbox rows.

Spark's file listing skips empty files and names that start with a dot or an underscore, but these are
deliveries that must be validated too. Executor tasks therefore list the folders, one level at a time.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    isnotnull,
    split,
    struct,
    substring_index,
    xxhash64,
)

from ledgersieve.filesystem import Folder, resolve_filesystem
from ledgersieve.functions.values import to_id
from ledgersieve.operators.staging import create_local_table, stage
from ledgersieve.session import get_shuffle_partitions

_ENTRY_SCHEMA = "path string, is_regular boolean, modified_ns bigint, size bigint"
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_regular": pa.bool_(),
        "modified_ns": pa.int64(),
        "size": pa.int64(),
    }
)


def read_inbox_folders(
    spark: SparkSession, root: str, known: DataFrame | None = None
) -> DataFrame:
    """Return the current entries of the inbox folders with the ``inbox_files`` table schema.

    A delivery is identified by its path, modification time and size, so a file redelivered under the same
    name gets a new ``file_id``. Deliveries whose id is in ``known`` are excluded. Contents are read lazily,
    byte for byte, and are null if the file has been deleted or modified since it was listed.
    """
    root_uri = Folder(spark, root).uri

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = filesystem.get_file_info(
                fs.FileSelector(base_path + folder, allow_not_found=bool(folder))
            )
            rows = [
                (
                    f"{folder}/{entry.base_name}",
                    entry.is_file,
                    *_get_file_version(entry),
                )
                for entry in entries
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_ARROW_TYPE))

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield pa.array(
                [_read_if_unchanged(filesystem, base_path, entry)], pa.binary()
            )

    entries_df = create_local_table(
        spark, [{"path": "", "is_regular": False}], _ENTRY_SCHEMA
    )
    for level in ("client_id", "tool_id", "file_name"):
        entries_df = entries_df.where("NOT is_regular").mapInArrow(
            list_entries, _ENTRY_SCHEMA
        )
        if level != "file_name":
            entries_df = entries_df.where(
                isnotnull(to_id(substring_index("path", "/", -1)))
            )
        entries_df = entries_df.repartition(get_shuffle_partitions(spark), "path")

    entry = struct(*entries_df.columns)
    path_segments = split("path", "/")
    files_df = entries_df.withColumn("file_id", xxhash64(entry))
    files_df = stage(
        files_df
        if known is None
        else files_df.join(known.select("file_id"), "file_id", "left_anti")
    )
    return files_df.repartition(get_shuffle_partitions(spark), "file_id").select(
        "file_id",
        to_id(path_segments[1]).alias("client_id"),
        to_id(path_segments[2]).alias("tool_id"),
        path_segments[3].alias("file_name"),
        "is_regular",
        expr(
            "timestampadd(MICROSECOND, modified_ns div 1000, TIMESTAMP_NTZ '1970-01-01') AS modified_at"
        ),
        arrow_udf(read_contents, "binary")(entry).cast("string").alias("file_text"),
    )


def _get_file_version(file_info: fs.FileInfo) -> tuple[int, int]:
    return file_info.mtime_ns or 0, file_info.size or 0


def _read_if_unchanged(
    filesystem: fs.FileSystem, base_path: str, entry: dict
) -> bytes | None:
    path = base_path + entry["path"]
    if not entry["is_regular"]:
        return None
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            content = stream.read()
    except (FileNotFoundError, PermissionError):
        return None
    return (
        content
        if _get_file_version(filesystem.get_file_info(path))
        == (entry["modified_ns"], entry["size"])
        else None
    )
