"""Write many named text files directly from executor tasks.

Downstream tools expect each result under a specific file name, which Spark's writers cannot set, and a
partitioned write commits its directories sequentially in a single thread. Here each task writes a hidden
temp file and renames it, so readers never see a partial file and task retries are idempotent.

Input rows have a ``path`` relative to a root directory, a ``line_no`` and a ``line``. Files are UTF-8.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_extract,
    rlike,
    sha2,
    substring,
    substring_index,
    url_encode,
    when,
    xxhash64,
)

from ledgersieve.filesystem import Folder, resolve_filesystem
from ledgersieve.operators.ordering import RangePartitioning
from ledgersieve.session import get_shuffle_partitions

_PATH_SEGMENT_PATTERN = r"^(?!\.\.?\z)[^/\x00]++\z"
# File name length limit on most file systems.
_MAX_NAME_BYTES = 255
_COPY_BUFFER_BYTES = 8 << 20


def safe_name(name: Column) -> Column:
    """Sanitize a name from the data into a single path segment, preventing path traversal.

    Valid path segments are unchanged. Other names are percent-encoded and suffixed with a hash to
    avoid collisions.
    """
    is_valid = rlike(name, lit(_PATH_SEGMENT_PATTERN)) & (
        octet_length(name) <= _MAX_NAME_BYTES
    )
    encoded = concat(
        substring(url_encode(name), 1, _MAX_NAME_BYTES - 65), lit("%"), sha2(name, 256)
    )
    return when(is_valid, name).otherwise(encoded)


def result_path(source_file: Column) -> Column:
    """Build a ``<folder>/<name>`` output path. The fixed depth prevents file/directory name conflicts."""
    folder = when(
        source_file.contains("/"),
        safe_name(regexp_extract(source_file, "(?s)^(.*)/", 1)),
    )
    return concat_ws(
        "/",
        coalesce(folder, lit("%")),
        safe_name(substring_index(source_file, "/", -1)),
    )


def write_consecutive_lines(lines: DataFrame, root: Folder) -> None:
    """Write files without a shuffle. Each file's lines must be contiguous and sorted within one partition."""
    root_uri = root.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for path, blocks in _group_text_by_path(batches):
            _publish(
                filesystem,
                _write_temp_file(
                    filesystem, posixpath.dirname(f"{base_path}/{path}"), blocks
                ),
                f"{base_path}/{path}",
            )
        yield from ()

    root.create()
    _execute_writes(lines.select("path", "line").mapInArrow(write_files, "path string"))


def write_text_files(
    lines: DataFrame, root: Folder, ranges: RangePartitioning | None = None
) -> None:
    """Write one file of any size per path, ordered by ``line_no`` with nulls first.

    Lines are range-partitioned, so a large file is written by many tasks. The first and last file of a partition
    may span adjacent partitions, so they are written as part files and then concatenated.
    Computing range boundaries takes an extra pass. For a single file, pass precomputed ``ranges`` to skip it.
    """
    root_uri = root.uri
    staging_dir = f".pieces-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        partition_id = TaskContext.get().partitionId()
        boundary_files: list[tuple[str, str]] = []
        for path, blocks in _group_text_by_path(batches):
            if len(boundary_files) == 2:
                completed_path, temp_path = boundary_files.pop()
                _publish(filesystem, temp_path, f"{base_path}/{completed_path}")
            boundary_files.append(
                (
                    path,
                    _write_temp_file(
                        filesystem, f"{base_path}/{staging_dir}/{partition_id}", blocks
                    ),
                )
            )
        for path, part_file in boundary_files:
            yield pa.record_batch(
                {"path": [path], "range_no": [partition_id], "piece": [part_file]}
            )

    def concat_part_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            temp_path = _write_temp_file(
                filesystem,
                f"{base_path}/{staging_dir}",
                _read_blocks(filesystem, file["pieces"]),
            )
            _publish(filesystem, temp_path, f"{base_path}/{file['path']}")
        yield from ()

    sort_keys = [xxhash64("path"), "path", "line_no"]
    if ranges:
        partitioned_df = lines.repartitionById(ranges.count, ranges.number)
    else:
        partitioned_df = lines.repartitionByRange(
            get_shuffle_partitions(lines.sparkSession), *sort_keys
        )
    part_files_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .select("path", "line")
        .mapInArrow(write_partition, "path string, range_no bigint, piece string")
        .repartition(get_shuffle_partitions(lines.sparkSession), "path")
        .groupBy("path")
        .agg(expr("sort_array(collect_list(struct(range_no, piece))).piece AS pieces"))
    )
    (root / staging_dir).create()
    try:
        _execute_writes(part_files_df.mapInArrow(concat_part_files, "path string"))
    finally:
        (root / staging_dir).remove()


def _execute_writes(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _group_text_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.Buffer]]]:
    """Group consecutive lines by path, yielding each path with its newline-terminated text blocks."""

    def iter_blocks() -> Iterator[tuple[str, pa.StringScalar]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            empty, newline = (
                pa.scalar(text, batch["line"].type) for text in ("", "\n")
            )
            terminated_lines = pc.binary_join_element_wise(
                batch["line"], empty, newline
            )
            grouped_lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], terminated_lines
            )
            yield from zip(
                runs.values.to_pylist(), pc.binary_join(grouped_lines, empty)
            )

    for path, path_blocks in groupby(iter_blocks(), key=itemgetter(0)):
        yield path, (text.as_buffer() for _, text in path_blocks)


def _read_blocks(filesystem: fs.FileSystem, paths: list[str]) -> Iterator[bytes]:
    for path in paths:
        with filesystem.open_input_stream(path, compression=None) as stream:
            while block := stream.read(_COPY_BUFFER_BYTES):
                yield block


def _write_temp_file(
    filesystem: fs.FileSystem, folder: str, blocks: Iterable[bytes | pa.Buffer]
) -> str:
    temp_path = f"{folder}/.pending-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    return temp_path


def _publish(filesystem: fs.FileSystem, temp_path: str, target_path: str) -> None:
    filesystem.create_dir(posixpath.dirname(target_path))
    filesystem.move(temp_path, target_path)
