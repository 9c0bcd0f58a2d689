"""Read delimited files that may be too large for a single row, each with its own header.

Files are split into blocks at line breaks. A line break may fall inside a quoted field, which cannot be detected
from one block alone. The first pass computes each block's final quote state for both possible initial states.
Chaining these states aligns each split to a record boundary, and a second pass parses the blocks independently.
See ``delimited`` for the file format.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    is_valid_utf8,
    isnull,
    lag,
    last,
    lead,
    lit,
    octet_length,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from ledgersieve.filesystem import Folder, resolve_filesystem
from ledgersieve.operators.staging import (
    with_columns_evaluated_once,
    create_local_table,
    stage,
)
from ledgersieve.session import get_shuffle_partitions
from ledgersieve.sources import delimited

BLOCK_BYTES = 2 << 20

_LINE_END_PATTERN = re.compile(rb"[\r\n]")
_LOOKAHEAD_BYTES = 1 << 14


class LargeFiles(NamedTuple):
    """File metadata (``header``, ``fault``) and parsed records (``row_id``, ``cells``) per ``source_file``.

    Row ids increase within a file, and each falls within the byte range of its record's block.
    The records include the header row, whose id is the file's ``header_id``.
    """

    files: DataFrame
    records: DataFrame


def read_large_files(
    spark: SparkSession,
    path: str,
    separator: str = delimited.DEFAULT_SEPARATOR,
    block_bytes: int = BLOCK_BYTES,
) -> LargeFiles:
    """Read the delimited files at ``path``, which may be a file, a directory or a glob."""
    matched_files = [file._asdict() for file in Folder(spark, path).matching_files()]
    if not matched_files:
        raise FileNotFoundError(f"no file at {path}")
    files_df = create_local_table(
        spark, matched_files, "path string, uri string, size bigint"
    ).withColumnRenamed("path", "source_file")
    separator_col = lit(separator)
    text = col("text")
    blocks_df = _read_ranges(
        _compute_record_aligned_ranges(files_df, separator, block_bytes),
        lambda file, offset: offset,
    )

    # Prepend a newline so that a mid-file byte order mark is not stripped as a leading one.
    lines = when(
        is_valid_utf8(text),
        delimited.split_records(concat(lit("\n"), text), separator_col),
    )
    has_unclosed_quote = delimited.has_unclosed_quote(
        try_element_at("lines", lit(-1)), separator_col
    )
    parsed_df = with_columns_evaluated_once(blocks_df, lines=lines).select(
        "source_file",
        "start",
        when(isnull("lines"), delimited.NOT_UTF8_ERROR)
        .when(has_unclosed_quote, delimited.UNCLOSED_QUOTE_ERROR)
        .alias("fault"),
        "lines",
    )
    # A block has fewer records than bytes, so block offset + record index keeps row ids ordered within a file.
    records_df, summaries_df = _stage_and_summarize(
        parsed_df.select(
            "source_file",
            "start",
            "fault",
            posexplode_outer("lines").alias("place", "line"),
        ).select(
            "source_file",
            "fault",
            expr("start + place AS row_id"),
            delimited.split_cells(col("line"), separator_col).alias("cells"),
            expr("array_size(cells) AS width"),
            expr("IF(place = 0, line, NULL) AS first_line"),
        ),
        [file["path"] for file in matched_files],
    )
    header = delimited.split_fields(col("header_line"), separator_col)
    schema_error = when(isnull(header), delimited.NO_HEADER_ERROR).when(
        col("widest") > size(header), delimited.TOO_MANY_FIELDS_ERROR
    )
    file_metadata_df = files_df.join(summaries_df, "source_file", "left").select(
        "source_file",
        header.alias("header"),
        "header_id",
        coalesce("fault", schema_error).alias("fault"),
    )
    return LargeFiles(
        file_metadata_df,
        records_df.where("row_id IS NOT NULL").select("source_file", "row_id", "cells"),
    )


def _stage_and_summarize(
    records_df: DataFrame, paths: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the staged records and a per-file summary: ``header_id``, ``header_line``, ``fault`` and ``widest``.

    A single file is aggregated during the write. Multiple files need an extra scan, as observed metrics cannot be grouped.
    """
    block_start = "IF(first_line IS NULL, NULL, row_id)"
    agg_exprs = [
        expr(f"min({block_start}) AS header_id"),
        expr(f"min_by(first_line, {block_start}) AS header_line"),
        expr("max(fault) AS fault"),
        expr("max(width) AS widest"),
    ]
    if len(paths) > 1:
        staged_df = stage(records_df)
        return staged_df, staged_df.groupBy("source_file").agg(*agg_exprs)
    observation = Observation()
    staged_df = stage(
        records_df.observe(observation, *agg_exprs).select(
            "source_file", "row_id", "cells"
        )
    )
    schema = "source_file string, header_id bigint, header_line string, fault string, widest int"
    return staged_df, create_local_table(
        records_df.sparkSession, [{"source_file": paths[0]} | observation.get], schema
    )


def _compute_record_aligned_ranges(
    files_df: DataFrame, separator: str, block_bytes: int
) -> DataFrame:
    """Compute byte ranges of roughly ``block_bytes`` each, aligned to record boundaries."""
    blocks_df = files_df.selectExpr(
        "*", f"explode(sequence(0, size, {block_bytes})) AS start"
    )
    blocks_df = _read_ranges(
        blocks_df.withColumn("end", col("start") + block_bytes), _find_next_line_start
    )
    quote_prefixed_text = concat(lit('"'), "text")
    quote_states_df = blocks_df.where("end > start").select(
        *files_df.columns,
        "start",
        "end",
        delimited.ends_inside_quotes(col("text"), separator).alias("if_outside"),
        delimited.ends_inside_quotes(quote_prefixed_text, separator).alias("if_inside"),
        (
            octet_length(delimited.extract_first_record(quote_prefixed_text, separator))
            - 1
        ).alias("rest_of_record"),
    )

    # A block preserves the quote state, toggles it, or resets it to a fixed value. The state after a block is
    # therefore the last reset value, inverted once for each toggling block since that reset.
    file_window = Window.partitionBy("source_file").orderBy("start")
    last_reset_state = last(
        expr("IF(if_outside = if_inside, if_inside != is_flipped, NULL)"), True
    ).over(file_window)
    return (
        quote_states_df.withColumn(
            "is_flipped",
            expr("count_if(if_outside AND NOT if_inside)").over(file_window) % 2 == 1,
        )
        .withColumn(
            "ends_inside", coalesce(last_reset_state, lit(False)) != col("is_flipped")
        )
        .withColumn("starts_inside", lag("ends_inside").over(file_window))
        .withColumn("cut", expr("start + IF(starts_inside, rest_of_record, 0)"))
        .where("cut < end")
        .withColumn("end", coalesce(lead("cut").over(file_window), "size"))
        .selectExpr(*files_df.columns, "cut AS start", "end")
    )


def _read_ranges(
    ranges_df: DataFrame, align_offset: Callable[[pa.NativeFile, int], int]
) -> DataFrame:
    """Read each ``uri`` from ``start`` to ``end`` into ``text``, after adjusting both with ``align_offset``."""
    columns = ranges_df.columns

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_filesystem(row["uri"])
            with filesystem.open_input_file(path) as file:
                start, end = align_offset(file, row["start"]), align_offset(
                    file, row["end"]
                )
                content = file.read_at(end - start, start)
            yield pa.RecordBatch.from_pylist(
                [row | {"start": start, "end": end, "text": content}]
            )

    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(ranges_df.sparkSession), "uri", "start"
    )
    schema = ranges_df.selectExpr("*", "binary(NULL) AS text").schema
    return partitioned_df.mapInArrow(read_partition, schema).selectExpr(
        *columns, "string(text) AS text"
    )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, skipping a leading byte order mark."""
    if offset == 0:
        return (
            len(codecs.BOM_UTF8)
            if file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
            else 0
        )
    for position in range(offset - 1, file.size(), _LOOKAHEAD_BYTES):
        if line_end := _LINE_END_PATTERN.search(
            file.read_at(_LOOKAHEAD_BYTES, position)
        ):
            return position + line_end.end()
    return file.size()
