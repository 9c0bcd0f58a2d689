"""Load deliveries of any schema into raw tables with one row per cell, all values as strings."""

from pyspark.sql import DataFrame

from ledgersieve.operators.chunks import explode_cells, explode_records
from ledgersieve.operators.matching import with_first_matching_setting
from ledgersieve.operators.skew import lookup_join
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.delimited import read_chunks
from ledgersieve.sources.payloads import parse_requests, read_payload_chunks


def load_files(
    files: DataFrame, settings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Parse each file using its own header and separator, and return its cells.

    The records are stored in ``raw_file_records``. Unreadable files produce no cells and are
    quarantined in ``unreadable_files`` with the failure reason.
    """
    deliveries = with_first_matching_setting(files, settings).selectExpr(
        "file_id AS delivery_id",
        "client_id",
        "tool_id",
        "file_name",
        "separator",
        "file_text",
    )
    chunks = read_chunks(deliveries).withColumnRenamed("delivery_id", "file_id")
    chunks = workspace.table("raw_file_records").append(chunks)
    parse_errors = chunks.where("fault IS NOT NULL").selectExpr(
        "file_id", "fault AS reason"
    )
    workspace.table("unreadable_files").append(
        lookup_join(files, parse_errors, ["file_id"], spread_by="file_id")
    )
    records = explode_records(
        chunks.where("chunk_no IS NOT NULL"), ["file_id", "header"]
    )
    return explode_cells(records, ["file_id", "record_no"], "header")


def load_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse each request once, and return the cells of its payload.

    The payloads are stored in ``raw_payloads``. Malformed bodies produce no cells and are
    quarantined in ``malformed_requests`` with the failure reason.
    """
    parsed = workspace.table("raw_payloads").append(parse_requests(requests))
    workspace.table("malformed_requests").append(
        parsed.where("fault IS NOT NULL").selectExpr(
            "delivery_id AS request_id",
            "client_id",
            "delivered_at AS received_at",
            "faulty_body AS body",
            "fault AS reason",
        )
    )
    chunks = read_payload_chunks(
        parsed.where("fault IS NULL").select("delivery_id", "header", "lists")
    )
    return explode_payload_cells(chunks, "header")


def explode_payload_cells(chunks: DataFrame, header_column: str) -> DataFrame:
    """Explode payload chunks into one row per ``request_id``, ``row_no`` and ``column_name``."""
    records = explode_records(
        chunks.where("chunk_no IS NOT NULL"), ["delivery_id", header_column]
    )
    cells = explode_cells(records, ["delivery_id", "record_no"], header_column)
    return cells.selectExpr(
        "delivery_id AS request_id", "record_no AS row_no", "column_name", "cell"
    )
