"""Queries for extracts delivered as JSON API requests."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import raw
from ledgersieve.jobs.requests import (
    RequestBatch,
    process_requests,
    upload_general_ledger,
)
from ledgersieve.operators.matching import resolve_requests
from ledgersieve.operators.runs import format_tsv_lines
from ledgersieve.operators.staging import stage
from ledgersieve.plans.feeds import Configuration
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.payloads import ENVELOPE_FIELDS, parse_requests
from ledgersieve.sources.tables import read_table, read_tables


def _load_requests(
    spark: SparkSession, data_dir: str, workspace: str | None, run_id: str | None
) -> RequestBatch:
    return RequestBatch(
        read_table(spark, data_dir, "api_requests"), Workspace(spark, workspace, run_id)
    )


def process_api_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Resolve each request's setting, then map, validate, clean, publish and log it. Return one result per request."""
    tables = CurrentTables(spark, data_dir, workspace)
    batch = _load_requests(spark, data_dir, workspace, run_id)
    return process_requests(
        batch, Configuration.of(tables), tables["erp_clients"], tables.history()
    ).selectExpr(
        "delivery_id AS request_id",
        "outcome",
        "status",
        "response",
        "IF(outcome = 'processed', file_name, NULL) AS output_name",
        "rows_written",
    )


def deliver_api_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Publish the cleaned payloads as TSV files with generated names, and return their lines."""
    config = Configuration.of(CurrentTables(spark, data_dir, workspace))
    batch = _load_requests(spark, data_dir, workspace, run_id)
    return format_tsv_lines(
        batch.publish(batch.judge(config), config.rulebook, keep=True)
    ).selectExpr(
        "client_id",
        "tool_id",
        "file_name AS output_name",
        "line_no",
        "delivery_id AS request_id",
        "line",
    )


def upload_gl_json(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Validate and clean direct uploads of general ledger balances, and return the cells of accepted uploads."""
    chunks = upload_general_ledger(
        read_table(spark, data_dir, "api_requests"), Workspace(spark, workspace, run_id)
    )
    return raw.explode_payload_cells(chunks, "result_columns")


def scan_json_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Parse column-oriented payloads into string cells, and quarantine malformed request bodies."""
    return raw.load_requests(
        read_table(spark, data_dir, "api_requests"), Workspace(spark, workspace, run_id)
    )


def resolve_api_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the short codes of each well-formed request and find its most specific setting."""
    requests, settings, codes = read_tables(
        spark, data_dir, "api_requests", "extract_settings", "master_codes"
    )
    envelopes = stage(
        parse_requests(requests)
        .where("fault IS NULL")
        .select("delivery_id", "client_id", *ENVELOPE_FIELDS)
    )
    return resolve_requests(envelopes, settings, codes).selectExpr(
        "delivery_id AS request_id",
        "tool_id",
        "dest_file_id",
        "match_level",
        "verdict",
        "settings_id",
    )
