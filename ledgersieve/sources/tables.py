"""Input table schemas and their batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

LEDGER_COLUMNS = (
    "companycode",
    "account",
    "profitcenter",
    "businessarea",
    "tradingpartner",
    "costcenter",
    "ledger",
    "accountdescription",
    "fiscalyear",
    "period",
    "ccy1",
    "ccy1amt",
    "ccy2",
    "ccy2amt",
    "ccy3",
    "ccy3amt",
)
FX_COLUMNS = (
    "ratedate",
    "fromcurrency",
    "tocurrency",
    "exchangerate",
    "typeid",
    "customtext",
)

_DETAILS_TYPE = "array<struct<column_name string, column_type string, column_length int, required int, rules string>>"

SCHEMAS = {
    "inbox_files": """
        file_id bigint, client_id bigint, tool_id bigint, file_name string, is_regular boolean,
        modified_at timestamp_ntz, file_text string""",
    "api_requests": "request_id bigint, client_id bigint, received_at timestamp_ntz, body string",
    "ledger_rows": f"""
        row_id bigint, source_file string, client_id bigint, dest_file_id bigint, ruleset_id bigint,
        received_at timestamp_ntz, {", ".join(f"{name} string" for name in LEDGER_COLUMNS)}""",
    "fx_rows": f"""
        row_id bigint, source_file string, client_id bigint, ruleset_id bigint,
        received_at timestamp_ntz, {", ".join(f"{name} string" for name in FX_COLUMNS)}""",
    "run_log": """
        etl_id bigint, p_timestamp string, exec_method string, exec_type string, client_id bigint,
        dest_file_id bigint, tool_id bigint, settings_id bigint, rec_file_name string,
        rec_file_checksum string, trans_file_name string, trans_file_checksum string, status int,
        response string, user_id bigint, entry_date timestamp_ntz""",
    "extract_settings": """
        settings_id bigint, client_id bigint, erp_id bigint, tool_id bigint, dest_file_id bigint,
        ruleset_id bigint, data_format string, column_delimiter string, file_name_start string,
        file_name_format string, entry_date timestamp_ntz""",
    "column_mappings": """
        detail_id bigint, settings_id bigint, source_column string, dest_column string, ordinal int,
        entry_date timestamp_ntz""",
    "rulesets": f"""
        ruleset_id bigint, ruleset_name string, tool_id bigint, dest_file_id bigint, uniq_flds string,
        details {_DETAILS_TYPE}, entry_date timestamp_ntz""",
    "master_codes": """
        code_id bigint, kind string, code_name string, short_code string, description string,
        tool_id bigint, rule_regexp string""",
    "erp_clients": """
        client_id bigint, client_name string, client_short string, client_email string,
        erp_ids array<bigint>, tool_ids array<bigint>, entry_date timestamp_ntz""",
    "run_schedules": """
        scheduler_id bigint, client_id bigint, erp_id bigint, tool_id bigint, dest_file_id bigint,
        date_from timestamp_ntz, file_name_start string, active string, entry_date date""",
    "config_edits": f"""
        edit_id bigint, edited_at timestamp_ntz, edit_type string, client_id bigint, ruleset_id bigint,
        scheduler_id bigint, erp_id bigint, tool_id bigint, dest_file_id bigint, new_name string,
        client_short string, erp_ids array<bigint>, tool_ids array<bigint>, uniq_flds string,
        details {_DETAILS_TYPE}, file_name_start string, data_format string, column_delimiter string,
        source_cols array<string>, dest_cols array<string>""",
}

BYTES_PER_CORE_AND_BATCH = 512 * 1024 * 1024

# By default, the file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from the same data directory."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    # The file source requires a directory or a glob. This glob also matches a single file.
    return read_file_stream(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, **options: bool
) -> DataFrame:
    """Stream Parquet files with the given table's schema, splitting any backlog into batches sized to the cluster."""
    max_batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, **_MAX_FILE_AGE_OPTIONS, **options
    ).parquet(path)
