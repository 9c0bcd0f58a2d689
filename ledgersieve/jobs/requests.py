"""Jobs for extracts that arrive as JSON requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    isnull,
    lit,
    size,
    when,
)

from ledgersieve.functions.text import null_string
from ledgersieve.functions.times import format_compact_timestamp
from ledgersieve.jobs.notifications import write_activity_events
from ledgersieve.operators.increments import filter_new_rows
from ledgersieve.operators.matching import resolve_requests
from ledgersieve.operators.runs import (
    clean_chunks,
    validate_runs,
    get_processed_runs,
    format_tsv_lines,
    join_content,
    with_feed_config,
)
from ledgersieve.operators.staging import stage
from ledgersieve.operators.validation import (
    STATUS_OK,
    STATUS_REJECTED,
    UNUSABLE_SETTING_RESPONSE,
)
from ledgersieve.plans.feeds import Configuration
from ledgersieve.plans.fixed_rulesets import GL_UPLOAD
from ledgersieve.plans.rulebook import Rulebook
from ledgersieve.sinks.out_folders import OutputFolders
from ledgersieve.sinks.run_log import RunLog
from ledgersieve.sinks.text_files import write_text_files
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.payloads import (
    ENVELOPE_FIELDS,
    parse_requests,
    read_payload_chunks,
)

GL_FILE_TYPE = "GLBALS"

_UPLOAD_RULESET_ID = 0

_REJECTION_MESSAGES = {
    "unknown_code": "The tool or the file type is unknown.",
    "no_settings": "No single setting applies.",
    "bad_config": UNUSABLE_SETTING_RESPONSE,
}


class RequestBatch:
    """Processing steps shared by all request jobs. ``requests`` has the ``api_requests`` schema.

    Request bodies are parsed once into a staging table, from which each step reads only the columns it needs.
    Requests that already have a verdict in ``skip`` are excluded.
    """

    def __init__(
        self, requests: DataFrame, workspace: Workspace, skip: DataFrame | None = None
    ):
        self.parsed = filter_new_rows(
            stage(parse_requests(requests)), "delivery_id", skip
        )
        self.workspace = workspace

    def judge(self, config: Configuration) -> DataFrame:
        """Validate every request and append the verdicts to the ``request_runs`` table.

        A request that cannot start a run has the outcome ``bad_request``, ``unknown_code`` or ``no_settings``.
        """
        envelopes = self.parsed.selectExpr(
            "delivery_id",
            "client_id",
            "delivered_at",
            *ENVELOPE_FIELDS,
            "fault AS body_fault",
        )
        file_stem = concat_ws(
            "_", "type", "sid", "cid", format_compact_timestamp(col("delivered_at"))
        )
        runs = resolve_requests(envelopes, config.settings, config.codes).withColumn(
            "file_name", concat(file_stem, lit(".txt"))
        )
        runs = runs.withColumn(
            "settings_id", expr("IF(body_fault IS NULL, settings_id, NULL)")
        )
        verdicts = validate_runs(
            with_feed_config(runs, config), self.read, config.rulebook
        ).selectExpr(
            f"* EXCEPT ({', '.join(ENVELOPE_FIELDS)}, match_level, verdict, body_fault, fault, outcome, status)",
            "body_fault AS fault",
            """CASE WHEN body_fault IS NOT NULL THEN 'bad_request'
                    WHEN verdict = 'unknown_code' THEN verdict
                    WHEN verdict != 'resolved' THEN 'no_settings'
                    ELSE outcome END AS outcome""",
            f"IF(outcome = 'processed', {STATUS_OK}, {STATUS_REJECTED}) AS status",
        )
        return self.workspace.table("request_runs").append(verdicts)

    def publish(
        self, verdicts: DataFrame, rulebook: Rulebook, keep: bool = False
    ) -> DataFrame:
        """Write the processed payloads to the output folders; see ``OutputFolders.publish``."""
        return OutputFolders(self.workspace).publish(
            verdicts, self.read, rulebook, keep
        )

    def quarantine(self, verdicts: DataFrame) -> None:
        """Append rejected requests to ``refused_requests`` with their content and rejection reason."""
        default_messages = (
            when(col("outcome") == outcome, message)
            for outcome, message in _REJECTION_MESSAGES.items()
        )
        rejected = verdicts.where("outcome != 'processed'").select(
            "delivery_id",
            "outcome",
            coalesce("response", "fault", *default_messages).alias("reason"),
        )
        quarantined = join_content(rejected, self.parsed.drop("fault"))
        self.workspace.table("refused_requests").append(
            quarantined.withColumnRenamed("delivery_id", "request_id")
        )

    def read(self, runs: DataFrame, spread: bool) -> DataFrame:
        """Read each run's payload in chunks."""
        payloads = join_content(
            runs, self.parsed.select("delivery_id", "header", "lists")
        )
        return read_payload_chunks(payloads.withColumn("fault", null_string()), spread)


def process_requests(
    batch: RequestBatch,
    config: Configuration,
    clients: DataFrame,
    history: DataFrame | None = None,
) -> DataFrame:
    """Process a request batch, quarantine rejected requests and write the log and activity events. Returns the verdicts."""
    verdicts = batch.judge(config)
    batch.quarantine(verdicts)
    batch.publish(verdicts, config.rulebook)
    log_entries = RunLog(batch.workspace, history).append(
        verdicts.where("settings_id IS NOT NULL"), "API", "API"
    )
    write_activity_events(log_entries, clients, config.codes, batch.workspace)
    return verdicts


def upload_general_ledger(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate and clean general-ledger payloads using a fixed ruleset, without settings or column mapping.

    Valid payloads are written to ``<workspace>/uploads/<client_id>/`` and rejected ones are quarantined.
    Returns the cleaned chunks.
    """
    # Only bodies with the literal file type or a Unicode escape can match, so avoid shuffling and parsing the rest.
    batch = RequestBatch(
        requests.where(
            col("body").contains(GL_FILE_TYPE) | col("body").contains("\\u00")
        ),
        workspace,
    )
    rulebook = Rulebook.of(workspace.spark, {_UPLOAD_RULESET_ID: GL_UPLOAD})
    missing_columns = array_except(lit(GL_UPLOAD.named_columns), "header")
    is_complete = isnull("fault") & (size(missing_columns) == 0)
    runs = batch.parsed.where(col("type") == GL_FILE_TYPE).select(
        "delivery_id",
        "client_id",
        "delivered_at",
        expr("0L AS settings_id"),
        expr("0L AS tool_id"),
        format_string(
            "GL_clean_file%s_%d.txt",
            format_compact_timestamp(col("delivered_at")),
            "delivery_id",
        ).alias("file_name"),
        when(is_complete, _UPLOAD_RULESET_ID).cast("bigint").alias("ruleset_id"),
        expr("header AS source_columns"),
        expr("header AS dest_columns"),
        coalesce(
            "fault", concat(lit("Missing columns: "), array_join(missing_columns, ", "))
        ).alias("shortfall"),
    )
    verdicts = stage(validate_runs(runs, batch.read, rulebook))
    batch.quarantine(
        verdicts.withColumn("fault", col("shortfall")).replace(
            "bad_config", "bad_request", "outcome"
        )
    )

    chunks = stage(
        clean_chunks(get_processed_runs(verdicts, rulebook), batch.read, rulebook)
    )
    lines = format_tsv_lines(chunks).withColumn(
        "path", concat_ws("/", "client_id", "file_name")
    )
    write_text_files(lines, workspace.folder / "uploads")
    return chunks
