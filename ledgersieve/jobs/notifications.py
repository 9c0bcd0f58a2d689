"""Activity events for other systems and run notices for clients. This module stores them but sends nothing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgersieve.functions.times import epoch_seconds, parse_compact_timestamp
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.validation import STATUS_OK, STATUS_REJECTED
from ledgersieve.plans.codes import broadcast_codes
from ledgersieve.sinks.workspace import Workspace

_EVENT_JSON_EXPR = """
    to_json(struct(
        'ETL Process' AS activity, exec_method, exec_type, settings_id, user_id, dest_file, dest_tool,
        client_short AS client_id, pid, p_timestamp, response AS message, rec_file_name, trans_file_name, status))"""


def activity_events(log: DataFrame, clients: DataFrame, codes: DataFrame) -> DataFrame:
    """Build one JSON event per log row, with short codes in place of ids and the start time as ``pid``."""
    return (
        lookup_join(
            log,
            clients.select("client_id", "client_short"),
            ["client_id"],
            "left",
            spread_by="etl_id",
        )
        .join(
            broadcast_codes(codes, "file_type", dest_file="short_code"),
            "dest_file_id",
            "left",
        )
        .join(broadcast_codes(codes, "tool", dest_tool="short_code"), "tool_id", "left")
        .withColumn("pid", epoch_seconds(parse_compact_timestamp("p_timestamp")))
        .selectExpr(
            "etl_id",
            "client_short",
            "dest_file",
            "dest_tool",
            "pid",
            f"{_EVENT_JSON_EXPR} AS event_json",
        )
    )


def write_activity_events(
    log: DataFrame, clients: DataFrame, codes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write the events as JSON lines under ``activity_events`` for a log collector, and return them."""
    events = activity_events(log, clients, codes)
    workspace.table("activity_events").append_lines(events.select("event_json"))
    return events


def build_failure_notices(log: DataFrame, clients: DataFrame) -> DataFrame:
    """Build one notice per known client and rejected file name.

    Each has the contact details, the error messages and whether a later run succeeded (``mended``).
    """
    failures_per_file = (
        log.where(col("status").isin(STATUS_OK, STATUS_REJECTED))
        .withColumn("rejected", col("status") == STATUS_REJECTED)
        .groupBy("client_id", "rec_file_name")
        .agg(
            expr("count_if(rejected) AS failures"),
            expr("max(entry_date) FILTER (WHERE rejected) AS last_failed_at"),
            expr(
                "sort_array(collect_set(response) FILTER (WHERE rejected)) AS messages"
            ),
            expr("max(entry_date) FILTER (WHERE NOT rejected) AS last_success_at"),
        )
        .where("failures > 0")
    )
    contacts = clients.select("client_id", "client_name", "client_email")
    return lookup_join(
        failures_per_file, contacts, ["client_id"], spread_by="rec_file_name"
    ).selectExpr(
        "client_id",
        "rec_file_name",
        "client_name",
        "client_email",
        "failures",
        "last_failed_at",
        "messages",
        "(last_success_at > last_failed_at) IS TRUE AS mended",
    )


def write_failure_notices(
    log: DataFrame, clients: DataFrame, workspace: Workspace
) -> DataFrame:
    """Append the notices to the ``failure_notices`` table for a downstream mailer, and return them."""
    return workspace.table("failure_notices").append(
        build_failure_notices(log, clients)
    )


def write_rejection_notices(
    log: DataFrame, clients: DataFrame, workspace: Workspace
) -> None:
    """Append one notice per rejected run to ``rejection_notices``. The email address is null for unknown clients."""
    contacts = clients.select("client_id", "client_name", "client_email")
    notices = lookup_join(
        log.where(col("status") == STATUS_REJECTED),
        contacts,
        ["client_id"],
        "left",
        spread_by="etl_id",
    )
    workspace.table("rejection_notices").append(
        notices.selectExpr(
            "etl_id",
            *contacts.columns,
            "rec_file_name",
            "coalesce(summary, response) AS message",
        )
    )
