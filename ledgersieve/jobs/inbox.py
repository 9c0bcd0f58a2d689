"""Inbox jobs: process delivered files with their matching settings, publish the output and log the runs.

Every job writes its results before it logs them, so a logged success is always on disk.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from ledgersieve.functions.times import timestamp_literal
from ledgersieve.jobs.notifications import (
    write_activity_events,
    write_rejection_notices,
)
from ledgersieve.operators.matching import FEED_IDS, get_due_schedules, match_files
from ledgersieve.operators.ordering import OrderedGroups, latest_per_group
from ledgersieve.operators.runs import (
    RESULT_KEYS,
    RUN_KEYS,
    validate_runs,
    read_distributed_chunks,
    join_content,
    with_feed_config,
)
from ledgersieve.operators.skew import lookup_join
from ledgersieve.operators.staging import stage
from ledgersieve.operators.validation import STATUS_OK
from ledgersieve.plans.feeds import Configuration
from ledgersieve.session import get_shuffle_partitions
from ledgersieve.sinks.out_folders import OutputFolders
from ledgersieve.sinks.run_log import RunLog
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.delimited import read_chunks


@dataclass(frozen=True)
class Inbox:
    """Processing steps shared by all inbox jobs. ``files`` has the ``inbox_files`` schema.

    ``history`` holds the run log entries that precede the workspace's own log.
    """

    files: DataFrame
    config: Configuration
    workspace: Workspace
    history: DataFrame | None = None

    def for_setting(self, settings_id: int) -> "Inbox":
        """Return a copy restricted to one setting, with its client and tool applied as scan filters."""
        settings = self.config.settings.where(col("settings_id") == settings_id)
        client_id, tool_id = settings.select("client_id", "tool_id").first() or (
            None,
            None,
        )
        files = self.files.where(
            (col("client_id") == client_id) & (col("tool_id") == tool_id)
        )
        return replace(
            self, files=files, config=replace(self.config, settings=settings)
        )

    def runs(
        self, files: DataFrame | None = None, settings: DataFrame | None = None
    ) -> DataFrame:
        """Return one run per file and matching setting. Defaults to all files and settings."""
        files = self.files if files is None else files
        settings = self.config.settings if settings is None else settings
        # Materialize the runs: later steps read them repeatedly, to count or sample before a join or sort.
        return stage(
            match_files(files, settings).withColumnsRenamed(
                {"file_id": "delivery_id", "modified_at": "delivered_at"}
            )
        )

    def verdicts(self, runs: DataFrame) -> DataFrame:
        """Read, map and validate the runs; see ``validate_runs``."""
        is_read_once = _is_unique_key(self.files, ["file_id"]) and _is_unique_key(
            runs, RUN_KEYS
        )
        return validate_runs(
            with_feed_config(runs, self.config),
            self.read,
            self.config.rulebook,
            is_read_once,
        )

    def judge(self, runs: DataFrame) -> DataFrame:
        """Validate the runs, append their verdicts to the ``file_runs`` table and return the verdicts."""
        return self.workspace.table("file_runs").append(self.verdicts(runs))

    def publish(self, verdicts: DataFrame, keep: bool = False) -> DataFrame:
        """Write the processed runs to the output folders; see ``OutputFolders.publish``."""
        return OutputFolders(self.workspace).publish(
            verdicts, self.read, self.config.rulebook, keep
        )

    def log(self, verdicts: DataFrame, exec_type: str) -> DataFrame:
        """Append the runs to the run log. An invalid setting never starts a run, so it is not logged."""
        return RunLog(self.workspace, self.history).append(
            verdicts.where("outcome != 'bad_config'"), "File", exec_type
        )

    def read(self, runs: DataFrame, spread: bool) -> DataFrame:
        """Read each run's file contents in chunks."""
        contents = self.files.selectExpr("file_id AS delivery_id", "file_text")
        return (
            read_distributed_chunks(runs, contents)
            if spread
            else read_chunks(join_content(runs, contents), spread=False)
        )


def _is_unique_key(df: DataFrame, columns: list[str]) -> bool:
    return df.groupBy(columns).count().where("count > 1").count() == 0


def process_files(
    inbox: Inbox, clients: DataFrame, settings_id: int | None = None
) -> DataFrame:
    """Process files for one or all settings, writing the log, activity events and rejection notices. Returns the verdicts."""
    inbox = inbox if settings_id is None else inbox.for_setting(settings_id)
    verdicts = inbox.judge(inbox.runs())
    inbox.publish(verdicts)
    log_entries = inbox.log(verdicts, "MANUAL")
    write_activity_events(log_entries, clients, inbox.config.codes, inbox.workspace)
    write_rejection_notices(log_entries, clients, inbox.workspace)
    return verdicts


def run_schedules(inbox: Inbox, schedules: DataFrame, as_of: datetime) -> DataFrame:
    """Run every due schedule on the files in the inbox at ``as_of``, and return a summary per schedule.

    To avoid duplicate work, a setting shared by several schedules is processed once and logged for each.
    """
    config = inbox.config
    feed_ids_match = " AND ".join(f"{name} = setting.{name}" for name in FEED_IDS)
    due_schedules = get_due_schedules(schedules, config.settings, as_of).selectExpr(
        "scheduler_id", "settings_id", f"{feed_ids_match} AS agrees"
    )
    usable_settings = config.usable_feeds().selectExpr(
        "settings_id", "true AS is_usable"
    )
    due_schedules = stage(
        lookup_join(
            due_schedules,
            usable_settings,
            ["settings_id"],
            "left",
            spread_by="scheduler_id",
        )
    )
    schedule_counts = (
        due_schedules.where("agrees AND is_usable")
        .groupBy("settings_id")
        .agg(count("*").alias("schedules"))
    )

    delivered_files = inbox.files.drop("file_text").where(
        col("modified_at") <= timestamp_literal(as_of)
    )
    latest_files = latest_per_group(
        delivered_files, RESULT_KEYS, ["modified_at", "file_id"]
    )
    verdicts = inbox.judge(
        inbox.runs(
            latest_files,
            config.settings.join(schedule_counts, "settings_id", "left_semi"),
        )
    )
    inbox.publish(verdicts)
    verdicts_per_schedule = (
        lookup_join(verdicts, schedule_counts, ["settings_id"], spread_by="delivery_id")
        .repartition(get_shuffle_partitions(inbox.workspace.spark), *RUN_KEYS)
        .withColumn("schedule_no", explode(sequence(lit(1), "schedules")))
    )
    inbox.log(verdicts_per_schedule, "SCHEDULER")

    setting_totals = verdicts.groupBy("settings_id").agg(
        expr("count_if(outcome = 'processed') AS files_processed"),
        expr("count_if(outcome != 'processed') AS files_failed"),
        expr("sum(rows_written) AS rows_written"),
    )
    return lookup_join(
        due_schedules, setting_totals, ["settings_id"], "left", spread_by="scheduler_id"
    ).selectExpr(
        "scheduler_id",
        "settings_id",
        """CASE WHEN NOT agrees THEN 'mismatch'
                WHEN is_usable IS NULL THEN 'bad_config'
                WHEN files_processed IS NULL THEN 'no_files'
                ELSE 'ran' END AS verdict""",
        *(
            f"IF(verdict = 'ran', {name}, 0) AS {name}"
            for name in ("files_processed", "files_failed", "rows_written")
        ),
    )


def process_pending_files(inbox: Inbox) -> DataFrame:
    """Process files with no successful run in the log: new files and those whose attempts all failed.

    Returns one row per file and matching setting, with its previous ``attempts``, the ``decision`` taken,
    and the ``outcome`` and ``rows_written`` of its new run.
    """
    log = RunLog(inbox.workspace, inbox.history).before_this_run()
    classified_runs = stage(_add_attempt_counts(inbox.runs(), log))
    verdicts = inbox.judge(
        classified_runs.where("decision != 'skipped'").drop("attempts", "decision")
    )
    inbox.publish(verdicts)
    inbox.log(verdicts, "MANUAL")
    results = verdicts.select(*RUN_KEYS, "outcome", "rows_written")
    return classified_runs.join(results, RUN_KEYS, "left").fillna({"rows_written": 0})


def _add_attempt_counts(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Add the ``attempts`` logged for each run's setting and file name since delivery, and its ``decision``.

    A range join would be quadratic for a file name that is delivered and processed daily. Instead,
    deliveries and log rows are unioned, ordered newest first, and counted with a running total.
    """
    deliveries = runs.selectExpr(
        "settings_id", "file_name", "delivered_at AS at", "struct(*) AS run"
    )
    attempts = log.groupBy(
        "settings_id", expr("rec_file_name AS file_name"), expr("entry_date AS at")
    ).agg(
        count("*").alias("logged"), expr(f"count_if(status = {STATUS_OK}) AS succeeded")
    )
    events = deliveries.unionByName(attempts, allowMissingColumns=True)
    age = timestamp_literal(datetime(1970, 1, 1)) - col("at")
    # A log row has a null delivery id, so it sorts before a delivery with the same timestamp and counts toward it.
    return (
        OrderedGroups(
            events.withColumn("age", age),
            ["settings_id", "file_name"],
            ["age", "run.delivery_id"],
        )
        .with_totals_before(attempts=col("logged"), successes=col("succeeded"))
        .where("run IS NOT NULL")
        .selectExpr(
            "run.*",
            "attempts",
            "CASE WHEN successes > 0 THEN 'skipped' WHEN attempts > 0 THEN 'retried' ELSE 'new' END AS decision",
        )
    )
