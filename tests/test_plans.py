"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from ledgersieve.cli import ENTRY_POINTS
from ledgersieve.jobs.inbox import Inbox
from ledgersieve.operators.matching import match_files
from ledgersieve.operators.runs import (
    clean_chunks,
    get_processed_runs,
    with_feed_config,
)
from ledgersieve.plans.feeds import Configuration
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.tables import read_tables
from tests.support import session_settings


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "file_status",
        "discover_files",
        "dashboard_counts",
        "search_clients",
        "frequent_values",
        "mapping_coverage",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, name, sample_dir, capsys):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        get_query_plan(ENTRY_POINTS[name](spark, sample_dir), capsys),
    )


def test_all_rulesets_are_checked_in_one_scan(spark, sample_dir, capsys):
    assert (
        get_query_plan(ENTRY_POINTS["file_status"](spark, sample_dir), capsys).count(
            "ledger_rows.parquet"
        )
        == 1
    )


def test_file_matching_prunes_text_column(spark, sample_dir, capsys):
    plan = get_query_plan(
        match_files(*read_tables(spark, sample_dir, "inbox_files", "extract_settings")),
        capsys,
    )
    assert "file_text" not in plan and "EqualTo(is_regular,true)" in plan


@pytest.mark.parametrize(
    "name",
    ["clean_descriptions", "normalize_accounts", "convert_amounts", "parse_file_names"],
)
def test_row_level_reports_skip_shuffle_with_enough_input_splits(
    spark, name, sample_dir, capsys
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        plan = get_query_plan(ENTRY_POINTS[name](spark, sample_dir), capsys)
    assert "Exchange" not in plan and "costcenter" not in plan


@pytest.fixture
def sample_inbox(spark, sample_dir, workspace):
    tables = CurrentTables(spark, sample_dir, None)
    return Inbox(tables["inbox_files"], Configuration.of(tables), workspace)


def get_operators_after_text_scan(df, capsys):
    """Return the names of the operators downstream of the file_text scan, in execution order."""
    plan = get_query_plan(df, capsys)
    scan_id = re.search(r"\((\d+)\) Scan parquet\s+Output.*file_text", plan)[1]
    tree_lines = plan[: plan.index(f"({scan_id})")].splitlines()[1:]
    depth, operators = len(plan), []
    for match in (re.search(r"[A-Za-z]+", line) for line in reversed(tree_lines)):
        if match.start() < depth:
            depth = match.start()
            operators.append(match[0])
    return operators


def test_single_setting_run_pushes_filter_down_to_text_scan(
    spark, sample_inbox, capsys
):
    setting = sample_inbox.config.settings.first()
    inbox = sample_inbox.for_setting(setting.settings_id)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(inbox.verdicts(inbox.runs()), capsys)
    assert re.search(
        rf"EqualTo\(client_id,{setting.client_id}\).*\nReadSchema.*file_text", plan
    )


def test_small_retry_filters_file_text_before_shuffle(sample_inbox, capsys):
    runs_df = with_feed_config(
        sample_inbox.runs().where("delivery_id % 100 = 0"), sample_inbox.config
    )
    operators = get_operators_after_text_scan(sample_inbox.read(runs_df, True), capsys)
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_full_run_shuffles_file_text_three_times(spark, sample_inbox, capsys):
    rulebook = sample_inbox.config.rulebook
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validation_df = sample_inbox.read(
            with_feed_config(sample_inbox.runs(), sample_inbox.config), True
        )
        processed_runs_df = get_processed_runs(
            sample_inbox.judge(sample_inbox.runs()), rulebook
        )
        output_df = clean_chunks(processed_runs_df, sample_inbox.read, rulebook)
        assert [
            get_operators_after_text_scan(df, capsys).count("Exchange")
            for df in (validation_df, output_df)
        ] == [2, 1]
