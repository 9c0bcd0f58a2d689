"""Tests that compare every exact-result query with its SQL statement or brute-force reference model."""

import pytest

from ledgersieve.cli import ENTRY_POINTS, FILE_COMMANDS
from ledgersieve.queries import sql_statements
from tests.brute_force.all_models import MODELS
from tests.support import assert_same_rows, expected_rows, session_settings

EXACT_MATCH_QUERIES = sorted({*MODELS, *sql_statements()})

# Simulate a cluster where no table is small enough to broadcast. Also use a time zone
# with DST gaps and lenient (non-ANSI) casts.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}

# All test variants run by default for these jobs. For the others, the extra variants need -m slow.
MAIN_JOBS = {
    "apply_rulesets",
    "deliver_clean_extracts",
    "etl_gl_balances",
    "file_status",
    "process_api_requests",
    "process_inbox_files",
    "refresh_dashboard",
    "stream_run_sessions",
    "upsert_current_balances",
}


def mark_slow_unless_main(names):
    return [
        pytest.param(name, marks=() if name in MAIN_JOBS else pytest.mark.slow)
        for name in names
    ]


def check(spark, name, data_dir):
    result_df = ENTRY_POINTS[name](spark, data_dir)
    expected = expected_rows(name, data_dir)
    assert expected, "the tables give this query nothing to find"
    assert_same_rows(
        result_df.drop("etl_id") if name == "stream_run_log" else result_df, expected
    )


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_on_edge_case_rows(spark, name, odd_dir):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", mark_slow_unless_main(EXACT_MATCH_QUERIES))
def test_on_sample_tables(spark, name, sample_dir):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", mark_slow_unless_main(EXACT_MATCH_QUERIES))
def test_without_broadcasts(spark, name, odd_dir):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", mark_slow_unless_main(sorted(ENTRY_POINTS.keys() - FILE_COMMANDS))
)
def test_on_empty_tables(spark, name, empty_dir):
    assert_same_rows(
        ENTRY_POINTS[name](spark, empty_dir),
        [(0,) * 5] if name == "dashboard_counts" else [],
    )
