"""Tests that inbox validation avoids unnecessary shuffles of matches, records, keys and mapping rows."""

import pytest

from ledgersieve.jobs.inbox import Inbox
from ledgersieve.operators.chunks import RECORDS_PER_CHUNK
from ledgersieve.plans.feeds import Configuration
from ledgersieve.sources.current import CurrentTables
from tests.feeds import CONFIGURATION
from tests.support import assert_same_rows, expected_rows, session_settings
from tests.test_large_tables import NO_BROADCAST_CONF, count_shuffled_rows_with_column
from tests.test_text_shuffles import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    write_tables_with_inbox_files,
)

UNIQUE_KEY_RULESETS = [{"ruleset_id": 1, "uniq_flds": "account,text", "details": []}]
SETTING = CONFIGURATION["extract_settings"][0]


@pytest.fixture
def inbox_of(spark, tmp_path, workspace):
    def make_inbox(texts, **overrides):
        tables = CurrentTables(
            spark,
            write_tables_with_inbox_files(
                tmp_path, texts, rulesets=UNIQUE_KEY_RULESETS, **overrides
            ),
            None,
        )
        return Inbox(tables["inbox_files"], Configuration.of(tables), workspace)

    return make_inbox


def get_delivery_outcomes(inbox):
    return inbox.verdicts(inbox.runs()).select("delivery_id", "outcome")


def make_accounts_text(account_numbers):
    return "Acct\n" + "\n".join(map(str, account_numbers))


def test_files_are_matched_once(inbox_of, capsys):
    inbox_of([(1, make_accounts_text([1]))]).runs().explain()
    assert "Join" not in capsys.readouterr().out


def test_only_long_file_records_are_shuffled(spark, inbox_of):
    inbox = inbox_of(enumerate(EDGE_CASE_TEXTS))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            count_shuffled_rows_with_column("records", get_delivery_outcomes(inbox))
            == 3
        )


def test_distinct_keys_in_short_file_are_not_shuffled(inbox_of):
    assert (
        count_shuffled_rows_with_column(
            "fault",
            get_delivery_outcomes(inbox_of([(1, make_accounts_text(range(400)))])),
        )
        < 10
    )


def test_duplicate_keys_are_detected_within_and_across_chunks(inbox_of, tmp_path):
    # Synthetic files whose keys are duplicated, null, swapped, or repeated across chunks or a long file.
    texts = [
        make_accounts_text([1, 2, 1]),
        make_accounts_text(["NA", "null"]),
        "Acct|Text\n1|\n|1",
        make_accounts_text([*range(RECORDS_PER_CHUNK), 0]),
        LONG_TEXT + LONG_TEXT.splitlines()[1],
    ]
    inbox = inbox_of(enumerate(texts + EDGE_CASE_TEXTS))
    columns = [
        "delivery_id",
        "settings_id",
        "outcome",
        "status",
        "response",
        "rows_written",
    ]
    expected = sorted(expected_rows("process_inbox_files", str(tmp_path / "data")))
    assert [row[2] for row in expected[:5]] == [
        "invalid",
        "invalid",
        "processed",
        "invalid",
        "invalid",
    ]
    assert_same_rows(inbox.verdicts(inbox.runs()).select(columns), expected)


def test_files_with_duplicate_ids_are_validated_together(inbox_of):
    inbox = inbox_of(
        [
            (1, make_accounts_text([7])),
            (1, make_accounts_text([7])),
            (2, None),
            (2, make_accounts_text([7])),
            (3, make_accounts_text([7])),
        ]
    )
    assert_same_rows(
        get_delivery_outcomes(inbox),
        [(1, "invalid"), (2, "invalid"), (2, "unreadable")] * 2 + [(3, "processed")],
    )


def test_settings_with_duplicate_ids_are_validated_together(inbox_of):
    assert_same_rows(
        get_delivery_outcomes(
            inbox_of([(1, make_accounts_text([7]))], extract_settings=[SETTING] * 2)
        ),
        [(1, "invalid")] * 2,
    )


def test_valid_mapping_shuffles_as_one_row_and_ambiguous_mappings_are_not_shuffled(
    spark, inbox_of
):
    columns_by_setting = {
        1: [f"to{n}" for n in range(100)],
        2: ["twice"] * 100,
        3: ["to", None],
        4: [],
        None: ["twice"] * 2,
    }
    mappings = [
        {
            "detail_id": n,
            "settings_id": settings_id,
            "ordinal": n,
            "dest_column": name,
            "source_column": "[BLANK]",
        }
        for settings_id, dest_columns in columns_by_setting.items()
        for n, name in enumerate(dest_columns and ["account", "text", *dest_columns])
    ]
    settings = [
        SETTING | {"settings_id": settings_id} for settings_id in columns_by_setting
    ]
    config = inbox_of([], extract_settings=settings, column_mappings=mappings).config
    for spark_conf in ({}, NO_BROADCAST_CONF):
        with session_settings(spark, spark_conf):
            assert_same_rows(
                config.usable_feeds(),
                [(1, 1, ["account", "text", *columns_by_setting[1]], [None] * 102)],
            )
    assert (
        count_shuffled_rows_with_column("settings_id", config.usable_feeds())
        == len(settings) + 1
    )
