"""Tests for matching files to settings that are too large to broadcast.

The matches must stay the same, and each file name is shuffled once unless its folder has many settings.
"""

import pytest

from ledgersieve.operators import matching, skew
from ledgersieve.sources.tables import read_tables
from tests.feeds import CONFIGURATION, make_delivery
from tests.support import assert_same_rows, session_settings, write_tables
from tests.test_large_tables import NO_BROADCAST_CONF, count_shuffled_rows_with_column


def setting(settings_id, prefix):
    return CONFIGURATION["extract_settings"][0] | {
        "settings_id": settings_id,
        "file_name_start": prefix,
    }


@pytest.fixture
def match(spark, tmp_path):
    def run_matching(files, settings):
        data_dir = write_tables(tmp_path, inbox_files=files, extract_settings=settings)
        return matching.match_files(
            *read_tables(spark, data_dir, "inbox_files", "extract_settings")
        )

    with session_settings(spark, NO_BROADCAST_CONF):
        yield run_matching


def test_prefix_length_lookup_applies_only_to_folders_with_many_settings(match):
    settings = [setting(n, "G" * n) for n in range(1, 11)]
    settings += [setting(100 + n, "G" * n) | {"client_id": 2} for n in range(1, 101)]
    file_name = "G" * 10 + ".txt"
    files = [make_delivery(n, file_name, "") for n in range(50)]
    matches_df = match(
        [*files, make_delivery(50, file_name, "") | {"client_id": 2}], settings
    )
    assert (
        count_shuffled_rows_with_column("prefix", matches_df)
        <= 2 * len(settings) + len(files) + len(file_name) + 1
    )
    assert matches_df.count() == 51 * 10


@pytest.mark.parametrize("few", [2, 100])
def test_edge_case_names_and_prefixes_match_consistently_across_skew_strategies(
    match, monkeypatch, few
):
    monkeypatch.setattr(matching, "FEW_SETTINGS", few)
    monkeypatch.setattr(skew, "MIN_SHARE", 1)
    settings = [
        setting(*row)
        for row in [(1, ""), (2, "GL"), (2, "GL"), (3, None), (None, "é"), (4, "GL.t")]
    ]
    settings += [
        setting(5, "GL") | {"client_id": None},
        setting(6, "GL") | {"data_format": None},
    ]
    files = [
        make_delivery(*row, None)
        for row in [(1, "GL.txt"), (1, "GL.txt"), (2, None), (3, ""), (None, "éa.txt")]
    ]
    files += [
        make_delivery(4, ".txt", None),
        make_delivery(5, "GL.txt", None) | {"client_id": None},
    ]
    expected = [(1, 1), (1, 2), (1, 2)] * 2 + [(None, 1), (None, None), (4, 1)]
    assert_same_rows(match(files, settings).select("file_id", "settings_id"), expected)
