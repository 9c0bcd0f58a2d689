"""Tests that file text is shuffled once per read, and only long files are then repartitioned in chunks."""

import pytest

from ledgersieve.operators import skew
from ledgersieve.operators.runs import SHORT_TEXT_BYTES
from ledgersieve.queries import inbox
from ledgersieve.reports.layouts import COLUMNS_PER_LIST
from tests.feeds import CONFIGURATION, make_delivery
from tests.support import (
    assert_same_rows,
    counted_rows,
    expected_rows,
    session_settings,
    write_tables,
)
from tests.test_large_tables import NO_BROADCAST_CONF, count_shuffled_rows_with_column

# All files here are synthetic, and some are intentionally malformed. LONG_TEXT spans three chunks.
LONG_TEXT = "Acct|Text\n" + "".join(
    f"{n}|{'x' * (SHORT_TEXT_BYTES // 1000)}\n" for n in range(1200)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    "Acct|Text",
    "Text|Acct\nNA|1\na",
    'Acct\n"1',
    "Acct\n1|2",
    "Other\n1",
    LONG_TEXT,
]


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


def write_tables_with_inbox_files(base_dir, texts, **overrides):
    files = [
        make_delivery(file_id, f"GL{file_id}.txt", text) for file_id, text in texts
    ]
    return write_tables(
        base_dir / "data", **(CONFIGURATION | overrides), inbox_files=files
    )


def test_hash_join_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "HASHED_BYTES_PER_TASK", 1000)
    small_df, large_df = (
        skew.hash_join(spark.range(5000), spark.range(num_rows), "id")
        for num_rows in (10, 2000)
    )
    assert large_df.rdd.getNumPartitions() > 3 * small_df.rdd.getNumPartitions()
    assert_same_rows(large_df, spark.range(2000))


def test_map_columns_shuffles_records_only_for_long_files(spark, tmp_path):
    data_dir = write_tables_with_inbox_files(tmp_path, enumerate(EDGE_CASE_TEXTS))
    cells_df = inbox.map_columns(spark, data_dir)
    assert [
        count_shuffled_rows_with_column(column, cells_df)
        for column in ("file_text", "records")
    ] == [len(EDGE_CASE_TEXTS), 3]
    assert_same_rows(cells_df, expected_rows("map_columns", data_dir))


def test_column_numbers_are_consecutive_across_mapping_lists(spark, tmp_path):
    source_columns = ["Acct", "Text", "[BLANK]", "Lacking"] * (
        COLUMNS_PER_LIST // 2 + 1
    )
    mappings = [
        {
            "detail_id": n,
            "settings_id": 1,
            "source_column": column,
            "dest_column": f"to{n % 7}",
            "ordinal": -n // 3,
        }
        for n, column in enumerate(source_columns)
    ]
    data_dir = write_tables_with_inbox_files(
        tmp_path, [(1, "Text|Acct\na|1\nb")], column_mappings=mappings
    )
    assert_same_rows(
        inbox.map_columns(spark, data_dir), expected_rows("map_columns", data_dir)
    )


def test_short_mapping_is_shuffled_once(spark, tmp_path):
    base_mapping = CONFIGURATION["column_mappings"][0]
    mappings = [
        base_mapping | {"detail_id": n, "dest_column": f"to{n}", "ordinal": -n}
        for n in range(COLUMNS_PER_LIST)
    ]
    data_dir = write_tables_with_inbox_files(
        tmp_path, [(1, "Acct\n7")], column_mappings=mappings
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ), counted_rows(spark) as row_counts:
        assert_same_rows(
            inbox.map_columns(spark, data_dir), expected_rows("map_columns", data_dir)
        )
    assert len(mappings) <= row_counts["shuffled"] < 2 * len(mappings)


@pytest.mark.parametrize("copies", [2, COLUMNS_PER_LIST - 1])
def test_map_columns_sorts_null_ordinals_first_and_keeps_duplicate_mappings(
    spark, tmp_path, copies
):
    account_mapping, text_mapping = CONFIGURATION["column_mappings"]
    mappings = [
        *[account_mapping] * copies,
        text_mapping,
        text_mapping | {"ordinal": None},
    ]
    cells_df = inbox.map_columns(
        spark,
        write_tables_with_inbox_files(
            tmp_path, [(1, "Acct|Text\n7|a")], column_mappings=mappings
        ),
    )
    assert_same_rows(
        cells_df.select("column_no", "cell"),
        enumerate(["a", *["7"] * copies, "a"], start=1),
    )


def test_map_columns_joins_duplicate_ids_and_drops_null_ids(spark, tmp_path):
    mappings = [
        CONFIGURATION["column_mappings"][0],
        {"detail_id": 2, "settings_id": 1},
        {"detail_id": 3},
    ]
    texts = [(1, "Acct\n7"), (1, None), (None, "Acct\n8")]
    cells_df = inbox.map_columns(
        spark, write_tables_with_inbox_files(tmp_path, texts, column_mappings=mappings)
    )
    assert_same_rows(
        cells_df, [(1, 1, 1, 1, None, None), (1, 1, 1, 2, "account", "7")] * 2
    )


def test_map_columns_reads_inbox_directory_files_once(spark, tmp_path, capsys):
    (tmp_path / "inbox/1/11").mkdir(parents=True)
    (tmp_path / "inbox/1/11/GL.txt").write_text("Acct\n7")
    cells_df = inbox.map_columns(
        spark,
        write_tables_with_inbox_files(tmp_path, []),
        inbox_root=str(tmp_path / "inbox"),
    )
    cells_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert_same_rows(
        cells_df.select("dest_column", "cell"), [("account", "7"), ("text", None)]
    )
