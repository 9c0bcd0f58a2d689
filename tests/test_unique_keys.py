"""Tests for unique key discovery on files too large for a single task."""

import re

from ledgersieve.queries import ledger
from ledgersieve.reports import unique_keys
from tests.support import assert_same_rows, write_tables


def test_key_discovery_scales_partitions_with_row_count_and_compares_across_buckets(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(unique_keys, "ROWS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(unique_keys, "ROWS_PER_SHARE", 5, raising=False)

    def get_max_shuffle_partitions(num_rows):
        long_file_rows = [
            {"client_id": 1, "account": str(n % (num_rows - 1)), "costcenter": str(n)}
            for n in range(num_rows)
        ]
        short_file_rows = [
            {"client_id": 2, "account": "1", "period": period} for period in ("1", None)
        ]
        rows = [
            row | {"dest_file_id": 1, "source_file": "a"}
            for row in [*long_file_rows, *long_file_rows[:9], *short_file_rows]
        ]
        keys_df = ledger.discover_unique_keys(
            spark, write_tables(tmp_path / str(num_rows), ledger_rows=rows)
        )
        keys_df.explain()
        assert_same_rows(keys_df, [(1, 1, "costcenter", 1), (2, 1, "period", 1)])
        return max(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*?, (\d+)\), [A-Z]",
                    capsys.readouterr().out,
                ),
            )
        )

    assert [get_max_shuffle_partitions(200), get_max_shuffle_partitions(400)] == [
        10,
        20,
    ]
