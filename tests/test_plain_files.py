"""Tests that single-file output is ordered by source record position, without sampling the data."""

import pytest

from ledgersieve.jobs import plain_files
from ledgersieve.plans.ruleset import Ruleset
from ledgersieve.sources import delimited
from ledgersieve.sources.large_files import read_large_files
from tests.support import assert_same_rows, counted_rows


@pytest.fixture
def transform(spark, tmp_path, workspace):
    def run_transform(text):
        (tmp_path / "in.txt").write_bytes(text.encode())
        source = read_large_files(spark, str(tmp_path / "in.txt"), block_bytes=64)
        ruleset = Ruleset.from_config('{"remove_duplicates": true}')
        return plain_files.transform_file(
            source, ruleset, workspace, str(tmp_path / "out.txt")
        )

    return run_transform


def test_output_is_written_and_numbered_without_sampling(
    spark, transform, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartitionByRange",
        lambda *_: pytest.fail("the lines were sampled"),
    )
    lines = ["a\tb", *(f'{n * 7 % 300}\t"x\ny"' for n in range(300))]
    result = transform("\n".join([*lines[:200], *lines[1:]]))
    assert (tmp_path / "out.txt").read_text() == "\n".join(lines) + "\n"
    assert_same_rows(
        result.numbered_lines().select("line_no", "line"), enumerate(lines)
    )


def test_range_count_scales_with_file_size(transform, tmp_path, monkeypatch):
    monkeypatch.setattr(plain_files, "RANGE_BYTES", 100)
    lines = [f"{999 - n}" for n in range(480)]
    result = transform("\n".join(lines))
    assert (
        result.ranges.count
        == result.lines.select(result.ranges.number).distinct().count()
        == 20
    )
    assert (tmp_path / "out.txt").read_text().splitlines() == lines


# Synthetic files: empty, header only, with blank lines and nulls, and with an intentional extra field.
@pytest.mark.parametrize(
    ("text", "lines"),
    [
        ("", []),
        ("a", ["a"]),
        ("\n" * 200 + "a\tb\nNA\n\t\n1", ["a\tb", "\t", "1\t"]),
        ("a\n1\t2", []),
    ],
)
def test_edge_case_files_produce_expected_output(transform, tmp_path, text, lines):
    assert_same_rows(
        transform(text).numbered_lines().select("line_no", "line"), enumerate(lines)
    )
    assert [path.read_text().splitlines() for path in tmp_path.glob("out.txt")] == (
        [lines] if lines else []
    )


# Synthetic final records, most of them intentionally malformed.
@pytest.mark.parametrize(
    ("end", "fault"),
    [
        (b"NA", None),
        (b"1\t2\t3", delimited.TOO_MANY_FIELDS_ERROR),
        (b'"1', delimited.UNCLOSED_QUOTE_ERROR),
        (b"\xff", delimited.NOT_UTF8_ERROR),
    ],
)
def test_single_file_metadata_does_not_rescan_records(spark, tmp_path, end, fault):
    (tmp_path / "in.txt").write_bytes(
        b"\n" * 300 + b'z\t"y\nx"\n' + b"1\t\n" * 500 + end
    )
    with counted_rows(spark) as row_counts:
        files_df = read_large_files(
            spark, str(tmp_path / "in.txt"), block_bytes=128
        ).files
        assert_same_rows(files_df.select("header", "fault"), [(["z", "y\nx"], fault)])
    assert row_counts["read"] == 0
