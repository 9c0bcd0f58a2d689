"""Tests for the delimited text reader. All inputs are synthetic, and most are intentionally malformed."""

import csv
import io
import random
from itertools import product

import pytest

from ledgersieve.operators.chunks import explode_records
from ledgersieve.operators.staging import create_local_table
from ledgersieve.sources import delimited
from ledgersieve.sources.large_files import read_large_files
from tests.brute_force import group_by
from tests.brute_force.deliveries import parse_delimited_text
from tests.support import assert_same_rows, collect_rows

SHORT_TEXTS = [
    "".join(chars) for length in range(7) for chars in product('a",\n', repeat=length)
]


def create_files_df(spark, texts, separator=","):
    rows = [
        {"delivery_id": index, "separator": separator, "file_text": text}
        for index, text in enumerate(texts)
    ]
    return create_local_table(
        spark, rows, "delivery_id bigint, separator string, file_text string"
    )


def read(spark, texts, separator=","):
    """Return each text's parse error, if any, or its records with the header first and nulls as empty strings."""
    chunks_df = delimited.read_chunks(create_files_df(spark, texts, separator))
    rows_by_file = group_by(
        collect_rows(explode_records(chunks_df, ["delivery_id", "fault", "header"])),
        lambda row: row[0],
    )
    return [
        rows[0][1]
        or [
            rows[0][2],
            *([cell or "" for cell in row[4]] for row in sorted(rows) if row[3]),
        ]
        for _, rows in sorted(rows_by_file.items())
    ]


def test_parser_matches_csv_module_on_all_short_texts(spark):
    def get_expected_result(text):
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        if parse_delimited_text(text, ",")[1]:
            return delimited.UNCLOSED_QUOTE_ERROR
        if not records:
            return delimited.NO_HEADER_ERROR
        return (
            delimited.TOO_MANY_FIELDS_ERROR
            if max(map(len, records)) > len(records[0])
            else records
        )

    assert read(spark, SHORT_TEXTS) == list(map(get_expected_result, SHORT_TEXTS))


def test_header_span_contains_header_with_custom_separator(spark):
    texts = ["".join(chars) for chars in product('|",\n', repeat=6)]
    files_df = create_files_df(spark, texts, "|")
    headers_df = delimited.read_headers(
        files_df.withColumn(
            "file_text", delimited.extract_header_span(files_df.file_text)
        )
    )
    expected = [
        (index, header)
        for index, text in enumerate(texts)
        for header in parse_delimited_text(text, "|")[0][:1]
    ]
    assert_same_rows(headers_df.select("delivery_id", "header"), expected)


def test_parses_long_fields_wide_records_and_long_files(spark):
    long_field = 'ab"\r\n|' * 100_000
    wide_header = [f"c{index}" for index in range(20_000)]
    numbered_records = [[str(index)] for index in range(5_001)]
    texts = [
        'h\n"' + long_field.replace('"', '""') + '"',
        "|".join(f'"{name}"' for name in wide_header),
        "\r".join(n for (n,) in numbered_records),
    ]
    assert read(spark, texts, "|") == [
        [["h"], [long_field]],
        [wide_header],
        numbered_records,
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 10_000])
def test_block_reader_matches_whole_text_reader(spark, tmp_path, block_bytes):
    rng, wide_header = random.Random(0), "," * 20
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r", "\r\n", "é", "\N{BYTE ORDER MARK}"]
    prefixes = ["", f"{wide_header}\n", f'\N{BYTE ORDER MARK}"a\nb"{wide_header}\r']
    texts = [
        "",
        "\n",
        *(
            rng.choice(prefixes) + "".join(rng.choices(tokens, k=n % 60))
            for n in range(150)
        ),
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index:03d}").write_bytes(text.encode())
    files_df, records = read_large_files(spark, str(tmp_path), ",", block_bytes)
    records = group_by(sorted(collect_rows(records)), lambda row: row[0])
    actual = [
        error
        or [header, *([cell or "" for cell in row[2]] for row in records[name][1:])]
        for name, header, _, error in sorted(collect_rows(files_df))
    ]
    assert actual == read(spark, texts)
