"""Unit tests for column expressions."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, struct

from ledgersieve.functions import rules, times, values
from ledgersieve.functions.text import WHITE_SPACE, tab_separated
from ledgersieve.operators.staging import create_local_table
from ledgersieve.sinks.text_files import safe_name
from tests.brute_force import cells
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import collect_rows, session_settings


def evaluate(spark, function, texts):
    df = create_local_table(spark, [{"text": text} for text in texts], "text string")
    return dict(collect_rows(df.select("text", function(col("text")))))


def generate_random_texts(alphabet, count=3000):
    """Generate random strings from ``alphabet``, often resembling a number or a date."""
    rng = Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 30 + "1",
        "1" * 16,
        "1e999",
    ),
    *generate_random_texts("0019..--+,e \n"),
    *generate_random_texts(["1/", "02/", "13/", "29/", "2024", "1900", " "]),
]


def test_white_space_matches_unicode_property():
    assert WHITE_SPACE == cells.WHITESPACE


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (values.to_integer, cells.integer),
        (
            values.is_integer,
            lambda text: None if text is None else cells.integer(text) is not None,
        ),
        (values.to_double, cells.number),
        (values.is_money, lambda text: None if text is None else cells.is_money(text)),
        (values.to_us_date, cells.us_date),
        (values.to_amount, cells.amount),
    ],
)
def test_type_conversions_and_checks_match_reference(spark, function, expected):
    assert evaluate(spark, function, TEXTS) == {text: expected(text) for text in TEXTS}


@pytest.mark.parametrize(
    "name", [name for name in cells.TEXT_RULES if name != "make_to_decimal"]
)
def test_text_rules_match_reference(spark, name):
    expected = {
        text: None if text is None else cells.TEXT_RULES[name](text) for text in TEXTS
    }
    assert evaluate(spark, rules.BUILT_IN_RULES[name].transform, TEXTS) == expected


def test_make_to_decimal_returns_shortest_representation_without_exponent(spark):
    rng = Random(0)
    texts = ["0", "12.", " .5 ", "1e7", "-1E15", "0.0001", "9999999999999998"]
    texts += [
        f"{10 ** rng.uniform(-3.9, 15.9):.{rng.randint(2, 17)}g}" for _ in range(3000)
    ]
    assert evaluate(spark, rules.make_to_decimal, texts) == {
        text: repr(float(text)) for text in texts
    }


def test_timestamp_functions_ignore_session_time_zone_dst_gaps(spark):
    def apply_time_functions(text):
        timestamp = times.parse_compact_timestamp(text)
        return struct(
            times.format_compact_timestamp(timestamp),
            times.epoch_seconds(timestamp),
            times.time_bucket_start(timestamp, 30),
        )

    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate(spark, apply_time_functions, ["20240310024501"])[
            "20240310024501"
        ]
    assert list(actual.values()) == [
        "20240310024501",
        1710038701,
        datetime(2024, 3, 10, 2, 30),
    ]


def test_tab_separated_quotes_values_only_when_needed(spark):
    lines = evaluate(
        spark,
        lambda text: tab_separated(array(lit(" a,b "), text)),
        [None, "\\", 'x"y', "\t", "\r"],
    )
    assert list(lines.values()) == [
        " a,b \t",
        " a,b \t\\",
        ' a,b \t"x""y"',
        ' a,b \t"\t"',
        ' a,b \t"\r"',
    ]


def test_safe_names_are_valid_path_segments_without_collisions(spark):
    valid_names = [
        "März export (1).txt",
        ".hidden",
        "a..b",
        "a%2Fb",
        "a\\b",
        "10:30",
        "é" * 127,
    ]
    unsafe_names = ["", ".", "..", "../x", "a/b", "a\0", "é" * 300, "é" * 301]
    sanitized = evaluate(spark, safe_name, valid_names + unsafe_names)
    assert [sanitized[name] for name in valid_names] == valid_names
    assert len(set(sanitized.values())) == len(sanitized)
    assert all(
        name.strip(".") and not set(name) & set("/\0") and len(name.encode()) <= 255
        for name in sanitized.values()
    )
