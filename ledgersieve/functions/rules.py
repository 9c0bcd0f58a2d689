"""Cleaning rules available to rulesets. Each maps a string to a string and preserves nulls unless noted."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_replace,
    replace,
    rtrim,
    substring,
    trim,
    upper,
    when,
)

from ledgersieve.functions.text import SPACE, WHITE_SPACE, null_string, get_split_part
from ledgersieve.functions.values import (
    DEFAULT_CURRENCY,
    is_number,
    to_double,
    to_us_date,
)

ACCOUNT_WIDTH = 10
CURRENCY_WIDTH = 3


@dataclass(frozen=True)
class Rule:
    """A named cleaning rule.

    ``transform`` is None for a rule that cannot be applied. If ``accepts`` is set, a file is
    rejected when any non-null value fails that predicate.
    """

    name: str
    transform: Callable[[Column], Column] | None
    accepts: Callable[[Column], Column] | None = None


def remove_leading_space(text: Column) -> Column:
    """Strip leading whitespace."""
    return ltrim(text, lit(WHITE_SPACE))


def remove_trailing_space(text: Column) -> Column:
    """Strip trailing whitespace."""
    return rtrim(text, lit(WHITE_SPACE))


def remove_whitespace_between(text: Column) -> Column:
    """Trim the string and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def remove_special_characters(text: Column) -> Column:
    """Replace each run of characters other than letters, numbers, ``_`` and whitespace with one space."""
    return regexp_replace(text, rf"[^\p{{L}}\p{{N}}_{SPACE}]+", " ")


def remove_leading_zero(text: Column) -> Column:
    """Strip all leading zeros, so ``000`` becomes an empty string."""
    return ltrim(text, lit("0"))


def add_leading_zeros(text: Column) -> Column:
    """Left-pad with zeros to ``ACCOUNT_WIDTH``. Longer strings are never truncated."""
    return lpad(text, greatest(F.length(text), lit(ACCOUNT_WIDTH)), "0")


def empty_to_zero(text: Column) -> Column:
    """Replace null with ``0.00``. Empty strings are unchanged."""
    return coalesce(text, lit("0.00"))


def replace_values(text: Column) -> Column:
    """Remove all minus signs, regardless of position."""
    return replace(text, lit("-"))


def make_to_decimal(text: Column) -> Column:
    """Format the nearest double as its shortest string, with no exponent for magnitudes in [0.0001, 1e16)."""

    def format_double(number: Column) -> Column:
        magnitude = F.abs(number)
        spark_prints_exponent = ((magnitude >= 1e7) & (magnitude < 1e16)) | (
            (magnitude < 1e-3) & (magnitude >= 1e-4)
        )
        digits = number.cast("decimal(38,21)").cast("string")
        fixed_point = regexp_replace(digits, r"(?<=[0-9])0+\z", "")
        return when(spark_prints_exponent, fixed_point).otherwise(number.cast("string"))

    # The one-element array makes Spark parse the string once, however often the number is referenced.
    return get(F.transform(array(to_double(text)), format_double), 0)


def change_four_digit_currency_to_three(text: Column) -> Column:
    """Keep characters 1, 2 and 4 of codes longer than ``CURRENCY_WIDTH``; append one ``Z`` to shorter codes."""
    length = F.length(text)
    return (
        when(length == CURRENCY_WIDTH, text)
        .when(length < CURRENCY_WIDTH, concat(text, lit("Z")))
        .otherwise(concat(substring(text, 1, 2), substring(text, 4, 1)))
    )


def change_date_format(text: Column) -> Column:
    """Reformat a month/day/year date as yyyy-MM-dd. Any other value becomes null."""
    return to_us_date(text).cast("string")


def default_currency(text: Column) -> Column:
    """Replace null with the default currency."""
    return coalesce(text, lit(DEFAULT_CURRENCY))


def pattern_rule(name: str, pattern: str) -> Rule:
    """Build a user-defined rule that removes every match of a Java regular expression."""
    return Rule(name, lambda text: regexp_replace(text, pattern, ""))


# These two rules also change the output schema; see ``Ruleset.trace``.
REMOVE_COLUMN = Rule("remove_column", lambda text: null_string())
SPLIT_COLUMN_DATE = Rule("split_column_date", lambda text: text)

# Output columns of ``split_column_date``, each with the rule that derives it from the date string.
DATE_PART_RULES = {
    "month": Rule("month_piece", lambda text: get_split_part(text, "/", 0)),
    "day": Rule("day_piece", lambda text: get_split_part(text, "/", 1)),
    "year": Rule("year_piece", lambda text: get_split_part(text, "/", 2)),
}

FILL_CURRENCY = Rule("default_currency", default_currency)

BUILT_IN_RULES = {
    rule.name: rule
    for rule in (
        Rule("remove_leading_space", remove_leading_space),
        Rule("remove_trailing_space", remove_trailing_space),
        Rule("remove_whitespace_between", remove_whitespace_between),
        Rule("change_upper_case", upper),
        Rule("change_to_uppercase", upper),
        Rule("change_to_lowercase", lower),
        Rule("remove_special_characters", remove_special_characters),
        Rule("remove_leading_zero", remove_leading_zero),
        Rule("add_leading_zeros", add_leading_zeros),
        Rule("empty_to_zero", empty_to_zero),
        Rule("replace_values", replace_values),
        Rule("make_to_decimal", make_to_decimal, accepts=is_number),
        Rule(
            "change_four_digit_currency_to_three", change_four_digit_currency_to_three
        ),
        Rule("change_date_format", change_date_format),
        SPLIT_COLUMN_DATE,
        REMOVE_COLUMN,
    )
}
