"""Parse extract strings into typed values. Parsers return null for invalid input and never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    isnotnull,
    lit,
    make_date,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    trim,
    upper,
    when,
)

from ledgersieve.functions.text import SPACE, trimmed

DEFAULT_CURRENCY = "USD"

# Spark's casts accept values that are invalid in an extract ("7d", "NaN", "1.0" as an integer), so a
# regex guards every cast.
_INTEGER_PATTERN = rf"^{SPACE}*+[+-]?[0-9]++{SPACE}*+\z"
_NUMBER_PATTERN = (
    rf"^{SPACE}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{SPACE}*+\z"
)
_US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_AMOUNT_PATTERN = r"^(?:-(?!.*-))?([0-9]{1,15}(?:\.[0-9]{1,2})?)-?\z"
_DIGITS_PATTERN = r"^[0-9]++\z"

_MAX_SAFE_BIGINT_DIGITS = 18


def to_integer(text: Column | str) -> Column:
    """Parse an optionally signed integer that fits in 64 bits as a bigint."""
    return when(rlike(text, lit(_INTEGER_PATTERN)), trimmed(text).try_cast("bigint"))


def is_integer(text: Column | str) -> Column:
    """Return whether :func:`to_integer` can parse the string."""
    is_safe_length = octet_length(text) <= _MAX_SAFE_BIGINT_DIGITS
    return rlike(text, lit(_INTEGER_PATTERN)) & (
        is_safe_length | isnotnull(trimmed(text).try_cast("bigint"))
    )


def to_id(text: Column | str) -> Column:
    """Parse a digits-only id as a bigint. Leading zeros are allowed."""
    return when(rlike(text, lit(_DIGITS_PATTERN)), trim(text).try_cast("bigint"))


def is_number(text: Column | str) -> Column:
    """Return whether the string is a decimal number with an optional sign and exponent."""
    return rlike(text, lit(_NUMBER_PATTERN))


def to_double(text: Column | str) -> Column:
    """Parse a numeric string as the nearest double."""
    return when(is_number(text), trimmed(text).try_cast("double"))


def is_money(text: Column | str) -> Column:
    """Return whether the string is numeric after removing all minus signs and commas."""
    return is_number(replace(replace(text, lit("-")), lit(",")))


def to_us_date(text: Column | str) -> Column:
    """Parse a valid calendar date in month/day/year format. Zero padding is optional."""
    iso = regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return when(rlike(text, lit(_US_DATE_PATTERN)), iso.try_cast("date"))


def is_us_date(text: Column | str) -> Column:
    """Return whether :func:`to_us_date` can parse the string."""
    return isnotnull(to_us_date(text))


def to_amount(text: Column | str) -> Column:
    """Parse a balance as an exact decimal, allowing thousands separators and one leading or trailing minus."""
    digits = regexp_extract(replace(trimmed(text), lit(",")), _AMOUNT_PATTERN, 1)
    sign = when(contains(text, lit("-")), "-").otherwise("")
    return concat(sign, digits).try_cast("decimal(18,2)")


def to_currency(code: Column | str) -> Column:
    """Trim and uppercase a currency code, replacing null with the default currency."""
    return coalesce(upper(trimmed(code)), lit(DEFAULT_CURRENCY))


def to_fiscal_month(year: Column | str, period: Column | str) -> Column:
    """Return the first day of the fiscal month, for periods 1 to 12 and years 1900 to 2999."""

    def extract_int(text: Column | str, pattern: str) -> Column:
        return regexp_extract(
            text, rf"^{SPACE}*+\+?0*+({pattern}){SPACE}*+\z", 1
        ).try_cast("int")

    return make_date(
        extract_int(year, "19[0-9]{2}|2[0-9]{3}"),
        extract_int(period, "1[0-2]|[1-9]"),
        lit(1),
    )
