"""Cell-level validation checks available to rulesets, and their error messages.

A *validation* is a struct with the fields ``column``, ``type``, ``length`` and ``required``. Because
validations are data, a single compiled expression can check cells for any number of rulesets.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    isnull,
    length,
    octet_length,
    when,
)

from ledgersieve.functions.text import null_to_empty, trimmed
from ledgersieve.functions.values import (
    DEFAULT_CURRENCY,
    is_integer,
    is_money,
    is_us_date,
)

# A length check on this column first fills its nulls with the default currency.
LOCAL_CURRENCY_COLUMN = "ccy1"

# Maps each checked type to its predicate for non-null values and its error message template.
CHECKED_TYPES: dict[str, tuple[Callable[[Column], Column], str]] = {
    "numeric": (is_integer, "Invalid type for %s expected integer."),
    "currency": (is_money, "Invalid type for %s expected float."),
    "date": (is_us_date, "Invalid format for %s expected MM/DD/YYYY."),
}
UNCHECKED_TYPES = ("", "string")

# Error bit for each cell check, in reporting order.
CHECK_ERROR_BITS = {"required": 1, "length": 2, "type": 4}

UNIQUE_ERROR_KEY = "unique_columns"
UNIQUE_MESSAGE = "Duplicate rows found!"


def is_known_type(type_name: Column) -> Column:
    """Return whether a lowercase type name is supported in rulesets."""
    return type_name.isin(*UNCHECKED_TYPES, *CHECKED_TYPES)


def is_missing(value: Column | str) -> Column:
    """Return whether a value is null or empty. Whitespace-only values count as present."""
    return null_to_empty(value) == ""


def exceeds_max_length(value: Column | str, max_length: Column | int) -> Column:
    """Return whether the trimmed value has more than ``max_length`` characters."""
    # The byte length is cheap to check and short-circuits the trim for nearly all values.
    return (octet_length(value) > max_length) & (length(trimmed(value)) > max_length)


def failed_checks(raw_value: Column, validation: Column) -> dict[str, Column]:
    """Map each check name to a condition that is true if the cell fails the check."""
    type_name = validation["type"]
    max_length = validation["length"]
    required = validation["required"]
    has_max_length = max_length != 0
    use_default_currency = has_max_length & (
        validation["column"] == LOCAL_CURRENCY_COLUMN
    )
    value = coalesce(raw_value, when(use_default_currency, DEFAULT_CURRENCY))

    type_mismatch = when(isnull(value), required & (type_name == "numeric"))
    for name, (is_valid, _) in CHECKED_TYPES.items():
        type_mismatch = type_mismatch.when(type_name == name, ~is_valid(value))
    return {
        "required": required & is_missing(raw_value),
        "length": has_max_length & exceeds_max_length(value, max_length),
        "type": type_mismatch,
    }


def cell_error_mask(raw_value: Column, validation: Column) -> Column:
    """Return a bitmask of the checks that a cell fails, using ``CHECK_ERROR_BITS``."""
    failures = failed_checks(raw_value, validation)
    return reduce(
        add,
        (
            when(failures[name], bit).otherwise(0)
            for name, bit in CHECK_ERROR_BITS.items()
        ),
    )


def get_error_messages(validation: Column) -> dict[str, tuple[Column, Column]]:
    """Return the error key and message for each check in :func:`cell_error_mask`."""
    column = validation["column"]
    type_message = coalesce(
        *(
            when(validation["type"] == name, format_string(message, column))
            for name, (_, message) in CHECKED_TYPES.items()
        )
    )
    return {
        "required": (column, format_string("%s is required.", column)),
        "length": (
            format_string("%s_length", column),
            format_string("%s length greater than %d", column, validation["length"]),
        ),
        "type": (format_string("%s_", column), type_message),
    }
