"""String helpers. Whitespace is always defined by the Unicode White_Space property."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    contains,
    exists,
    expr,
    get,
    length,
    lit,
    replace,
    rlike,
    split,
    transform,
    translate,
    when,
)

# The 25 code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def quoted_name(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted_name(name))


def null_string() -> Column:
    """Return a null literal of type string."""
    return expr("CAST(NULL AS STRING)")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def as_code(text: Column | str) -> Column:
    """Normalize a ledger code for comparison by trimming it and replacing null with an empty string."""
    return null_to_empty(trimmed(text))


def get_split_part(text: Column | str, separator: str, index: int) -> Column:
    """Split on the regex ``separator`` and return the part at zero-based ``index``, or null if missing."""
    return get(split(text, separator, index + 2), index)


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed items. Null or empty input returns an empty array."""
    items = transform(split(text, ","), trimmed)
    return when(length(text) > 0, items).otherwise(array())


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def any_contains(columns: list[Column | str], term: Column | str) -> Column:
    """Return whether any column contains ``term`` as a literal substring, ignoring ASCII case."""
    lower_term = ascii_lower(term)
    has_match = exists(
        array(*columns), lambda text: contains(ascii_lower(text), lower_term)
    )
    return coalesce(has_match, lit(False))


def tab_separated(values: Column | list[Column]) -> Column:
    """Serialize a string array or a list of string columns as a TSV record with no line terminator.

    Nulls are written as empty fields. Values are quoted only if they contain a tab, a double quote
    or a line break, and are never trimmed.
    """
    quote = lit('"')
    special_chars = lit(r'[\t"\r\n]')

    def needs_quotes(text: Column) -> Column:
        return rlike(text, special_chars)

    def escape_field(value: Column) -> Column:
        escaped = concat(quote, replace(value, quote, lit('""')), quote)
        return when(needs_quotes(value), escaped).otherwise(value)

    # A list needs no higher-order function, so it stays eligible for codegen.
    if isinstance(values, list):
        values, quoted = array(*values), array(*map(escape_field, values))
    else:
        quoted = transform(values, escape_field)
    # Checking the whole record first avoids per-field checks for nearly all records.
    fields = when(needs_quotes(array_join(values, "")), quoted).otherwise(values)
    return array_join(fields, "\t", "")
