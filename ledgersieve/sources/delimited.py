"""Parse delimited text files that each have their own header and separator.

Spark's CSV source applies one header and one separator to every file in a scan, and one scan per
layout does not scale with the number of clients. Here both are columns, so one plan reads all files.

Format: UTF-8 with any byte order mark stripped; records end at LF, CR or CRLF; empty lines are
skipped; the first record is the header. A field that starts with a double quote may contain
separators, line breaks and doubled quotes, and text after its closing quote is appended. Any other
quote is literal. Nothing is trimmed. A separator is a single ASCII punctuation character or a tab.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    contains,
    exists,
    get,
    greatest,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    size,
    split,
    startswith,
    substr,
    transform,
    try_element_at,
    when,
)

from ledgersieve.operators.chunks import split_into_chunks
from ledgersieve.operators.staging import with_columns_evaluated_once

# Separators by their name in the settings. Unknown names fall back to the default.
SEPARATORS = {"pipe": "|", "comma": ","}
DEFAULT_SEPARATOR = "\t"

# Strings parsed as null in data fields.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NOT_UTF8_ERROR = "The file is not UTF-8 text."
NO_HEADER_ERROR = "The file has no header."
UNCLOSED_QUOTE_ERROR = "A quote never closes."
TOO_MANY_FIELDS_ERROR = "A record is wider than the header."

# In these patterns ~ is a placeholder for the separator. All quantifiers are possessive, so matching takes
# linear time and constant stack space on any input. An unclosed quote consumes the rest of the text.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^~\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:~{_FIELD_PATTERN})*+"
_UNCLOSED_RECORD_PATTERN = rf'^(?:{_FIELD_PATTERN}~)*+"{_QUOTED_CONTENT_PATTERN}\z'
_UNCLOSED_TEXT_PATTERN = rf'^(?:{_FIELD_PATTERN}[~\r\n])*+"{_QUOTED_CONTENT_PATTERN}\z'
_FIRST_RECORD_PATTERN = rf"^\ufeff?+[\r\n]*+({_RECORD_PATTERN})"
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"(.*)'


def resolve_separator(delimiter_name: Column) -> Column:
    """Map a configured delimiter name to its separator character."""
    cases = (
        when(delimiter_name == name, separator)
        for name, separator in SEPARATORS.items()
    )
    return coalesce(*cases, lit(DEFAULT_SEPARATOR))


def _build_pattern(template: str, separator: Column) -> Column:
    return replace(lit(template), lit("~"), concat(lit("\\"), separator))


def _has_quote(text: Column) -> Column:
    return contains(text, lit('"'))


def has_unclosed_quote(record: Column, separator: Column) -> Column:
    """Check whether a record has an unclosed quote."""
    return _has_quote(record) & rlike(
        record, _build_pattern(_UNCLOSED_RECORD_PATTERN, separator)
    )


def split_records(text: Column, separator: Column) -> Column:
    """Split text into records, dropping the line terminators."""
    body = when(startswith(text, lit("\ufeff")), substr(text, lit(2))).otherwise(text)
    quote_aware_split = regexp_extract_all(
        body, _build_pattern(_RECORD_PATTERN, separator), 0
    )
    newline_split = array_remove(split(replace(body, lit("\r"), lit("\n")), "\n"), "")
    return when(_has_quote(text), quote_aware_split).otherwise(newline_split)


def _extract_raw_fields(record: Column, separator: Column) -> Column:
    return regexp_extract_all(
        concat(separator, record), _build_pattern(f"~({_FIELD_PATTERN})", separator), 1
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    unquoted = concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2))
    return when(startswith(field, lit('"')), unquoted).otherwise(field)


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into unquoted fields."""
    quote_aware_split = transform(_extract_raw_fields(record, separator), _unquote)
    return when(_has_quote(record), quote_aware_split).otherwise(
        split(record, _build_pattern("~", separator))
    )


def split_cells(record: Column, separator: Column) -> Column:
    """Split a data record into fields, converting ``NULL_VALUES`` to null."""
    return transform(
        split_fields(record, separator),
        lambda field: when(~field.isin(*NULL_VALUES), field),
    )


def _has_too_many_fields(
    record: Column, separator: Column, max_fields: Column
) -> Column:
    separator_count = octet_length(record) - octet_length(replace(record, separator))
    return (separator_count >= max_fields) & (
        size(_extract_raw_fields(record, separator)) > max_fields
    )


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    return _has_quote(text) & text.rlike(
        _UNCLOSED_TEXT_PATTERN.replace("~", "\\" + separator)
    )


def extract_first_record(text: Column, separator: str) -> Column:
    """Return the text up to the end of its first record."""
    return regexp_extract(text, _FIRST_RECORD_PATTERN.replace("~", "\\" + separator), 0)


def extract_header_span(text: Column) -> Column:
    """Return a prefix of the text that contains the header for every configurable separator.

    Header reports apply this before looking up the separator, so their joins shuffle only
    headers rather than whole files.
    """
    return greatest(
        *(
            extract_first_record(text, separator)
            for separator in (*SEPARATORS.values(), DEFAULT_SEPARATOR)
        )
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with its ``header``, parsed using ``separator``. Drop files without a valid header."""
    separator = col("separator")
    record = col("first_record")
    first_record_df = with_columns_evaluated_once(
        files_df, first_record=get(split_records(col("file_text"), separator), 0)
    )
    valid_df = first_record_df.where(
        isnotnull(record) & ~has_unclosed_quote(record, separator)
    )
    return with_columns_evaluated_once(
        valid_df, header=split_fields(record, separator)
    ).drop("file_text", "first_record")


def read_chunks(files_df: DataFrame, spread: bool = True) -> DataFrame:
    """Parse the ``file_text`` of each ``delivery_id`` into chunks of records using its ``separator``.

    Preserves the other columns and adds ``header``, ``fault``, ``chunk_no`` and ``records``.
    A record is an array of cells, which may be shorter than the header. A file that fails to parse
    has its error in ``fault`` and no records. See ``split_into_chunks`` for ``spread``.
    """
    passthrough_columns = [name for name in files_df.columns if name != "file_text"]
    separator = col("separator")
    lines = col("lines")

    utf8_checked_df = with_columns_evaluated_once(
        files_df, is_utf8=is_valid_utf8("file_text")
    )
    records = when(col("is_utf8"), split_records(col("file_text"), separator))
    lines_df = with_columns_evaluated_once(utf8_checked_df, lines=records).drop(
        "file_text"
    )
    with_header_df = with_columns_evaluated_once(
        lines_df, header=split_fields(get(lines, 0), separator)
    )
    parse_error = (
        when(~col("is_utf8"), NOT_UTF8_ERROR)
        .when(isnull("header"), NO_HEADER_ERROR)
        .when(
            has_unclosed_quote(try_element_at(lines, lit(-1)), separator),
            UNCLOSED_QUOTE_ERROR,
        )
        .when(
            exists(
                lines,
                lambda line: _has_too_many_fields(line, separator, size("header")),
            ),
            TOO_MANY_FIELDS_ERROR,
        )
    )
    chunks_df = split_into_chunks(
        with_columns_evaluated_once(with_header_df, fault=parse_error),
        [*passthrough_columns, "header", "fault"],
        record_count="IF(fault IS NULL, size(lines) - 1, 0)",
        record="lines[index + 1]",
        spread=spread,
    )
    return with_columns_evaluated_once(
        chunks_df,
        records=transform("records", lambda record: split_cells(record, separator)),
    )
