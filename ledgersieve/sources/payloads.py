"""Read extracts delivered as JSON request payloads.

A well-formed body is a strict JSON object with the string fields ``aid`` (tool), ``type`` (file type),
``sid`` (system) and ``cid`` (configuration), plus ``filedata``: an object mapping column names
to arrays of equal length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    isnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from ledgersieve.operators.chunks import split_into_chunks
from ledgersieve.operators.staging import with_columns_evaluated_once

ENVELOPE_FIELDS = ("aid", "type", "sid", "cid")

NOT_AN_OBJECT_ERROR = "The body is not a JSON object."
INVALID_ENVELOPE_ERROR = "The body needs the strings aid, type, sid and cid."
INVALID_FILEDATA_ERROR = (
    "filedata must map distinct column names to equally long lists."
)

# Read the envelope fields as variants, because Spark would silently coerce numbers to strings.
_BODY_SCHEMA = f"struct<{', '.join(f'{key} variant' for key in ENVELOPE_FIELDS)}, filedata map<string, array<string>>, _seal string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match the next integer array element, outside strings, whose exact text the JSON parser would not preserve.
_UNSAFE_INTEGER_PATTERN = r"(?:-0|-?[1-9](?<![0-9].)[0-9]{18,}+)(?=\s*+[,\]])"
_NEXT_UNSAFE_INTEGER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\[,]++|[\[,](?!\s*+{_UNSAFE_INTEGER_PATTERN}))*+[\[,]\s*+)({_UNSAFE_INTEGER_PATTERN})'


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, then parse and validate their JSON bodies.

    The output columns are ``delivery_id``, ``client_id``, ``delivered_at``, the envelope fields, ``header``
    (column names), ``lists`` (column values), and ``fault`` and ``faulty_body``, which are null
    unless the body is malformed.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body in an
    # array ending in a sentinel with the body's hash: any text after the object fails the sentinel check.
    body_hash = xxhash64("body").cast("string")
    with_quoted_integers = regexp_replace(
        "body", _NEXT_UNSAFE_INTEGER_PATTERN, '$1"$2"'
    )
    body = when(
        col("body").rlike(_UNSAFE_INTEGER_PATTERN), with_quoted_integers
    ).otherwise(col("body"))
    wrapped_body = concat(lit("["), body, lit(',{"_seal":"'), body_hash, lit('"}]'))
    parsed_df = with_columns_evaluated_once(
        requests_df.dropDuplicates(["request_id"]),
        parts=from_json(wrapped_body, f"array<{_BODY_SCHEMA}>", _STRICT_JSON_OPTIONS),
        seal=body_hash,
    )
    fields_df = parsed_df.selectExpr(
        "request_id AS delivery_id",
        "client_id",
        "received_at AS delivered_at",
        "body",
        *(
            f"IF(schema_of_variant(get(parts, 0).{key}) = 'STRING', string(get(parts, 0).{key}), NULL) AS {key}"
            for key in ENVELOPE_FIELDS
        ),
        "map_keys(get(parts, 0).filedata) AS header",
        "map_values(get(parts, 0).filedata) AS lists",
        "size(parts) = 2 AND get(parts, 0) IS NOT NULL AND get(parts, 1)._seal = seal AS is_object",
    )
    is_valid_filedata = expr(
        """size(array_distinct(header)) = size(header)
           AND forall(lists, list -> list IS NOT NULL AND size(list) = size(lists[0]))"""
    )
    validation_error = (
        when(expr("is_object IS NOT TRUE"), NOT_AN_OBJECT_ERROR)
        .when(exists(array(*ENVELOPE_FIELDS), isnull), INVALID_ENVELOPE_ERROR)
        .when(~is_valid_filedata.eqNullSafe(True), INVALID_FILEDATA_ERROR)
    )
    return with_columns_evaluated_once(fields_df, fault=validation_error).selectExpr(
        "* EXCEPT (is_object, body)", "IF(fault IS NULL, NULL, body) AS faulty_body"
    )


def read_payload_chunks(payloads_df: DataFrame, spread: bool = True) -> DataFrame:
    """Transpose the columnar ``lists`` of well-formed requests into chunks of records, preserving other columns."""
    return split_into_chunks(
        payloads_df,
        [name for name in payloads_df.columns if name != "lists"],
        record_count="array_size(get(lists, 0))",
        record="transform(lists, list -> list[index])",
        spread=spread,
    )
