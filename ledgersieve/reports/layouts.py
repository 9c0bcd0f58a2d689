"""Schema reports on delivered files, for authors of column mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    get,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgersieve.functions.text import trimmed
from ledgersieve.functions.values import is_integer, is_number
from ledgersieve.operators.chunks import (
    RECORDS_PER_CHUNK,
    explode_cells,
    explode_records,
)
from ledgersieve.operators.components import connected_components
from ledgersieve.operators.matching import match_files, with_first_matching_setting
from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.runs import read_distributed_chunks
from ledgersieve.operators.skew import lookup_join, anti_join
from ledgersieve.operators.staging import with_columns_evaluated_once, stage
from ledgersieve.plans.feeds import MAPPED_SOURCE
from ledgersieve.plans.rulebook import make_column_locator
from ledgersieve.session import get_shuffle_partitions
from ledgersieve.sources.delimited import extract_header_span, read_chunks, read_headers

# Maximum number of mapping rows joined to a file as a single array.
COLUMNS_PER_LIST = 500


def _extract_header_spans(files: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        files.where("is_regular"), file_text=extract_header_span(col("file_text"))
    )


def _read_file_headers(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Parse each file's ``header`` using the separator of its first matching setting."""
    return read_headers(
        with_first_matching_setting(
            files, settings, content=_extract_header_spans(files)
        )
    )


def _read_headers_per_setting(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Parse each file's ``header`` once per matching setting, using that setting's separator."""
    return read_headers(
        match_files(files, settings).join(
            _extract_header_spans(files).select("file_id", "file_text"), "file_id"
        )
    )


def header_catalogue(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per header field of each file."""
    fields_expr = """transform(header, (name, index) -> struct(
        index + 1 AS column_no, name AS column_name, array_position(header, name) <= index AS is_repeat))"""
    return _read_file_headers(files, settings).selectExpr(
        "file_id", f"inline({fields_expr})"
    )


def mapping_coverage(
    files: DataFrame, settings: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Classify source columns as ``mapped``, ``missing`` or ``unused`` for each file and setting."""
    sources = mappings.selectExpr("settings_id", MAPPED_SOURCE)
    expected = sources.groupBy("settings_id").agg(
        collect_set("source_column").alias("sources")
    )
    return (
        lookup_join(
            _read_headers_per_setting(files, settings),
            expected,
            ["settings_id"],
            "left",
            spread_by="file_id",
        )
        .selectExpr("*", "coalesce(sources, array()) AS expected")
        .selectExpr(
            "file_id",
            "settings_id",
            """explode(map('mapped', array_intersect(header, expected),
                           'missing', array_except(expected, header),
                           'unused', array_except(header, expected))) AS (coverage, names)""",
        )
        .selectExpr(
            "file_id", "settings_id", "explode(names) AS column_name", "coverage"
        )
    )


def header_drift(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Find deliveries whose header differs from the previous delivery in the same feed."""
    headers = _read_headers_per_setting(files, settings).select(
        "settings_id", "modified_at", "file_id", "header"
    )
    return (
        OrderedGroups(headers, ["settings_id"], ["modified_at", "file_id"])
        .with_previous(previous=struct("file_id", "header"))
        .where("previous.header != header")
        .selectExpr(
            "settings_id",
            "file_id",
            "previous.file_id AS previous_file_id",
            "sort_array(array_except(header, previous.header)) AS added",
            "sort_array(array_except(previous.header, header)) AS dropped",
            "size(added) + size(dropped) = 0 AS order_only",
        )
    )


def layout_families(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Cluster files whose column sets are connected by single-column additions, drops or renames.

    Avoids pairwise comparison: two layouts are neighbors if and only if dropping at most one column
    from each makes them equal. These subsets act as blocking keys, and each layout is linked to the
    first layout in each of its blocks. A column set is identified by the sum of its names' 96-bit hashes.
    """
    column_names = array_distinct(
        transform("header", lambda name: lower(trimmed(name)))
    )
    hashes = transform(
        column_names,
        lambda name: xxhash64(name).cast("decimal(19,0)") * 2**32 + F.hash(name),
    )
    hashed = with_columns_evaluated_once(
        _read_file_headers(files, settings), hashes=hashes.cast("array<decimal(38,0)>")
    )
    file_layouts = stage(
        hashed.selectExpr(
            "file_id",
            "hashes",
            "aggregate(hashes, CAST(0 AS decimal(38,0)), (sum, h) -> sum + h) AS layout",
        )
    )
    layouts = stage(
        file_layouts.groupBy("layout").agg(
            F.min("file_id").alias("node"),
            count("*").alias("files"),
            first("hashes").alias("hashes"),
        )
    )
    blocking_keys = layouts.selectExpr(
        "node",
        "explode(array_append(transform(hashes, h -> layout - h), layout)) AS remainder",
    ).where("remainder != 0")
    blocks = (
        blocking_keys.groupBy("remainder")
        .agg(F.min("node").alias("a"), count("*").alias("n"))
        .where("n > 1")
    )
    edges = lookup_join(
        blocking_keys, blocks, ["remainder"], spread_by="node"
    ).selectExpr("a", "node AS b")

    clustered = layouts.join(connected_components(edges), "node", "left").selectExpr(
        "layout", "node", "files", "coalesce(component, node) AS component"
    )
    families = clustered.groupBy("component").agg(
        F.min("node").alias("family_id"),
        F.sum("files").alias("family_files"),
        count("*").alias("family_layouts"),
    )
    family_columns = ["family_id", "family_files", "family_layouts"]
    family_lookup = lookup_join(
        clustered, families, ["component"], spread_by="node"
    ).select("layout", *family_columns)
    return lookup_join(
        file_layouts, family_lookup, ["layout"], spread_by="file_id"
    ).select("file_id", *family_columns)


def infer_column_types(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) that fits all values, per file and column."""
    deliveries = with_first_matching_setting(files, settings).selectExpr(
        "file_id AS delivery_id", "separator", "file_text"
    )
    records = explode_records(
        read_chunks(deliveries).where("fault IS NULL"), ["delivery_id", "header"]
    )
    type_rank = (
        when(isnull("record_no"), 3)
        .when(isnull("cell"), 2)
        .when(is_integer("cell"), 1)
        .when(is_number("cell"), 2)
        .otherwise(3)
    )
    return (
        explode_cells(records, ["delivery_id", "record_no"], "header")
        .groupBy(col("delivery_id").alias("file_id"), "column_no", "column_name")
        .agg(
            F.max(type_rank).alias("width"),
            expr("count(record_no) - count(cell) AS null_cells"),
        )
        .selectExpr(
            "file_id",
            "column_no",
            "column_name",
            "elt(width, 'bigint', 'double', 'string') AS inferred_type",
            "null_cells",
        )
    )


def _chunk_mappings(mappings: DataFrame) -> DataFrame:
    """Split each mapping into ordered chunks of ``dest_columns`` and ``source_columns`` starting at ``first_no``.

    A mapping that fits in one chunk is sorted within its array. Only larger mappings are assigned
    row numbers first, to determine the chunk boundaries.
    """
    keys = ["settings_id"]
    sort_columns = ["ordinal", "detail_id"]
    rows = mappings.where("settings_id IS NOT NULL").selectExpr(
        *keys, *sort_columns, "dest_column", MAPPED_SOURCE
    )
    oversized_ids = stage(
        rows.groupBy(keys).count().where(col("count") > COLUMNS_PER_LIST).select(keys)
    )
    single_chunk_rows = anti_join(
        rows, oversized_ids, keys, spread_by="detail_id"
    ).withColumn("first_no", lit(1))
    multi_chunk_rows = (
        OrderedGroups(
            lookup_join(rows, oversized_ids, keys, "left_semi", spread_by="detail_id"),
            keys,
            sort_columns,
        )
        .numbered("place", start=0)
        .selectExpr(
            *rows.columns, f"int(place - place % {COLUMNS_PER_LIST} + 1) AS first_no"
        )
    )
    # Repartition before aggregating, so that no scan task has to sort its entire input split.
    return (
        single_chunk_rows.unionByName(multi_chunk_rows)
        .repartition(get_shuffle_partitions(mappings.sparkSession), *keys, "first_no")
        .groupBy(*keys, "first_no")
        .agg(
            sort_array(
                collect_list(struct(*sort_columns, "dest_column", "source_column"))
            ).alias("columns")
        )
        .selectExpr(
            *keys,
            "first_no",
            "columns.dest_column AS dest_columns",
            "columns.source_column AS source_columns",
        )
    )


def map_columns(
    files: DataFrame, settings: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Map each readable file to the destination layout of every matching setting, with one row per cell.

    Mappings are joined to the files to avoid shuffling file content by setting.
    """
    # Materialize the matches: the lookup join may scan them twice, first to count rows per key.
    matches = stage(
        match_files(files, settings).selectExpr(
            "file_id AS delivery_id", "settings_id", "separator"
        )
    )
    runs = lookup_join(
        matches, _chunk_mappings(mappings), ["settings_id"], spread_by="delivery_id"
    )
    chunks = read_distributed_chunks(
        runs, files.selectExpr("file_id AS delivery_id", "file_text")
    )
    mapped = chunks.where("chunk_no IS NOT NULL").selectExpr(
        "*", "posexplode(dest_columns) AS (place, dest_column)"
    )
    return (
        with_columns_evaluated_once(
            mapped,
            position=make_column_locator("header")(get("source_columns", "place")),
        )
        .selectExpr(
            "*",
            "posexplode(transform(records, cells -> get(cells, position))) AS (offset, cell)",
        )
        .selectExpr(
            "delivery_id AS file_id",
            "settings_id",
            f"chunk_no * {RECORDS_PER_CHUNK}L + offset + 1 AS record_no",
            "first_no + place AS column_no",
            "dest_column",
            "cell",
        )
    )
