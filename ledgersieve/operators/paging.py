"""Pagination for listings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.staging import create_local_table

# Pages within this many rows of either end of the listing use a top-k instead of a full sort.
MAX_TOP_ROWS = 2_000


def resolve_page_number(requested_page: str, page_count: int) -> int:
    """Parse a page number, using the first page if it is not an integer and the last if it is out of range."""
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", requested_page):
        return 1
    return int(requested_page) if 1 <= int(requested_page) <= page_count else page_count


def paginate_descending(
    df: DataFrame, id_column: str, requested_pages: Sequence[str], page_size: int
) -> DataFrame:
    """Return the rows on each requested page, paginating by a unique id in descending order.

    Adds ``requested``, ``line_no`` (the position within the page), ``page_no`` and ``page_count``.
    """
    row_count = df.count()
    page_count = max(1, -(-row_count // page_size))
    pages = {
        request: resolve_page_number(request, page_count) for request in requested_pages
    }

    def get_top_rows(order_by: Column, limit: int) -> DataFrame:
        row_number = F.row_number().over(Window.orderBy(order_by)).cast("bigint")
        return df.orderBy(order_by).limit(limit).withColumn("place", row_number)

    head_size = max(
        (
            page * page_size
            for page in pages.values()
            if page * page_size <= MAX_TOP_ROWS
        ),
        default=0,
    )
    tail_size = max(
        (
            row_count - (page - 1) * page_size
            for page in pages.values()
            if page * page_size > head_size
        ),
        default=0,
    )
    if tail_size <= MAX_TOP_ROWS:
        tail_df = get_top_rows(asc(id_column), tail_size).withColumn(
            "place", row_count + 1 - col("place")
        )
        ranked_df = get_top_rows(desc(id_column), head_size).union(tail_df)
    else:
        ascending_df = OrderedGroups(df, [], [id_column]).numbered("place")
        ranked_df = ascending_df.withColumn("place", row_count + 1 - col("place"))

    request_rows = [
        {"requested": request, "page_no": page, "page_count": page_count}
        for request, page in pages.items()
    ]
    return (
        ranked_df.selectExpr(
            "*",
            f"(place - 1) div {page_size} + 1 AS page_no",
            f"int((place - 1) % {page_size}) + 1 AS line_no",
        )
        .join(
            create_local_table(
                df.sparkSession,
                request_rows,
                "requested string, page_no bigint, page_count bigint",
            ),
            "page_no",
        )
        .select("requested", "line_no", "page_no", "page_count", *df.columns)
    )
