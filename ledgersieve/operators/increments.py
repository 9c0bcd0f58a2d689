"""Filter out already processed rows for incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ledgersieve.operators.skew import prepare_for_broadcast, anti_join


def filter_new_rows(
    df: DataFrame, id_column: str, processed_df: DataFrame | None
) -> DataFrame:
    """Return the rows whose unique id is not in ``processed_df``.

    Ids mostly increase over time, so filtering to the incoming id range lets the scan skip nearly all old
    files and usually leaves few enough ids to broadcast. Otherwise, only the id columns are
    joined first, to avoid shuffling the full incoming rows.
    """
    if processed_df is None:
        return df
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    ids_in_range, can_broadcast = prepare_for_broadcast(
        processed_df.select(id_column).where(col(id_column).between(min_id, max_id))
    )
    if can_broadcast:
        return df.join(broadcast(ids_in_range), id_column, "left_anti")
    duplicate_ids = ids_in_range.join(
        df.select(id_column).hint("merge"), id_column, "left_semi"
    )
    return anti_join(df, duplicate_ids, [id_column], spread_by=id_column)
