"""Ordered scans over groups of any size, and top-N or latest-row selection per group."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ledgersieve.operators.staging import stage
from ledgersieve.session import get_shuffle_partitions


@dataclass(frozen=True)
class RangePartitioning:
    """A predefined partitioning of ordered rows into ``count`` ranges, with no sampling required.

    ``number`` is a row's 0-based range index. It is derived from the row's values and is non-decreasing in sort order.
    """

    count: int
    number: Column


class OrderedGroups:
    """Window functions over ordered groups that do not require a whole group to fit in one task.

    Rows are range-partitioned into blocks by group and sort keys, so a large group spans
    many blocks. The window runs within each block, and the contribution of the group's other
    blocks is carried over from one summary row per block.

    ``keys`` must be non-null; with no keys, all rows form one group. The order of rows that
    tie on ``order_by`` is nondeterministic. Stored rows with known ``ranges`` are read
    in place, without sampling or staging.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ranges: RangePartitioning | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._columns = df.columns
        if ranges:
            self._block_count = ranges.count
            self._blocks = df.withColumn("_block", ranges.number)
            return
        self._block_count = get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionByRange(self._block_count, *keys, *order_by)
        # Range boundaries are sampled, so materialize the block numbers to keep them stable.
        self._blocks = stage(partitioned_df.withColumn("_block", spark_partition_id()))

    def with_previous(self, **values: Column) -> DataFrame:
        """Add the previous non-null value of each expression within the group."""
        return self._nearest(values, asc, max_by)

    def with_next(self, **values: Column) -> DataFrame:
        """Add the next non-null value of each expression within the group."""
        return self._nearest(values, desc, min_by)

    def with_totals_before(self, **values: Column) -> DataFrame:
        """Add the running total of each expression over the group's preceding rows, or 0 if there are none."""
        return self._scan(
            values,
            asc,
            F.sum,
            F.sum,
            lambda local, carry: zeroifnull(local) + zeroifnull(carry),
        )

    def numbered(self, name: str, start: int = 1) -> DataFrame:
        """Number the rows of each group consecutively."""
        return self.with_totals_before(**{name: lit(1)}).withColumn(
            name, col(name) + start
        )

    def _nearest(
        self, values: dict[str, Column], direction: Callable, agg_fn: Callable
    ) -> DataFrame:
        sort_key = struct(*self._order)
        return self._scan(
            values,
            direction,
            lambda value: agg_fn(value, when(isnotnull(value), sort_key)),
            lambda value: last(value, ignorenulls=True),
            coalesce,
        )

    def _scan(
        self,
        values: dict[str, Column],
        direction: Callable[[str], Column],
        summarize: Callable[[Column], Column],
        accumulate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        block_keys = ["_block", *self._keys]
        preceding_frame = (Window.unboundedPreceding, -1)
        carry_columns = {name: f"_carried_{name}" for name in values}

        # A group has at most one summary per block. Only a block that continues a group gets a
        # carry-over row, so there are fewer of these rows than blocks.
        block_window = (
            Window.partitionBy(*self._keys)
            .orderBy(direction("_block"))
            .rowsBetween(*preceding_frame)
        )
        carry_df = (
            self._blocks.groupBy(block_keys)
            .agg(
                *(
                    summarize(value).alias(carry_columns[name])
                    for name, value in values.items()
                )
            )
            .select(
                *block_keys,
                F.count("*").over(block_window).alias("_blocks_before"),
                *(
                    accumulate(col(name)).over(block_window).alias(name)
                    for name in carry_columns.values()
                ),
            )
            .where("_blocks_before > 0")
        )
        row_window = (
            Window.partitionBy(block_keys)
            .orderBy(*map(direction, self._order))
            .rowsBetween(*preceding_frame)
        )
        result_columns = {
            name: combine(accumulate(value).over(row_window), col(carry_columns[name]))
            for name, value in values.items()
        }
        partitioned_df = self._blocks.repartitionById(self._block_count, col("_block"))
        result_df = partitioned_df.join(
            broadcast(carry_df), block_keys, "left"
        ).withColumns(result_columns)
        return result_df.select(*self._columns, *values)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit in every map task, so skewed groups are reduced before
    the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group."""
    return top_n_per_group(df, keys, [desc(name) for name in order_by], 1).drop("place")
