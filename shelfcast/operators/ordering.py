"""Distributed running totals for sequences that are too large for a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize

BLOCK_COLUMN = "_block"


def range_partition_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `order_by` into evenly sized blocks, numbered in `BLOCK_COLUMN`.

    Spark samples the data to choose boundaries, so the result is checkpointed to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_cumulative_offsets(
    df: DataFrame, key: str, amount: Column
) -> tuple[DataFrame, int]:
    """Add `offset`, the sum of `amount` over rows with a lower `key`; also return the grand total.

    Keys must be unique. Only one total per block (shuffle partition) is collected to the driver.
    """
    blocks_df = range_partition_blocks(df, [key])
    totals = dict(blocks_df.groupBy(BLOCK_COLUMN).agg(F.sum(amount)).collect())
    block_offsets = [
        0,
        *accumulate(
            totals.get(block, 0) for block in range(max(totals, default=0) + 1)
        ),
    ]
    running_total = F.sum(amount).over(Window.partitionBy(BLOCK_COLUMN).orderBy(key))
    offset = F.get(F.lit(block_offsets), BLOCK_COLUMN) + running_total - amount
    return blocks_df.withColumn("offset", offset).drop(BLOCK_COLUMN), block_offsets[-1]


def with_running_totals(
    blocks_df: DataFrame,
    order_by: Sequence[str],
    sum_cols: dict[str, str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add running totals, including ties. `sum_cols` maps output names to source columns.

    `BLOCK_COLUMN` must be non-decreasing along `order_by` within each group. Each block is summed
    independently and then offset by the preceding blocks' totals, so the only window that spans a
    whole group processes one row per block.
    """
    block_key = [*group_by, BLOCK_COLUMN]
    preceding_blocks_window = (
        Window.partitionBy(*group_by)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy(*block_key)
        .agg(*[F.sum(source_col).alias(name) for name, source_col in sum_cols.items()])
        .withColumns(
            {name: F.sum(name).over(preceding_blocks_window) for name in sum_cols}
        )
    )
    block_window = Window.partitionBy(*block_key).orderBy(*order_by)
    running_totals = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(source_col).over(block_window))
        for name, source_col in sum_cols.items()
    }
    return (
        blocks_df.join(offsets_df, block_key)
        .withColumns(running_totals)
        .drop(BLOCK_COLUMN)
    )
