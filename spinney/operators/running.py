"""Running totals and row numbers over groups of any size.

A plain window sorts each group in a single task. Here each group is range-partitioned into slices
that are summed in parallel, and only one subtotal per slice is combined at the group level.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from spinney.operators.frames import get_target_partitions
from spinney.storage import broadcast_if_small, checkpoint

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
MAX_BROADCAST_BLOCKS = 500_000

BLOCK = "_block"
SEQUENCE = "_sequence"
_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"


def running_totals(
    df: DataFrame, *, by: Sequence[str], order: str, sums: Sequence[str]
) -> DataFrame:
    """Compute running totals of ``sums`` per group, in descending order of the double column ``order``.

    For each column ``x`` in ``sums``, add ``x_running`` (over rows with a greater or equal ``order``),
    ``x_tied`` (over rows with an equal ``order``) and ``x_total``. Null keys form their own group.
    ``order`` must not be null or NaN. Tied rows share a slice, so callers should pre-aggregate
    them. Slice boundaries are approximate, which affects load balancing but never the results.
    """
    keys = list(by) or [_WHOLE_TABLE]
    rows = _with_slices(checkpoint(df.withColumn(_WHOLE_TABLE, lit(0))), order)

    # Start each slice with an offset row holding the sum of the higher slices, which avoids a join.
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(desc(_SLICE))
    offsets = (
        rows.groupBy(*keys, _SLICE)
        .agg(*[F.sum(name).alias(name) for name in sums])
        .select(
            *keys,
            _SLICE,
            *[
                (F.sum(name).over(cumulative_window) - col(name)).alias(name)
                for name in sums
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
        )
    )

    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(desc_nulls_first(order))
    ties_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    totals = {}
    for name in sums:
        totals[f"{name}_running"] = F.sum(name).over(slice_window)
        totals[f"{name}_tied"] = F.sum(name).over(ties_window)
        totals[f"{name}_total"] = F.max(f"{name}_total").over(slice_window)
    return (
        rows.unionByName(offsets, allowMissingColumns=True)
        .withColumns(totals)
        .filter(col(order).isNotNull())
        .drop(_SLICE, _WHOLE_TABLE)
    )


def _with_slices(df: DataFrame, order: str) -> DataFrame:
    """Assign rows to slices of roughly equal size, using quantiles of ``order`` across all groups."""
    n_slices = min(
        SLICES_PER_PARTITION * get_target_partitions(df.sparkSession), MAX_SLICES
    )
    quantiles = df.approxQuantile(
        order, [step / n_slices for step in range(1, n_slices)], 0.25 / n_slices
    )
    boundaries = sorted({-math.inf, 0.0, math.inf, *quantiles})
    return Bucketizer(splits=boundaries, inputCol=order, outputCol=_SLICE).transform(df)


def number_rows_in_blocks(df: DataFrame, *, by: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each group from 1 without sorting them.

    ``df`` must be materialised. Its ``BLOCK`` column orders the blocks of a group, and its
    ``SEQUENCE`` column increments by one within a block. The ``by`` columns must not be null.
    """
    blocks = df.groupBy(*by, BLOCK).agg(
        count("*").alias("size"), F.min(SEQUENCE).alias("first")
    )
    # Without grouping keys the window has a single partition, but it holds only one row per block.
    group_window = Window.partitionBy(*by or [col("size") > 0])
    n_preceding = F.sum("size").over(group_window.orderBy(BLOCK)) - col("size")
    offsets = blocks.select(
        *by, BLOCK, (n_preceding + 1 - col("first")).alias("_shift")
    )
    return (
        df.join(broadcast_if_small(offsets, MAX_BROADCAST_BLOCKS), [*by, BLOCK])
        .withColumn(out, col(SEQUENCE) + col("_shift"))
        .drop(BLOCK, SEQUENCE, "_shift")
    )


def sort_into_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows globally and checkpoint them with the position columns :func:`number_rows_in_blocks` needs."""
    position_cols = {
        BLOCK: spark_partition_id(),
        SEQUENCE: monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order).withColumns(position_cols))


def number_rows(
    df: DataFrame, *, by: Sequence[str], order: Sequence[Column], out: str
) -> DataFrame:
    """Compute ``row_number()`` per group using a distributed sort. Grouping keys must not be null."""
    return number_rows_in_blocks(sort_into_blocks(df, [*by, *order]), by=by, out=out)
