"""General-purpose DataFrame utilities shared by the other operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinney.functions.columns import column
from spinney.storage import setting

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or statistics as a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_keys(
    keys: DataFrame, results: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Left join ``keys`` to ``results``. Unmatched keys get 0 in the ``zero`` columns and null in the others."""
    join_keys = [name for name in keys.columns if name in results.columns]
    return keys.join(results, join_keys, "left").fillna(0, subset=list(zero))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*map(column, order)))
    latest_df = df.groupBy(*map(column, keys)).agg(latest.alias("_latest"))
    return latest_df.select(*map(column, keys), "_latest.*").select(
        *map(column, df.columns)
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark rewrites the filter as a window group limit on both sides of the shuffle, so even a large
    group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows or, given ``order_by``, the first ``n`` with a 1-based row number in ``place``."""
    if not order_by:
        return df.limit(n)
    sort_cols = [column(name) for name in order_by]
    top_df = df.orderBy(*sort_cols).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def get_target_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def spread_over(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily use at least ``n_tasks`` shuffle partitions, for work that is compute-heavy for its data size."""
    with ExitStack() as stack:
        if n_tasks > spark.sparkContext.defaultParallelism:
            n_partitions = max(
                n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            stack.enter_context(
                setting(spark, "spark.sql.shuffle.partitions", str(n_partitions))
            )
            stack.enter_context(
                setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")
            )
        yield


def concurrently(
    spark: SparkSession,
    action: Callable[[Item], Outcome],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Outcome]:
    """Run independent Spark actions concurrently in the caller's job group, returning results in input order."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
