"""Seeded train/test splits and cross-validation folds.

Rows are assigned by a hash of their key, which needs no sort or shuffle and is deterministic
across clusters and task retries. Rows with the same key are assigned to the same split.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    monotonically_increasing_id,
    posexplode,
    when,
)

from spinney.functions.columns import column, safe_divide
from spinney.functions.hashing import N_BUCKETS, hash_bucket, salted_hash
from spinney.operators.frames import create_local_df, fill_missing_keys
from spinney.storage import stage

ROW_KEY = "_row_key"
SIDES = TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7


def with_row_key(df: DataFrame) -> DataFrame:
    """Add the surrogate key column ``ROW_KEY`` if it is missing.

    The keys depend on row order and partitioning, so they are materialized once. For files, use
    the keyed readers in :mod:`spinney.sources`, whose keys are stable across configurations.
    """
    if ROW_KEY in df.columns:
        return df
    return stage(df.withColumn(ROW_KEY, monotonically_increasing_id()))


def assign_split(
    df: DataFrame, key: str, *, seed: int, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Append a ``split`` column that is ``train`` with probability ``train_share`` and ``test`` otherwise."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    is_train = hash_bucket(column(key), seed) < round(train_share * N_BUCKETS)
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (TRAIN_FRACTION, 1 - TRAIN_FRACTION),
    *,
    seed: int,
    key: str | None = None,
) -> list[DataFrame]:
    """Split all rows into disjoint DataFrames sized by ``weights``, without stratification.

    Without a ``key``, every row is assigned independently, including duplicates.
    """
    if min(weights, default=-1) < 0 or sum(weights) <= 0:
        raise ValueError(f"weights must not be negative or all zero: {list(weights)}")
    keyed_df = df if key else with_row_key(df)
    bucket = hash_bucket(column(key or ROW_KEY), seed)
    boundaries = [
        round(N_BUCKETS * cum_weight / sum(weights))
        for cum_weight in accumulate(weights, initial=0)
    ]
    return [
        keyed_df.filter(bucket.between(low, high - 1)).select(*map(column, df.columns))
        for low, high in pairwise(boundaries)
    ]


def measure_leakage(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key column, count the non-null test rows and those whose value also appears in the training set."""
    key_values = array(*[column(key).cast("string") for key in keys])
    is_test = col("split") == TEST
    counts_df = (
        df.select("split", posexplode(key_values).alias("position", "value"))
        .filter(col("value").isNotNull())
        .groupBy("position", "value")
        .agg(
            count_if(is_test).alias("n_test"), bool_or(~is_test).alias("is_trained_on")
        )
        .groupBy("position")
        .agg(
            F.sum("n_test").alias("n_test"),
            F.sum(when(col("is_trained_on"), col("n_test"))).alias("n_leaked"),
        )
    )
    key_names_df = create_local_df(
        df.sparkSession, enumerate(keys), "position int, key_column string"
    )
    leakage_df = fill_missing_keys(
        key_names_df, counts_df, zero=["n_test", "n_leaked"]
    ).drop("position")
    return leakage_df.withColumn(
        "leaked_share", safe_divide(col("n_leaked"), col("n_test"))
    )


def assign_folds(df: DataFrame, key: str, *, seed: int, folds: int = 3) -> DataFrame:
    """Append a zero-based ``fold`` column, independent of the train/test split with the same seed."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    return df.withColumn(
        "fold", (salted_hash(column(key), f"fold:{seed}") % folds).cast("int")
    )
