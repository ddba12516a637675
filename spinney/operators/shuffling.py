"""Seeded random permutations of a DataFrame. Rows are ranked by hash, so task retries are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from spinney.functions.columns import column, quote_identifier
from spinney.operators.frames import get_target_partitions
from spinney.operators.running import number_rows, sort_into_blocks
from spinney.storage import stage

DUPLICATES_PER_BUCKET = 4096

_RANK = "_rank"
_DONOR = "_donor"
_DIGEST = "_digest"
_COPIES = "_copies"
_COPY = "_copy"
_DRAW = "_draw"


def permute(
    df: DataFrame, value: Column, *, key: str, seed: int, out: str
) -> DataFrame:
    """Append column ``out`` containing ``value`` randomly permuted across all rows.

    Rows are ranked twice, by independent hashes of ``key``, and joined on rank. Each row is therefore
    a source exactly once and a target exactly once, regardless of partitioning. Rows may share a key
    only if they are exact duplicates.
    """

    def rank_by_hash(input_df: DataFrame, salt: str) -> DataFrame:
        order = [xxhash64(lit(f"{salt}:{seed}"), column(key)), column(key)]
        return number_rows(input_df, by=[], order=order, out=_RANK)

    source_df = rank_by_hash(
        df.select(column(key), value.alias(_DONOR)), "gives"
    ).select(_RANK, col(_DONOR).alias(out))
    return rank_by_hash(df, "receives").join(source_df, _RANK).drop(_RANK)


def shuffle_rows(df: DataFrame, *, seed: int) -> DataFrame:
    """Return all rows in random order, laid out by :func:`~spinney.operators.running.sort_into_blocks`.

    The order depends only on the seed and the row values, not on the input order or file layout.
    Duplicate rows are counted and numbered so that each one gets an independent position.
    """
    # Grouping directly by the columns would normalize -0.0 to 0.0.
    row_json = expr(
        f"to_json(array({', '.join(f'cast({quote_identifier(name)} AS string)' for name in df.columns)}))"
    )
    first_values = [first(column(name)).alias(name) for name in df.columns]
    counts_df = stage(
        df.groupBy(unhex(sha2(row_json, 256)).alias(_DIGEST)).agg(
            count("*").alias(_COPIES), *first_values
        )
    )

    def explode_duplicates(buckets_df: DataFrame) -> DataFrame:
        last_index = least(col(_COPY) + DUPLICATES_PER_BUCKET, col(_COPIES)) - 1
        return buckets_df.withColumn(_COPY, explode(sequence(col(_COPY), last_index)))

    # To avoid skew, split heavily duplicated rows into buckets and explode them across multiple tasks.
    overflow_offsets = explode(
        sequence(
            lit(DUPLICATES_PER_BUCKET), col(_COPIES) - 1, lit(DUPLICATES_PER_BUCKET)
        )
    )
    overflow_df = counts_df.filter(col(_COPIES) > DUPLICATES_PER_BUCKET).withColumn(
        _COPY, overflow_offsets
    )
    overflow_df = overflow_df.repartition(
        get_target_partitions(df.sparkSession), _DIGEST, _COPY
    )
    exploded_df = explode_duplicates(
        counts_df.withColumn(_COPY, lit(0)).unionByName(overflow_df)
    )
    hashed_df = exploded_df.withColumn(
        _DRAW, xxhash64(lit(f"order:{seed}"), _DIGEST, _COPY)
    )
    return sort_into_blocks(hashed_df, [_DRAW, _DIGEST, _COPY]).drop(
        _DRAW, _DIGEST, _COPIES, _COPY
    )
