"""Pre-filter wide rows that cannot match in a join, using a Bloom filter of bounded size.

The filter is a table of at most ``MAX_WORDS`` 64-bit words. Each ID sets a few bits in a single word,
so the membership test takes one broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from spinney.llm.documents import MAX_BROADCAST_KEYS, temp_column_name
from spinney.storage import checkpoint

MAX_WORDS = MAX_BROADCAST_KEYS
BITS_PER_ID = 3
IDS_PER_WORD = 4

# Above this load, the false positive rate exceeds 50%.
MAX_IDS_PER_WORD = 32


def split_by_ids(
    df: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``ids`` and rows whose ``key`` definitely is not.

    ``key`` must be a long in both inputs. Every row appears in exactly one output, and ``df`` is not
    shuffled. If the number of IDs exceeds the filter's capacity, all rows go to the first output.
    """
    n_ids = ids.agg(approx_count_distinct(key)).first()[0]
    if n_ids > MAX_WORDS * MAX_IDS_PER_WORD:
        return df, df.limit(0)
    word_index = pmod(xxhash64(key), min(n_ids // IDS_PER_WORD + 1, MAX_WORDS))
    mask = reduce(
        Column.bitwiseOR,
        [_bit_mask(xxhash64(key, lit(salt))) for salt in range(BITS_PER_ID)],
    )
    word_col, bits_col = (
        temp_column_name(df) + suffix for suffix in ("_word", "_bits")
    )
    bloom_filter = checkpoint(
        ids.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )

    joined = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_match = col(key).isNotNull() & col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def _bit_mask(hash_value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(hash_value, 64).cast("int")
    )
