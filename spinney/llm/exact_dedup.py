"""Exact deduplication with deterministic block IDs, using only native Spark expressions.

Texts are split into blocks, and sorting assigns each distinct block an integer surrogate ID (the
``name`` column). Adjacent IDs are then paired and each pair gets a new ID, until one ID per text
remains (Karp, Miller and Rosenberg, 1972). Two texts end with the same ID at the same level if and
only if they are equal. Hashes are used only for bucketing, so collisions cannot merge different texts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
)

from spinney.llm.documents import (
    WHITESPACE_PATTERN,
    filter_kept_rows,
    materialize,
    row_key,
    text_or_empty,
    expand_struct,
)
from spinney.operators.frames import get_target_partitions, union_all
from spinney.storage import broadcast_if_small

BLOCK_CHARS = 4096
CROWDED_ROWS = 256
MAX_BROADCAST_VALUES = 10_000
_NO_NAME = -1


def find_exact_duplicates(
    docs: DataFrame, *, ignore: str = WHITESPACE_PATTERN, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Group texts that are identical after removing all matches of the ``ignore`` regex.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Each group keeps the row with the most code points, breaking
    ties by smallest ID, nulls last. Null, empty and blank texts form one group.
    Duplicate rows all count towards the group size, and exactly one row is kept. Other columns are ignored.
    """
    texts = materialize(_split_into_blocks(docs, ignore, block_chars))
    rows = materialize(
        texts.drop("blocks", "width").join(_compute_content_ids(texts), "row")
    )
    negated_length = (-col("n_chars")).alias("shorter")
    id_is_null = isnull("doc_id").alias("unnamed")
    sort_key = struct(negated_length, id_is_null, "doc_id", "text_hash", "row")
    groups = rows.groupBy("level", "name").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    # Materialise the groups so that AQE can apply its skew join optimisation to large groups.
    return rows.join(materialize(groups), ["level", "name"]).select(
        "doc_id",
        "text_hash",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving the input schema."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, **options))


def _split_into_blocks(docs: DataFrame, ignore: str, block_chars: int) -> DataFrame:
    """Assign row IDs and split each normalised text into blocks. An empty text yields one empty block."""
    if block_chars < 1:
        raise ValueError("block_chars must be positive")
    normalized = docs.select(
        *row_key(),
        monotonically_increasing_id().alias("row"),
        length(text_or_empty()).alias("n_chars"),
        regexp_replace(text_or_empty(), ignore, "").alias("plain"),
    )
    blocks = regexp_extract_all("plain", lit(f"(?s).{{1,{block_chars}}}|^"), 0)
    with_blocks = expand_struct(
        normalized,
        struct(blocks.alias("blocks"), sha2("plain", 256).alias("text_sha256")),
    )
    return with_blocks.drop("plain").withColumn("width", size("blocks"))


def _compute_content_ids(texts: DataFrame) -> DataFrame:
    """Return the content ID (``level``, ``name``) of each ``row``. Each level halves ``width``, a text's ID count."""
    max_width = texts.agg(F.max("width")).first()[0] or 1
    blocks = texts.select("row", "width", posexplode("blocks").alias("place", "block"))
    levels = [_assign_surrogate_ids(blocks, ["block"])]
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_surrogate_ids(
                materialize(_pair_adjacent_ids(levels[-1].filter("width > 1"))),
                ["left", "right"],
            )
        )
    return union_all(
        ids.filter("width = 1").select("row", lit(level).alias("level"), "name")
        for level, ids in enumerate(levels)
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    pair_keys = [
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("place", 1).alias("place"),
    ]
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return ids.groupBy("row", *pair_keys).agg(
        left.alias("left"), coalesce(right, lit(_NO_NAME)).alias("right")
    )


def _assign_surrogate_ids(rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Replace ``value_cols`` with a positive ID, ``name``, built from their hash bucket and dense rank within it.

    To limit skew, the largest buckets (at most one per partition) are deduplicated, ranked and joined
    back. This yields the same IDs, and no remaining bucket can exceed one partition's share of the rows.
    """
    bucketed = rows.withColumn(
        "bucket", F.hash(*value_cols).cast("long").bitwiseAND(0xFFFFFFFF)
    )
    bucket_sizes = (
        bucketed.groupBy("bucket").count().filter(col("count") > CROWDED_ROWS)
    )
    skewed_buckets = [
        row.bucket
        for row in bucket_sizes.orderBy(desc("count")).take(
            get_target_partitions(rows.sparkSession)
        )
    ]
    is_skewed = col("bucket").isin(skewed_buckets)

    rank = dense_rank().over(Window.partitionBy("bucket").orderBy(*value_cols))
    surrogate_id = shiftleft(rank.cast("long"), 32) + col("bucket")
    with_ids = bucketed.filter(~is_skewed).withColumn("name", surrogate_id)
    if skewed_buckets:
        id_lookup = (
            bucketed.filter(is_skewed)
            .select("bucket", *value_cols)
            .distinct()
            .withColumn("name", surrogate_id)
        )
        skewed_with_ids = bucketed.filter(is_skewed).join(
            broadcast_if_small(id_lookup, MAX_BROADCAST_VALUES), ["bucket", *value_cols]
        )
        with_ids = with_ids.unionByName(skewed_with_ids)
    return materialize(with_ids.select("row", "width", "place", "name"))
