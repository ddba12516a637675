"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)

from spinney.llm.components import connected_components
from spinney.llm.documents import filter_kept_rows, materialize, row_key, text_bytes
from spinney.llm.hamming_join import MAX_NODE_MEMBERS, find_hamming_edges
from spinney.llm.tasks import make_sliced_udf

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_node_members: int = MAX_NODE_MEMBERS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` (a long), ``component_id``
    (the component's smallest id) and ``kept`` (true for exactly one row per component, which has that id).
    Null ids sort last. A text shorter than a shingle is treated as one shingle; a text with no words has
    fingerprint zero and is linked like any other. Other columns are ignored. Fingerprints are
    deduplicated before the search, so exact duplicates and repeated rows add no search cost.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_sliced_udf(
        docs.sparkSession,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprinted = materialize(
        docs.select(
            *row_key(),
            monotonically_increasing_id().alias("row"),
            simhash_udf(text_bytes()).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row")
    vertices = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        find_hamming_edges(
            vertices.select("fingerprint"), max_distance, max_node_members
        )
    )
    with_roots = vertices.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    components = with_roots.drop("first").join(representatives, "root")
    return fingerprinted.join(components, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, **options))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each SimHash as the strict bitwise majority of the shingles' XXH64 hashes. Only ASCII is lowercased."""
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
            stop = min(start + _SHINGLES_PER_BATCH, n_shingles)
            shingles = map(
                b" ".join,
                zip(*(words[start + i : stop + i] for i in range(width)), strict=True),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                "<u8",
                stop - start,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(bits).view("<i8"))
