"""Store a corpus as entropy-coded token ids, ordered by ``doc_id``.

The output folder holds three Parquet tables, so Spark's commit protocol applies on any file system:

* ``frequencies``: ``id`` and ``frequency``, the frequency table used to encode all blocks;
* ``blocks``: ``shard``, ``first_token`` (offset within the shard), ``doc_ids``, their ``lengths``, and
  ``data`` in the :mod:`spinney.llm.rans` format. Each block holds whole documents and decodes independently;
* ``shards``: ``shard`` and ``start``, its global token offset. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from spinney.llm.documents import MAX_BROADCAST_KEYS, materialize, total
from spinney.llm.rans import RansCodec, CorruptBlockError, normalise_frequencies
from spinney.llm.tasks import (
    byte_sizes,
    to_list_array,
    counts_to_offsets,
    clear_worker_state,
    iter_slices,
    limit_arrow_batch_size,
)
from spinney.llm.tokens import END_ID, TextEncoder
from spinney.llm.words import flatten_binary_array
from spinney.shipping import ship_package
from spinney.storage import broadcast_if_small, require_unused_output, write_table

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 23

_BLOCK_SCHEMA = (
    "shard int, first_token long, doc_ids array<long>, lengths array<long>, data binary"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``.

    A null or empty text yields only ``end_id``. A document longer than ``block_tokens`` gets its own block.
    Duplicate rows are kept. Null document ids sort last, and ties are broken by a hash of the
    tokens. Other columns are ignored, and empty input produces a folder with no blocks.
    """
    spark = docs.sparkSession
    require_unused_output(spark, folder)
    encoder = TextEncoder(spark, tokenizer_file, end_id)
    dtype = encoder.dtype
    row_id = monotonically_increasing_id().alias("row")
    with limit_arrow_batch_size(spark):
        tokens = materialize(
            docs.select(
                col("doc_id").cast("long"), encoder.packed_ids().alias("ids"), row_id
            )
        )
        counts = _count_ids(tokens, encoder.n_ids, dtype)
    frequencies = normalise_frequencies(counts)
    frequency_table = pa.table(
        {"id": np.arange(len(frequencies)), "frequency": frequencies}
    )
    write_table(
        spark.createDataFrame(frequency_table).coalesce(1), f"{folder}/frequencies"
    )
    broadcast_frequencies = spark.sparkContext.broadcast(frequencies)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(broadcast_frequencies.value)
        first_token = 0
        for batch in batches:
            lengths = byte_sizes(batch["ids"]).astype(np.int64) // dtype.itemsize
            for row_slice in iter_slices(lengths, block_tokens):
                ids = _concat_packed_ids(batch["ids"][row_slice], dtype)
                doc_ids = pa.ListArray.from_arrays(
                    [0, row_slice.stop - row_slice.start], batch["doc_id"][row_slice]
                )
                columns = [
                    batch["shard"][:1],
                    [first_token],
                    doc_ids,
                    [lengths[row_slice]],
                    [codec.encode(ids)],
                ]
                yield pa.record_batch(
                    columns, ["shard", "first_token", "doc_ids", "lengths", "data"]
                )
                first_token += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), "tie", "row"]
    n_shards = int(counts.sum()) // shard_tokens + 1
    partitioned = tokens.withColumn("tie", xxhash64("ids")).repartitionByRange(
        n_shards, *sort_keys
    )
    shards = partitioned.sortWithinPartitions(*sort_keys).select(
        spark_partition_id().alias("shard"), "doc_id", "ids"
    )
    with limit_arrow_batch_size(spark):
        blocks = materialize(
            shards.mapInArrow(encode_blocks, _BLOCK_SCHEMA), f"{folder}/blocks"
        )

    # The unpartitioned window only sees one row per shard, or about one per eight million tokens.
    shard_sizes = blocks.groupBy("shard").agg(
        F.sum(total(col("lengths"))).alias("size")
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    write_table(
        shard_sizes.select("shard", shard_start.alias("start")), f"{folder}/shards"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``ids``. Blocks decode in parallel; corrupt ones raise an error.

    ``ids`` is an array, or the bytes of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    ship_package(spark)
    frequency_table = (
        spark.read.parquet(f"{folder}/frequencies").toArrow().sort_by("id")
    )
    broadcast_frequencies = spark.sparkContext.broadcast(
        frequency_table["frequency"].to_numpy()
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(broadcast_frequencies.value)
        for batch in batches:
            for start, doc_ids, lengths, data in zip(*batch.columns, strict=True):
                ids, lengths = codec.decode(data.as_py()), lengths.values.to_numpy()
                offsets = counts_to_offsets(lengths)
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "a block's ids do not add up to its documents"
                    )
                if packed:
                    documents = pa.array(
                        [part.tobytes() for part in np.split(ids, offsets[1:-1])],
                        pa.binary(),
                    )
                else:
                    documents = to_list_array(ids.astype(np.int32), lengths)
                columns = [doc_ids.values, start.as_py() + offsets[:-1], documents]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    shards = broadcast_if_small(
        spark.read.parquet(f"{folder}/shards"), MAX_BROADCAST_KEYS
    )
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(shards, "shard")
    )
    with_offsets = blocks.select(
        (col("start") + col("first_token")).alias("start"), "doc_ids", "lengths", "data"
    )
    return with_offsets.mapInArrow(
        decode_blocks,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _concat_packed_ids(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    return flatten_binary_array(packed)[0].view(dtype)


def _count_ids(tokens: DataFrame, n_ids: int, dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token id in the corpus. Each task pre-aggregates to one row per distinct id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_worker_state()
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for row_slice in iter_slices(byte_sizes(batch["ids"]), BLOCK_TOKENS):
                counts += np.bincount(
                    _concat_packed_ids(batch["ids"][row_slice], dtype), minlength=n_ids
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts
