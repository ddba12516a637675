"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from spinney.llm.documents import materialize
from spinney.shipping import ship_package

PIECES_PER_SHARD = 4096

_COPIES_PER_BATCH = 1024
_PLAN_SCHEMA = "sequence_id long, sequence_length int, offset int, doc_id long, piece int, first_token long, n_tokens int"


def compute_sequence_costs(
    lengths: Sequence[int] = (1024, 2048, 4096, 8192),
    overhead: float = 96,
    attention_tokens: float = 65_536,
) -> dict[int, float]:
    """Return the training cost of each sequence length in tokens: fixed overhead plus linear and attention terms.

    ``attention_tokens`` is the length at which attention costs as much as the rest of the model.
    """
    return {
        length: overhead + length + length**2 / attention_tokens for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan from ``doc_id`` and ``n_tokens``; ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``sequence_id``, ``sequence_length``, ``offset`` in the sequence,
    ``doc_id``, ``piece``, ``first_token`` in the document and ``n_tokens``. Only documents over the
    maximum length are split, into full-length pieces and a remainder. A zero or null token count yields
    a 0-token piece with no sequence. Rows with null or duplicate ids are packed like any other, and
    other columns are ignored. The plan is independent of row order and partitioning.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard`` and sorted by descending size,
    then id. Each goes into the sequence it leaves with the least free capacity, whatever its length. If
    none fits, a new sequence is opened with the length that has the lowest cost per remaining token it
    can hold. Finally, each sequence is resized to the cheapest length that fits its contents. A shard's
    last sequences may be underfilled; at the default shard size this costs under 0.1% more than packing
    all pieces globally.
    """
    costs = dict(compute_sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or pieces_per_shard < 1:
        raise ValueError(
            "packing needs at least one length, and lengths and shard size must be positive"
        )
    ship_package(docs.sparkSession)
    pieces = materialize(_split_into_pieces(docs, max(costs)))
    n_shards = max(1, -(-pieces.count() // pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        sizes = shard["n_tokens"].to_numpy()
        seq_ids, lengths, offsets = np.zeros((3, len(sizes)), np.int64)
        non_empty = sizes > 0
        seq_ids[non_empty], lengths[non_empty], offsets[non_empty] = pack_best_fit(
            sizes[non_empty].tolist(), costs
        )
        columns = {
            "sequence_id": pa.array(
                (shard["shard"].to_numpy() << 32) + seq_ids, mask=~non_empty
            ),
            "sequence_length": pa.array(lengths, pa.int32(), mask=~non_empty),
            "offset": pa.array(offsets, pa.int32(), mask=~non_empty),
        }
        return pa.table(
            columns
            | {
                name: shard[name]
                for name in ("doc_id", "piece", "first_token", "n_tokens")
            }
        )

    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "copy", "piece", "n_tokens"), lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLAN_SCHEMA)


def _split_into_pieces(docs: DataFrame, max_length: int) -> DataFrame:
    """Split each row into pieces. Duplicate rows get distinct ``copy`` indices so they spread across shards."""

    def range_array(start: Column, stop: Column, step: int) -> Column:
        return sequence(start, greatest(stop - 1, start), lit(step).cast("long"))

    size = greatest(col("n_tokens").cast("long"), lit(0))
    batch_start = col("lot")
    zero = lit(0).cast("long")
    row_counts = docs.groupBy(
        col("doc_id").cast("long").alias("doc_id"), size.alias("size")
    ).count()
    batches = row_counts.withColumn(
        "lot", explode(range_array(zero, col("count"), _COPIES_PER_BATCH))
    )
    copy_index = explode(
        range_array(
            batch_start, least(batch_start + _COPIES_PER_BATCH, col("count")), 1
        )
    ).alias("copy")
    return (
        batches.repartition("doc_id", "size", "lot")
        .select("doc_id", "size", copy_index)
        .select(
            "*",
            posexplode(range_array(zero, col("size"), max_length)).alias(
                "piece", "first_token"
            ),
        )
        .withColumn(
            "n_tokens",
            least(col("size") - col("first_token"), lit(max_length)).cast("int"),
        )
        .drop("size")
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack positive ``sizes`` in order and return each item's sequence id, final sequence length and offset."""
    lengths = sorted(costs)
    open_sequences: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    seq_ids, offsets = [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        if (best_fit := bisect_left(open_sequences, (size, 0))) < len(open_sequences):
            capacity, seq_id = open_sequences.pop(best_fit)
        else:
            capacity = min(
                lengths[bisect_left(lengths, size) :],
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            seq_id = len(used_tokens)
            used_tokens.append(0)
        seq_ids.append(seq_id)
        offsets.append(used_tokens[seq_id])
        used_tokens[seq_id] += size
        remaining_tokens -= size
        if capacity > size:
            insort(open_sequences, (capacity - size, seq_id))
    final_lengths = [
        min(lengths[bisect_left(lengths, n_tokens) :], key=costs.get)
        for n_tokens in used_tokens
    ]
    return seq_ids, [final_lengths[seq_id] for seq_id in seq_ids], offsets


def build_packed_sequences(
    plan: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Apply a packing plan, returning ``sequence_id``, padded ``ids``, and the pieces' ``doc_ids`` and ``offsets``.

    ``tokens`` has ``doc_id`` and ``ids``. Each ``doc_id`` must identify a single text; duplicate rows are safe.
    The join on ``doc_id`` is null-safe, null or empty ``ids`` add no tokens, and other columns are ignored.
    """
    assignments = plan.filter(col("sequence_id").isNotNull())
    max_length = assignments.agg(F.max("n_tokens")).first()[0] or 1
    starts = sequence(lit(0), greatest(F.size("ids") - 1, lit(0)), lit(max_length))
    slices = transform(starts, lambda start: F.slice("ids", start + 1, lit(max_length)))
    pieces = tokens.select(
        col("doc_id").alias("owner"), posexplode(slices).alias("part", "ids")
    )
    join_condition = col("doc_id").eqNullSafe(col("owner")) & (
        col("piece") == col("part")
    )
    contents = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    joined = assignments.join(pieces.dropDuplicates(["owner", "part"]), join_condition)
    sequences = joined.groupBy("sequence_id", "sequence_length")
    ids = flatten("contents.ids")
    return sequences.agg(contents.alias("contents")).select(
        "sequence_id",
        concat(
            ids, array_repeat(lit(pad_id), col("sequence_length") - F.size(ids))
        ).alias("ids"),
        col("contents.doc_id").alias("doc_ids"),
        col("contents.offset").alias("offsets"),
    )
