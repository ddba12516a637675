"""Use fingerprints to find sliding word windows that also occur in earlier documents.

There is one fingerprint per word of the corpus, so they are shuffled as compressed arrays (about
ten bytes per fingerprint) rather than as rows. Each task deduplicates fingerprints within an input
slice and links the slice's other matching documents locally. This limits skew: a passage that occurs
in a third of all documents adds only one entry per slice to its bucket.

A second hash assigns the bucket, and buckets have a fixed size, so the collision rate stays at
about one in 10**13 windows regardless of corpus size.

Writing a slice directly to millions of buckets would produce single-entry payloads. The shuffle therefore
runs in rounds, each fanning out to at most ``MAX_FAN_OUT`` bucket-sized groups: one round handles up to
34 GB of text, two up to 280 TB. Each round deduplicates again, and the number of rounds does not affect results.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from spinney.llm.tasks import (
    byte_sizes,
    counts_to_offsets,
    positions_within_runs,
    iter_slices,
    run_start_mask,
)
from spinney.operators.frames import get_target_partitions
from spinney.shipping import ship_package

TEXT_BYTES_PER_BUCKET = 1 << 22
SLICE_BYTES = 1 << 22
BUCKETS_PER_TASK = 2
MAX_FAN_OUT = 1 << 13
MAX_RUN_WINDOWS = 256

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
_PARCELS = pa.schema(
    [("bucket", pa.int32()), ("linked", pa.bool_()), ("parcel", pa.binary())]
)
_PARCELS_DDL = "bucket int, linked boolean, parcel binary"
_RUNS_DDL = "doc_id long, source_id long, first_word long, n_words long"


def find_repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate duplicates: ``doc_id`` and the earlier passage's ``source_id``, ``first_word`` and ``n_words``.

    ``texts`` must have non-null ``doc_id`` and binary ``text`` columns. A document's runs cover every
    distinct window it shares with a document that has a smaller id.
    """
    spark = texts.sparkSession
    ship_package(spark)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets, strides = _plan_shuffle_rounds(
        max(
            BUCKETS_PER_TASK * get_target_partitions(spark),
            n_bytes // TEXT_BYTES_PER_BUCKET,
        )
    )

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(byte_sizes(batch["text"]), SLICE_BYTES):
                yield from _emit_windows(
                    batch[row_slice], window, n_buckets, strides[0]
                ).to_batches()

    def make_link_stage(next_stride: int | None) -> Callable[[pa.Table], pa.Table]:
        def link_windows(payloads: pa.Table) -> pa.Table:
            entries = _unpack_payloads(
                payloads.filter(pc.invert(payloads["linked"])), 4 if next_stride else 3
            )
            (keep_mask, links), sender_id = (
                _link_to_first_occurrence(entries[:3]),
                payloads["bucket"][0].as_py(),
            )
            tables = [payloads.filter(payloads["linked"]).cast(_PARCELS)]
            if next_stride:
                tables.append(
                    _pack_windows(
                        entries[:3, keep_mask],
                        entries[3, keep_mask],
                        next_stride,
                        sender_id,
                    )
                )
            return pa.concat_tables(
                [*tables, _pack_links(links, n_buckets, strides[0], sender_id)]
            )

        return link_windows

    def make_forward_stage(next_stride: int) -> Callable[[pa.Table], pa.Table]:
        def forward_links(payloads: pa.Table) -> pa.Table:
            return _pack_links(
                _unpack_payloads(payloads, 4),
                n_buckets,
                next_stride,
                payloads["bucket"][0].as_py(),
            )

        return forward_links

    def merge_links(payloads: pa.Table) -> pa.Table:
        return _merge_into_runs(_unpack_payloads(payloads, 4), window)

    payloads_df = texts.mapInArrow(emit_payloads, _PARCELS_DDL)
    for stage in [
        *map(make_link_stage, [*strides[1:], None]),
        *map(make_forward_stage, strides[1:]),
    ]:
        payloads_df = _group_by_bucket(payloads_df, n_buckets).applyInArrow(
            stage, _PARCELS_DDL
        )
    return _group_by_bucket(payloads_df, n_buckets).applyInArrow(merge_links, _RUNS_DDL)


def _group_by_bucket(payloads_df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by bucket, assigning buckets to tasks round-robin. Hashing so few keys per task would cause skew."""
    return payloads_df.repartitionById(
        math.ceil(n_buckets / BUCKETS_PER_TASK), "bucket"
    ).groupBy("bucket")


def _plan_shuffle_rounds(min_buckets: int) -> tuple[int, list[int]]:
    """Return a bucket count of at least ``min_buckets`` and each round's stride (buckets covered per group)."""
    n_rounds = next(n for n in count(1) if MAX_FAN_OUT**n >= min_buckets)
    fan_out = next(n for n in count(1) if n**n_rounds >= min_buckets)
    return fan_out**n_rounds, [
        fan_out**exponent for exponent in reversed(range(n_rounds))
    ]


def _emit_windows(
    batch: pa.RecordBatch, window: int, n_buckets: int, stride: int = 1
) -> pa.Table:
    """Return bucketed payloads of ``(fingerprint, doc_id, position)`` entries and of links found within the slice."""
    hashed = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in batch["text"].to_pylist()
    ]
    n_words = np.array([len(word_hashes) for word_hashes in hashed])
    word_hashes = np.concatenate([*hashed, np.zeros(window, np.uint64)])
    window_hashes = np.zeros((2, len(word_hashes) - window), np.uint64)
    for offset in range(window):
        window_hashes += word_hashes[offset : offset - window]
        window_hashes *= _MULTIPLIERS[:, None]

    n_windows = np.maximum(n_words - window + 1, 0)
    first_word = positions_within_runs(n_windows)
    fingerprints, bucket_keys = window_hashes[
        :, np.repeat(counts_to_offsets(n_words)[:-1], n_windows) + first_word
    ]
    entries = np.stack(
        [
            fingerprints.view(np.int64),
            np.repeat(batch["doc_id"].to_numpy(), n_windows),
            2 * first_word,
        ]
    )
    keep_mask, links = _link_to_first_occurrence(entries)
    sender_id = xxhash.xxh3_64_intdigest(
        batch["doc_id"].to_numpy().tobytes() + fingerprints[:1].tobytes()
    )
    payloads = _pack_windows(
        entries[:, keep_mask],
        _assign_buckets(bucket_keys[keep_mask], n_buckets),
        stride,
        sender_id,
    )
    return pa.concat_tables(
        [payloads, _pack_links(links, n_buckets, stride, sender_id)]
    )


def _link_to_first_occurrence(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each fingerprint's first entry, and links ``(source_id, source position, doc_id, position)``.

    A position is twice the window's starting word index, with the low bit set if the window repeats within its
    document. Such a window is linked once and later searched for separately, which finds all its occurrences.
    """
    order = np.argsort(entries[0])
    is_unique = run_start_mask(entries[0, order])
    is_unique[:-1] &= is_unique[1:].copy()
    duplicates = order[~is_unique]
    duplicates = duplicates[
        np.lexsort(
            (entries[2, duplicates], entries[1, duplicates], entries[0, duplicates])
        )
    ]

    is_new_doc = run_start_mask(entries[0, duplicates], entries[1, duplicates])
    repeats_in_doc = ~np.append(is_new_doc[1:], True)[: len(duplicates)]
    entries[2, duplicates[repeats_in_doc]] |= 1
    first_per_doc = duplicates[is_new_doc]
    is_first = run_start_mask(entries[0, first_per_doc])
    sources = first_per_doc[is_first][np.cumsum(is_first) - 1]

    keep_mask = np.ones(entries.shape[1], bool)
    keep_mask[duplicates] = False
    keep_mask[first_per_doc[is_first]] = True
    return keep_mask, np.concatenate(
        [entries[1:, sources[~is_first]], entries[1:, first_per_doc[~is_first]]]
    )


def _merge_into_runs(links: np.ndarray, window: int) -> pa.Table:
    """Merge windows that are consecutive in both the document and its source."""
    source_id, source_position, doc_id, position = links[
        :, np.lexsort((links[3], links[2]))
    ]
    first_word = position >> 1
    source_word = source_position >> 1
    index = np.arange(len(position))
    repeat_key = np.where(position & 1, index, -1)
    run_keys = [
        doc_id,
        source_id,
        first_word - index,
        source_word - index,
        first_word // MAX_RUN_WINDOWS,
        repeat_key,
    ]
    run_starts = np.flatnonzero(run_start_mask(*run_keys))
    n_words = np.diff(run_starts, append=len(position)) + window - 1
    columns = [
        doc_id[run_starts],
        source_id[run_starts],
        source_word[run_starts],
        n_words,
    ]
    return pa.table(columns, ["doc_id", "source_id", "first_word", "n_words"])


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def _route_buckets(buckets: np.ndarray, stride: int, sender_id: int) -> np.ndarray:
    """Return each bucket's shuffle group. Each range of ``stride`` buckets shares that many groups, salted by sender."""
    return buckets - buckets % stride + sender_id % stride


def _pack_windows(
    entries: np.ndarray, buckets: np.ndarray, stride: int, sender_id: int
) -> pa.Table:
    """Pack window entries, adding the destination bucket as a fourth column if more shuffle rounds remain."""
    columns = entries if stride == 1 else np.vstack([entries, buckets.astype(np.int64)])
    return _pack_by_bucket(
        columns, _route_buckets(buckets, stride, sender_id), linked=False
    )


def _pack_links(
    links: np.ndarray, n_buckets: int, stride: int, sender_id: int
) -> pa.Table:
    links = links[:, np.lexsort((links[3], links[2]))]
    buckets = _assign_buckets(links[2].view(np.uint64) * _MULTIPLIERS[0], n_buckets)
    return _pack_by_bucket(
        links, _route_buckets(buckets, stride, sender_id), linked=True
    )


def _pack_by_bucket(columns: np.ndarray, buckets: np.ndarray, linked: bool) -> pa.Table:
    """Compress columns into one row per bucket, split into byte planes because the high bytes are nearly constant."""
    order = np.argsort(buckets, kind="stable")
    sorted_columns = np.ascontiguousarray(columns[:, order], "<i8")
    planes = (
        sorted_columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    )
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    compressor = zstandard.ZstdCompressor(level=1)
    ranges = pairwise([*starts, len(order)])
    payloads = [
        compressor.compress(planes[:, :, start:stop].tobytes())
        for start, stop in ranges
    ]
    return pa.table(
        [buckets[order[starts]].astype(np.int32), [linked] * len(payloads), payloads],
        schema=_PARCELS,
    )


def _unpack_payloads(payloads: pa.Table, n_columns: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
            n_columns, 8, -1
        )
        for payload in payloads["parcel"].to_pylist()
    ]
    concatenated = np.concatenate(
        [np.empty((n_columns, 8, 0), np.uint8), *planes], axis=2
    )
    return (
        np.ascontiguousarray(concatenated.transpose(0, 2, 1))
        .view("<i8")
        .reshape(n_columns, -1)
    )
