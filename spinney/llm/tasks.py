"""Helpers for running NumPy and Arrow code on size-limited slices in Spark tasks."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from spinney.shipping import ship_package
from spinney.storage import setting

SLICE_BYTES = 1 << 21

_worker_state: dict[str, Any] = {}


def limit_arrow_batch_size(
    spark: SparkSession, slice_bytes: int = SLICE_BYTES
) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at just under ``slice_bytes`` to bound off-heap buffer usage."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(slice_bytes * 7 // 8)
    )


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def make_sliced_udf(
    spark: SparkSession,
    init_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    size_fn: Callable[[pa.Array], np.ndarray] = byte_sizes,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies the function returned by ``init_fn`` to slices of about ``SLICE_BYTES``.

    Each worker caches that function for later tasks of the same UDF. The UDF is deterministic, but is
    marked nondeterministic so that Catalyst does not evaluate it a second time for a filter.
    """
    ship_package(spark)
    udf_id = uuid.uuid4().hex

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = _get_or_init_worker_state(udf_id, init_fn)
        for values in batches:
            for chunk in iter_slices(size_fn(values), SLICE_BYTES):
                yield transform(values[chunk])

    return arrow_udf(process_batches, return_type).asNondeterministic()


def clear_worker_state() -> None:
    """Clear this worker's cached UDF state to free memory for tasks in a later step."""
    _worker_state.clear()


def _get_or_init_worker_state(udf_id: str, init_fn: Callable[[], Any]) -> Any:
    if udf_id not in _worker_state:
        clear_worker_state()
        _worker_state[udf_id] = init_fn()
    return _worker_state[udf_id]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )
