"""Streaming sinks with exactly-once semantics across restarts.

Each stream stores its checkpoint in its output folder, so restarting it on the same folder resumes
it. Without a ``trigger_interval``, a stream processes all available data and then stops.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spinney.sources.upsert_table import UpsertTable

# Keep state in RocksDB on executor disks; changelog checkpointing uploads only each micro-batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def start_append_stream(
    df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append to a Parquet table. The file sink's metadata log hides files from uncommitted micro-batches."""
    return (
        _with_trigger(df.writeStream, path, trigger_interval)
        .format("parquet")
        .start(path)
    )


def start_upsert_stream(
    df: DataFrame,
    table: UpsertTable,
    trigger_interval: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    large_state: bool = False,
) -> StreamingQuery:
    """Apply ``finish`` to each micro-batch's changed rows and upsert the result. Replays are idempotent.

    With ``large_state``, state is stored off-heap in RocksDB, unless the session config overrides this.
    """
    writer = _with_trigger(df.writeStream, table.path, trigger_interval).outputMode(
        "update"
    )
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(finish(batch_df)))
    with _default_settings(
        df.sparkSession, _LARGE_STATE_SETTINGS if large_state else {}
    ):
        return writer.start()


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, the others are stopped."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _with_trigger(
    writer: DataStreamWriter, path: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", f"{path}/_checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
