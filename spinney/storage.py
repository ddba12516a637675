"""Utilities for shared storage and for intermediate results that survive executor loss."""

import logging
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

log = logging.getLogger(__name__)

_SCRATCH_NAME = f"spinney-{uuid.uuid4().hex}"

# Spark chooses the checkpoint paths, so track them per scratch folder for cleanup.
_checkpoints: dict[str, list[str]] = defaultdict(list)

# Paths created by this thread inside the innermost ``temporary_scratch`` block.
_temp_paths: ContextVar[list[str]] = ContextVar("temporary")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spinney-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    path = f"{get_shared_folder(spark)}/{_SCRATCH_NAME}/{purpose}-{uuid.uuid4().hex}"
    _temp_paths.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints that this thread created in the block."""
    created_paths: list[str] = []
    token = _temp_paths.set(created_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for location in created_paths:
            remove_own_folder(spark, location)


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    folder = output or scratch_path(spark, purpose)
    log.info("%s: writing to %s", purpose, folder)
    return folder


def require_unused_output(spark: SparkSession, output: str | None) -> None:
    """Fail fast if ``output`` already contains committed tables, rather than after hours of training."""
    if output and (tables := list_committed_tables(spark, output)):
        raise FileExistsError(
            f"{output} already holds {', '.join(tables)}; choose a new folder"
        )


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder and checkpoints, invalidating any DataFrames backed by them."""
    for location in [
        f"{get_shared_folder(spark)}/{_SCRATCH_NAME}",
        *_checkpoints.pop(_SCRATCH_NAME, []),
    ]:
        remove_own_folder(spark, location)


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder recursively. Use only on folders that this process named and wrote."""
    fs, path = _get_file_system(spark, location)
    fs.delete(path, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if the path exists."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame, path: str, by: str, partition_values: Sequence[str]
) -> None:
    """Write a new partition ``path/by=value`` per value, including empty partitions, in one scan without sorting."""
    spark = df.sparkSession
    # With a concurrent writer for every partition, Spark skips the sort before the write.
    with setting(
        spark,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(len(partition_values) + 1),
    ):
        df.write.partitionBy(by).parquet(path)
    for missing_partition in {f"{by}={value}" for value in partition_values} - set(
        list_folder(spark, path)
    ):
        write_table(df.drop(by).limit(0), f"{path}/{missing_partition}")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file to any file system that Spark can access. Fails if the file exists."""
    fs, path = _get_file_system(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the actions run in the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the tables directly under ``folder`` that :func:`write_table` committed."""
    return [
        name
        for name in list_folder(spark, folder)
        if is_committed(spark, f"{folder}/{name}")
    ]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder`` using one listing call, or an empty list if it does not exist."""
    fs, path = _get_file_system(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def is_committed(spark: SparkSession, table: str) -> bool:
    """Check for the ``_SUCCESS`` marker that :func:`write_table` leaves on completion."""
    fs, marker = _get_file_system(spark, f"{table}/_SUCCESS")
    return fs.exists(marker)


def get_table_size_bytes(spark: SparkSession, table: str) -> int:
    """Return the total size of a table's files in bytes."""
    fs, path = _get_file_system(spark, table)
    return fs.getContentSummary(path).getLength()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table. Best for wide data that is only partly read back."""
    return write_table(df, scratch_path(df.sparkSession, "stage"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    location = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _checkpoints[_SCRATCH_NAME].append(location)
    _temp_paths.get([]).append(location)
    return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for repeated fits, and unpersist it on exit unless it was already cached."""
    already_cached = df.is_cached
    if not already_cached:
        df.cache()
    try:
        yield df
    finally:
        if not already_cached:
            df.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint one side of a join, and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df.hint("merge")
    )


def _get_file_system(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location. PySpark has no API to list or delete folders."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
