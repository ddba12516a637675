"""Make this package and files in the shared folder available to a cluster's Python workers."""

import io
import re
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from spinney.storage import scratch_path, get_shared_folder, write_file

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_readable: dict[str, bool] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. If it was imported from an archive, it is already distributed.

    The archive is stored in the shared folder and outlives the scratch tables, because replacement
    executors fetch it on startup.
    """
    package_dir = Path(__file__).resolve().parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.write(source, source.relative_to(package_dir.parent))
    archive_uri = f"{get_shared_folder(spark)}/spinney-code-{uuid.uuid4().hex}.zip"
    write_file(spark, archive_uri, archive.getvalue())
    spark.sparkContext.addPyFile(archive_uri)
    _shipped_contexts.add(spark.sparkContext)


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file in the shared folder with PyArrow. Check :func:`tasks_can_read` first."""
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem.open_input_file(path)


def tasks_can_read(spark: SparkSession) -> bool:
    """Return whether Python workers can read the shared folder.

    Arrow supports fewer filesystems than Spark, so access is checked with a single probe task.
    """
    folder = get_shared_folder(spark)
    if folder not in _readable:
        ship_package(spark)
        probe_uri = scratch_path(spark, "probe")
        write_file(spark, probe_uri, b"\n")

        def probe_read_access(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            try:
                open_in_task(probe_uri).close()
            except (OSError, pa.ArrowException):
                return (batch[:0] for batch in batches)
            return batches

        _readable[folder] = (
            spark.range(1, numPartitions=1)
            .mapInArrow(probe_read_access, "id long")
            .count()
            == 1
        )
    return _readable[folder]
