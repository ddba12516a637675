"""Read text files as one row per line. Compression is detected from the file extension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from spinney.functions.text import strip_trailing_cr
from spinney.operators.running import BLOCK, SEQUENCE, number_rows_in_blocks
from spinney.storage import stage


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder recursively, into ``file_path``, ``file_name`` and ``line`` columns.

    Lines end in LF or CRLF; a lone CR is not a line terminator. Large files are read in parallel.
    """
    return _scan_text_files(spark, path).drop(BLOCK)


def read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding the position columns that :func:`with_line_numbers` needs."""
    return _scan_text_files(spark, path).withColumn(
        SEQUENCE, monotonically_increasing_id()
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to the unfiltered output of :func:`read_lines_with_positions`.

    The rows are staged as Parquet first, so the files are decompressed and parsed only once.
    """
    return number_rows_in_blocks(stage(lines), by=["file_path"], out="line_no")


def _scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return lines.select(
        col("_metadata.file_path").alias("file_path"),
        url_decode(escaped_name).alias("file_name"),
        strip_trailing_cr(col("value")).alias("line"),
        col("_metadata.file_block_start").alias(BLOCK),
    )
