"""Helpers for identifier quoting, safe arithmetic and optimizer barriers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    lit,
    spark_partition_id,
    try_divide,
    when,
)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so colons and dots from CSV headers are safe."""
    return "`" + name.replace("`", "``") + "`"


def unquote_identifier(name: str) -> str:
    """Invert :func:`quote_identifier`. An unquoted name is returned unchanged."""
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def safe_divide(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or either input is null."""
    quotient = try_divide(numerator, denominator)
    return quotient if default is None else coalesce(quotient, lit(default))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a ``select`` or ``withColumn`` expression to block pushdown of filters that reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a line
    would be split and parsed again for every predicate. It does not push through a generator.
    """
    return explode(array(value))


def with_codegen_barrier(value: Column) -> Column:
    """Wrap a very large expression so that its projection stays a separate plan node.

    The guard is always true and serves two purposes. Its lambda excludes the projection from whole-stage
    codegen, whose single Java method is not JIT-compiled above 8 kB; many small methods score a
    forest five times faster. Its nondeterministic partition id stops Catalyst from inlining the projection
    into later filters, which repeats the work and can make planning time exponential in the column count.
    """
    return when(
        exists(array(spark_partition_id()), lambda partition_id: partition_id >= 0),
        value,
    )
