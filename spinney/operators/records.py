"""Parse and clean headerless records with positional fields into labelled examples."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    assert_true,
    coalesce,
    concat,
    count,
    count_if,
    element_at,
    get,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from spinney.functions.columns import column, with_pushdown_barrier
from spinney.functions.text import (
    all_numbers_finite,
    parse_decimal_array,
    parse_finite_number,
    is_full_match,
)
from spinney.operators.frames import create_local_df, fill_missing_keys

OnError = Literal["error", "drop"]


@dataclass(frozen=True)
class RecordLayout:
    """Layout of a delimited record: leading IDs, numeric features, then the class. Positions are zero-based."""

    width: int
    positive_class: float
    n_ids: int = 1
    may_be_missing: tuple[int, ...] = ()
    missing_marker: str = "?"
    separator: str = ","

    @property
    def feature_names(self) -> list[str]:
        """Feature column names, derived from the field positions."""
        return [f"field_{position}" for position in range(self.n_ids, self.width - 1)]


def split_fields(
    df: DataFrame, col: str, sep: str = ",", out: str = "fields"
) -> DataFrame:
    """Split a line at every separator. Empty fields are preserved, and quotes are treated as literal characters."""
    return df.withColumn(out, with_pushdown_barrier(split(column(col), re.escape(sep))))


def require_field_count(
    df: DataFrame, col: str, width: int, on_error: OnError = "error"
) -> DataFrame:
    """Keep records with exactly ``width`` fields; other records fail the job or are dropped."""
    error_message = concat(
        lit(f"expected {width} fields, found "), size(column(col)).cast("string")
    )
    return _enforce_condition(df, size(column(col)) == width, error_message, on_error)


def drop_missing_records(
    df: DataFrame, col: str, positions: Sequence[int], marker: str = "?"
) -> DataFrame:
    """Drop records that have the missing-value marker at any of the ``positions``."""
    return df.filter(_first_missing_position(column(col), positions, marker).isNull())


def drop_leading_fields(df: DataFrame, col: str, n: int = 1) -> DataFrame:
    """Remove the first ``n`` fields without parsing them."""
    return df.withColumn(col, F.slice(column(col), n + 1, size(column(col))))


def to_doubles(df: DataFrame, col: str, on_error: OnError = "error") -> DataFrame:
    """Parse all fields as finite decimal numbers; other records fail the job or are dropped."""
    parsed = df.withColumn(
        "_numbers", with_pushdown_barrier(parse_decimal_array(column(col)))
    )
    error_message = concat(
        lit("not all fields are finite numbers: "), array_join(column(col), ",")
    )
    valid_df = _enforce_condition(
        parsed, all_numbers_finite(F.col("_numbers")), error_message, on_error
    )
    return valid_df.withColumn(col, F.col("_numbers")).drop("_numbers")


def binarize_label(
    df: DataFrame, col: str, positive_class: object, out: str = "label"
) -> DataFrame:
    """Add a label that is 1 where ``col`` equals ``positive_class`` and 0 otherwise."""
    return df.withColumn(out, when(column(col) == positive_class, 1).otherwise(0))


def to_labeled_arrays(df: DataFrame, col: str, positive_class: float) -> DataFrame:
    """Replace a numeric array with ``label`` (its last element, binarized) and ``features`` (the rest)."""
    values = column(col)
    labeled = binarize_label(
        df.withColumn("label", element_at(values, -1)), "label", positive_class
    )
    return labeled.withColumn("features", F.slice(values, 1, size(values) - 1)).drop(
        col
    )


def to_labeled_vectors(df: DataFrame, col: str, positive_class: float) -> DataFrame:
    """Apply :func:`to_labeled_arrays` and convert ``features`` to a Spark ML dense vector."""
    return to_labeled_arrays(df, col, positive_class).withColumn(
        "features", array_to_vector(F.col("features"))
    )


def labeled_points(
    lines: DataFrame, layout: RecordLayout, *, strict: bool = False
) -> DataFrame:
    """Replace ``line`` with ``label`` and ``features``, keeping only lines that are valid for training.

    Lines with a marked missing value are dropped. Other invalid lines are also dropped, unless
    ``strict`` is set, in which case they fail the job.
    """
    on_error: OnError = "error" if strict else "drop"
    records = split_fields(lines, "line", layout.separator).drop("line")
    records = require_field_count(records, "fields", layout.width, on_error)
    records = drop_missing_records(
        records, "fields", layout.may_be_missing, layout.missing_marker
    )
    records = to_doubles(
        drop_leading_fields(records, "fields", layout.n_ids), "fields", on_error
    )
    return to_labeled_arrays(records, "fields", layout.positive_class)


def expand_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the ``features`` array into one column per name."""
    return df.withColumns(
        {name: F.col("features")[i] for i, name in enumerate(names)}
    ).drop("features")


def parse_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse every line, adding ``label`` and ``features`` if it is valid or a rejection ``reason`` if not.

    The reason is the first failed check, in order: ``blank``, ``field_count``, ``missing``, ``bad_number``.
    ``n_fields`` is the field count, and ``bad_field`` is the offending position for the last two reasons.
    """
    fields, reason = F.col("fields"), F.col("reason")
    values = F.slice(fields, layout.n_ids + 1, layout.width)
    missing_pos = _first_missing_position(
        fields, layout.may_be_missing, layout.missing_marker
    )
    rejection_reason = (
        when(is_full_match(F.col("line"), " *+"), "blank")
        .when(size(fields) != layout.width, "field_count")
        .when(missing_pos.isNotNull(), "missing")
        .when(~all_numbers_finite(F.col("_numbers")), "bad_number")
    )
    invalid_pos = array_position(
        transform(values, lambda value: parse_finite_number(value).isNull()), True
    )
    bad_field = when(reason == "missing", missing_pos).when(
        reason == "bad_number", invalid_pos + (layout.n_ids - 1)
    )
    validated = (
        split_fields(lines, "line", layout.separator)
        .withColumn("_numbers", with_pushdown_barrier(parse_decimal_array(values)))
        .withColumn("reason", rejection_reason)
        .withColumns({"n_fields": size(fields), "bad_field": bad_field.cast("int")})
        .withColumn("_numbers", when(reason.isNull(), F.col("_numbers")))
        .drop("fields")
    )
    labeled = to_labeled_arrays(validated, "_numbers", layout.positive_class)
    return labeled.withColumn("label", when(reason.isNull(), F.col("label")))


def rejected_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the lines that :func:`labeled_points` drops, with rejection reasons from :func:`parse_lines`."""
    return (
        parse_lines(lines, layout)
        .filter(F.col("reason").isNotNull())
        .drop("label", "features")
    )


def profile_fields(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Count the numeric, missing and invalid values of each non-ID field, and report its min and max.

    Only lines with the expected field count are included.
    """
    records = require_field_count(
        split_fields(lines, "line", layout.separator), "fields", layout.width, "drop"
    )
    is_missing = F.col("text") == layout.missing_marker
    number = F.col("number")
    field_stats = (
        drop_leading_fields(records, "fields", layout.n_ids)
        .select(posexplode("fields").alias("position", "text"))
        .withColumn("number", when(~is_missing, parse_finite_number(F.col("text"))))
        .groupBy((F.col("position") + layout.n_ids).alias("field_no"))
        .agg(
            count(number).alias("n_numbers"),
            count_if(is_missing).alias("n_missing"),
            count_if(number.isNull() & ~is_missing).alias("n_bad"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    positions = create_local_df(
        lines.sparkSession,
        [(i,) for i in range(layout.n_ids, layout.width)],
        "field_no int",
    )
    return fill_missing_keys(
        positions, field_stats, zero=["n_numbers", "n_missing", "n_bad"]
    )


def _first_missing_position(
    fields: Column, positions: Sequence[int], marker: str
) -> Column:
    missing_positions = [
        when(get(fields, position) == marker, position)
        for position in sorted(positions)
    ]
    return coalesce(*missing_positions, lit(None).cast("int"))


def _enforce_condition(
    df: DataFrame, condition: Column, error_message: Column, on_error: OnError
) -> DataFrame:
    if on_error == "drop":
        return df.filter(condition)
    if on_error == "error":
        return df.filter(assert_true(condition, error_message).isNull())
    raise ValueError(f"on_error must be 'error' or 'drop', not {on_error!r}")
