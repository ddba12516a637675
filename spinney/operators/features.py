"""Select feature columns by exclusion, validate them and assemble them into vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    posexplode,
    when,
    zip_with,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from spinney.functions.columns import column, is_finite, quote_identifier
from spinney.operators.frames import create_local_df, fill_missing_keys


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles for a labelled table. Any column not listed is treated as a feature.

    Names are matched exactly. Ignored or dropped columns do not have to exist in the table.
    ``classes`` holds the negative and positive label values. Rows with a null in any ``required``
    column are known to be incomplete and are filtered out without being reported.
    """

    label: str
    ignored: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    classes: tuple[object, object] = (0, 1)

    def role_of(self, name: str) -> str:
        """Return the column's role: ``label``, ``ignored``, ``dropped`` or ``feature``."""
        return self._named_roles().get(name, "feature")

    def role_column(self, name_col: Column) -> Column:
        """Return an expression equivalent to :meth:`role_of` for a column of names."""
        role_cases = [
            when(name_col == name, role) for name, role in self._named_roles().items()
        ]
        return coalesce(*role_cases, lit("feature"))

    def _named_roles(self) -> dict[str, str]:
        return (
            dict.fromkeys(self.dropped, "dropped")
            | dict.fromkeys(self.ignored, "ignored")
            | {self.label: "label"}
        )


def feature_columns(df: DataFrame, roles: ColumnRoles) -> list[str]:
    """Return the feature column names in schema order, after validating their types."""
    features = [name for name in df.columns if roles.role_of(name) == "feature"]
    validate_features(df, features)
    return features


def select_features(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select only the feature columns."""
    return df.select(*map(column, feature_columns(df, roles)))


def validate_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise an error listing any features that are missing, or are neither numeric nor boolean."""
    if not features:
        raise ValueError("there are no feature columns")
    dtypes = {field.name: field.dataType for field in df.schema}
    missing_cols = [name for name in features if name not in dtypes]
    if missing_cols:
        raise ValueError(
            f"features are missing from the table: {', '.join(missing_cols)}"
        )
    unsupported_cols = [
        name
        for name in features
        if not isinstance(dtypes[name], (NumericType, BooleanType))
    ]
    if unsupported_cols:
        details = ", ".join(
            f"{name} ({dtypes[name].simpleString()})" for name in unsupported_cols
        )
        raise TypeError(f"features must be numeric or boolean: {details}")


def all_not_null(cols: Sequence[str]) -> Column:
    """Return a predicate that is true when all of ``cols`` are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in cols) or "true"
    )


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``. Unlike ``dropna``, this keeps NaN."""
    return df.filter(all_not_null(cols))


def has_valid_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return a predicate checking that all features are non-null and finite. Null checks push down to Parquet."""
    return F.expr(" AND ".join(_validity_predicates(df, features)))


def invalid_feature_names(df: DataFrame, features: Sequence[str]) -> Column:
    """Return an array column naming each row's null, NaN or infinite features."""
    valid_flags = F.expr(f"array({', '.join(_validity_predicates(df, features))})")
    names = lit(list(features))
    return array_compact(
        zip_with(names, valid_flags, lambda name, is_valid: when(~is_valid, name))
    )


def unusable_rows(
    df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns of rows with invalid features, listing those features in ``bad_features``."""
    bad_features = invalid_feature_names(df, features).alias("bad_features")
    return df.filter(~has_valid_features(df, features)).select(
        *map(column, keep), bad_features
    )


def encode_label(df: DataFrame, roles: ColumnRoles) -> Column:
    """Encode the label as 0 or 1, or null if it matches neither class."""
    if roles.label not in df.columns:
        raise ValueError(f"the label column {roles.label} is missing from the table")
    if isinstance(df.schema[roles.label].dataType, StringType):
        label, (negative, positive) = column(roles.label), map(str, roles.classes)
    else:
        label, (negative, positive) = column(roles.label).cast("double"), map(
            float, roles.classes
        )
    return when(label == positive, 1).when(label == negative, 0)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the features into an array of doubles in the given order, casting true to 1."""
    return F.expr(
        f"array({', '.join(f'cast({quote_identifier(name)} AS double)' for name in features)})"
    )


def build_assembler(
    features: Sequence[str], output_col: str = "features"
) -> VectorAssembler:
    """Build the pipeline stage that assembles features into a vector and records their order.

    Nulls become NaN, which is rejected during training and produces null outputs during scoring.
    """
    return VectorAssembler(
        inputCols=[quote_identifier(name) for name in features],
        outputCol=output_col,
        handleInvalid="keep",
    )


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Append the features as a Spark ML vector. A null or NaN feature fails the job."""
    validate_features(df, features)
    return build_assembler(features, output_col).setHandleInvalid("error").transform(df)


def profile_feature_validity(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count null, NaN, infinite and finite values per feature, and flag features that block training."""
    value = col("value")
    finite_value = when(is_finite(value), value)
    count_exprs = {
        "n_null": count_if(value.isNull()),
        "n_nan": count_if(isnan(value)),
        "n_infinite": count_if(~isnan(value) & ~is_finite(value)),
        "n_finite": count(finite_value),
    }
    stats_df = (
        df.select(posexplode(feature_array(features)).alias("position", "value"))
        .groupBy("position")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(features), "position int, feature string"
    )
    return fill_missing_keys(names_df, stats_df, zero=list(count_exprs)).select(
        "feature",
        "position",
        *count_exprs,
        "min_value",
        "max_value",
        F.expr("n_null + n_nan + n_infinite > 0").alias("blocks_training"),
    )


def _validity_predicates(df: DataFrame, features: Sequence[str]) -> list[str]:
    float_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    }
    return [
        (
            f"({quote_identifier(name)} IS NOT NULL AND abs({quote_identifier(name)}) < double('inf'))"
            if name in float_cols
            else f"{quote_identifier(name)} IS NOT NULL"
        )
        for name in features
    ]
