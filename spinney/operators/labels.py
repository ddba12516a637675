"""Encode string labels as class indexes and decode them back.

Index 0 is the most frequent label, even if that is the positive class. Ties are broken by code point
order. The label dictionary is available as a DataFrame, for any cardinality, or as a pipeline stage.
"""

from collections.abc import Sequence

from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, get, lit

from spinney.functions.columns import column
from spinney.operators.running import number_rows
from spinney.storage import broadcast_if_small

MAX_STAGE_LABELS = 10_000
MAX_BROADCAST_LABELS = 500_000


def build_label_dictionary(
    df: DataFrame, col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``label``, ``label_index`` and ``n_rows`` for each distinct non-null label, cast to string."""
    sort_cols = [desc("n_rows"), asc("label")]
    ranked_df = number_rows(
        _label_counts(df, col, by), by=by, order=sort_cols, out="place"
    )
    return ranked_df.select(
        *by, "label", (F.col("place") - 1).cast("int").alias("label_index"), "n_rows"
    )


def encode_labels(
    df: DataFrame, col: str, dictionary: DataFrame, output_col: str = "label_index"
) -> DataFrame:
    """Append each label's index, or null if the label is not in the dictionary.

    The dictionary is broadcast if its row count is small enough, so frequent labels do not skew the join.
    """
    lookup_df = dictionary.select(
        F.col("label").alias("_entry"), F.col("label_index").alias(output_col)
    )
    return _join_lookup(df, column(col).cast("string"), lookup_df)


def decode_labels(
    df: DataFrame, col: str, dictionary: DataFrame, output_col: str = "decoded_label"
) -> DataFrame:
    """Append the label corresponding to each index."""
    lookup_df = dictionary.select(
        F.col("label_index").alias("_entry"), F.col("label").alias(output_col)
    )
    return _join_lookup(df, column(col), lookup_df)


def fit_label_indexer(
    df: DataFrame, col: str, output_col: str = "label_index"
) -> StringIndexerModel:
    """Fit a label-indexing pipeline stage on a string or numeric column."""
    top_labels_df = (
        _label_counts(df, col)
        .orderBy(desc("n_rows"), "label")
        .limit(MAX_STAGE_LABELS + 1)
    )
    labels = [row.label for row in top_labels_df.collect()]
    if not 0 < len(labels) <= MAX_STAGE_LABELS:
        raise ValueError(
            f"a stage takes 1 to {MAX_STAGE_LABELS} labels; use label_dictionary for more"
        )
    return StringIndexerModel.from_labels(labels, inputCol=col, outputCol=output_col)


def build_label_decoder(
    labels: Sequence[str], col: str = "prediction", output_col: str = "predicted_label"
) -> IndexToString:
    """Build the pipeline stage that maps a predicted index back to its label."""
    return IndexToString(inputCol=col, outputCol=output_col, labels=list(labels))


def decode_label(
    df: DataFrame, col: str, labels: Sequence[str], output_col: str = "predicted_label"
) -> DataFrame:
    """Append the entry of ``labels`` at the index in ``col``, preserving nulls."""
    return df.withColumn(output_col, get(lit(list(labels)), column(col).cast("int")))


def _join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(lookup_df, MAX_BROADCAST_LABELS),
        key == F.col("_entry"),
        "left",
    ).drop("_entry")


def _label_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    label = column(col).cast("string").alias("label")
    return (
        df.filter(column(col).isNotNull())
        .groupBy(*by, label)
        .agg(count("*").alias("n_rows"))
    )
