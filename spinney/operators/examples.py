"""Prepare training examples from a labelled DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from spinney.functions.columns import column
from spinney.operators.features import (
    ColumnRoles,
    feature_columns,
    has_valid_features,
    encode_label,
    all_not_null,
    invalid_feature_names,
)
from spinney.operators.splits import ROW_KEY, TEST, TRAIN, assign_split, with_row_key

ORIGINAL_LABEL_COLUMN = "_given_label"

# Columns added during splitting, training and scoring.
RESERVED_NAMES = frozenset(
    "label label_index split fold features rawprediction raw_0 raw_1 margin probability votes prediction "
    "predicted_label test_error".split()
)


@dataclass(frozen=True)
class Examples:
    """Valid ``rows`` with their ``features`` and a 0/1 ``label``, plus a report of rejected rows in ``unusable``."""

    rows: DataFrame
    features: list[str]
    unusable: DataFrame

    def split(self, seed: int) -> "Examples":
        """Return a copy with a ``split`` column assigning about 70% of rows to train and 30% to test."""
        return replace(self, rows=assign_split(self.rows, ROW_KEY, seed=seed))

    @property
    def train(self) -> DataFrame:
        """The training set. Requires the ``split`` column."""
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test set. Requires the ``split`` column."""
        return self.rows.filter(col("split") == TEST)

    def sizes(self) -> dict[str, int]:
        """Return ``n_usable``, ``n_positive``, ``n_train`` and ``n_test``. Requires the ``split`` column."""
        counts_df = self.rows.agg(
            count("*").alias("n_usable"),
            count_if(col("label") == 1).alias("n_positive"),
            count_if(col("split") == TRAIN).alias("n_train"),
            count_if(col("split") == TEST).alias("n_test"),
        )
        return counts_df.first().asDict()


def prepare_examples(
    df: DataFrame, roles: ColumnRoles, keep: Sequence[str] = ()
) -> Examples:
    """Validate the feature columns and separate valid rows (known class, finite features) from invalid ones.

    Each invalid row is reported with ``bad_label`` and ``bad_features``. The latter also lists
    required columns that are null.

    Only the features, the ``keep`` columns and the label (as ``ORIGINAL_LABEL_COLUMN``) are passed through.
    Input without a ``ROW_KEY`` is read once, and this projection is staged for all later passes.
    """
    features = feature_columns(df.drop(ROW_KEY), roles)
    label = encode_label(df, roles)
    passthrough_cols = list(dict.fromkeys([*keep, roles.label]))
    conflicts = [name for name in [*keep, *features] if name.lower() in RESERVED_NAMES]
    if conflicts:
        raise ValueError(
            f"these columns have the names of results; rename them first: {', '.join(conflicts)}"
        )

    selected_cols = {*passthrough_cols, *features, *roles.required, ROW_KEY}
    keyed_df = with_row_key(
        df.select(*[column(name) for name in df.columns if name in selected_cols])
    )
    is_valid = (
        label.isNotNull()
        & has_valid_features(keyed_df, features)
        & all_not_null(roles.required)
    )
    invalid_df = keyed_df.filter(~is_valid).select(
        *map(column, passthrough_cols),
        label.isNull().alias("bad_label"),
        invalid_feature_names(
            keyed_df, list(dict.fromkeys([*features, *roles.required]))
        ).alias("bad_features"),
    )
    valid_df = keyed_df.filter(is_valid).withColumns(
        {ORIGINAL_LABEL_COLUMN: column(roles.label), "label": label}
    )
    return Examples(valid_df, features, invalid_df)
