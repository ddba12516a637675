"""Measure feature drift between two tables with the exact Kolmogorov-Smirnov distance.

Both tables are aggregated per feature and distinct value before the shuffle, so a binary feature
produces only two rows per task. Running totals are then computed in parallel over range partitions,
so a high-cardinality feature or a skewed group is spread across the cluster rather than run in one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from spinney.functions.columns import column, is_finite, safe_divide
from spinney.operators.features import validate_features, feature_array
from spinney.operators.frames import create_local_df, union_all
from spinney.operators.running import running_totals
from spinney.storage import stage

_SAMPLE_SIZE_COLUMNS = ["n_before", "n_after"]
_COUNT_COLUMNS = [
    *_SAMPLE_SIZE_COLUMNS,
    *(f"{side}_missing" for side in _SAMPLE_SIZE_COLUMNS),
]


def feature_drift(
    before: DataFrame,
    after: DataFrame,
    features: Sequence[str],
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute univariate drift per ``feature`` and per ``by`` group in either table, including null groups.

    ``n_before`` and ``n_after`` count finite values; ``n_before_missing`` and ``n_after_missing`` count
    null, NaN and infinite ones. ``distance`` is the maximum absolute difference between the empirical
    CDFs of the finite values, and ``at_value`` is the lowest value where it occurs. Both are null if
    either table has no finite values. Values are not rounded or binned, and -0.0 equals 0.0.
    """
    group_aliases = {f"group{index}": name for index, name in enumerate(by)}
    keys = [*group_aliases, "position"]
    sides = zip((before, after), _SAMPLE_SIZE_COLUMNS, strict=True)
    unpivoted_df = union_all(
        _unpivot_features(df, features, group_aliases, side) for df, side in sides
    )
    count_aggs = [
        count_if(col("side") == side).alias(side) for side in _SAMPLE_SIZE_COLUMNS
    ]
    counts = stage(unpivoted_df.groupBy(*keys, "value").agg(*count_aggs))
    missing_counts = counts.filter("value IS NULL").select(
        *keys, *[col(n).alias(f"{n}_missing") for n in _SAMPLE_SIZE_COLUMNS]
    )

    # The complementary CDFs differ by the same amount as the CDFs. Integer arithmetic keeps ties exact.
    above_before, above_after = (
        expr(f"cast({n}_running - {n} AS decimal(19, 0))") for n in _SAMPLE_SIZE_COLUMNS
    )
    scaled_diff = F.abs(
        above_before * col("n_after_total") - above_after * col("n_before_total")
    )
    ranked_df = running_totals(
        counts.filter("value IS NOT NULL"),
        by=keys,
        order="value",
        sums=_SAMPLE_SIZE_COLUMNS,
    )
    parts = [
        ranked_df.select(
            *keys,
            *_SAMPLE_SIZE_COLUMNS,
            struct((-scaled_diff).alias("less"), "value").alias("widest"),
        ),
        missing_counts,
    ]
    if not by:
        parts.append(
            create_local_df(
                before.sparkSession, zip(range(len(features))), "position int"
            )
        )
    sum_aggs = [zeroifnull(F.sum(n)).alias(n) for n in _COUNT_COLUMNS]
    max_diff_df = (
        union_all(parts).groupBy(*keys).agg(*sum_aggs, F.min("widest").alias("widest"))
    )

    n_pairs = (col("n_before").cast("decimal(19, 0)") * col("n_after")).cast("double")
    return max_diff_df.select(
        *[col(key).alias(name) for key, name in group_aliases.items()],
        get(lit(list(features)), "position").alias("feature"),
        *_COUNT_COLUMNS,
        safe_divide(F.abs("widest.less").cast("double"), n_pairs).alias("distance"),
        when(n_pairs > 0, col("widest.value")).alias("at_value"),
    )


def ks_critical_value(false_alarm_rate: float) -> Column:
    """Return the critical ``distance`` at significance level ``false_alarm_rate``, given ``n_before`` and ``n_after``.

    Uses Smirnov's large-sample approximation, which is conservative for features with many ties.
    Divide the rate by the number of features (Bonferroni correction) to bound the family-wise error rate.
    """
    if not 0 < false_alarm_rate < 1:
        raise ValueError("false_alarm_rate must lie between 0 and 1")
    size_factor = safe_divide(lit(1), col("n_before")) + safe_divide(
        lit(1), col("n_after")
    )
    return sqrt(size_factor * math.log(2 / false_alarm_rate) / 2)


def _unpivot_features(
    df: DataFrame, features: Sequence[str], group_aliases: dict[str, str], side: str
) -> DataFrame:
    validate_features(df, features)
    unpivoted_df = df.select(
        *[column(name).alias(key) for key, name in group_aliases.items()],
        lit(side).alias("side"),
        posexplode(feature_array(features)).alias("position", "value"),
    )
    return unpivoted_df.withColumn(
        "value", when(is_finite(col("value")), col("value") + 0.0)
    )
