"""Walk-forward backtesting: train on past data and evaluate on the following period, as in production.

A random split leaks future rows into the training set, which hides how quickly a model degrades.
Here a separate model is trained for each calendar period, on all rows available before it starts.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from spinney.functions.columns import column
from spinney.operators import metrics, scoring
from spinney.operators.features import (
    validate_features,
    has_valid_features,
    all_not_null,
)
from spinney.operators.frames import create_local_df, union_all
from spinney.operators.splits import ROW_KEY, with_row_key
from spinney.operators.training import (
    ROWS_PER_TASK,
    TreeParams,
    run_fits,
    train_on_vectors,
    assemble_training_vectors,
)
from spinney.storage import cached, scratch_path

PERIODS = ("week", "month", "quarter", "year")

# Start dates of the periods in which a row occurred and became available, in days since the Unix epoch.
_PERIOD, _KNOWN = "_period", "_known"
# Hashes used as the partition key and sort key of a training row.
_DEAL, _ORDER = "_deal", "_order"
_USABLE = "_usable"
_METRICS = ("accuracy", "auroc", "aupr")


@dataclass(frozen=True)
class Period:
    """The start date of a non-empty period and the sizes of its training and test sets."""

    start: int
    n_train: int
    n_train_positive: int
    n_test: int
    n_test_positive: int

    @property
    def has_both_classes(self) -> bool:
        return (
            0 < self.n_train_positive < self.n_train
            and 0 < self.n_test_positive < self.n_test
        )


@dataclass(frozen=True)
class TimeSplits:
    """Train/test splits over ``rows``, stored partitioned by period to allow partition pruning."""

    rows: DataFrame
    periods: list[Period]

    def train(self, period: Period) -> DataFrame:
        """Return the rows that were available before the period started."""
        return self.rows.filter(
            (col(_PERIOD) < period.start) & (col(_KNOWN) < period.start)
        )

    def test(self, period: Period) -> DataFrame:
        """Return the rows that fall within the period."""
        return self.rows.filter(col(_PERIOD) == period.start)


def build_expanding_splits(
    df: DataFrame, *, time: str, known: Sequence[str] = (), period: str = "quarter"
) -> TimeSplits:
    """Split rows with a 0/1 ``label`` by the calendar ``period`` of ``time``, scanning the input once.

    A row is in the test set of its own period. It is in the training sets of later periods, but only after
    its ``known`` timestamps, such as the time of the audit that labelled it, have also passed. Rows with a
    null ``known`` timestamp are never used for training, and rows with a null ``time`` are dropped.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")

    def period_start(name: str) -> Column:
        return unix_date(trunc(column(name).cast("date"), period))

    last_known = when(
        all_not_null(known), array_max(array(*map(period_start, [time, *known])))
    )
    dated_df = df.filter(column(time).isNotNull()).withColumns(
        {_KNOWN: last_known, _PERIOD: period_start(time)}
    )
    path = scratch_path(df.sparkSession, "periods")
    dated_df.write.partitionBy(_PERIOD).parquet(path)
    partitioned_df = df.sparkSession.read.schema(dated_df.schema).parquet(path)

    test_counts, train_counts = Counter(), Counter()
    for start, known_period, label, count in (
        partitioned_df.groupBy(_PERIOD, _KNOWN, "label").count().collect()
    ):
        test_counts[start, label] += count
        if known_period is not None:
            train_counts[known_period, label] += count

    def build_period(start: int) -> Period:
        prior_counts = [
            (label, count)
            for (known_period, label), count in train_counts.items()
            if known_period < start
        ]
        n_train = sum(count for _, count in prior_counts)
        n_positive = sum(count for label, count in prior_counts if label == 1)
        return Period(
            start,
            n_train,
            n_positive,
            test_counts[start, 0] + test_counts[start, 1],
            test_counts[start, 1],
        )

    return TimeSplits(
        partitioned_df,
        [build_period(start) for start in sorted({start for start, _ in test_counts})],
    )


def backtest(
    df: DataFrame,
    features: Sequence[str],
    params: TreeParams,
    *,
    time: str,
    known: Sequence[str] = (),
    period: str = "quarter",
    seed: int,
    parallelism: int = 8,
) -> DataFrame:
    """Fit a model for each split from :func:`build_expanding_splits` and evaluate it on the test period.

    Returns ``period_start``, ``n_train``, ``n_train_positive``, ``n_test``, ``n_test_positive``,
    ``accuracy``, ``auroc`` and ``aupr``. The last three are null where either set lacks a class.
    """
    params.check()
    validate_features(df, features)
    spark = df.sparkSession
    required_columns = {"label", ROW_KEY, time, *known, *features}
    projected_df = with_row_key(
        df.select(*[column(name) for name in df.columns if name in required_columns])
    )
    helper_columns = {
        _DEAL: F.hash(ROW_KEY),
        _ORDER: xxhash64("label", *map(column, features)),
        _USABLE: has_valid_features(projected_df, features),
    }
    # Each row is reused in all later training sets, so assemble its vector once and store that instead of the features.
    prepared_df = assemble_training_vectors(
        projected_df.withColumns(helper_columns),
        features,
        list(dict.fromkeys([time, *known, *helper_columns])),
    )
    splits = build_expanding_splits(prepared_df, time=time, known=known, period=period)

    def fit_and_score(test_period: Period) -> DataFrame:
        # Bootstrap samples depend on partitioning and row order. Deriving both from the training rows
        # alone ensures that later rows, including their count, cannot affect the model.
        n_tasks = 1 + test_period.n_train // ROWS_PER_TASK
        train_df = (
            splits.train(test_period)
            .repartitionById(n_tasks, pmod(_DEAL, n_tasks))
            .sortWithinPartitions(_ORDER)
        )
        # Cache because Spark ML reads its input three times.
        with cached(train_df.select("label", "features")) as vectors:
            pipeline = train_on_vectors(vectors, features, params, seed=seed)
        scored_df = scoring.score_vectors(
            pipeline, splits.test(test_period), col(_USABLE)
        )
        return scored_df.select(_PERIOD, "label", "probability", "prediction")

    size_columns = ("n_train", "n_train_positive", "n_test", "n_test_positive")
    report_df = create_local_df(
        spark,
        map(astuple, splits.periods),
        f"{_PERIOD} int, {' bigint, '.join(size_columns)} bigint",
    )
    if train_sizes := {p: p.n_train for p in splits.periods if p.has_both_classes}:
        scores = union_all(
            run_fits(spark, fit_and_score, train_sizes, parallelism).values()
        )
        report_df = report_df.join(
            metrics.evaluation_report(scores, score="probability", by=[_PERIOD]),
            _PERIOD,
            "left",
        )
    else:
        report_df = report_df.withColumns(
            dict.fromkeys(_METRICS, lit(None).cast("double"))
        )
    return report_df.select(
        date_from_unix_date(_PERIOD).alias("period_start"), *size_columns, *_METRICS
    )
