"""Train random forests and gradient-boosted trees for binary classification with Spark ML.

Spark ML validates some hyperparameters only after training starts. The parameter classes validate
all of them up front, so a search can reject an invalid candidate before using any compute.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Condition

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinney.functions.columns import column
from spinney.operators.features import build_assembler, validate_features
from spinney.operators.frames import Item, Outcome, concurrently

MAX_DEPTH = 30
IMPURITIES = ("gini", "entropy")
FEATURE_SUBSETS = ("auto", "all", "sqrt", "log2", "onethird")

# Cache each row's current node ID when training trees deeper than this, to avoid resending
# the partially built trees to the executors at every level.
NODE_CACHE_DEPTH = 6

# Spark ML's default memory budget for histogram aggregation in one pass over the data.
BYTES_PER_PASS = 256 << 20

# Target number of training rows per task.
ROWS_PER_TASK = 500_000

# Declaring both classes saves Spark a pass to count them and allows one to be absent from the data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True, kw_only=True)
class TreeParams(ABC):
    """Hyperparameters shared by random forests and gradient-boosted trees."""

    num_trees: int
    max_depth: int
    max_bins: int = 32
    min_info_gain: float = 0.0
    min_instances: int = 1
    subsampling_rate: float = 1.0

    def problems(self) -> list[str]:
        """Return the validation errors, or an empty list if the hyperparameters are valid."""
        return [message for is_valid, message in self._rules() if not is_valid]

    def check(self) -> None:
        """Raise ``ValueError`` if :meth:`problems` reports any errors."""
        if errors := self.problems():
            raise ValueError("; ".join(errors))

    @abstractmethod
    def estimator(self, label: str, seed: int) -> Estimator:
        """Build the Spark ML estimator with these hyperparameters."""

    def _rules(self) -> list[tuple[bool, str]]:
        return [
            (self.num_trees >= 1, "num_trees must be at least 1"),
            (
                0 <= self.max_depth <= MAX_DEPTH,
                f"max_depth must lie between 0 and {MAX_DEPTH}",
            ),
            (self.max_bins >= 2, "max_bins must be at least 2"),
            (self.min_info_gain >= 0, "min_info_gain must not be negative"),
            (self.min_instances >= 1, "min_instances must be at least 1"),
            (
                0 < self.subsampling_rate <= 1,
                "subsampling_rate must be above 0 and at most 1",
            ),
        ]

    def _shared_settings(self, label: str, seed: int) -> dict:
        self.check()
        return {
            "labelCol": label,
            "seed": seed,
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInfoGain": self.min_info_gain,
            "minInstancesPerNode": self.min_instances,
            "subsamplingRate": self.subsampling_rate,
            "cacheNodeIds": self.max_depth > NODE_CACHE_DEPTH,
        }


@dataclass(frozen=True, kw_only=True)
class ForestParams(TreeParams):
    """Random forest hyperparameters. ``auto`` considers ``ceil(sqrt(n_features))`` features per split."""

    num_trees: int = 20
    max_depth: int = 5
    impurity: str = "gini"
    feature_subset: str = "auto"

    def __post_init__(self) -> None:
        object.__setattr__(self, "impurity", self.impurity.lower())

    def features_per_split(self, n_features: int) -> int:
        """Return the number of candidate features per split, as Spark ML interprets ``feature_subset``."""
        sizes = {
            "all": n_features,
            "sqrt": n_features**0.5,
            "log2": math.log2(n_features),
            "onethird": n_features / 3,
        }
        return max(
            1,
            math.ceil(
                sizes.get(
                    self.feature_subset, sizes["all" if self.num_trees == 1 else "sqrt"]
                )
            ),
        )

    def grows_by_levels(self, n_features: int) -> bool:
        """Return whether each level trains in one pass, making per-node feature sampling independent of max depth."""
        bytes_per_node = self.features_per_split(n_features) * self.max_bins * 2 * 8
        return (
            self.num_trees * 2 ** (self.max_depth - 1) * bytes_per_node
            <= BYTES_PER_PASS
        )

    def estimator(self, label: str, seed: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.num_trees,
            impurity=self.impurity,
            featureSubsetStrategy=self.feature_subset,
            **self._shared_settings(label, seed),
        )

    def _rules(self) -> list[tuple[bool, str]]:
        return [
            *super()._rules(),
            (
                self.impurity in IMPURITIES,
                f"impurity must be one of {', '.join(IMPURITIES)}",
            ),
            (
                self.feature_subset in FEATURE_SUBSETS,
                f"feature_subset must be one of {', '.join(FEATURE_SUBSETS)}",
            ),
        ]


@dataclass(frozen=True, kw_only=True)
class BoostingParams(TreeParams):
    """Gradient boosting hyperparameters. Each tree is fitted to the residuals of the previous trees.

    With ``thresholds``, one per class, the class with the larger ratio of probability to threshold
    is predicted; ``(0.7, 0.3)`` predicts positive for every row whose probability exceeds 0.3.
    """

    num_trees: int = 10
    max_depth: int = 3
    min_info_gain: float = 0.01
    min_instances: int = 10
    loss: str = "logistic"
    step_size: float = 0.1
    thresholds: tuple[float, ...] | None = None

    def estimator(self, label: str, seed: int) -> GBTClassifier:
        booster = GBTClassifier(
            maxIter=self.num_trees,
            lossType=self.loss,
            stepSize=self.step_size,
            **self._shared_settings(label, seed),
        )
        return (
            booster
            if self.thresholds is None
            else booster.setThresholds(list(self.thresholds))
        )

    def _rules(self) -> list[tuple[bool, str]]:
        thresholds = (0.5, 0.5) if self.thresholds is None else self.thresholds
        thresholds_valid = (
            len(thresholds) == 2 and min(thresholds) >= 0 and max(thresholds) > 0
        )
        return [
            *super()._rules(),
            (self.loss.lower() == "logistic", "loss must be logistic"),
            (0 < self.step_size <= 1, "step_size must be above 0 and at most 1"),
            (
                thresholds_valid,
                "thresholds must be two numbers that are not negative and not both 0",
            ),
        ]


def choose_fit_parallelism(spark: SparkSession, n_rows: int, limit: int) -> int:
    """Return the number of models to fit concurrently on ``n_rows`` rows.

    Concurrency only helps when a single fit leaves cores idle, and each fit caches its own copy of the data.
    """
    tasks_per_fit = 1 + n_rows // ROWS_PER_TASK
    return max(
        1,
        min(
            limit, math.ceil(2 * spark.sparkContext.defaultParallelism / tasks_per_fit)
        ),
    )


def run_fits(
    spark: SparkSession,
    fit: Callable[[Item], Outcome],
    row_counts: Mapping[Item, int],
    limit: int,
) -> dict[Item, Outcome]:
    """Run fits concurrently, largest first. A fit starts only when running fits use fewer than two tasks per core."""
    free_slots, slots_changed = 2 * spark.sparkContext.defaultParallelism, Condition()

    def run_throttled_fit(item: Item) -> Outcome:
        nonlocal free_slots
        n_tasks = 1 + row_counts[item] // ROWS_PER_TASK
        with slots_changed:
            slots_changed.wait_for(lambda: free_slots > 0)
            free_slots -= n_tasks
        try:
            return fit(item)
        finally:
            with slots_changed:
                free_slots += n_tasks
                slots_changed.notify_all()

    fit_order = sorted(row_counts, key=row_counts.get, reverse=True)
    return dict(
        zip(
            fit_order,
            concurrently(spark, run_throttled_fit, fit_order, max(1, limit)),
            strict=True,
        )
    )


def fit_pipeline(
    df: DataFrame, stages: Sequence[Estimator | Transformer]
) -> PipelineModel:
    """Fit the stages in order, each on the output of the previous stage."""
    if df.isEmpty():
        raise ValueError("there are no rows to train on")
    return Pipeline(stages=list(stages)).fit(df)


def train(
    df: DataFrame,
    features: Sequence[str],
    params: TreeParams,
    *,
    label: str = "label",
    seed: int,
) -> PipelineModel:
    """Fit a pipeline of a vector assembler and the estimator defined by ``params`` to a 0/1 label."""
    validate_features(df, features)
    train_df = df.select(
        *map(column, features),
        column(label).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    return fit_pipeline(
        train_df, [build_assembler(features), params.estimator("label", seed)]
    )


def assemble_training_vectors(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``label``, the ``features`` vector and the ``keep`` columns, to be materialized once and reused."""
    validate_features(df, features)
    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    train_df = df.select(*map(column, dict.fromkeys([*features, *keep])), label)
    return (
        build_assembler(features)
        .transform(train_df)
        .select("label", "features", *map(column, keep))
    )


def train_on_vectors(
    vectors: DataFrame, features: Sequence[str], params: TreeParams, *, seed: int
) -> PipelineModel:
    """Fit the same model as :func:`train` from the output of :func:`assemble_training_vectors`."""
    return PipelineModel(
        [build_assembler(features), params.estimator("label", seed).fit(vectors)]
    )


def train_forest(
    df: DataFrame,
    features: Sequence[str],
    *,
    label: str = "label",
    seed: int,
    **hyperparams,
) -> PipelineModel:
    """Train a random forest; ``hyperparams`` are passed to :class:`ForestParams`."""
    return train(df, features, ForestParams(**hyperparams), label=label, seed=seed)


def train_gbt(
    df: DataFrame,
    features: Sequence[str],
    *,
    label: str = "label",
    seed: int,
    **hyperparams,
) -> PipelineModel:
    """Train gradient-boosted trees; ``hyperparams`` are passed to :class:`BoostingParams`."""
    return train(df, features, BoostingParams(**hyperparams), label=label, seed=seed)
