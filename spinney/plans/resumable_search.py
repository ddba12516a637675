"""Cross-validated grid search that can resume after an interruption without repeating completed fits."""

import hashlib
import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from spinney.functions.columns import column
from spinney.operators.ensembles import export_ensemble
from spinney.operators.examples import Examples
from spinney.operators.frames import concurrently, create_local_df
from spinney.operators.splits import ROW_KEY, assign_folds
from spinney.operators.training import (
    ROWS_PER_TASK,
    ForestParams,
    TreeParams,
    choose_fit_parallelism,
    train_on_vectors,
    assemble_training_vectors,
)
from spinney.operators.tuning import member_areas, param_grid
from spinney.plans.preparation import AUDIT_SEED, audit_examples
from spinney.storage import (
    cached,
    list_committed_tables,
    resolve_output_folder,
    temporary_scratch,
    write_table,
)

log = logging.getLogger(__name__)

SMALL_FOREST_GRID = param_grid(
    ForestParams(), impurity=("gini", "entropy"), max_depth=(3, 5)
)

_RESULT_SCHEMA = "candidate int, fold int, auroc double, n_held_out bigint, n_usable bigint, run_no int"


def continue_search(
    examples: Examples,
    grid: Sequence[TreeParams],
    folder: str,
    *,
    seed: int,
    folds: int = 3,
    max_fits: int | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Compute up to ``max_fits`` results missing from ``folder`` and return all saved results.

    Each result is saved as soon as it is computed and contains ``candidate`` (the index in ``grid``),
    ``fold``, ``auroc``, ``n_held_out``, ``n_usable`` and ``run_no`` (incremented by each call that
    computes new results). Results are stored under a hash of the rows, folds, grid and seed, so
    results from a different search are never reused. Forests that differ only in depth are derived by
    truncating the deepest pending one, provided this gives the same trees as fitting each separately.
    """
    for candidate in grid:
        candidate.check()
    spark = examples.rows.sparkSession
    features = examples.features
    columns = [column(name) for name in (ROW_KEY, "fold", "label", *features)]
    df = assign_folds(examples.rows, ROW_KEY, seed=seed, folds=folds).select(*columns)
    n_usable, content_hash = df.agg(
        count("*"), F.sum(xxhash64(*columns).cast("decimal(38, 0)"))
    ).first()
    digest = hashlib.sha256(
        repr((n_usable, content_hash, features, list(grid), seed, folds)).encode()
    ).hexdigest()
    search_dir = f"{folder}/search-{digest[:32]}"

    saved_results = _read_saved_results(spark, search_dir).collect()
    run_no = 1 + max((result.run_no for result in saved_results), default=0)
    completed = {(result.candidate, result.fold) for result in saved_results}
    pending = [
        (index, fold)
        for index in range(len(grid))
        for fold in range(folds)
        if (index, fold) not in completed
    ]
    log.info(
        "run %d: %d results are saved and %d missing",
        run_no,
        len(completed),
        len(pending),
    )
    if not (
        fit_groups := _group_candidates_by_fit(grid, pending[:max_fits], len(features))
    ):
        return _read_saved_results(spark, search_dir)

    # Bootstrap samples depend on partitioning and row order. Deriving both from the data alone
    # makes fits reproducible across restarts and cluster sizes.
    partitioned_df = df.repartition(
        1 + n_usable // ROWS_PER_TASK, ROW_KEY
    ).sortWithinPartitions(*columns)
    with cached(
        assemble_training_vectors(partitioned_df, features, keep=["fold", *features])
    ) as vectors_df:
        # The count materializes the cache. Otherwise, concurrent fits would each try to populate it.
        fold_sizes = dict(vectors_df.groupBy("fold").count().collect())

        def fit_and_evaluate(fit_group: tuple[list[int], int]) -> None:
            candidate_indices, fold = fit_group
            candidates = [grid[index] for index in candidate_indices]
            if fold_sizes.get(fold, 0) == n_usable:
                raise ValueError("there are no rows to train on")
            train_df = vectors_df.filter(col("fold") != fold).select(
                "label", "features"
            )
            pipeline = train_on_vectors(
                train_df,
                features,
                max(candidates, key=lambda params: params.max_depth),
                seed=seed,
            )
            with temporary_scratch(spark):
                aucs = member_areas(
                    vectors_df.filter(col("fold") == fold),
                    export_ensemble(spark, pipeline),
                    candidates,
                )
            metrics = {
                candidate_indices[auc.member]: (
                    auc.auroc,
                    auc.n_positive + auc.n_negative,
                )
                for auc in aucs
            }
            for index in candidate_indices:
                result = (index, fold, *metrics.get(index, (None, 0)), n_usable, run_no)
                write_table(
                    create_local_df(spark, [result], _RESULT_SCHEMA),
                    f"{search_dir}/{index}-{fold}-{uuid.uuid4().hex}",
                )

        concurrently(
            spark,
            fit_and_evaluate,
            fit_groups,
            choose_fit_parallelism(spark, n_usable, parallelism),
        )
    return _read_saved_results(spark, search_dir)


def resumable_forest_search(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[ForestParams] = SMALL_FOREST_GRID,
    seed: int = AUDIT_SEED,
    first_run_fits: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Run a forest grid search on all valid audits, stopping after ``first_run_fits`` and then resuming."""
    folder = resolve_output_folder(spark, output, "forest_search")
    continue_search(
        audit_examples(spark, data_dir),
        grid,
        folder,
        seed=seed,
        max_fits=first_run_fits,
    )
    results = continue_search(audit_examples(spark, data_dir), grid, folder, seed=seed)
    param_rows = [
        (index, params.impurity, params.max_depth) for index, params in enumerate(grid)
    ]
    candidates = create_local_df(
        spark, param_rows, "candidate int, impurity string, max_depth int"
    )
    return candidates.join(results, "candidate").drop("candidate")


def _group_candidates_by_fit(
    grid: Sequence[TreeParams], pending: Sequence[tuple[int, int]], n_features: int
) -> list[tuple[list[int], int]]:
    """Group ``pending`` (candidate index, fold) pairs into one (candidate indices, fold) entry per fit."""
    groups: dict[tuple[TreeParams, int], list[int]] = {}
    for index, fold in pending:
        group_params = grid[index]
        if isinstance(group_params, ForestParams) and group_params.grows_by_levels(
            n_features
        ):
            group_params = replace(group_params, max_depth=0)
        groups.setdefault((group_params, fold), []).append(index)
    return [
        (candidate_indices, fold) for (_, fold), candidate_indices in groups.items()
    ]


def _read_saved_results(spark: SparkSession, home: str) -> DataFrame:
    paths = [f"{home}/{name}" for name in list_committed_tables(spark, home)]
    return (
        spark.read.schema(_RESULT_SCHEMA).parquet(*paths)
        if paths
        else create_local_df(spark, [], _RESULT_SCHEMA)
    )
