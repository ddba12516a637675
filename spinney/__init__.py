"""Tree-ensemble classification on Spark, from raw delimited files to metrics and curves."""

from spinney.operators import curves, metrics
from spinney.operators.attribution import explain
from spinney.operators.backtesting import backtest
from spinney.operators.calibration import apply_calibration, fit_calibration
from spinney.operators.conformal import conformal_p_values, conformal_verdict
from spinney.operators.correlation import correlations
from spinney.operators.dependence import partial_dependence
from spinney.operators.drift import feature_drift
from spinney.operators.ensembles import Ensemble, export_ensemble
from spinney.operators.examples import prepare_examples
from spinney.operators.features import ColumnRoles
from spinney.operators.incomplete import score_with_bounds
from spinney.operators.interactions import interaction_summary, strongest_interactions
from spinney.operators.many_forests import grow_forests, score_by_own_forest
from spinney.operators.permutation import permutation_importances
from spinney.operators.records import RecordLayout, labeled_points
from spinney.operators.scoring import score, score_by_vote
from spinney.operators.significance import compare_areas
from spinney.operators.splits import assign_folds, train_test_split
from spinney.operators.training import (
    BoostingParams,
    ForestParams,
    train,
    train_forest,
    train_gbt,
)
from spinney.operators.what_if import counterfactuals, local_effects
from spinney.sources.model_store import load_ensemble, save_ensemble
from spinney.sources.text import read_lines
from spinney.storage import clear_scratch

__all__ = [
    "BoostingParams",
    "ColumnRoles",
    "Ensemble",
    "ForestParams",
    "RecordLayout",
    "apply_calibration",
    "assign_folds",
    "backtest",
    "clear_scratch",
    "compare_areas",
    "conformal_p_values",
    "conformal_verdict",
    "correlations",
    "counterfactuals",
    "curves",
    "explain",
    "export_ensemble",
    "feature_drift",
    "fit_calibration",
    "grow_forests",
    "interaction_summary",
    "labeled_points",
    "load_ensemble",
    "local_effects",
    "metrics",
    "partial_dependence",
    "permutation_importances",
    "prepare_examples",
    "read_lines",
    "save_ensemble",
    "score",
    "score_by_own_forest",
    "score_by_vote",
    "score_with_bounds",
    "strongest_interactions",
    "train",
    "train_forest",
    "train_gbt",
    "train_test_split",
]
