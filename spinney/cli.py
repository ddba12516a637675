"""Command-line interface: ``python -m spinney <job> <input> <output>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, inline_outer

from spinney.functions.columns import column
from spinney.operators import attribution, backtesting, metrics, scoring, what_if
from spinney.operators.conformal import conformal_p_values, conformal_verdict
from spinney.operators.dependence import partial_dependence
from spinney.operators.drift import ks_critical_value, feature_drift
from spinney.operators.ensembles import Ensemble
from spinney.operators.examples import prepare_examples
from spinney.operators.features import ColumnRoles
from spinney.operators.interactions import interaction_summary
from spinney.operators.permutation import permutation_importances
from spinney.operators.training import ForestParams
from spinney.operators.tuning import param_grid
from spinney.plans import (
    audit_boosting,
    audit_forest,
    calibrated_scoring,
    diagnosis,
    extract,
    group_forests,
    intake,
    promotion,
    searches,
)
from spinney.plans.preparation import AUDIT_SEED
from spinney.plans.results import write_tables
from spinney.sources.delimited import read_csv, read_keyed_csv
from spinney.sources.model_store import current_version, load_ensemble
from spinney.sources.tables import AUDIT_ROLES, to_header_roles, read_keyed_parquet
from spinney.storage import clear_scratch, require_unused_output, stage, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows of its result and clean up its intermediate files."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("spinney").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"spinney {options.job}").getOrCreate()
    try:
        require_unused_output(spark, options.output)
        options.run(spark, options).show(truncate=40)
    finally:
        clear_scratch(spark)


def _run_diagnose(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return diagnosis.run_diagnosis(spark, options.input, options.seed, options.output)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return intake.load_complete_audits(spark, options.input, options.output)


def _run_forest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    train = (
        audit_forest.out_of_bag_forest
        if options.out_of_bag
        else audit_forest.default_forest
    )
    return train(
        _read_training_input(spark, options),
        _build_column_roles(options),
        seed=options.seed,
        keep=options.keep,
    ).save(options.output)


def _run_boost(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = audit_boosting.boosted_trees(
        _read_training_input(spark, options),
        _build_column_roles(options),
        seed=options.seed,
        keep=options.keep,
    )
    return result.save(options.output)


def _run_tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    grid = param_grid(
        ForestParams(),
        **{param: getattr(options, param) for param in searches.FOREST_AXES},
    )
    result = searches.tune(
        _read_training_input(spark, options),
        _build_column_roles(options),
        grid,
        seed=options.seed,
        name="tuned_forest",
    )
    candidates = result.save(options.output).orderBy(
        ["is_best", "cv_auroc"], ascending=False
    )
    return candidates.select(
        *searches.FOREST_AXES, "cv_auroc", "test_accuracy", "test_auroc", "test_aupr"
    )


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return extract.run_extract(
        spark, options.input, _build_column_roles(options), options.seed, options.output
    )


def _run_groups(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = _read_training_input(spark, options)
    roles = _build_column_roles(options, options.by)
    return group_forests.forests_by_group(
        df, roles, options.by, options.output, seed=options.seed, keep=options.keep
    )


def _run_backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    time_cols = [options.time, *options.known]
    examples = prepare_examples(
        _read_training_input(spark, options),
        _build_column_roles(options, *time_cols),
        keep=time_cols,
    )
    settings = {
        name: getattr(options, name) for name in ("time", "known", "period", "seed")
    }
    period_metrics = backtesting.backtest(
        examples.rows, examples.features, ForestParams(), **settings
    )
    return write_table(period_metrics, f"{options.output}/result").orderBy(
        "period_start"
    )


def _run_promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_args = (
        _read_training_input(spark, options),
        _build_column_roles(options),
        _resolve_model_dir(spark, options),
        options.name,
        options.output,
    )
    return promotion.retrain_and_promote(
        *job_args, seed=options.seed, keep=options.keep
    )


def _run_calibrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    input_args = (
        _read_training_input(spark, options),
        _build_column_roles(options, *options.keys),
        _read_input(spark, options, options.pending),
    )
    model_args = _resolve_model_dir(spark, options), options.name
    return calibrated_scoring.calibrate_and_score(
        *input_args, options.keys, *model_args, options.output
    )


def _run_inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = _load_model(spark, options)
    df = prepare_examples(
        _read_training_input(spark, options), _build_column_roles(options)
    ).rows
    reports = {
        "permutation_importances": permutation_importances(
            model, df, seed=options.seed
        ),
        "partial_dependence": partial_dependence(model, df),
        "local_effects": what_if.local_effects(model, df),
        "contributions": attribution.summarise_contributions(
            model, attribution.explain(model, df)
        ),
        "interactions": interaction_summary(model, df),
    }
    return write_tables(options.output, reports)["permutation_importances"].orderBy(
        "place"
    )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = _read_input(spark, options, options.input)
    return write_table(scoring.score(_load_model(spark, options), df), options.output)


def _run_explain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = _load_model(spark, options)
    explained = attribution.explain(
        model, _read_input(spark, options, options.input)
    ).filter("score IS NOT NULL")
    contributions = inline(attribution.named_contributions(model))
    return write_table(
        explained.select(
            *map(column, options.keep), "baseline", "score", contributions
        ),
        options.output,
    )


def _run_what_if(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    counterfactuals = what_if.counterfactuals(
        _load_model(spark, options), _read_input(spark, options, options.input)
    )
    return write_table(
        counterfactuals.select(
            *map(column, options.keep), "score", inline_outer("changes")
        ),
        options.output,
    )


def _run_drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reference_df, current_df = (
        _read_input(spark, options, path) for path in (options.before, options.input)
    )
    features = _load_model(spark, options).feature_names
    drift = feature_drift(reference_df, current_df, features, by=options.by)
    has_drifted = col("distance") > ks_critical_value(
        options.false_alarm_rate / len(features)
    )
    report = write_table(drift.withColumn("drifted", has_drifted), options.output)
    return report.orderBy(["drifted", "distance"], ascending=False)


def _run_triage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = _load_model(spark, options)
    verdict = conformal_verdict(options.miss_rate, options.false_alarm_rate)
    calibration_df = scoring.with_rounded_score(
        model,
        prepare_examples(
            _read_training_input(spark, options), _build_column_roles(options)
        ).rows,
    )
    pending_df = scoring.with_rounded_score(
        model, _read_input(spark, options, options.pending)
    )
    p_values = conformal_p_values(
        stage(pending_df.select(*map(column, options.keep), "score")), calibration_df
    )
    return write_table(p_values.withColumn("verdict", verdict), options.output)


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    columns = {
        "label": options.label,
        "prediction": options.prediction,
        "score": options.score,
        "by": options.by,
    }
    return write_table(
        metrics.evaluation_report(spark.read.parquet(options.input), **columns),
        options.output,
    )


def _read_training_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read the training input with deterministic row keys, so splits are reproducible on any cluster."""
    return (read_keyed_parquet if options.parquet else read_keyed_csv)(
        spark, options.input
    )


def _read_input(
    spark: SparkSession, options: argparse.Namespace, path: str
) -> DataFrame:
    return spark.read.parquet(path) if options.parquet else read_csv(spark, path)


def _resolve_model_dir(spark: SparkSession, options: argparse.Namespace) -> str:
    return current_version(spark, options.model) or options.model


def _load_model(spark: SparkSession, options: argparse.Namespace) -> Ensemble:
    return load_ensemble(spark, _resolve_model_dir(spark, options), options.name)


def _build_column_roles(
    options: argparse.Namespace, *extra_ignored: str
) -> ColumnRoles:
    """Build column roles from the options, extending the audit defaults unless ``--label`` is given."""
    audit_roles = AUDIT_ROLES if options.parquet else to_header_roles(AUDIT_ROLES)
    roles = ColumnRoles(options.label) if options.label else audit_roles
    return replace(
        roles,
        ignored=(
            *roles.ignored,
            *options.ignore,
            *getattr(options, "keep", ()),
            *extra_ignored,
        ),
        required=(*roles.required, *options.require),
        classes=tuple(options.classes),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spinney", description="Train, apply, explain and monitor tree ensembles."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str,
        handler: Callable,
        description: str,
        input_help: str = "CSV files with a header",
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.add_argument("input", help=input_help)
        command.add_argument("output", help="a new folder for the results")
        command.set_defaults(run=handler)
        return command

    diagnose = add_job(
        "diagnose",
        _run_diagnose,
        "train and test the diagnosis forest",
        "headerless text files",
    )
    diagnose.add_argument("--seed", type=int, default=diagnosis.DIAGNOSIS_SEED)
    add_job(
        "load",
        _run_load,
        "load audit exports into a typed table and quarantine bad records",
    )

    forest = add_job("forest", _run_forest, "train and test a random forest")
    boost = add_job("boost", _run_boost, "train and test gradient-boosted trees")
    tune = add_job("tune", _run_tune, "choose a random forest by cross-validation")
    forest.add_argument(
        "--out-of-bag",
        action="store_true",
        help="train on all rows and test on those left out",
    )
    groups = add_job(
        "groups",
        _run_groups,
        "train a forest per group and test each against a pooled one",
    )
    groups.add_argument(
        "--by", required=True, help="the column that names a row's group"
    )
    backtest = add_job(
        "backtest",
        _run_backtest,
        "retrain a forest for every period on earlier rows and test it there",
    )
    backtest.add_argument(
        "--time", required=True, help="the column that places a row in a period"
    )
    backtest.add_argument(
        "--known",
        nargs="+",
        default=(),
        help="times that must pass before a row is trained on",
    )
    backtest.add_argument("--period", choices=backtesting.PERIODS, default="quarter")
    extract_command = add_job(
        "extract",
        _run_extract,
        "write the usable rows as CSV in a random order and quarantine the others",
    )
    extract_command.set_defaults(parquet=False)
    promote = add_job(
        "promote",
        _run_promote,
        "train a forest and publish it if it beats a saved model; output may be reused",
    )
    inspect = add_job(
        "inspect",
        _run_inspect,
        "find what a saved model relies on in labelled rows that it never saw",
    )
    calibrate = add_job(
        "calibrate",
        _run_calibrate,
        "learn what a saved model's scores stand for, and score other rows so",
    )
    triage = add_job(
        "triage",
        _run_triage,
        "decide other rows, or leave them open, at error rates that labelled rows ensure",
    )
    triage.add_argument(
        "--miss-rate",
        type=float,
        default=0.05,
        help="the share of positive rows that may be cleared",
    )
    for command in (calibrate, triage):
        command.add_argument("--pending", required=True, help="the rows to score")
    calibrate.add_argument(
        "--keys", nargs="+", required=True, help="the columns that identify one of them"
    )
    supervised_commands = (
        forest,
        boost,
        tune,
        groups,
        backtest,
        promote,
        inspect,
        calibrate,
        triage,
    )
    for command in (*supervised_commands, extract_command):
        command.add_argument(
            "--label", help="the label column; by default the input holds audits"
        )
        command.add_argument(
            "--classes", nargs=2, default=(0, 1), metavar=("NEGATIVE", "POSITIVE")
        )
        command.add_argument(
            "--ignore", nargs="+", default=(), help="columns that are not features"
        )
        command.add_argument(
            "--require",
            nargs="+",
            default=(),
            help="leave out rows where these are null",
        )
        command.add_argument("--seed", type=int, default=AUDIT_SEED)
    for param, values in searches.FOREST_AXES.items():
        tune.add_argument(
            f"--{param.replace('_', '-')}",
            nargs="+",
            type=type(values[0]),
            default=values,
        )

    score = add_job("score", _run_score, "apply a saved model")
    explain = add_job(
        "explain", _run_explain, "divide each row's score among its features"
    )
    whatif = add_job(
        "whatif",
        _run_what_if,
        "find each feature's smallest change that turns a row's verdict",
    )
    drift = add_job(
        "drift", _run_drift, "measure how far a saved model's features have moved"
    )
    drift.add_argument(
        "--before",
        required=True,
        help="the rows to compare with, such as those trained on",
    )
    drift.add_argument(
        "--by", nargs="+", default=(), help="columns to compare separately by"
    )
    for command in (drift, triage):
        command.add_argument(
            "--false-alarm-rate",
            type=float,
            default=0.05,
            help="how often an alarm may be needless",
        )
    for command in (score, explain, whatif, drift, promote, inspect, calibrate, triage):
        command.add_argument(
            "--model",
            required=True,
            help="the folder of the two model tables, or of their versions",
        )
        command.add_argument("--name", required=True, help="the model's name in them")

    for command in (forest, boost, groups, promote, explain, whatif, triage):
        command.add_argument(
            "--keep", nargs="+", default=(), help="columns to carry into the result"
        )
    for command in (*supervised_commands, score, explain, whatif, drift):
        command.add_argument(
            "--parquet",
            action="store_true",
            help="the input is a Parquet table instead",
        )

    evaluate = add_job(
        "evaluate",
        _run_evaluate,
        "accuracy and both areas of scored rows",
        "a Parquet table",
    )
    evaluate.add_argument("--label", default="label")
    evaluate.add_argument("--prediction", default="prediction")
    evaluate.add_argument("--score", default="probability")
    evaluate.add_argument(
        "--by", nargs="+", default=(), help="columns to report separately by"
    )
    return parser
