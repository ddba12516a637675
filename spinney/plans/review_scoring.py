"""Batch scoring of unaudited reviews and diagnosis lines with saved models."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, when

from spinney.operators import records, scoring
from spinney.operators.ensembles import Ensemble
from spinney.operators.features import has_valid_features, unusable_rows
from spinney.operators.frames import latest_per_key, top_n_per_group
from spinney.sources.model_store import load_ensemble, load_ensembles
from spinney.sources.tables import BIOPSY_LAYOUT, read_line_table, read_table
from spinney.sources.upsert_table import UpsertTable
from spinney.storage import resolve_output_folder, write_table

REVISION = ["id_review", "id_version"]
QA_FORESTS = ("qa_forest", "qa_forest_wide")
SECOND_LOAD_START = datetime(2024, 8, 15)


def forest_soft_scores(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = QA_FORESTS,
    output: str | None = None,
) -> DataFrame:
    """Return each saved forest's raw class scores, probability and prediction for every valid revision."""
    models = load_ensembles(spark, data_dir, names)
    reviews = _scorable_reviews(
        spark,
        data_dir,
        models.values(),
        resolve_output_folder(spark, output, "forest_scores"),
    )
    scored = scoring.apply_models(
        reviews, models, scoring.score, ["raw_0", "raw_1", "probability", "prediction"]
    )
    model_scores = (
        scored.select(*REVISION, "by_model")
        .distinct()
        .select(*REVISION, inline("by_model"))
    )
    return model_scores.select(
        "model_name", *REVISION, "raw_0", "raw_1", "probability", "prediction"
    )


def boosted_scores_decoded(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_boost",
    output: str | None = None,
) -> DataFrame:
    """Return a saved boosted model's margin, probability, prediction and decoded label for every valid revision."""
    model = load_ensemble(spark, data_dir, name)
    reviews = _scorable_reviews(
        spark, data_dir, [model], resolve_output_folder(spark, output, "boosted_scores")
    )
    scored = scoring.score(model, reviews)
    return scored.select(
        *REVISION, "margin", "probability", "prediction", "predicted_label"
    ).distinct()


def forest_hard_votes(
    spark: SparkSession, data_dir: str, name: str = "biopsy_forest"
) -> DataFrame:
    """Classify every valid diagnosis line by majority vote of a saved forest's trees."""
    forest = load_ensemble(spark, data_dir, name)
    points = records.labeled_points(
        read_line_table(spark, data_dir, "biopsy_lines"), BIOPSY_LAYOUT
    )
    predictions = scoring.score_by_vote(
        forest, records.expand_features(points, forest.feature_names)
    )
    return predictions.select("line_id", "label", "votes", "prediction")


def riskiest_reviews(
    spark: SparkSession, data_dir: str, name: str = "qa_forest", per_form: int = 10
) -> DataFrame:
    """Build the audit queue: the top reviews per claim form, ranked by their latest version's failure probability."""
    # Score before deduplicating so that only four columns are shuffled instead of all features.
    scored = scoring.score(
        load_ensemble(spark, data_dir, name),
        read_table(spark, data_dir, "pending_reviews"),
    )
    latest = latest_per_key(
        scored.select(*REVISION, "id_claim_schema", "probability"),
        ["id_review"],
        ["id_version"],
    )
    risk_order = [F.round("probability", 9).desc(), col("id_review")]
    queue = top_n_per_group(
        latest.filter("probability IS NOT NULL"),
        ["id_claim_schema"],
        risk_order,
        per_form,
    )
    return queue.select("id_claim_schema", "place", *REVISION, "probability")


def score_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the upsert table of current review scores, which tracks the first and last load to write each row."""
    schema = "id_review bigint, id_version int, probability double, first_load int, last_load int"
    return UpsertTable(spark, path, schema, keys=("id_review",), version="id_version")


def merge_reviews(
    table: UpsertTable, reviews: DataFrame, model: Ensemble, load_no: int
) -> None:
    """Score and upsert only the reviews in a load that are new or newer than the stored version."""
    stored = table.read(only=reviews).select(
        "id_review", col("id_version").alias("stored_version"), "first_load"
    )
    changed = (
        latest_per_key(
            reviews.select(*REVISION, *model.feature_names),
            ["id_review"],
            ["id_version"],
        )
        .join(stored, "id_review", "left")
        .filter(
            col("stored_version").isNull() | (col("id_version") > col("stored_version"))
        )
        .withColumns(
            {
                "first_load": coalesce("first_load", lit(load_no)),
                "last_load": lit(load_no),
            }
        )
    )
    table.upsert(scoring.score(model, changed))


def review_score_upsert(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_forest",
    second_load_start: datetime = SECOND_LOAD_START,
    output: str | None = None,
) -> DataFrame:
    """Build the score table in two loads and report whether the second inserted, updated or kept each review."""
    model = load_ensemble(spark, data_dir, name)
    reviews = read_table(spark, data_dir, "pending_reviews")
    table = score_table(
        spark, f"{resolve_output_folder(spark, output, 'review_scores')}/scores"
    )
    in_first_load = col("timestamp_reviewed") < lit(second_load_start.isoformat()).cast(
        "timestamp_ntz"
    )
    merge_reviews(table, reviews.filter(in_first_load), model, load_no=1)
    merge_reviews(
        table, reviews.filter(~in_first_load | in_first_load.isNull()), model, load_no=2
    )
    change_type = (
        when(col("first_load") == 2, "inserted")
        .when(col("last_load") == 2, "updated")
        .otherwise("kept")
    )
    return table.read().select(*REVISION, "probability", change_type.alias("change"))


def _scorable_reviews(
    spark: SparkSession, data_dir: str, models: Iterable[Ensemble], folder: str
) -> DataFrame:
    """Return the rows valid for all models, including duplicates, and report the rest in ``unusable_reviews``."""
    features = list(
        dict.fromkeys(name for model in models for name in model.feature_names)
    )
    reviews = read_table(spark, data_dir, "pending_reviews")
    write_table(
        unusable_rows(reviews, features, REVISION), f"{folder}/unusable_reviews"
    )
    return reviews.filter(has_valid_features(reviews, features))
