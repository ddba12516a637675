"""Stateless streams that clean diagnosis lines and score reviews as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinney.operators import records, scoring
from spinney.operators.ensembles import Ensemble
from spinney.operators.frames import latest_per_key
from spinney.operators.records import RecordLayout
from spinney.sources.model_store import load_ensemble
from spinney.sources.tables import BIOPSY_LAYOUT, stream_table, strip_line_endings
from spinney.sources.upsert_table import UpsertTable
from spinney.storage import resolve_output_folder
from spinney.streaming.sinks import start_append_stream, start_upsert_stream, wait_for


def start_line_intake(
    lines: DataFrame,
    folder: str,
    layout: RecordLayout = BIOPSY_LAYOUT,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append valid lines to ``points`` as labelled features, and rejected lines to ``quarantine``."""
    lines = strip_line_endings(lines)
    return [
        start_append_stream(
            records.labeled_points(lines, layout), f"{folder}/points", trigger_interval
        ),
        start_append_stream(
            records.rejected_lines(lines, layout),
            f"{folder}/quarantine",
            trigger_interval,
        ),
    ]


def stream_biopsy_labeled_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new diagnosis lines into the training table in ``output``, and return the table."""
    folder = resolve_output_folder(spark, output, "biopsy_stream")
    wait_for(*start_line_intake(stream_table(spark, data_dir, "biopsy_lines"), folder))
    schema = "line_id bigint, file_name string, label int, features array<double>"
    return spark.read.schema(schema).parquet(f"{folder}/points")


def prediction_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of current predictions per review. A late-arriving older version never replaces a newer one."""
    schema = (
        "id_review bigint, id_version int, probability double, predicted_label string"
    )
    return UpsertTable(
        spark,
        f"{folder}/predictions",
        schema,
        keys=("id_review",),
        version="id_version",
    )


def start_review_scoring(
    reviews: DataFrame,
    model: Ensemble,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score reviews and upsert into :func:`prediction_table`. An unscorable version sets the prediction to null."""
    predictions = scoring.score(model, reviews).select(
        "id_review", "id_version", "probability", "predicted_label"
    )
    keep_latest_version = partial(
        latest_per_key, keys=["id_review"], order=["id_version"]
    )
    return start_upsert_stream(
        predictions,
        prediction_table(reviews.sparkSession, folder),
        trigger_interval,
        finish=keep_latest_version,
    )


def stream_review_scoring(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_boost",
    output: str | None = None,
) -> DataFrame:
    """Score the pending reviews that have arrived since the last run, and return all predictions."""
    folder = resolve_output_folder(spark, output, "review_stream")
    reviews = stream_table(spark, data_dir, "pending_reviews")
    wait_for(
        start_review_scoring(reviews, load_ensemble(spark, data_dir, name), folder)
    )
    return prediction_table(spark, folder).read()
