"""Streaming per-model metrics over the score log.

There is no watermark, so late rows are always counted and duplicate deliveries are detected
however late they arrive. The cost is one small state entry per ``score_id``; the state is
distributed evenly across the executors and stored on disk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, inline
from pyspark.sql.streaming import StreamingQuery

from spinney.functions.columns import safe_divide
from spinney.operators import curves, metrics
from spinney.sources.tables import stream_table
from spinney.sources.upsert_table import UpsertTable
from spinney.storage import resolve_output_folder
from spinney.streaming.sinks import start_upsert_stream, wait_for

CUT_OFF_STEPS = 20


@dataclass(frozen=True)
class Monitor:
    """A running aggregate of the score stream, written to an upsert table after every micro-batch."""

    name: str
    aggregate: Callable[[DataFrame], DataFrame]
    schema: str
    keys: tuple[str, ...]
    counts_repeats: bool = False

    def table(self, spark: SparkSession, folder: str) -> UpsertTable:
        """Return the table of current metrics, which can be read at any time."""
        return UpsertTable(spark, f"{folder}/{self.name}", self.schema, self.keys)

    def start(
        self, scores: DataFrame, folder: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the monitor on a stream of scores, resuming from the checkpoint in ``folder`` if one exists."""
        input_df = scores if self.counts_repeats else _deduplicate_scores(scores)
        table = self.table(scores.sparkSession, folder)
        return start_upsert_stream(
            self.aggregate(input_df),
            table,
            trigger_interval,
            large_state=not self.counts_repeats,
        )

    def catch_up(
        self, spark: SparkSession, data_dir: str, output: str | None
    ) -> DataFrame:
        """Process the scores logged since the last run, and return the updated metrics."""
        folder = resolve_output_folder(spark, output, self.name)
        wait_for(self.start(stream_table(spark, data_dir, "review_scores"), folder))
        return self.table(spark, folder).read()


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``score_id``.

    Streaming ``dropDuplicates`` shuffles every input row, so all duplicates of a row would land in
    one task. Deduplicating each Arrow batch first limits this skew to one row per key per batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["score_id"]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    projected_df = scores.select(
        "score_id", "model_name", "scored_at", "prediction", "label"
    )
    return projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema
    ).dropDuplicates(["score_id"])


def _confusion_matrix(scores: DataFrame) -> DataFrame:
    count_exprs = metrics.confusion_counts(col("label"), col("prediction") == 1)
    counts_df = (
        scores.filter(metrics.is_evaluable()).groupBy("model_name").agg(*count_exprs)
    )
    return counts_df.withColumn("accuracy", metrics.confusion_accuracy())


def _daily_accuracy(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy("model_name", col("scored_at").cast("date").alias("scored_on"))
        .agg(
            count("*").alias("n_scored"),
            count_if(metrics.is_evaluable()).alias("n_judged"),
            count_if(
                metrics.is_evaluable() & (col("label") == col("prediction"))
            ).alias("n_correct"),
        )
        .withColumn("accuracy", safe_divide(col("n_correct"), col("n_judged")))
    )


def _rates_by_threshold(scores: DataFrame) -> DataFrame:
    """Compute metrics per threshold. The state is one row of counters per model, exploded by threshold on output."""
    threshold_structs = ", ".join(
        f"named_struct('step_no', {step}, 'tp', count_if(label = 1 AND score >= {step / CUT_OFF_STEPS}D), "
        f"'fp', count_if(label = 0 AND score >= {step / CUT_OFF_STEPS}D))"
        for step in range(CUT_OFF_STEPS + 1)
    )
    return (
        curves.filter_valid_scores(scores)
        .groupBy("model_name")
        .agg(
            count_if(col("label") == 1).alias("total_positive"),
            count_if(col("label") == 0).alias("total_negative"),
            expr(f"array({threshold_structs})").alias("steps"),
        )
        .select("model_name", "total_positive", "total_negative", inline("steps"))
        .withColumns(
            {
                "precision": curves.precision(),
                "recall": curves.recall(),
                "fpr": curves.false_positive_rate(),
            }
        )
    )


CONFUSION_MATRIX = Monitor(
    "confusion_matrix",
    _confusion_matrix,
    "model_name string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double",
    keys=("model_name",),
)
DAILY_ACCURACY = Monitor(
    "daily_accuracy",
    _daily_accuracy,
    "model_name string, scored_on date, n_scored bigint, n_judged bigint, n_correct bigint, accuracy double",
    keys=("model_name", "scored_on"),
)
THRESHOLD_METRICS = Monitor(
    "threshold_metrics",
    _rates_by_threshold,
    "model_name string, step_no int, tp bigint, fp bigint, precision double, recall double, fpr double",
    keys=("model_name", "step_no"),
    counts_repeats=True,
)


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each model's confusion matrix and accuracy, counting each ``score_id`` once."""
    return CONFUSION_MATRIX.catch_up(spark, data_dir, output)


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each model's daily accuracy. Late rows update the result for their event date."""
    return DAILY_ACCURACY.catch_up(spark, data_dir, output)


def stream_threshold_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each model's precision, recall and false positive rate at thresholds 0, 0.05, ... 1."""
    return THRESHOLD_METRICS.catch_up(spark, data_dir, output)
