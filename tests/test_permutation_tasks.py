"""Test that permutation importance scales task count, rather than task size, with the row count."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spinney.operators import permutation
from spinney.operators.ensembles import FOREST, Ensemble
from spinney.operators.frames import create_local_df

NODE_SCHEMA = "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, node_value double"
STUMP = [
    (0, 0, 0, 0.5, 1, 2, 0.5),
    (0, 1, -1, 0.0, -1, -1, 0.1),
    (0, 2, -1, 0.0, -1, -1, 0.9),
]


def test_partition_count_scales_with_score_count(spark, monkeypatch):
    model = Ensemble(
        FOREST,
        ("x", "y"),
        ("0", "1"),
        create_local_df(spark, STUMP, NODE_SCHEMA),
        {0: 3},
    )
    n_rows = 200 * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS _row_key", "id % 2 AS x", "1 AS y", "id % 2 AS label"
    )
    original_threshold_counts = permutation.curves.threshold_counts
    max_partition_sizes = []

    def spy_threshold_counts(scores_df, **kwargs):
        partition_sizes_df = (
            scores_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        max_partition_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
        return original_threshold_counts(scores_df, **kwargs)

    monkeypatch.setattr(permutation.curves, "threshold_counts", spy_threshold_counts)
    monkeypatch.setattr(permutation, "SCORES_PER_TASK", 300)
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    x, y = (
        permutation.permutation_importances(model, df, seed=1)
        .orderBy("place")
        .collect()
    )
    assert max_partition_sizes[0] <= 450
    assert (x.feature, x.n_rows, x.base_auroc, y.importance) == ("x", n_rows, 1.0, 0.0)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
