"""Mine (anchor, positive, hard negative) triplets for training embedding models.

Anchors are clustered by direction and range-partitioned into blocks by cluster. All rows are hash-partitioned
into shards by ID, so frequent labels and duplicate vectors do not cause skew. Each block-shard pair is
searched once, with each cluster scanning its shared list (:mod:`spinney.llm.shared_lists`). Tasks emit
only the top-k rows per anchor. The search is exact: clustering affects performance, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from spinney.functions.columns import column
from spinney.llm.documents import materialize
from spinney.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    Points,
    fit_centroids,
    find_nearest_centroids,
    search_cluster,
)
from spinney.operators.frames import top_n_per_group
from spinney.shipping import ship_package

ANCHORS_PER_CLUSTER = 64
ANCHORS_PER_BLOCK = 1 << 15
MAX_SAMPLED_ANCHORS = 20_000

# Approximate maximum number of vector components per block or shard, regardless of dimensionality.
VALUES_PER_SHARD = 1 << 22

_MAX_TASKS = 200_000
_SAMPLED_PER_CLUSTER = 8
_MAX_SQUARED_NORM = 2.0**62


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    max_sampled_anchors: int = MAX_SAMPLED_ANCHORS,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Mine triplets for ``is_anchor`` rows from a DataFrame of ``vec_id`` (integer), ``embedding`` and ``label``.

    Components are quantised to ``floor(scale * x)`` and rows are scored by inner product with the anchor,
    so scores are exact. Rows are ranked by descending score, then ascending ID. An anchor's positives are
    the top ``n_positives`` other rows with the same label. For each positive, the negatives are the top
    ``n_negatives`` rows with a different label that score within ``percent_range`` of the positive's score:
    lower-scoring rows give little training signal, and higher-scoring ones are often mislabelled. Returns
    ``anchor_id``, ``positive_id``, a one-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is excluded if its ID, label, vector or any component is null or not finite, or if its scores
    would overflow 64 bits. Rows are deduplicated by ID, keeping the minimum by label and vector.
    Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if there are no
    anchors. Centroids are fitted on at most ``max_sampled_anchors`` anchors, but every row is searched.
    """
    if (
        min(n_positives, n_negatives, max_sampled_anchors) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "counts must be positive, and percent_range must ascend within 0 to 100"
        )
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = materialize(_quantize_valid_embeddings(embeddings, is_anchor, scale))
    n_rows, n_anchors, max_dim = rows.agg(
        F.count("*"), count_if("is_anchor"), F.max(size("vector"))
    ).first()
    width = max(max_dim or 0, 1)
    rows_per_shard = max(values_per_shard // width, 1)
    n_blocks = n_anchors // min(rows_per_shard, ANCHORS_PER_BLOCK) + 1
    n_shards = max(
        n_rows // rows_per_shard + 1, spark.sparkContext.defaultParallelism // n_blocks
    )
    grid = _SearchGrid(rows.drop("is_anchor"), width, n_blocks, n_shards)
    clustered = _assign_clusters(
        rows.filter("is_anchor").drop("is_anchor"),
        n_anchors,
        width,
        max_sampled_anchors,
    )
    blocks = materialize(clustered).repartitionByRange(n_blocks, "cluster", "vec_id")
    anchors = materialize(blocks.withColumn("block", spark_partition_id() % n_blocks))

    unbounded_bands = array(
        struct(
            lit(0).cast("long").alias("id"), *_band_bounds(lit(LOWEST), lit(HIGHEST))
        )
    )
    positives = materialize(
        grid.search(
            anchors.withColumn("bands", unbounded_bands), n_positives, same_label=True
        )
    )

    low, high = (
        col("score").cast("decimal(19, 0)") * percent / 100 for percent in percent_range
    )
    band = struct(col("found_id").alias("id"), *_band_bounds(ceil(low), floor(high)))
    bands = positives.groupBy("vec_id").agg(collect_list(band).alias("bands"))
    negatives = grid.search(
        anchors.join(bands, "vec_id"), n_negatives, same_label=False
    )
    positive_scores = positives.select(
        "vec_id", col("found_id").alias("band_id"), col("score").alias("positive_score")
    )
    return negatives.join(positive_scores, ["vec_id", "band_id"]).select(
        col("vec_id").alias("anchor_id"),
        col("band_id").alias("positive_id"),
        col("place").alias("rank"),
        col("found_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _SearchGrid:
    """A tiled search of ``n_blocks`` anchor blocks against ``n_shards`` shards of candidate ``rows``."""

    rows: DataFrame
    width: int
    n_blocks: int
    n_shards: int

    def search(self, anchors: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the top ``k`` matches (``found_id``, ``score``, ``place``) per ``vec_id`` and ``band_id``."""
        width = self.width

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, width, k, same_label)

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        shard_id = pmod(xxhash64("vec_id"), lit(self.n_shards)).cast("int")
        replicated_dfs = [
            anchors.withColumn("shard", explode_range(self.n_shards)),
            self.rows.withColumn("shard", shard_id).withColumn(
                "block", explode_range(self.n_blocks)
            ),
        ]
        n_tasks = min(self.n_blocks * self.n_shards, _MAX_TASKS)
        blocks, shards = (
            df.repartition(n_tasks, "block", "shard").groupBy("block", "shard")
            for df in replicated_dfs
        )
        matches = blocks.cogroup(shards).applyInArrow(
            search_tile, "vec_id long, band_id long, found_id long, score long"
        )
        return top_n_per_group(
            matches, ["vec_id", "band_id"], [desc("score"), col("found_id")], k
        )


def _band_bounds(low: Column, high: Column) -> list[Column]:
    return [low.cast("long").alias("low"), high.cast("long").alias("high")]


def _quantize_valid_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return ``vec_id``, ``label``, the quantised ``vector`` and ``is_anchor`` for valid rows, deduplicated by ID."""
    components = column("embedding").cast("array<double>")
    # Null, NaN and infinite components propagate to the sum, and Spark orders NaN above all numbers.
    squared_norm = (
        aggregate(components, lit(0.0), lambda acc, x: acc + x * x) * scale**2
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm < _MAX_SQUARED_NORM)
    )
    row = struct(
        "label", transform(components, lambda x: floor(x * scale)).alias("vector")
    )
    return (
        embeddings.filter(is_valid)
        .select(
            col("vec_id").cast("long"),
            row.alias("row"),
            coalesce(is_anchor, lit(False)).alias("is_anchor"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
        .select("vec_id", "row.*", "is_anchor")
    )


def _assign_clusters(
    anchors: DataFrame, n_anchors: int, width: int, max_sample_size: int
) -> DataFrame:
    sample = (
        anchors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(max_sample_size)
        .select("vector")
        .toArrow()
    )
    if not len(sample):
        return anchors.withColumn("cluster", lit(0))
    n_clusters = (
        min(n_anchors // ANCHORS_PER_CLUSTER, len(sample) // _SAMPLED_PER_CLUSTER) + 1
    )
    centroids = anchors.sparkSession.sparkContext.broadcast(
        fit_centroids(_to_padded_matrix(sample["vector"], width), n_clusters)
    )

    @arrow_udf("long")
    def predict_cluster(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield pa.array(
                find_nearest_centroids(
                    _to_padded_matrix(vectors, width), centroids.value
                )
            )

    return anchors.withColumn("cluster", predict_cluster("vector"))


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray,
    width: int,
    field: str | None = None,
    fill_value: int = 0,
) -> np.ndarray:
    """Convert lists of integers, or of structs with an integer ``field``, to the rows of a padded matrix."""
    values = pc.list_flatten(lists)
    matrix = np.full((len(lists), width), fill_value, np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = (pc.struct_field(values, field) if field else values).to_numpy()
    return matrix


def _to_points(rows: pa.Table, width: int) -> Points:
    """Convert rows to ``Points``, using the fastest dtype that keeps all inner products exact."""
    vectors = _to_padded_matrix(rows["vector"], width)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    max_squared_norm = squared_norms.max(initial=0)
    dtype = (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**53 else np.int64
    )
    labels = rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    return Points(
        rows["vec_id"].to_numpy(), labels, vectors.astype(dtype), np.sqrt(squared_norms)
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    tables = [table.select(["vec_id", "label", "vector"]) for table in (block, shard)]
    points = _to_points(pa.concat_tables(tables, promote_options="permissive"), width)
    anchors = points.take(slice(len(block)))
    candidates = points.take(slice(len(block), None))
    n_bands = pc.max(pc.list_value_length(block["bands"])).as_py() or 1
    band_ids = _to_padded_matrix(block["bands"], n_bands, "id")
    low = _to_padded_matrix(block["bands"], n_bands, "low", HIGHEST)
    high = _to_padded_matrix(block["bands"], n_bands, "high", LOWEST)

    scores, ids = np.full((2, len(block), n_bands, k), LOWEST)
    clusters = block["cluster"].to_numpy()
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        matches = search_cluster(
            anchors.take(members),
            candidates,
            low[members],
            high[members],
            k,
            same_label,
        )
        scores[members], ids[members] = matches.scores, matches.ids
    anchor_idx, band_idx, _ = match_idx = np.nonzero(scores != LOWEST)
    columns = {
        "vec_id": anchors.ids[anchor_idx],
        "band_id": band_ids[anchor_idx, band_idx],
    }
    return pa.table(columns | {"found_id": ids[match_idx], "score": scores[match_idx]})
