"""Convert a raw export into the cleaned, shuffled extract used by the boosting job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when
from pyspark.sql.types import StructType

from spinney.functions.columns import column
from spinney.operators.features import (
    ColumnRoles,
    feature_columns,
    has_valid_features,
    encode_label,
    all_not_null,
    invalid_feature_names,
)
from spinney.operators.running import number_rows_in_blocks
from spinney.operators.shuffling import shuffle_rows
from spinney.plans.preparation import AUDIT_SEED
from spinney.sources.delimited import read_csv, write_csv
from spinney.sources.tables import EXTRACT_ROLES
from spinney.storage import (
    resolve_output_folder,
    require_unused_output,
    stage,
    write_table,
)


def run_extract(
    spark: SparkSession,
    path: str,
    roles: ColumnRoles,
    seed: int = AUDIT_SEED,
    output: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read valid records from plain or compressed CSV files, map their labels to ``no``/``yes``, and shuffle them.

    Writes ``extract`` as CSV part files with headers. File names sort in shuffle order, so any prefix of the
    extract is an unbiased sample. The order depends only on the records and the seed. Invalid records go to
    ``quarantine`` in full, with ``reason`` and ``bad_features`` columns. No values are imputed or clipped.
    Returns the extract with a 1-based ``position`` column. Types are inferred if ``schema`` is omitted.
    """
    require_unused_output(spark, output)
    output_dir = resolve_output_folder(spark, output, "extract")
    raw_df = read_csv(spark, path, schema)
    features = feature_columns(raw_df, roles)
    label = encode_label(raw_df, roles)
    records = stage(raw_df)
    is_complete = has_valid_features(records, features) & all_not_null(roles.required)

    rejection_columns = {
        "reason": when(label.isNull(), "bad_label").otherwise("bad_features"),
        "bad_features": invalid_feature_names(
            records, list(dict.fromkeys([*features, *roles.required]))
        ),
    }
    write_table(
        records.filter(label.isNull() | ~is_complete).withColumns(rejection_columns),
        f"{output_dir}/quarantine",
    )

    label_name = get(lit(list(EXTRACT_ROLES.classes)), label)
    shuffled = shuffle_rows(
        records.filter(label.isNotNull() & is_complete).withColumn(
            roles.label, label_name
        ),
        seed=seed,
    )
    columns = [column(name) for name in records.columns]
    write_csv(shuffled.select(*columns), f"{output_dir}/extract")
    return number_rows_in_blocks(shuffled, by=[], out="_position").select(
        col("_position").alias("position"), *columns
    )
