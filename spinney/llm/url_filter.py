"""Allow or block URLs using explicit rules, falling back to a model trained on hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from spinney.llm.documents import let, materialize, expand_struct

NGRAM_LENGTHS = (3, 4, 5)
N_BUCKETS = 1 << 16
MAX_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


def train_url_model(
    labelled: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS, penalty: float = 0.001
) -> PipelineModel:
    """Fit logistic regression on ``url`` and ``blocked`` (0 or 1), using at most ``max_rows`` distinct rows.

    Rows with a null URL or any other label are dropped. Both classes must be present.
    """
    rows = (
        labelled.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sample = rows.distinct().orderBy(xxhash64("url"), "url", "label").limit(max_rows)
    examples = materialize(
        sample.select(
            "label",
            let(_parse_host_and_path(col("url")), _extract_ngrams).alias("ngrams"),
        )
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError("training needs both blocked and allowed URLs")
    hashing_tf = HashingTF(
        numFeatures=N_BUCKETS, binary=True, inputCol="ngrams", outputCol="features"
    )
    classifier = LogisticRegression(regParam=penalty, standardization=False, maxIter=30)
    return Pipeline(stages=[hashing_tf, classifier]).fit(examples)


def classify_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: Sequence[UrlRule] = (),
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to a table with ``url``, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and
    the path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching
    rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the URL is blocked when
    ``block_score`` is at least ``threshold``. Each row is classified independently, without truncating its URL.
    """
    parsed = expand_struct(pages, _parse_host_and_path(col("url")))
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    ngrams = _extract_ngrams(struct(host, path)).alias("ngrams")
    examples = parsed.drop("block_score").select(struct("*").alias("row"), ngrams)
    scored = model.transform(examples).select(
        "row.*", vector_to_array(col("probability"))[1].alias("block_score")
    )
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    return scored.withColumns(
        {
            "rule": best_match["name"],
            "verdict": coalesce(best_match["verdict"], model_verdict),
        }
    )


def _parse_host_and_path(url: Column) -> Column:
    text = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def _extract_ngrams(parts: Column) -> Column:
    """Extract host and path n-grams, each prefixed with its source. A regex lookahead finds them in linear time."""

    def prefixed_ngrams(text: Column, prefix: str) -> Column:
        ngrams = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)
            for length in NGRAM_LENGTHS
        ]
        return transform(concat(*ngrams), lambda ngram: concat(lit(prefix), ngram))

    host = concat(lit("."), parts["host"], lit("."))
    return concat(
        prefixed_ngrams(host, "h"), prefixed_ngrams(lower(parts["path"]), "p")
    )
