"""Predefined reports over a directory of tables, each applying one corpus operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from spinney.llm.byte_network import score_quality, train_byte_network
from spinney.llm.decontamination import find_contamination
from spinney.llm.documents import text_or_empty, extract_words
from spinney.llm.exact_dedup import find_exact_duplicates
from spinney.llm.hard_negatives import mine_hard_negatives
from spinney.llm.licences import scan_licences
from spinney.llm.packing import pack_documents
from spinney.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from spinney.llm.quality_rules import apply_quality_rules, learn_quality_rules
from spinney.llm.repeated_passages import remove_repeated_passages
from spinney.llm.sentence_pieces import encode_pieces
from spinney.llm.simhash import find_near_duplicates
from spinney.llm.token_files import read_token_files, write_token_files
from spinney.llm.tokens import count_tokens, resolve_vocabulary_path
from spinney.llm.url_examples import generate_example_urls
from spinney.llm.url_filter import UrlRule, classify_urls, train_url_model
from spinney.sources.tables import read_table
from spinney.storage import scratch_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7
ANCHOR_ID_MODULUS = 50

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as duplicates of earlier documents, and a hash of the rest."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    kept_words = array_join(extract_words(text_or_empty()), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id", "kept"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences and the most restrictive licence kind."""
    return scan_licences(_read_documents(spark, data_dir)).drop("text")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing documents into training sequences of 1,024 to 8,192 tokens."""
    return pack_documents(
        count_tokens(
            _read_documents(spark, data_dir),
            resolve_vocabulary_path(WORD_VOCABULARY_FILE),
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as encoded token ids, read it back, and report each document's offset and checksum."""
    token_dir = scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        token_dir,
        resolve_vocabulary_path(WORD_VOCABULARY_FILE),
    )
    n_tokens = (octet_length("ids") / 4).cast("long").alias("n_tokens")
    reloaded = read_token_files(spark, token_dir, packed=True)
    return reloaded.select("doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count and hashes of its token ids and decoded text."""
    return encode_pieces(
        _read_documents(spark, data_dir),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE),
        round_trip=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def classify_pages(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on ``url`` and ``blocked``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, train_url_model(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`classify_pages` with a model trained on the built-in labelled example URLs."""
    return classify_pages(spark, data_dir, generate_example_urls(spark))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A quarter of the ids are held out of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    network = train_byte_network(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, network).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = _read_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in 10-grams shared with ``benchmark``, and a hash of the matched ids."""
    report = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and hashes of all runs and of the remaining words."""
    collapsed = collapse_periodic_runs(docs.select("doc_id", "text"))
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.withColumn("most", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "most.*",
        expr("1000 * most.length div most.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(array_join(extract_words(text_or_empty()), " "), 256).alias(
            "collapsed_sha256"
        ),
    )


def hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all rows, using ids divisible by ``ANCHOR_ID_MODULUS`` as anchors."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_ID_MODULUS == 0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
