"""Named jobs that run the corpus operators on a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from tierlake.llm.boilerplate import remove_boilerplate
from tierlake.llm.decontamination import find_contamination
from tierlake.llm.jaccard import cluster_near_duplicates
from tierlake.llm.language_model import score_texts, train_language_model
from tierlake.llm.license_templates import COMMON_LICENSE_NAMES, TEMPLATES
from tierlake.llm.licenses import scan_licenses
from tierlake.llm.mixing import assign_cyclic_weights, mix_sources
from tierlake.llm.personal_data import find_personal_data
from tierlake.llm.revisits import resolve_revisits, with_payloads
from tierlake.llm.search import build_index, search
from tierlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tierlake.llm.warc import read_archives

TOXICITY_THRESHOLD = 0.5

_NUM_FOLDS = 5
_TOXICITY_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1
_QUERY_SAMPLING_INTERVAL = 100
_PII_PATTERN_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source Parquet table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a toxicity model on the source documents, excluding the test fold's labels."""
    labels = read_table(spark, source_dir, "labels").filter(
        ~_in_fold(_TOXICITY_TEST_FOLD)
    )
    return fit_toxicity(read_table(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out."""
    docs = read_table(spark, source_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, source_dir)).select(
        "doc_id",
        _in_fold(_TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_terms",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove the lines that appear in five or more sources from every document."""
    cleaned = remove_boilerplate(read_table(spark, source_dir, "documents"))
    return cleaned.select("document.doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, source_dir, "documents")
    mix = mix_sources(docs, assign_cyclic_weights(docs))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the licenses detected in each document.

    The ``base`` columns cover only the three most common license names. ``score`` is the highest
    coverage of any template, or 0 if nothing matches.
    """
    common_ids = [TEMPLATES.index(template) for template in COMMON_LICENSE_NAMES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(common_ids))

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
        to_json("matches").alias("matches"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on four of five folds and return trigram and unigram scores for every document."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(_LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four most common types."""
    detections = find_personal_data(read_table(spark, source_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _PII_PATTERN_TYPES
        ),
        sha2(format_spans(filter_spans(*_PII_PATTERN_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def resolved_revisits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each not-modified WARC revisit record under ``archives`` to its original page."""
    records = read_archives(spark, f"{source_dir}/archives")
    return with_payloads(resolve_revisits(records), records)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using the text of every 100th id as a query."""
    docs = read_table(spark, source_dir, "documents")
    queries = docs.select(col("doc_id").alias("query_id"), "text")
    return search(
        build_index(docs),
        queries.filter(col("query_id") % _QUERY_SAMPLING_INTERVAL == 0),
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matching spans and a digest of matched item ids."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        to_json("spans").alias("spans"),
    )


def _in_fold(fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == fold
