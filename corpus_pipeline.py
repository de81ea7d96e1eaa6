"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the materialized output of the previous stage. All stages except the last
preserve their input columns. The source directory contains the ``documents``, their toxicity
``labels`` and the ``benchmark``.

Every stage handles empty tables, null and empty texts, and extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tierlake.llm.boilerplate import remove_boilerplate
from tierlake.llm.decontamination import remove_contaminated
from tierlake.llm.documents import deduplicate_by_doc_id, exclude_documents
from tierlake.llm.jaccard import cluster_near_duplicates
from tierlake.llm.jobs import TOXICITY_THRESHOLD, read_table, toxicity_model
from tierlake.llm.mixing import assign_cyclic_weights, mix_sources, build_mixed_texts
from tierlake.llm.toxicity import score_toxicity
from tierlake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop document IDs scored as toxic by a model trained on the labelled data in ``sf_dir``.

    Rows with no ID or no text are kept. Rows are not deduplicated.
    """
    scores = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return exclude_documents(docs, scores.filter(col("score") >= TOXICITY_THRESHOLD))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document containing them.

    Keeping the first occurrence preserves one copy of widely duplicated text. Documents left blank
    by the removal are dropped, and ``n_chars`` is recomputed. Other rows are unchanged.
    """
    has_removed_lines = col("n_removed") > 0
    cleaned = remove_boilerplate(docs, keep_first=True).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(has_removed_lines, length("text")).otherwise(
            columns["n_chars"]
        )
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by document ID, then keep the lowest ID in each near-duplicate cluster.

    Rows with no ID or no words are not clustered with others and are kept.
    """
    unique_docs = deduplicate_by_doc_id(docs)
    clusters = cluster_near_duplicates(unique_docs)
    return exclude_documents(
        unique_docs, clusters.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop document IDs that match a benchmark word 10-gram or an entire shorter benchmark item.

    Rows with no ID or no words are kept. Rows are not deduplicated.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with cyclic weights of 1, 2 and 3, targeting their total word count.

    Returns one row each time a document is sampled, with its ``epoch``, ``shard`` and sampled word
    count (``taken``). Rows with no ID or no words are excluded; duplicate IDs count once.
    """
    mixed_texts = build_mixed_texts(
        docs, mix_sources(docs, assign_cyclic_weights(docs))
    )
    return mixed_texts.select(
        "doc_id",
        "text",
        "document.lang",
        "document.source",
        length("text").cast("long").alias("n_chars"),
        "epoch",
        "shard",
        col("n_words").alias("taken"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
