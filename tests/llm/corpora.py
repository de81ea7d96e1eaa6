"""Small test corpora and pure-Python reference tokenizers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "Äpfel und ÄPFEL 𝔘 \x00 é",
    "x" * 70_000,
    "la " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score size count key line lines line_hash spans matches bands document row row_key taken "
    "target shard epoch block bucket term rank n_words n_removed component_id offset weight _salt"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] | None = None,
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, unless ``ids`` is provided."""
    doc_fields = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in doc_fields
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def make_dirty_documents(docs: DataFrame) -> DataFrame:
    """Add conflicting columns, duplicates of IDs 0 and 1, and a null-ID copy of document 0."""
    null_id_docs = docs.filter("doc_id = 0").withColumn(
        "doc_id", lit(None).cast("long")
    )
    dirty_docs = docs.union(docs.filter("doc_id in (0, 1)")).union(null_id_docs)
    return dirty_docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def index_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def random_text(rng: random.Random, n_words: int, vocab_size: int = 400) -> str:
    """Generate text from Zipf-distributed synthetic words of up to 20 letters."""
    word_ids = rng.choices(
        range(vocab_size), [1 / (n + 1) for n in range(vocab_size)], k=n_words
    )
    syllables = "ba de fi go hu ka le mi no pu".split()
    return " ".join(
        "".join(syllables[int(d)] for d in str(n)) * (1 + n % 3) for n in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"edit{rng.randrange(3)}"]
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
