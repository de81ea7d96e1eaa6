"""Detect license names and notices using diagonal voting.

Every word n-gram in the corpus is joined to the template n-grams. A hit at word ``i`` of a text
and word ``j`` of a template votes for the diagonal ``i - j``, the offset where the match would
start. Insertions and deletions shift the rest of a match to a nearby diagonal, so nearby diagonals
are merged into bands. Bands with enough votes are then aligned with their template, word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tierlake.llm.arrays import sizes_to_parent_indices, concat_ranges, to_list_array
from tierlake.llm.documents import Batches, distinct_documents, map_text_blocks
from tierlake.llm.license_templates import TEMPLATES
from tierlake.llm.words import Separators, Words, compute_ngram_hashes, split_words
from tierlake.operators.lookups import BROADCAST_BYTES, Lookup
from tierlake.sources.scratch import materialize

NGRAM_WORDS = 3
MIN_MATCH_PERCENT = 80
# Merge diagonals across a gap of one per WORDS_PER_SHIFT template words, capped at MAX_SHIFT.
WORDS_PER_SHIFT, MAX_SHIFT = 5, 8

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "template": pa.int64(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "coverage": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    ngram_words: int = NGRAM_WORDS,
    percent: int = MIN_MATCH_PERCENT,
) -> DataFrame:
    """Find text spans that contain at least ``percent`` percent of a template's words, in order.

    ``templates`` are (label, text) pairs; a template under five words must match exactly.
    Returns one row per document with ``doc_id``, ``n_words`` and ``matches``, sorted by position.
    Each match has a ``label``, a ``template`` index, word offsets ``first_word`` and ``end_word``,
    code point offsets ``start`` and ``end``, and the ``coverage`` of the template. All indices and
    offsets are zero-based, and ends are exclusive.

    A null or empty text has no words. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    texts = distinct_documents(docs, "text")
    template_words = _tokenize(pa.array([text for _, text in templates], pa.string()))
    if not len(templates) or not template_words.counts.all():
        raise ValueError("There must be templates, and each must have a word")
    widths = template_words.counts.clip(max=ngram_words)

    hash_ngrams = partial(_hash_document_ngrams, widths=sorted(set(widths.tolist())))
    hits = (
        map_text_blocks(texts, hash_ngrams, "doc_id long, grams array<long>")
        .select("doc_id", posexplode("grams").alias("word", "gram"))
        .join(_build_template_ngrams(docs.sparkSession, template_words, widths), "gram")
    )
    candidates = materialize(
        _find_candidate_bands(hits, template_words.counts, widths, percent)
    )
    if Lookup(candidates, "doc_id").is_small:
        candidates = broadcast(candidates)
    patterns = [
        part.tolist()
        for part in np.split(template_words.hashes(), template_words.bounds[1:-1])
    ]
    verify = partial(
        _verify_candidates, labels=[label for label, _ in templates], patterns=patterns
    )
    schema = f"doc_id long, n_words long, matches {from_arrow_type(_MATCHES_TYPE).simpleString()}"
    aligned = map_text_blocks(texts.join(candidates, "doc_id", "left"), verify, schema)
    return aligned.withColumn(
        "matches", F.filter("matches", lambda match: match["coverage"] >= percent / 100)
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, Separators.NOT_ALPHANUMERIC)


def _hash_document_ngrams(blocks: Batches, widths: Sequence[int]) -> Batches:
    for block in blocks:
        words = _tokenize(block["text"])
        hashes = words.hashes()
        for width in widths:
            ngrams = to_list_array(
                compute_ngram_hashes(hashes, words.bounds, width).view(np.int64),
                words.bounds,
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "grams": ngrams})


def _build_template_ngrams(
    spark: SparkSession, words: Words, widths: np.ndarray
) -> DataFrame:
    """Build a lookup of n-gram hash (``gram``) to ``template`` and offset (``template_word``)."""
    counts = words.counts - widths + 1
    positions = concat_ranges(words.bounds[:-1], counts)
    template_ids = sizes_to_parent_indices(counts)
    all_widths = range(1, widths.max() + 1)
    hashes_by_width = np.stack(
        [compute_ngram_hashes(words.hashes(), words.bounds, n) for n in all_widths]
    )
    ngrams = pa.table(
        {
            "gram": hashes_by_width[widths[template_ids] - 1, positions].view(np.int64),
            "template": template_ids.astype(np.int32),
            "template_word": positions - words.bounds[template_ids],
        }
    )
    ngrams_df = spark.createDataFrame(ngrams)
    return broadcast(ngrams_df) if ngrams.nbytes <= BROADCAST_BYTES else ngrams_df


def _find_candidate_bands(
    hits: DataFrame, lengths: np.ndarray, widths: np.ndarray, percent: int
) -> DataFrame:
    """Return each document's ``bands`` of merged diagonals that meet the vote threshold."""
    # Each mismatched word invalidates at most n n-grams.
    min_votes = lengths - widths + 1 - widths * (lengths * (100 - percent) // 100)
    max_shifts = (lengths // WORDS_PER_SHIFT).clip(max=MAX_SHIFT)
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    diagonal = (col("word") - col("template_word")).alias("diagonal")
    return (
        hits.groupBy("doc_id", "template", diagonal)
        .agg(count("*").alias("votes"))
        .repartition("doc_id")
        .withColumn("opens_band", gap > lit(max_shifts.tolist())[col("template")])
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy("doc_id", "template", "band")
        .agg(
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            F.sum("votes").alias("votes"),
        )
        .where(col("votes") >= lit(min_votes.tolist())[col("template")])
        .groupBy("doc_id")
        .agg(array_sort(collect_list(struct("low", "high", "template"))).alias("bands"))
    )


def _verify_candidates(
    blocks: Batches, labels: list[str], patterns: list[list[int]]
) -> Batches:
    for block in blocks:
        matches = [
            (
                list(
                    _align_bands(block["text"][row : row + 1], bands, labels, patterns)
                )
                if bands
                else []
            )
            for row, bands in enumerate(block["bands"].to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": _tokenize(block["text"]).counts,
                "matches": pa.array(matches, _MATCHES_TYPE),
            }
        )


def _align_bands(
    text: pa.Array, bands: list[dict], labels: list[str], patterns: list[list[int]]
) -> Iterator[tuple]:
    """Align the words that each band covers with its template."""
    words = _tokenize(text)
    hashes = words.hashes()
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    for band in bands:
        template_id = band["template"]
        offset = max(band["low"], 0)
        pattern = patterns[template_id]
        candidate = hashes[offset : band["high"] + len(pattern)].tolist()
        runs = SequenceMatcher(
            None, candidate, pattern, autojunk=False
        ).get_matching_blocks()[:-1]
        if runs:
            first = offset + runs[0].a
            end = offset + runs[-1].a + runs[-1].size
            byte_offsets = words.starts[[first, end - 1]] + [0, words.lengths[end - 1]]
            char_offsets = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            coverage = sum(run.size for run in runs) / len(pattern)
            yield labels[
                template_id
            ], template_id, first, end, *char_offsets.tolist(), coverage
