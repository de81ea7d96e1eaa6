"""An inverted index shard with block-max WAND top-k search (Ding and Suel, 2011).

A document becomes a pivot and is scored only if the sum of its block maxima reaches the current
``k``-th best score. Blocks are aligned on document numbers (Dimopoulos, Nepomnyachiy and Suel,
2013), so pivot selection is vectorized instead of cursor-based. Short posting lists are too sparse
for document-aligned blocks, so their blocks are runs of impact-ordered postings. Such a block is
skipped if its maximum plus the maxima of the other lists is below the score threshold.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import (
    sizes_to_offsets,
    find,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from tierlake.llm.words import Separators, split_words

BLOCK_DOCS = 4
BLOCK_POSTINGS = 16
# A posting list is long if it covers at least 1 / LONG_LIST_DIVISOR of the shard's documents.
LONG_LIST_DIVISOR = 16
# Fixed-point scale. Each term's scaled score is rounded to an integer so that sums are exact and
# identical documents tie regardless of their shard.
SCORE_UNITS = 2.0**30


class Postings(NamedTuple):
    """Term frequencies per text, ordered by row, and the word count of each text."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class Ranking(NamedTuple):
    """The current top documents by descending score, with scores scaled by :data:`SCORE_UNITS`."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)


def build_postings(texts: pa.Array) -> Postings:
    """Tokenize each text and count its term frequencies.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    """
    words = split_words(texts, Separators.NOT_ALPHANUMERIC)
    encoded = pc.dictionary_encode(words.hashes().view(np.int64))
    pairs = sizes_to_parent_indices(words.counts) << 32 | encoded.indices.to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    terms = encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF]
    return Postings(pairs >> 32, terms, counts, words.counts)


def build_shard(
    doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray
) -> dict[str, np.ndarray]:
    """Build an inverted index and its block maxima. ``docs`` holds indices into ``doc_ids``."""
    term_order = np.argsort(terms)
    terms = terms[term_order]
    docs = docs[term_order]
    impacts = impacts[term_order]
    starts = find_run_starts(terms)
    sizes = np.diff(starts, append=len(terms))
    # Sort each list by descending impact. Positive floats sort the same way as their bit patterns.
    impact_order = np.argsort(
        (sizes_to_parent_indices(sizes) << 32)
        - impacts.astype(np.float32).view(np.int32)
    )
    docs = docs[impact_order]
    impacts = impacts[impact_order]

    # Cluster documents by their most common term, then by term count, to tighten the block bounds.
    max_doc_freqs = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(max_doc_freqs, docs, np.repeat(sizes, sizes))
    doc_order = np.lexsort((np.bincount(docs, minlength=len(doc_ids)), max_doc_freqs))
    docs = np.argsort(doc_order).astype(np.min_scalar_type(len(doc_ids)))[docs]

    long_lists = np.flatnonzero(
        sizes * LONG_LIST_DIVISOR >= max(len(doc_ids), 2 * LONG_LIST_DIVISOR)
    )
    posting_indices = concat_ranges(starts[long_lists], sizes[long_lists])
    num_blocks = -(-len(doc_ids) // BLOCK_DOCS)
    block_maxima = np.zeros(len(long_lists) * num_blocks, np.float32)
    block_indices = (
        sizes_to_parent_indices(sizes[long_lists]) * num_blocks
        + docs[posting_indices] // BLOCK_DOCS
    )
    np.maximum.at(block_maxima, block_indices, impacts[posting_indices])
    return {
        "doc_ids": doc_ids[doc_order],
        "terms": terms[starts],
        "bounds": np.append(starts, len(terms)).astype(np.int32),
        "docs": docs,
        "impacts": impacts,
        "long_lists": long_lists,
        "block_maxima": block_maxima,
    }


class Shard:
    """A searchable view of the arrays returned by :func:`build_shard`.

    ``scored`` counts the pivots evaluated, and ``read`` counts the postings read from short lists.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._doc_ids = arrays["doc_ids"]
        self._terms = arrays["terms"]
        self._docs = arrays["docs"]
        self._impacts = arrays["impacts"]
        self._starts = arrays["bounds"][:-1]
        self._sizes = np.diff(arrays["bounds"])
        long_lists = arrays["long_lists"]
        self._long_numbers = np.full(len(self._terms), -1)
        self._long_numbers[long_lists] = np.arange(len(long_lists))
        num_blocks = -(-len(self._doc_ids) // BLOCK_DOCS)
        self._maxima = arrays["block_maxima"].reshape(len(long_lists), num_blocks)
        # Store long lists in a dense matrix indexed by document for constant-time pivot lookups.
        posting_indices = concat_ranges(
            self._starts[long_lists], self._sizes[long_lists]
        )
        self._by_document = np.zeros(
            (num_blocks * BLOCK_DOCS, len(long_lists)), np.float32
        )
        matrix_indices = self._docs[posting_indices], sizes_to_parent_indices(
            self._sizes[long_lists]
        )
        self._by_document[matrix_indices] = self._impacts[posting_indices]
        self._block_counts = -(-self._sizes // BLOCK_POSTINGS)
        self._first_blocks = sizes_to_offsets(self._block_counts)[:-1]
        block_offsets = (
            concat_ranges(np.zeros_like(self._starts), self._block_counts)
            * BLOCK_POSTINGS
        )
        self._block_starts = np.repeat(self._starts, self._block_counts) + block_offsets
        self._block_sizes = np.diff(self._block_starts, append=len(self._impacts))
        self._block_maxima = np.maximum.reduceat(self._impacts, self._block_starts)
        self._list_maxima = np.maximum.reduceat(self._block_maxima, self._first_blocks)
        self.scored = self.read = 0

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if the term is not in the shard."""
        return find(self._terms, terms)

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, top_k: Ranking
    ) -> Ranking:
        """Run one query on this shard and merge the results into ``top_k`` from earlier shards."""
        list_ids, weights = (
            list_ids[list_ids >= 0],
            weights[list_ids >= 0] * SCORE_UNITS,
        )
        slots = self._long_numbers[list_ids]
        short_ids = list_ids[slots < 0]
        long_slots = slots[slots >= 0]
        long_weights = weights[slots >= 0]

        short_weights = weights[slots < 0]
        block_bounds = np.ceil(self._maxima[long_slots] * long_weights[:, None]).sum(
            axis=0
        )
        is_full = len(top_k.scores) == k
        threshold = (
            _get_score_threshold(top_k, k)
            if is_full
            else self._sure_score(short_ids, short_weights, k)
        )
        partial_scores = self._short_scores(
            short_ids, short_weights, threshold - block_bounds.max(initial=0)
        )
        upper_bounds = partial_scores + np.repeat(block_bounds, BLOCK_DOCS)

        # Score the pivots with the highest upper bounds first to raise the pruning threshold early.
        pivots = np.flatnonzero(upper_bounds >= threshold)
        batch_size = 8 * k
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        while len(pivots):
            docs = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 4 * batch_size
            impacts = self._by_document[docs[:, None], long_slots]
            scores = partial_scores[docs] + np.ceil(impacts * long_weights).sum(axis=1)
            self.scored += len(docs)
            if (meets_threshold := scores >= _get_score_threshold(top_k, k)).any():
                top_k = _merge_top_k(
                    top_k,
                    self._doc_ids[docs[meets_threshold]],
                    scores[meets_threshold],
                    k,
                )
                pivots = pivots[upper_bounds[pivots] >= _get_score_threshold(top_k, k)]
        return top_k

    def _sure_score(self, list_ids: np.ndarray, weights: np.ndarray, k: int) -> float:
        """Compute an initial threshold from single-term scores of each list's top ``k`` postings."""
        has_k_postings = self._sizes[list_ids] >= k
        top_impacts = self._impacts[
            concat_ranges(self._starts[list_ids], has_k_postings * k)
        ].reshape(-1, k)
        self.read += top_impacts.size
        return np.ceil(top_impacts.min(axis=1) * weights[has_k_postings]).max(
            initial=1.0
        )

    def _short_scores(
        self, list_ids: np.ndarray, weights: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Sum short-list scores per document. Exact for documents that reach ``min_score``."""
        max_scores = np.ceil(self._list_maxima[list_ids] * weights)
        block_counts = self._block_counts[list_ids]
        blocks = concat_ranges(self._first_blocks[list_ids], block_counts)
        weights = np.repeat(weights, block_counts)
        other_list_bounds = np.repeat(max_scores.sum() - max_scores, block_counts)
        is_candidate = (
            np.ceil(self._block_maxima[blocks] * weights) + other_list_bounds
            >= min_score
        )
        blocks = blocks[is_candidate]
        weights = weights[is_candidate]
        posting_indices = concat_ranges(
            self._block_starts[blocks], self._block_sizes[blocks]
        )
        term_scores = (
            np.repeat(weights, self._block_sizes[blocks])
            * self._impacts[posting_indices]
        )
        self.read += len(posting_indices)
        return np.bincount(
            self._docs[posting_indices], np.ceil(term_scores), len(self._by_document)
        )


def _get_score_threshold(top_k: Ranking, k: int) -> float:
    """Return the minimum score to enter the top ``k``. Ties qualify, since the smaller id wins."""
    return top_k.scores[-1] if len(top_k.scores) == k else 1.0


def _merge_top_k(
    top_k: Ranking, doc_ids: np.ndarray, scores: np.ndarray, k: int
) -> Ranking:
    doc_ids = np.concatenate([top_k.doc_ids, doc_ids])
    scores = np.concatenate([top_k.scores, scores])
    top_indices = np.lexsort((doc_ids, -scores))[:k]
    return Ranking(doc_ids[top_indices], scores[top_indices])
