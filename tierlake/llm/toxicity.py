"""Score documents for toxicity after deobfuscating their text.

The classifier is a logistic regression on the terms (words and stems) and length of the
deobfuscated text. Only terms strongly associated with the toxic label are used as features, and
their weights are constrained to be non-negative, so benign words can't offset toxic ones.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    xxhash64,
)

from tierlake.llm.arrays import distinct_pairs, sizes_to_parent_indices, to_list_array
from tierlake.llm.deobfuscation import Deobfuscator, fit_character_model
from tierlake.llm.documents import Batches, map_text_blocks
from tierlake.llm.words import Separators, Words, split_words
from tierlake.sources.scratch import materialized

MAX_TRAINING_ROWS = 30_000
STEM_BYTES = (4, 5)

# Minimum log-likelihood ratio, against the overall toxicity rate, for a term to be selected.
MIN_EVIDENCE = 6.0

_REGULARISATION = 0.03
_FIT_STEPS, _STEP_SIZE = 300, 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a classifier for the deobfuscated text.

    Attributes:
        terms: the hashes of the words and stems in the vocabulary.
        weights: one per term, followed by the log word count weight and the intercept.
    """

    character_costs: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class _TermFeatures(NamedTuple):
    """Sparse features: distinct (row index, term index) pairs and each text's word count."""

    rows: np.ndarray
    terms: np.ndarray
    words: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """Log-scaled text lengths, centred on a typical text of a few hundred words."""
        return np.log((self.words + 30) / 300)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(self.rows, weights[self.terms], len(self.words))
        return np.exp(
            -np.logaddexp(0, -(term_logits + weights[-2] * self.lengths + weights[-1]))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on ``docs`` and on ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    The character model is fitted on all texts. The classifier is fitted on at most
    ``max_training_rows`` labelled documents, sampled by id hash, and its vocabulary includes every
    term associated with toxicity in that sample.

    Labels that are null or match no document are ignored, and a document with several labels takes
    the maximum. With no toxic examples, the model classifies nothing as toxic.
    """
    costs = fit_character_model(docs)
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    deobfuscate = partial(_restore_examples, costs=broadcast_costs)
    deobfuscated = map_text_blocks(
        deduplicated, deobfuscate, "toxic boolean, text string"
    )
    with materialized(deobfuscated) as texts:
        terms = _select_toxic_terms(texts)
        with_sort_key = texts.withColumn("place", xxhash64("text", "toxic"))
        schema = "place long, toxic boolean, words long, terms array<int>"
        examples = map_text_blocks(
            with_sort_key, partial(_encode_examples, terms=terms), schema
        ).toArrow()
    return ToxicityModel(
        costs, terms, _fit_weights(examples.sort_by("place"), len(terms))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``n_terms`` for each document.

    ``n_terms`` is the number of distinct vocabulary terms in the deobfuscated text. There is one
    output row per input row, including duplicates and null ids, and no shuffle. Texts aren't
    truncated. A null text is scored as an empty one, which has no terms.
    """
    score_batches = partial(
        _score_batches, shared=docs.sparkSession.sparkContext.broadcast(model)
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_text_blocks(
        texts, score_batches, "doc_id long, score double, n_terms long"
    )


def _score_batches(blocks: Batches, shared: Broadcast) -> Batches:
    model = shared.value
    deobfuscator = Deobfuscator(model.character_costs)
    for block in blocks:
        features = _extract_features(deobfuscator.restore(block["text"]), model.terms)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "score": features.scores(model.weights),
                "n_terms": np.bincount(features.rows, minlength=len(block)),
            }
        )


def _fit_weights(examples: pa.Table, num_terms: int) -> np.ndarray:
    """Minimise regularised log loss with Adam, keeping term weights >= 0 and length weight <= 0."""
    rows = sizes_to_parent_indices(pc.list_value_length(examples["terms"]).to_numpy())
    terms = pc.list_flatten(examples["terms"]).to_numpy()
    labels = examples["toxic"].to_numpy()
    features = _TermFeatures(rows, terms, examples["words"].to_numpy())
    # With no training data, the intercept prior gives odds of about 20 to 1 that a document is clean.
    prior = np.append(np.zeros(num_terms + 1), -3.0)
    l2_penalties = np.append(
        np.full(num_terms, _REGULARISATION), [1.0, _REGULARISATION]
    )
    weights, moment1, moment2 = prior.copy(), 0.0, 0.0
    for step in range(1, _FIT_STEPS + 1):
        errors = features.scores(weights) - labels
        term_gradients = np.bincount(terms, errors[rows], num_terms)
        gradient = np.append(term_gradients, [errors @ features.lengths, errors.sum()])
        gradient += l2_penalties * (weights - prior)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            _STEP_SIZE
            * moment1
            / (1 - 0.9**step)
            / np.sqrt(moment2 / (1 - 0.99**step) + 1e-12)
        )
        weights[:num_terms], weights[-2] = weights[:num_terms].clip(min=0), min(
            weights[-2], 0
        )
    return weights


def _restore_examples(blocks: Batches, costs: Broadcast) -> Batches:
    deobfuscator = Deobfuscator(costs.value)
    for block in blocks:
        yield pa.record_batch(
            {"toxic": block["toxic"], "text": deobfuscator.restore(block["text"])}
        )


def _select_toxic_terms(examples: DataFrame) -> np.ndarray:
    """Select terms that occur in more toxic than clean examples and pass a likelihood-ratio test."""
    num_toxic, num_examples = examples.agg(count_if("toxic"), count("*")).first()
    base_rate = (num_toxic + 1) / (num_examples + 2)
    toxic_count = col("toxic")
    clean_count = col("clean")
    log_likelihood_ratio = sum(
        coalesce(
            observed * log(observed / (expected_rate * (toxic_count + clean_count))),
            lit(0.0),
        )
        for observed, expected_rate in (
            (toxic_count, base_rate),
            (clean_count, 1 - base_rate),
        )
    )
    toxic_terms = (
        map_text_blocks(examples, _count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic_count > clean_count) & (log_likelihood_ratio >= MIN_EVIDENCE))
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    return toxic_terms.toArrow()["term"].to_numpy()


def _count_terms(blocks: Batches) -> Batches:
    for block in blocks:
        rows, hashes = _terms(split_words(block["text"], Separators.NOT_ALPHANUMERIC))
        encoded = pc.dictionary_encode(hashes)
        rows, term_indices = distinct_pairs(rows, encoded.indices.to_numpy())
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic_counts, clean_counts = (
            np.bincount(term_indices[mask], minlength=len(encoded.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": encoded.dictionary, "toxic": toxic_counts, "clean": clean_counts}
        )


def _encode_examples(blocks: Batches, terms: np.ndarray) -> Batches:
    for block in blocks:
        rows, term_indices, word_counts = _extract_features(block["text"], terms)
        term_lists = to_list_array(
            term_indices.astype(np.int32),
            np.searchsorted(rows, np.arange(len(block) + 1)),
        )
        yield pa.record_batch(
            {
                "place": block["place"],
                "toxic": block["toxic"],
                "words": word_counts,
                "terms": term_lists,
            }
        )


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, and of every stem shorter than its word."""
    rows = [sizes_to_parent_indices(words.counts)]
    hashes = [words.hashes()]
    for stem_length in STEM_BYTES:
        has_stem = words.lengths > stem_length
        rows.append(rows[0][has_stem])
        # Invert the bits so a stem's hash doesn't collide with that of an identically spelt word.
        hashes.append(~words.hashes(stem_length)[has_stem])
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> _TermFeatures:
    words = split_words(texts, Separators.NOT_ALPHANUMERIC)
    rows, hashes = _terms(words)
    term_indices = (
        pc.index_in(hashes, pa.array(terms, pa.int64())).fill_null(-1).to_numpy()
    )
    return _TermFeatures(
        *distinct_pairs(rows[term_indices >= 0], term_indices[term_indices >= 0]),
        words.counts,
    )
