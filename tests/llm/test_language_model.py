import math
import random
from collections import Counter
from dataclasses import asdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_dirty_documents,
    documents,
    random_text,
    spaced_words,
)
from tierlake.llm import jobs, language_model
from tierlake.llm.elias_fano import EliasFano, encode
from tierlake.llm.language_model import LanguageModel, score_texts, train_language_model
from tierlake.llm.ngram_trie import STEPS_PER_DECADE


class ReferenceLanguageModel:
    """Dict-based n-gram model with interpolated absolute discounting and no pruning or quantisation."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        self.kinds = Counter()
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.kinds[context[start:]] += not self.counts[
                        context[start:], token
                    ]
                    self.counts[context[start:], token] += 1
                    self.totals[context[start:]] += 1

    def events(self, text):
        tokens = ("<S>", *spaced_words(text), "<E>")
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context, token):
        discount = 0.75
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (self.kinds[()] + 1)
        )
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = max(self.counts[context, token] - discount, 0)
        return (
            discounted_count + discount * self.kinds[context] * lower_order_prob
        ) / self.totals[context]


INTEGER_STRATEGY = st.integers(0, 300) | st.integers(0, 2**63 - 1)


@settings(deadline=None, database=None)
@given(
    st.lists(INTEGER_STRATEGY, min_size=1) | st.lists(st.integers(0, 99), min_size=70),
    st.lists(INTEGER_STRATEGY),
)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values = np.sort(values)
    sequence = EliasFano(encode("it", values), "it")
    targets = np.array([*values, *extra_targets])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_equal = sequence.successors(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_bits_per_value_stay_close_to_log_of_mean_gap():
    values = np.sort(np.random.default_rng(8).integers(0, 2**26, 2**16))
    assert (
        8 * sum(array.nbytes for array in encode("it", values).values()) / len(values)
        < 10 + 5.1
    )


@pytest.mark.parametrize(("order", "shard_nodes"), [(3, 150), (4, 10**6)])
def test_scores_match_reference_model_within_quantisation_error(
    spark, tmp_path, order, shard_nodes
):
    rng = random.Random(9)
    texts = [
        random_text(rng, rng.randint(0, 40), 60) for _ in range(250)
    ] + EDGE_CASE_TEXTS
    training_texts = texts[40:]
    reference = ReferenceLanguageModel(texts[40:], order)
    texts.append("never seen before")
    train_language_model(
        documents(spark, training_texts), str(tmp_path), order, shard_nodes
    )
    model = LanguageModel.load(spark, str(tmp_path))
    docs = make_dirty_documents(documents(spark, texts))
    assert bool(model.spreads) == (model.shards > 1) == (shard_nodes == 150)

    mapped_scores, routed_scores = (
        index_by_doc_id(score_texts(docs, model, limit)) for limit in (10**9, 0)
    )
    assert len(mapped_scores) == len(routed_scores) == len(texts)
    smoothed_total = reference.totals[()] + 0.5 * (reference.kinds[()] + 1)
    for doc_id, row in mapped_scores.items():
        ngrams = reference.events(texts[doc_id])
        counts = [reference.counts[(), token] for _, token in ngrams]
        expected_score = sum(
            math.log10(reference.probability(*ngram)) for ngram in ngrams
        )
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        expected_unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        assert row.unigram_score == pytest.approx(expected_unigram_score)
        assert abs(row.score - expected_score) <= (order - 1) * len(ngrams) / (
            2 * STEPS_PER_DECADE
        )
        assert tuple(routed_scores[doc_id]) == pytest.approx(tuple(row))


@pytest.mark.parametrize("mappable_share", [0, 0.5])
def test_trie_over_mmap_limit_is_not_traversed_per_input_partition(
    spark, monkeypatch, mappable_share
):
    rng = random.Random(10)
    walk_count = spark.sparkContext.accumulator(0)
    docs = documents(
        spark, [random_text(rng, 150, 300) for _ in range(240)] + EDGE_CASE_TEXTS
    )
    model = train_language_model(docs, shard_nodes=500)

    class CountingModel(LanguageModel):
        def walk(self, trie, path):
            walk_count.add(1)
            return LanguageModel.walk(self, trie, path)

    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BUCKET", 10_000)
    limit = int(mappable_share * model.size_bytes)
    routed_scores = score_texts(
        docs.repartition(16), CountingModel(**asdict(model)), limit
    )
    assert sorted(routed_scores.collect()) == sorted(score_texts(docs, model).collect())
    assert model.shards <= walk_count.value <= 4 * model.shards


def test_training_text_has_much_lower_perplexity_than_reversed_text(spark):
    words = [f"word{n}" for n in range(50)]
    texts = [" ".join(words), " ".join(reversed(words))]
    model = train_language_model(documents(spark, texts[:1]))
    scores = index_by_doc_id(score_texts(documents(spark, texts), model))
    seen_perplexity, unseen_perplexity = (
        10 ** (-scores[n].score / scores[n].n_tokens) for n in range(2)
    )
    assert seen_perplexity < 3 and unseen_perplexity > 50


def test_empty_model_assigns_probability_one_to_every_token(spark):
    model = train_language_model(documents(spark, []))
    assert tuple(score_texts(documents(spark, ["two words"]), model).first()) == (
        0,
        3,
        0,
        0,
        0,
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_ngram_model_outperforms_unigrams_on_held_out_text(spark, sample_dir):
    held_out = jobs.language_model_scores(spark, sample_dir).filter("held_out")
    ngram_score, unigram_score = held_out.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert 0.97 * unigram_score < ngram_score < 0
