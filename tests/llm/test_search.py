import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    plain_words,
    random_text,
)
from tierlake.llm.search import SearchIndex, build_index, search
from tierlake.llm.wand import SCORE_UNITS, Ranking, Shard, build_shard, build_postings


def brute_force_bm25(texts, queries, k):
    term_freqs = [Counter(plain_words(text)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for query_id, query in enumerate(queries):
        terms, scores = set(plain_words(query)), {}
        for doc_id, tf in enumerate(term_freqs):
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            term_scores = [
                idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                for term in terms & tf.keys()
            ]
            if term_scores:
                scores[doc_id] = math.fsum(term_scores)
        for rank, doc_id in enumerate(
            sorted(scores, key=lambda doc: (-scores[doc], doc))[:k], 1
        ):
            yield query_id, rank, doc_id, pytest.approx(scores[doc_id], rel=1e-6)


@pytest.mark.parametrize(("shard_postings", "block_terms"), [(10**6, 10**6), (1, 100)])
def test_results_match_brute_force_with_ties_broken_by_doc_id(
    spark, tmp_path, shard_postings, block_terms
):
    rng = random.Random(11)
    texts = [random_text(rng, rng.randint(1, 150), 2000) for _ in range(600)]
    texts = texts + texts[:1] * 30 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    queries = [
        *texts[::20],
        max(texts, key=texts.count),
        "ba",
        "unheard of",
        *EDGE_CASE_TEXTS,
    ]

    docs = make_dirty_documents(documents(spark, texts))
    if shard_postings == 1:
        docs = documents(spark, texts).repartition(19)
    build_index(docs, str(tmp_path), shard_postings=shard_postings)
    queries_df = make_dirty_documents(documents(spark, queries)).withColumnRenamed(
        "doc_id", "query_id"
    )
    results = search(SearchIndex.load(spark, str(tmp_path)), queries_df, 7, block_terms)
    assert sorted(map(tuple, results.collect())) == list(
        brute_force_bm25(texts, queries, 7)
    )


def test_block_max_pruning_skips_scoring_most_documents():
    rng = random.Random(12)
    doc_indices, terms, term_freqs, _ = build_postings(
        pa.array([random_text(rng, 80) for _ in range(3000)])
    )
    impacts = (term_freqs / (term_freqs + 1)).astype(np.float32)
    shard = Shard(build_shard(np.arange(3000), doc_indices, terms, impacts))
    query = terms[doc_indices == 0]
    weights = np.log([3000 / (terms == term).sum() for term in query]) + 0.01
    top_k = shard.search(shard.lists_of(query), weights, 1, Ranking())
    assert top_k.doc_ids.tolist() == [0] and shard.scored < 100


@pytest.mark.parametrize("weights", [[1.0], [3.0, 0.5], [4.0, 0.3, 0.3]])
def test_skips_blocks_of_short_posting_lists_without_changing_results(weights):
    rng, weights, query = (
        np.random.default_rng(5),
        np.array(weights),
        np.arange(len(weights)),
    )
    doc_indices = np.concatenate(
        [rng.choice(20_000, 1000, replace=False) for _ in query]
    )
    terms = np.repeat(query, 1000)
    impacts = rng.uniform(0.1, 2, len(doc_indices)).astype(np.float32)
    shard = Shard(build_shard(np.arange(20_000), doc_indices, terms, impacts))
    top_k = shard.search(shard.lists_of(query), weights, 5, Ranking())
    scores = np.bincount(doc_indices, np.ceil(weights[terms] * SCORE_UNITS * impacts))
    assert top_k.doc_ids.tolist() == np.argsort(-scores, kind="stable")[:5].tolist()
    assert top_k.scores.tolist() == scores[top_k.doc_ids].tolist()
    assert shard.read < len(doc_indices) - 700


@pytest.mark.parametrize(
    ("texts", "queries"), [([], ["a"]), ([None, ""], ["a"]), (["a"], [])]
)
def test_empty_index_or_query_set_returns_no_results(spark, texts, queries):
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    assert search(build_index(documents(spark, texts)), queries_df).collect() == []
