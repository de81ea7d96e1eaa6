import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_dirty_documents,
    documents,
    random_text,
    spaced_words,
    table,
)
from tierlake.llm.mixing import assign_cyclic_weights, mix_sources, build_mixed_texts

WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    sources = ["hot"] * 150 + ["Z"] * 40 + ["é"] * 60 + [None] * 50 + ["few"] * 8 + [""]
    texts = [random_text(rng, rng.randint(1, 400)) for _ in sources]
    return texts + EDGE_CASE_TEXTS + [None], sources + ["hot"] * len(
        EDGE_CASE_TEXTS
    ) + ["wordless"]


@pytest.fixture(scope="module")
def docs(shared_session, corpus):
    return make_dirty_documents(documents(shared_session, *corpus))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, assign_cyclic_weights(docs), shard_blocks=500)


def test_mix_approximates_capped_and_redistributed_targets(corpus, mix):
    sizes = Counter()
    for text, source in zip(*corpus):
        sizes[source] += len(spaced_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + n % 3 for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    rows = index_by_doc_id(mix.documents)
    sampled_words = Counter()
    assert len(rows) == len(corpus[0])
    for doc_id, row in rows.items():
        assert row.size == len(spaced_words(corpus[0][doc_id]))
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= mix.block_words
        for source in sizes
    )
    assert sampled_words[""] == 3 * sizes[""]


def test_mixed_texts_contain_the_sampled_words(corpus, docs, mix):
    word_counts = Counter()
    for chunk in build_mixed_texts(docs, mix).collect():
        doc_words = spaced_words(corpus[0][chunk.doc_id])
        assert (
            spaced_words(chunk.text) == doc_words[chunk.first_word :][: chunk.n_words]
        )
        word_counts[chunk.doc_id] += chunk.n_words
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in mix.documents.collect()}
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    repartitioned_mix = mix_sources(docs.repartition(5), assign_cyclic_weights(docs))
    assert index_by_doc_id(repartitioned_mix.documents) == index_by_doc_id(
        mix.documents
    )
    assert index_by_doc_id(
        mix_sources(docs, assign_cyclic_weights(docs), seed=1).documents
    ) != index_by_doc_id(mix.documents)


def test_quotas_match_sainte_lague_apportionment(spark):
    weights = {"a": 8, "b": 4, "c": 2, "d": 1, "e": 1}
    docs = documents(spark, ["word " * 512] * 6, [*weights, "unweighted"])
    mix = mix_sources(
        docs, table(spark, weights.items(), WEIGHT_SCHEMA), 1 / 6, shard_blocks=7
    )
    block_counts = Counter()
    expected_quotas = Counter()
    for block_index in range(512 // mix.block_words):
        next_source = max(
            weights,
            key=lambda source: Fraction(weights[source], 2 * block_counts[source] + 1),
        )
        block_counts[next_source] += 1
        expected_quotas[block_index // 7, next_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == expected_quotas


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_when_corpus_has_no_words(spark, texts):
    docs = documents(spark, texts)
    rows = mix_sources(docs, assign_cyclic_weights(docs)).documents.collect()
    assert [(row.target, row.taken) for row in rows] == [(0.0, 0)] * len(texts)
