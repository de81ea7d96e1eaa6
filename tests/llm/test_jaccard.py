import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_dirty_documents,
    documents,
    apply_random_edits,
    random_text,
    spaced_words,
)
from tierlake.llm.jaccard import cluster_near_duplicates, find_similar_pairs
from tierlake.llm.prefix_filter import OrderedSets


def shingles(text, width=5):
    words = spaced_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(sets, percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared_suffix = random_text(rng, 50)
    originals = [
        random_text(rng, rng.randint(3, 150)) + f" {shared_suffix}" * (n % 2)
        for n in range(30)
    ]
    near_duplicates = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(120)
    ]
    large_cluster = [
        apply_random_edits(rng, originals[1], rng.randint(0, 2)) for _ in range(80)
    ]
    edit_chain = itertools.accumulate(
        [1] * 15,
        lambda text, n: apply_random_edits(rng, text, n),
        initial=random_text(rng, 70),
    )
    # Pairs exactly at the similarity threshold and just below it.
    boundary_cases = [
        " ".join(f"w{n}" for n in range(n_words)) for n_words in (44, 54, 67)
    ]
    # Templates with serial numbers. Those with the most match the bare template but not each other.
    template = random_text(rng, 44)
    boundary_cases += [
        " ".join([template, *(f"no{n}/{k}" for k in range(n % 10))]) for n in range(30)
    ]
    return [
        *originals,
        *near_duplicates,
        *large_cluster,
        *edit_chain,
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 5,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(1, 100)
)
def test_prefix_filter_finds_each_similar_pair_exactly_once(sets, percent):
    sizes = np.array([len(tokens) for tokens in sets])
    indices = np.arange(len(sets))
    ordered_sets = OrderedSets(
        sizes, sizes, np.concatenate([sorted(tokens) for tokens in sets]), percent
    )
    actual = [
        (a, b)
        for b, neighbors, _ in ordered_sets.links(indices, indices)
        for a in neighbors
    ]
    assert sorted(actual) == sorted(brute_force_similar_pairs(sets, percent))


@pytest.mark.parametrize("sizes", [{}, {"block_sets": 7, "bucket_shingles": 3000}])
def test_clusters_and_degrees_match_brute_force(spark, texts, sizes):
    sets = [shingles(text) for text in texts]
    edges, component_ids = brute_force_similar_pairs(sets, 80), list(range(len(texts)))
    for a, b in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]
    degrees = Counter(itertools.chain(*edges))

    actual = index_by_doc_id(
        cluster_near_duplicates(make_dirty_documents(documents(spark, texts)), **sizes)
    )
    assert {n: tuple(row) for n, row in actual.items()} == {
        n: (n, len(sets[n]), component_ids[n], degrees[n]) for n in range(len(texts))
    }


def test_equivalent_documents_are_paired_through_their_representative(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    edges = brute_force_similar_pairs(sets, 60)
    doc_frequency = Counter(itertools.chain(*sets))
    signatures = [
        (
            len(shingle_set),
            {shingle for shingle in shingle_set if doc_frequency[shingle] > 1},
        )
        for shingle_set in sets
    ]
    representatives = [
        signatures.index(sig) if (signatures.index(sig), n) in edges else n
        for n, sig in enumerate(signatures)
    ]
    expected = {
        (a, b): similarity
        for (a, b), similarity in edges.items()
        if representatives[a] == a and representatives[b] in (a, b)
    }
    pairs = find_similar_pairs(
        documents(spark, texts), width=3, percent=60, block_sets=20
    ).collect()
    assert len(pairs) == len(expected)
    assert {(row.doc_id, row.other_id): row.similarity for row in pairs} == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
