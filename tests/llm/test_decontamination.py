import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_dirty_documents,
    documents,
    plain_words,
    random_text,
    table,
)
from tierlake.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tierlake.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
# Sequences of tokens 1 and 2, each terminated by 0.
TOKENS_STRATEGY = st.text("0111122", max_size=80).map(lambda digits: digits + "0")


@settings(deadline=None, database=None)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY)
def test_suffix_array_search_matches_linear_scan(text, patterns):
    index = SuffixArray(np.array(list(text), np.uint64))
    tokens = np.array(list(patterns), np.uint64)
    starts = np.arange(len(patterns))
    lengths, positions = index.longest_matches(tokens, starts)
    lower_bounds, upper_bounds = index.occurrences(tokens, starts, lengths)
    for start, length, position, lower, upper in zip(
        starts, lengths, positions, lower_bounds, upper_bounds
    ):
        pattern = patterns[start:].partition("0")[0]
        prefix_lengths = [
            len(commonprefix([text[n:], pattern])) for n in range(len(text))
        ]
        assert length == max(prefix_lengths) == prefix_lengths[position]
        expected_positions = [
            n for n in range(len(text)) if prefix_lengths[n] == length
        ]
        assert sorted(index.order[lower:upper]) == expected_positions


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(13)
    items = [(n, random_text(rng, rng.randint(3, 40))) for n in range(1, 25)]
    items += [(100, items[0][1]), items[1], (None, "no id")]
    items += [(25, None), (26, "?!"), (27, "la " * 12)]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").upper().split()
        return ", ".join(words[rng.choice([0, 0, 3]) :][: rng.randint(8, 40)])

    generators = [sample_excerpt, sample_excerpt, lambda: random_text(rng, 15)]
    texts = [
        " ".join(rng.choice(generators)() for _ in range(rng.randint(1, 3)))
        for _ in range(120)
    ]
    item_halves = ["la " * 6, "la " * 6]
    return texts + item_halves + EDGE_CASE_TEXTS, items


def brute_force_contamination(text, items):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, plain_words(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 10)
        suffixes_by_ngram = {}
        for start in range(len(item_words) - width + 1 if item_words else 0):
            suffixes_by_ngram.setdefault(
                tuple(item_words[start : start + width]), []
            ).append(item_words[start:])
        for position in range(len(words)):
            for suffix in suffixes_by_ngram.get(
                tuple(words[position : position + width]), []
            ):
                matched_positions.update(range(position, position + width))
                matched_ids |= {item_id} - {None}
                longest_match = max(
                    longest_match,
                    len(
                        commonprefix([words[position : position + len(suffix)], suffix])
                    ),
                )
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_ids)),
        longest_match,
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "part_bytes": 1500}])
def test_contamination_matches_brute_force(spark, corpus, sizes):
    texts, items = corpus
    docs = make_dirty_documents(documents(spark, texts))
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    actual = index_by_doc_id(find_contamination(docs, benchmark, **sizes))
    assert len(actual) == len(texts)
    for doc_id, row in actual.items():
        matched_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        expected = brute_force_contamination(texts[doc_id], items)
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
            row.longest_match,
        ) == expected
        assert row.n_hit == len(matched_positions)


def test_multipart_benchmark_uses_single_pass_without_broadcast(spark, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcasts.append(value) or original_broadcast(value),
    )
    benchmark = table(spark, [(1, "a b c"), (2, "c d"), (3, "y z")], BENCHMARK_SCHEMA)
    actual = find_contamination(
        documents(spark, ["a b c d e"]), benchmark, part_bytes=4
    )
    assert not broadcasts and get_physical_plan(actual).count("MapInArrow (") == 1
    row = actual.first()
    assert (row.n_hit, row.item_ids, row.longest_match) == (4, ["1", "2"], 3)


def test_removes_exactly_the_contaminated_documents(spark, corpus):
    texts, items = corpus
    actual = remove_contaminated(
        documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA)
    )
    expected = {
        n: text
        for n, text in enumerate(texts)
        if not brute_force_contamination(text, items)[1]
    }
    assert {row.doc_id: row.text for row in actual.collect()} == expected


def test_prompt_shared_by_all_items_does_not_cause_match_explosion(spark):
    # The cross product of items and occurrences would contain four billion matches.
    docs = documents(spark, ["la " * 200_000, "la la"])
    benchmark = table(
        spark,
        [(n, f"{'la ' * 10} question{n}") for n in range(20_000)],
        BENCHMARK_SCHEMA,
    )
    actual = index_by_doc_id(find_contamination(docs, benchmark))
    assert (actual[0].n_hit, len(actual[0].item_ids), actual[1].n_hit) == (
        200_000,
        20_000,
        0,
    )
    assert list(index_by_doc_id(remove_contaminated(docs, benchmark))) == [1]


def test_finds_longest_match_per_item_across_shards(spark):
    docs = documents(spark, ["x b c d", "x y c d e f z", "e f g", "p q"])
    benchmark = table(spark, [(1, "a b c d e f g"), (2, "p q r")], BENCHMARK_SCHEMA)
    (match,) = longest_matches(docs, benchmark, min_words=3, shard_bytes=1).collect()
    assert (match.item_id, match.item_word, match.n_words) == ("1", 2, 4)
    assert (match.doc_id, match.doc_word) == (1, 2)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
    row = find_contamination(
        documents(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
