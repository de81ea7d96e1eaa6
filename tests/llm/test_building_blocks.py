import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import get_physical_plan
from tests.llm.corpora import make_dirty_documents, documents, plain_words, spaced_words
from tierlake.llm import documents as handling
from tierlake.llm.mapped import map_arrays, write_arrays
from tierlake.llm.parcels import pack, unpack
from tierlake.llm.words import Separators, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaaaaaaaaAb1é𝔘\x00 ._ \n", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenizers = {
        Separators.WHITESPACE: spaced_words,
        Separators.NOT_ALPHANUMERIC: plain_words,
    }
    for separators, tokenize in tokenizers.items():
        words = split_words(pa.array(["cut off", *texts], pa.string())[1:], separators)
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        expected_words = [word for text in texts for word in tokenize(text)]
        hashes = words.hashes().tolist()
        assert (
            len(set(expected_words))
            == len(set(hashes))
            == len(set(zip(expected_words, hashes)))
        )


@settings(deadline=None, database=None)
@given(st.lists(TEXTS_STRATEGY, max_size=4), st.integers(1, 300))
def test_rebatching_preserves_rows_and_exceeds_target_by_at_most_one_text(
    batches, target_size
):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    output_batches = [
        batch["text"].to_pylist()
        for batch in handling.rebatch_by_text_size(input_batches, target_size)
    ]
    assert sum(output_batches, []) == sum(batches, [])
    assert all(
        len("".join(filter(None, batch[:-1]))) < target_size for batch in output_batches
    )


def test_pack_groups_records_by_bucket_and_preserves_order():
    values = np.arange(1000)
    packed = pack(values % 7 * 1000, [values, values.astype(np.int32) * 2])
    assert packed["bucket"].to_pylist() == list(range(0, 7000, 1000))
    original, doubled = unpack(packed.slice(3, 1), (np.int64, np.int32))
    assert (
        original.tolist() == list(range(3, 1000, 7)) and (doubled == 2 * original).all()
    )
    assert len(pack(values[:0], [values[:0]])) == 0


def test_arrays_are_memory_mapped_without_copying(tmp_path):
    arrays = {
        "many": np.arange(1_000_000, dtype=np.uint64),
        "none": np.empty(0, np.float32),
    }
    write_arrays(f"file:{tmp_path}/with space", arrays)
    bytes_before = pa.total_allocated_bytes()
    mapped = map_arrays(f"{tmp_path}/with space")
    assert pa.total_allocated_bytes() - bytes_before < 10_000
    assert all(np.array_equal(mapped[name], values) for name, values in arrays.items())


def test_distinct_documents_keeps_max_text_per_id(spark):
    docs = documents(spark, ["a", "b", None, "c", "d"], ids=[1, 1, 1, None, 2])
    assert sorted(map(tuple, handling.distinct_documents(docs, "text").collect())) == [
        (1, "b"),
        (2, "d"),
    ]


@pytest.mark.parametrize("few_ids", [0, 10])
def test_deduplication_is_independent_of_row_order(spark, monkeypatch, few_ids):
    monkeypatch.setattr(handling, "BROADCAST_IDS", few_ids)
    rows = (
        [(1, "a", {"n": n}) for n in range(5)]
        + [(2, "b", None)]
        + [(None, "c", None)] * 2
    )
    results = []
    for input_rows in (rows, rows[::-1]):
        docs = spark.createDataFrame(
            input_rows, "doc_id long, text string, row map<string, int>"
        )
        results.append(
            handling.deduplicate_by_doc_id(docs.coalesce(1)).orderBy("text").collect()
        )
    assert results[0] == results[1] and [row.doc_id for row in results[0]] == [
        1,
        2,
        None,
        None,
    ]


def test_deduplication_does_not_shuffle_unique_documents(spark):
    docs = documents(spark, ["a", "b", "c"]).withColumn("doc_id", col("doc_id") % 2)
    unique_docs = handling.deduplicate_by_doc_id(docs)
    assert "hashpartitioning" not in get_physical_plan(unique_docs)
    assert sorted(row.text for row in unique_docs.collect()) == ["b", "c"]


def test_exclusion_gives_same_result_above_and_below_broadcast_threshold(
    spark, monkeypatch
):
    docs = make_dirty_documents(documents(spark, ["a", "b", "c"]))
    below_threshold = handling.exclude_documents(docs, docs.filter("doc_id = 1"))
    monkeypatch.setattr(handling, "BROADCAST_IDS", 0)
    above_threshold = handling.exclude_documents(docs, docs.filter("doc_id = 1"))
    assert below_threshold.columns == above_threshold.columns == docs.columns
    assert sorted(row.text for row in below_threshold.collect()) == ["a", "a", "a", "c"]
    assert (
        below_threshold.exceptAll(above_threshold).isEmpty()
        and above_threshold.count() == 4
    )
