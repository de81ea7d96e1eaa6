import random

import pyarrow as pa
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    apply_random_edits,
    random_text,
    spaced_words,
    table,
)
from tierlake.sources.scratch import materialize

FOOTER = "Subscribe to our newsletter"


@pytest.fixture(scope="module")
def planted(shared_session, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the IDs each filter stage should drop."""
    rng = random.Random(14)
    source_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    duplicate_text = random_text(rng, 100)
    texts = [random_text(rng, 150) + f"\n{FOOTER}" * (n % 3 == 0) for n in range(100)]
    texts += [f"{random_text(rng, 150)} idiot" for _ in range(20)] + [
        f"{random_text(rng, 150)} 1d10t"
    ]
    texts += [duplicate_text] * 6
    texts += [texts[1], apply_random_edits(rng, texts[2], 1)]
    texts += [
        f"{random_text(rng, 100)} {benchmark_text}",
        *EDGE_CASE_TEXTS[:4],
        *EDGE_CASE_TEXTS[5:],
    ]
    sources = [f"site{n % 7}" for n in range(len(texts) - 1)] + [None]
    tables = {
        "documents": documents(shared_session, texts, sources),
        "benchmark": documents(shared_session, [benchmark_text]).selectExpr(
            "doc_id item_id", "text"
        ),
        "labels": table(
            shared_session,
            [(n, int(n >= 100)) for n in range(120)],
            pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir), [
        set(range(100, 121)),
        set(range(122, 127)),
        {127, 128},
        {129},
    ]


def test_each_stage_drops_exactly_the_expected_documents(spark, planted):
    source_dir, expected_drops = planted
    docs = make_dirty_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    for (_, stage), dropped_ids in zip(STAGES, expected_drops):
        filtered_docs = materialize(stage(spark, docs, source_dir))
        assert filtered_docs.dtypes == docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs, filtered_docs)
        )
        assert output_ids == input_ids - dropped_ids
        docs = filtered_docs
    rows = docs.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    assert [row.doc_id for row in rows if FOOTER in (row.text or "")] == [0]
    assert all(row.n_chars == len(row.text or "") for row in rows)

    mixed_rows = STAGES[-1][1](spark, docs, source_dir).collect()
    total_words = sum(
        len(spaced_words(row.text)) for row in rows if row.doc_id is not None
    )
    assert all(row.taken == len(spaced_words(row.text)) for row in mixed_rows)
    assert sum(row.taken for row in mixed_rows) == pytest.approx(total_words, rel=0.01)
    assert sorted(run(spark, source_dir).collect()) == sorted(mixed_rows)


@pytest.mark.parametrize("stage", dict(STAGES).values(), ids=dict(STAGES))
def test_stage_handles_empty_input(spark, planted, stage):
    assert stage(spark, documents(spark, []), planted[0]).isEmpty()
