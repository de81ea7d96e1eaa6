"""Tests for the named jobs, run on the sample corpus plus some edge-case documents."""

import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, index_by_doc_id
from tierlake.llm import jobs, sql

REFERENCE_SQL_BY_JOB = {
    jobs.near_duplicate_groups: sql.NEAR_DUPLICATE_CLASSES,
    jobs.texts_without_boilerplate: sql.TEXTS_WITHOUT_BOILERPLATE,
    jobs.license_report: sql.COMMON_LICENSE_NAMES,
    jobs.contamination_report: sql.BENCHMARK_OVERLAP,
}
# Synthetic test data, not real PII.
PII_TEXT = "+1 555 555 0100, kim@example.org, password=0123456789"


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = [
        {"doc_id": -n, "text": text}
        for n, text in enumerate([PII_TEXT, *EDGE_CASE_TEXTS], 1)
    ]
    sample_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    pq.write_table(
        pa.Table.from_pylist(sample_rows + extra_rows, DOCUMENT_SCHEMA),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        expected = connection.sql(REFERENCE_SQL_BY_JOB[job])
        actual = job(spark, corpus_dir).select(*expected.columns)
        assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_pii_digest_covers_most_common_types(spark, corpus_dir):
    row = index_by_doc_id(jobs.personal_data_report(spark, corpus_dir))[-1]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 1)
    assert row.spans == "email:17:32,phone:0:15,secret:43:53"
    assert row.base_sha256 == hashlib.sha256(b"email:17:32,phone:0:15").hexdigest()


def test_each_mixed_source_is_within_one_percent_of_target(spark, corpus_dir):
    source_totals = (
        jobs.source_mix(spark, corpus_dir)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.01)
        for _, target, sampled_words in source_totals
    )
