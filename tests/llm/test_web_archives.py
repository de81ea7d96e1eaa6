"""Tests for WARC parsing and revisit resolution. All archives, including corrupt ones, are synthetic."""

import gzip
import random
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from tests.comparing import get_physical_plan
from tests.llm.corpora import table
from tierlake.llm.__main__ import main
from tierlake.llm.revisits import canonicalise_url, resolve_revisits, with_payloads
from tierlake.llm.warc import parse_archives, read_archives
from tierlake.session import preferring

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_id, url, epoch_seconds, status=200, headers="", body=b"", extra=""
):
    revisit = f"revisit\r\nWARC-Profile: {REVISIT_PROFILE_PREFIX}server-not-modified"
    record_type = revisit if status == 304 else "response"
    date = (
        "soon"
        if epoch_seconds is None
        else datetime.fromtimestamp(epoch_seconds, UTC).isoformat()
    )
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + body
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {date}\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_test_archives(spark, archives):
    schema = pa.schema({"content": pa.binary()})
    return parse_archives(table(spark, [(archive,) for archive in archives], schema))


def test_plain_and_gzipped_files_round_trip(spark, tmp_path):
    bodies = {
        "a": b"",
        "b": b"\xff\r\n\r\nWARC/1.1\r\n",
        "c": bytes(range(256)) * 50_000,
    }
    folded_header = "X-A: 1\r\n 2\r\n"
    records = [
        make_warc_record(record_id, "<u>", 5, 200, folded_header, body)
        for record_id, body in bodies.items()
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = read_archives(spark, str(tmp_path)).withColumn(
        "at", unix_seconds("captured_at")
    )
    rows = rows.collect()
    assert sorted((row.record_id, row.payload) for row in rows) == sorted(
        [*bodies.items()] * 2
    )
    assert {
        (row.target_uri, row.at, row.status, *row.headers, row.error) for row in rows
    } == {("u", 5, 200, ("x-a", "1 2"), None)}


def test_reads_archives_larger_than_spark_binary_file_limit(spark, tmp_path):
    records = [make_warc_record(f"r{n}", "u", n, body=b"page") for n in range(100)]
    (tmp_path / "50% of a crawl.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    with preferring(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert (
            read_archives(spark, str(tmp_path)).filter("error is null").count() == 100
        )


def test_parser_reports_corruption_and_continues(spark):
    valid_record = make_warc_record("a", "u", 1, body=b"0123456789")
    archives = [
        None,
        b"",
        b"junk\nmore\n" + valid_record,
        valid_record.replace(b"Content-Length", b"Size") + valid_record,
        valid_record[:-9],
        gzip.compress(valid_record)[:40],
    ]
    assert sorted(
        row.error or "" for row in parse_test_archives(spark, archives).collect()
    ) == [
        "",
        "",
        "block cut short",
        "bytes outside a record",
        "damaged compression",
        "no usable length",
    ]


def test_reads_all_valid_gzip_members_around_a_corrupt_member(spark, tmp_path):
    # Each function simulates one type of gzip corruption.
    corruptions = {
        "header": lambda member: b"??" + member[2:],
        "content": lambda member: member[:40] + b"\xff" * 30 + member[70:],
        "checksum": lambda member: member[:-8] + b"????" + member[-4:],
        "cut": lambda member: member[: len(member) // 2],
    }
    body, valid_ids = (
        random.Random(3).randbytes(100_000) + b"\x1f\x8b\x08 is no member",
        [],
    )
    for corruption_type, corrupt in corruptions.items():
        for position in range(3):
            record_ids = [f"{corruption_type}-{position}-{n}" for n in range(3)]
            members = [
                gzip.compress(make_warc_record(record_id, "u", 1, body=body))
                for record_id in record_ids
            ]
            members[position] = corrupt(members[position])
            (tmp_path / f"{record_ids.pop(position)}.warc.gz").write_bytes(
                b"".join(members)
            )
            valid_ids += record_ids
    rows = read_archives(spark, str(tmp_path)).collect()
    valid_records = sorted(
        (row.record_id, row.payload == body) for row in rows if not row.error
    )
    assert valid_records == [(record_id, True) for record_id in sorted(valid_ids)]
    assert len(rows) - len(valid_records) == 3 * len(corruptions)


def test_canonicalises_url_variants(spark):
    expected = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1#top": "https://example.org/A?a=1&b=2",
        "https://example.org:80/?gclid=1": "https://example.org:80/",
        "http://example.org/%7eme/a%2fb?%62=%c3%a9&a": "http://example.org/~me/a%2Fb?a&b=%C3%A9",
        "http://example.org/100%/%zz/%2541": "http://example.org/100%/%zz/%2541",
        "http://example.org/a/./b/../c//d/": "http://example.org/a/c//d/",
        "http://example.org/../a/b/%2E%2e": "http://example.org/a/",
        "dns:example.org": "dns:example.org",
        None: None,
    }
    urls = table(spark, [(url,) for url in expected], pa.schema({"url": pa.string()}))
    assert dict(urls.select("url", canonicalise_url(col("url"))).collect()) == expected


@pytest.mark.parametrize("hot_rows", [5, 10**6])
def test_revisit_resolution_matches_brute_force(spark, hot_rows):
    rng = random.Random(10)
    fetches = [
        (
            f"r{n:03}",
            rng.choice("aaabcd"),
            rng.randrange(60) * 20,
            rng.choice([200, 304, 304, 500]),
        )
        for n in range(300)
    ]
    etags = {record_id: rng.choice("xxxy") for record_id, *_ in fetches}
    archives = [
        make_warc_record(
            record_id,
            f"http://{host}/#{record_id}",
            timestamp,
            status,
            f"ETag: {etags[record_id]}\r\n",
            host.encode(),
        )
        for record_id, host, timestamp, status in fetches
    ]
    expected = []
    for record_id, host, timestamp, status in fetches:
        prior_responses = [
            (t, rid)
            for rid, h, t, s in fetches
            if h == host and s == 200 and t < timestamp
        ]
        if (
            status == 304
            and prior_responses
            and etags[max(prior_responses)[1]] == etags[record_id]
        ):
            expected.append(
                (record_id, "resolved", max(prior_responses)[1], host.encode())
            )
        elif status == 304:
            outcome = "validator_mismatch" if prior_responses else "no_earlier_response"
            expected.append((record_id, outcome, None, None))

    conflicting_columns = dict.fromkeys(
        ["url", "outcome", "stored", "salt", "is_revisit"], lit("clash")
    )
    records = parse_test_archives(spark, archives + archives[:50]).withColumns(
        conflicting_columns
    )
    revisits = with_payloads(resolve_revisits(records, hot_rows), records, hot_rows)
    assert (
        len(re.findall(r"Exchange\nInput .*payload#", get_physical_plan(revisits))) == 1
    )
    outcomes = revisits.select("record_id", "outcome", "original_id", "payload")
    assert sorted(outcomes.collect()) == expected


def test_revisit_outcomes_for_cache_validators_and_unusable_records(spark):
    cases = {
        "weak": ('ETag: "1"\r\n', 'ETag: W/"1"\r\n', "resolved"),
        "strong": ('ETag: W/"1"\r\n', 'ETag: "1"\r\n', "validator_mismatch"),
        "dated": (
            "Last-Modified: d\r\n",
            'ETag: "1"\r\nLast-Modified: d\r\n',
            "resolved",
        ),
        "redated": (
            "Last-Modified: d\r\n",
            "Last-Modified: e\r\n",
            "validator_mismatch",
        ),
        "bare": ('ETag: "1"\r\n', "", "unvalidated"),
    }
    archives = [
        make_warc_record(f"of {name}", name, 1, 200, stored_headers)
        + make_warc_record(name, name, 2, 304, revisit_headers)
        for name, (stored_headers, revisit_headers, _) in cases.items()
    ] + [
        make_warc_record("part", "cut", 1, extra="WARC-Truncated: length\r\n")
        + make_warc_record("cut", "cut", 2, 304),
        make_warc_record("undated", "bare", None, 304)
        + make_warc_record("nowhere", "", 2, 304),
        make_warc_record("other", "bare", 2, 304).replace(
            b"server-not-modified", b"another-profile"
        ),
    ]
    outcomes = resolve_revisits(parse_test_archives(spark, archives)).select(
        "record_id", "outcome"
    )
    unusable = {
        "cut": "no_earlier_response",
        "undated": "invalid",
        "nowhere": "invalid",
    }
    assert (
        dict(outcomes.collect())
        == {name: case[2] for name, case in cases.items()} | unusable
    )


def test_revisit_overrides_only_allowed_headers(spark):
    stored_headers = (
        "Content-Length: 4\r\nLink: a\r\nLink: b\r\nServer: old\r\nX-Hop: old\r\n"
    )
    revisit_headers = "content-length: 0\r\nLINK: c\r\nAge: 5\r\nConnection: close, X-Hop\r\nX-Hop: new\r\n"
    archive = make_warc_record(
        "a", "u", 1, 200, stored_headers, b"body"
    ) + make_warc_record("b", "u", 2, 304, revisit_headers)
    assert resolve_revisits(parse_test_archives(spark, [archive])).first().headers == [
        ("content-length", "4"),
        ("server", "old"),
        ("x-hop", "old"),
        ("link", "c"),
        ("age", "5"),
    ]


def test_empty_input_returns_no_revisits(spark):
    records = parse_test_archives(spark, [])
    assert with_payloads(resolve_revisits(records), records).isEmpty()


def test_cli_resolves_revisits_across_files(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives/monday.warc").write_bytes(
        make_warc_record("a", "u", 1, body=b"page")
    )
    (tmp_path / "archives/tuesday.warc").write_bytes(make_warc_record("b", "u", 2, 304))
    main(["resolved_revisits", str(tmp_path), str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert result.select("record_id", "payload").collect() == [("b", b"page")]
