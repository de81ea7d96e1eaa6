import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dirty_documents, documents
from tierlake.llm import boilerplate
from tierlake.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tierlake.operators.lookups import Lookup


def brute_force_remove_boilerplate(rows, min_sites, keep_first):
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            if line.strip() and row.source is not None:
                sites_by_line[line.strip()].add(row.source)
                doc_ids_by_line[line.strip()] |= {row.doc_id} - {None}
    for row in rows:
        lines = [] if row.text is None else row.text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip()]) < min_sites
            or (keep_first and row.doc_id == min(doc_ids_by_line[line.strip()]))
        ]
        yield row, row.text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "keep_first, broadcast_bytes", [(False, 1e7), (True, 1e7), (False, 0)]
)
def test_removal_matches_brute_force(spark, monkeypatch, keep_first, broadcast_bytes):
    monkeypatch.setattr(
        boilerplate, "Lookup", partial(Lookup, broadcast_bytes=broadcast_bytes)
    )
    rng = random.Random(4)
    lines = ["", "  ", "Menu", " Menu\r", *(f"line {n}" for n in range(250))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "Menu",
        "Menu\nown\n" * 20_000,
        "Menu\nanother text under id 3",
    ]
    sources = rng.choices(["hot", "hot", "hot", "a", "b", "c", "", None], k=len(texts))
    docs = make_dirty_documents(
        documents(spark, texts, sources, ids=[*range(len(texts) - 1), 3])
    )

    cleaned = remove_boilerplate(docs, min_sites=4, keep_first=keep_first)
    assert Counter(map(tuple, cleaned.collect())) == Counter(
        brute_force_remove_boilerplate(docs.collect(), 4, keep_first)
    )
    plan = get_physical_plan(cleaned)
    assert "Python" not in plan and "InArrow" not in plan


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [100, *range(590, 611), 2000]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(2000)
    ]
    docs = documents(spark, texts, [f"site{site}" for site in range(2000)])
    actual = sorted(
        row.sites for row in find_boilerplate_lines(docs, 600, sketch_bits=8).collect()
    )
    assert actual[:-1] == list(range(600, 611))
    assert actual[-1] == pytest.approx(2000, rel=0.2)


def test_line_repeated_within_one_site_is_not_boilerplate(spark):
    assert find_boilerplate_lines(documents(spark, ["Our heading"] * 50)).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
