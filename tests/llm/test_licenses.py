import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_dirty_documents,
    documents,
    plain_words,
    random_text,
)
from tierlake.llm.license_templates import COMMON_LICENSE_NAMES, NOTICES
from tierlake.llm.licenses import scan_licenses

MIT_PERMISSION_NOTICE = " ".join(plain_words(NOTICES[0][1]))


def test_finds_every_occurrence_of_license_names(spark):
    rng = random.Random(6)
    tokens = [
        "MIT",
        "license",
        "Apache",
        "general-public",
        "licenses",
        "É",
        "\n",
        "mit_License",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "ends in mit", "license begins", "mit license " * 3000]
    results = index_by_doc_id(
        scan_licenses(
            make_dirty_documents(documents(spark, texts)), COMMON_LICENSE_NAMES
        )
    )
    assert len(results) == len(texts)
    for doc_id, text in enumerate(texts):
        words, matches = plain_words(text), results[doc_id].matches
        assert results[doc_id].n_words == len(words)
        assert [(match.first_word, match.label) for match in matches] == [
            (position, label)
            for position in range(len(words))
            for label, name in COMMON_LICENSE_NAMES
            if words[position : position + len(name.split())] == plain_words(name)
        ]
        for match in matches:
            matched_words = words[match.first_word : match.end_word]
            assert plain_words(text[match.start : match.end]) == matched_words


def test_merges_adjacent_diagonals_to_match_edited_notice_as_one_span(spark):
    filler = random_text(random.Random(7), 500)
    words = MIT_PERMISSION_NOTICE.split()
    # With an insertion after every eighth word, no single alignment diagonal reaches the vote threshold.
    with_insertions = " ".join(
        f"{word} also" if n % 8 == 7 else word for n, word in enumerate(words)
    )
    with_deletions = " ".join(word for n, word in enumerate(words) if n % 12 != 5)
    texts = [
        f"{filler} {variant} {filler}"
        for variant in (MIT_PERMISSION_NOTICE, with_insertions, with_deletions)
    ]
    results = index_by_doc_id(
        scan_licenses(
            documents(
                spark, [*texts, f"{MIT_PERMISSION_NOTICE} {MIT_PERMISSION_NOTICE}"]
            )
        )
    )
    for doc_id, notice in enumerate(
        (MIT_PERMISSION_NOTICE, with_insertions, with_deletions)
    ):
        (match,) = results[doc_id].matches
        assert (match.label, texts[doc_id][match.start : match.end]) == ("mit", notice)
        assert match.coverage == min(len(notice.split()) / len(words), 1)
    assert [match.first_word for match in results[3].matches] == [0, len(words)]


def test_verification_rejects_partial_notice_that_meets_vote_threshold(spark):
    words = MIT_PERMISSION_NOTICE.split()
    partial_notice = " ".join(words[: len(words) * 2 // 3])
    assert scan_licenses(documents(spark, [partial_notice])).first().matches == []


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(documents(spark, ["text"]), [("blank", "...")])
