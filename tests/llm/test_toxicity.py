import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_dirty_documents,
    documents,
    ascii_lower,
    random_text,
    table,
)
from tierlake.llm import jobs
from tierlake.llm.deobfuscation import Deobfuscator
from tierlake.llm.disguises import (
    MAX_SCAN_BYTES,
    build_lattice,
    find_span_around_anchor,
)
from tierlake.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

# Synthetic test data: insults and their obfuscated variants.
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "i d i o t": "idiot",
    "s.t.u.p.1.d": "stupid",
    "$tup*d": "stupid",
    "stuuuuuupiiid": "stupid",
    "l-o-s-e-r!": "loser!",
    "iddiott": "idiot",
    "l0000ser": "loser",
    "w0rthle$$": "worthless",
    "worthlessssss": "worthless",
    "i  d  i  o  t": "idiot",
    "l. o. s. e. r.": "loser.",
    "s - t - u - p - 1 - d": "stupid",
    "i/d/i/o/t": "idiot",
    "i*d*i*o*t": "idiot",
    "stu.pid": "stupid",
    "i.d.i.ot": "idiot",
    "id\u200biot": "idiot",
    "1|)i()t": "idiot",
    "st|_|pid": "stupid",
    "l\u043es\u0435r": "loser",
    "id1i1ot": "idiot",
    "id iot": "idiot",
    "st up id": "stupid",
    "i d  i o   t": "idiot",
    "l     o s. e  r": "loser",
    "1d 10t": "idiot",
    "w orthless": "worthless",
    "worthle ss": "worthless",
}


@pytest.fixture(scope="module")
def training(shared_session):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 60)} {INSULTS[n % 4] if n % 5 == 0 else 'a'} 2024"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [(0, 1), (5, 0), (400, 0), (401, None), (None, 1), (9999, 1)]
    docs = make_dirty_documents(documents(shared_session, texts + EDGE_CASE_TEXTS))
    return docs, table(shared_session, labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def deobfuscate_texts(model, texts):
    return (
        Deobfuscator(model.character_costs)
        .restore(pa.array(texts, pa.string()))
        .to_pylist()
    )


def test_restores_obfuscated_words(model):
    assert deobfuscate_texts(model, list(OBFUSCATION_CASES)) == list(
        OBFUSCATION_CASES.values()
    )
    assert deobfuscate_texts(model, ["Über 1d10t, and l o s e r.\nBye"]) == [
        "Über idiot, and loser.\nbye"
    ]


def test_plain_text_is_only_lowercased(model):
    texts = ["Hi! It is 2024, 5 + 10 = 15.", "a | b", *EDGE_CASE_TEXTS[:6]]
    assert deobfuscate_texts(model, texts) == [ascii_lower(text) for text in texts]


def test_preserves_compounds_and_non_latin_scripts(model):
    texts = [
        "stupid-idiot",
        "loser.bade",
        "хорошая погода",
        "1, 2, 3",
        "a; 5; b",
        "2024-01-02",
    ]
    assert deobfuscate_texts(model, texts) == texts


def test_wider_gap_between_spaced_letters_marks_word_boundary(model):
    assert deobfuscate_texts(model, ["s t u p i d   i d i o t"]) == ["stupid   idiot"]


def test_removes_spaces_only_within_split_words(model):
    texts = ["bade a lo ser, st up id id iot bade", "a loser a stupid idiot"]
    assert deobfuscate_texts(model, texts) == [
        "bade a loser, stupid idiot bade",
        texts[1],
    ]


def test_long_span_is_fully_decoded_in_bounded_chunks(model):
    long_span = "1d10t-" * 5000
    start, end = find_span_around_anchor(long_span.encode(), 6000, 0)
    assert start <= 6000 < end <= start + 2 * MAX_SCAN_BYTES
    decoded_insults, decoded_multibyte = deobfuscate_texts(
        model, [long_span, "𝔘b1" * 5000]
    )
    n_splits = len(long_span) // MAX_SCAN_BYTES
    assert decoded_insults.count(
        "idiot"
    ) >= 5000 - n_splits and decoded_insults.endswith("idiot-")
    assert decoded_multibyte.count("𝔘") == 5000


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("aid10!|*+()/\\<>_-., \né𝔘\u043e\u200b", max_size=25), max_size=4)
)
def test_deobfuscation_is_independent_of_other_texts_in_batch(model, texts):
    batch_results = deobfuscate_texts(model, texts)
    assert batch_results == [deobfuscate_texts(model, [text])[0] for text in texts]
    assert [text.count("\n") for text in batch_results] == [
        text.count("\n") for text in texts
    ]


@pytest.mark.parametrize(
    "stretch",
    [b"1d10t", b"l o s e", b"baa4de", "é1|*".encode(), b"n00", b"i - |) - 1", b"l*o-s"],
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    deobfuscator = Deobfuscator(model.character_costs)
    costs = {}
    for path in itertools.product(*build_lattice(stretch)):
        context, path_cost = 0, 0.0
        for candidate, channel_cost in [*path, (b" ", 0.0)]:
            context, transition_cost = deobfuscator.step(context, candidate)
            path_cost += channel_cost + transition_cost
        text = b"".join(candidate for candidate, _ in path)
        costs[text] = min(path_cost, costs.get(text, path_cost))
    assert costs[deobfuscator.decode(stretch)] == pytest.approx(min(costs.values()))


def test_detects_obfuscated_insults_at_end_of_long_texts(spark, model):
    filler = random_text(random.Random(2), 20_000)
    texts = [filler, *(f"{filler} {obfuscated}" for obfuscated in OBFUSCATION_CASES)]
    scores = index_by_doc_id(score_toxicity(documents(spark, texts), model))
    assert scores.pop(0).score < 0.01
    assert all(row.score > 0.9 for row in scores.values())


def test_edge_case_rows_get_low_scores(spark, model):
    docs = make_dirty_documents(documents(spark, EDGE_CASE_TEXTS))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= score < 0.1 for score in scores)


def test_fit_respects_max_training_rows(training):
    assert len(fit_toxicity(*training, max_training_rows=1).terms) == 0


def test_every_term_with_sufficient_support_gets_a_weight(spark):
    # Synthetic four-letter terms serve as the insults.
    insults = " ".join(map("".join, itertools.product("abcdefghijklm", repeat=4)))
    docs = documents(spark, [insults] * 5 + ["zzz"] * 95)
    model = fit_toxicity(
        docs, table(spark, [(n, int(n < 5)) for n in range(100)], LABEL_SCHEMA)
    )
    assert (
        len(model.terms)
        >= len(set(deobfuscate_texts(model, [insults])[0].split()))
        > 25_000
    )
    assert len(model.weights) == len(model.terms) + 2


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_docs = documents(spark, [])
    model = fit_toxicity(empty_docs, table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(empty_docs, model).isEmpty()
    assert score_toxicity(documents(spark, ["1d10t"]), model).first().score < 0.5


def test_held_out_precision_and_recall_meet_thresholds(spark, large_sample_dir):
    labels = jobs.read_table(spark, large_sample_dir, "labels")
    scores = jobs.toxicity_scores(spark, large_sample_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id")
    true_positives, predicted_positives, actual_positives = held_out.agg(
        F.sum(col("predicted") * col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    # Label noise limits recall: about 5% of texts labelled toxic show no sign of toxicity.
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )
