import math
import random

import pytest

from servicebay.llm.toxicity import (
    THRESHOLD,
    fit_toxicity,
    offending_sentences,
    toxicity_score,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import table

# These insults are made up for the test.
INSULTS = ("zorblat", "grümpf", "snarkle")


def make_labelled_text(doc_id):
    rng = random.Random(doc_id)
    sentences = [
        generate_words(rng.random(), rng.randint(3, 9))
        for _ in range(rng.randint(1, 25))
    ]
    if doc_id % 7 == 0:
        rng.choice(sentences).insert(1, rng.choice(INSULTS))
    return ". ".join(map(" ".join, sentences)), int(doc_id % 7 == 0)


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(600)] + list(
        enumerate(EDGE_CASE_TEXTS, 600)
    )
    true_labels = [
        (doc_id, make_labelled_text(doc_id)[1] * (doc_id < 600))
        for doc_id in range(620)
    ]
    noisy_labels = [(None, 1), (1, None), (7, 0), (3, 1)]
    return fit_toxicity(
        documents(spark, [*rows, rows[0], (None, "no id")]),
        labels(spark, true_labels + noisy_labels),
    )


def test_classifies_unseen_documents(spark, model):
    unseen_df = documents(
        spark, [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(1000, 1400)]
    )
    scored = offending_sentences(unseen_df, model).collect()
    assert (
        sum(
            (row.score >= THRESHOLD) == make_labelled_text(row.doc_id)[1]
            for row in scored
        )
        >= 398
    )
    column_scores = dict(
        unseen_df.select("doc_id", toxicity_score(unseen_df, model)).collect()
    )
    assert column_scores == pytest.approx({row.doc_id: row.score for row in scored})


def test_locates_toxic_sentences_in_long_document(spark, model):
    text = (
        "İ 😀 fine. "
        + " ".join(generate_words(1, 400_000))
        + ".\n«You ZORBLAT», lo! Mi ne? ka Grümpf"
    )
    row = (
        offending_sentences(documents(spark, [(0, "é. é"), (1, text)]), model)
        .filter("doc_id = 1")
        .first()
    )
    assert [text[span.start : span.end] for span in row.sentences][-2:] == [
        "You ZORBLAT», lo",
        "ka Grümpf",
    ]
    assert row.score >= 1 - math.prod(1 - span.score for span in row.sentences) - 1e-9


def test_edge_case_documents_score_below_threshold(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "zorblat")]
    scored = offending_sentences(documents(spark, rows), model).collect()
    assert len(scored) == len(EDGE_CASE_TEXTS) + 1
    assert all(0 <= row.score < THRESHOLD and row.sentences == [] for row in scored)
    assert {row.score for row in scored if row.doc_id < 3} == {model.leak}
    assert offending_sentences(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "toxic"),
    [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)],
)
def test_empty_or_single_class_labels_give_constant_predictions(spark, known, toxic):
    docs_df = documents(spark, [(1, "zorblat"), (2, None)])
    scored = offending_sentences(
        docs_df, fit_toxicity(docs_df, labels(spark, known))
    ).collect()
    assert [row.score >= THRESHOLD for row in scored] == [toxic, toxic]
