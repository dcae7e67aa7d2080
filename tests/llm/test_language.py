"""Language identification tests using synthetic languages, each with its own syllable set."""

import random

import numpy as np
import pytest

from careledger.llm import gru, language
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, make_documents_df
from tests.support import to_multiset, values

SYLLABLES = {
    "aa": ["ka", "ri", "to"],
    "bb": ["ak", "ir", "ot"],
    "cc": ["жу", "ли", "ka"],
}


def generate_language_text(rng, lang, word_count):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(word_count)
    )


def make_labelled_rows(seed):
    rng = random.Random(seed)
    return [
        (n, generate_language_text(rng, lang, 3 + n), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        make_documents_df(
            spark, [*make_labelled_rows(1), (70, None, "dd"), *EDGE_CASE_ROWS]
        ),
        steps=80,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(3, 4, rng))
    )
    symbols = rng.integers(2, size=(6, 5))
    labels = rng.integers(3, size=5)
    symbols[4:, 0] = gru.PAD

    def compute_loss(weights):
        label_probs = gru.predict_probabilities(weights, symbols)[
            labels, :, np.arange(5)
        ].T
        return -np.log(label_probs[symbols != gru.PAD]).mean()

    for name, weights, gradient in zip(
        net._fields, net, gru.compute_gradients(net, symbols, labels)
    ):
        delta = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(net._replace(**{name: weights + step}))
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        ), name


def test_identifies_unseen_texts_when_languages_differ_only_in_letter_order(
    spark, model
):
    rows = make_labelled_rows(2)
    predictions = collect_by_id(
        language.identify_language(
            make_documents_df(spark, [row[:2] for row in rows]), model
        )
    )
    assert model.languages == tuple(SYLLABLES)
    assert [predictions[doc_id]["lang_pred"] for doc_id, *_ in rows] == [
        lang for *_, lang in rows
    ]
    assert all(
        0.5 < row["score"] == max(row["probabilities"]) <= 1
        for row in predictions.values()
    )


def test_every_byte_is_classified_and_included_in_mean_pooling(model):
    rng = random.Random(3)
    prefix = generate_language_text(rng, "aa", 20_000).encode()
    text = prefix + b" " + generate_language_text(rng, "bb", 30_000).encode()
    byte_probs, (pooled_probs, _) = model.byte_probabilities(
        text
    ), model.text_probabilities([text, b"ka"])
    assert (
        byte_probs.argmax(axis=1) == (np.arange(len(text)) > len(prefix))
    ).mean() > 0.99
    assert pooled_probs == pytest.approx(byte_probs.mean(axis=0, dtype=float), abs=1e-4)
    assert pooled_probs == pytest.approx([0.4, 0.6, 0], abs=0.02)


def test_every_edge_case_row_gets_a_prediction(spark, model):
    predictions = language.identify_language(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀")]), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {-3: 0, 1: 0, 9001: 0, 9002: 0}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = make_labelled_rows(1)
    model_a, model_b = (
        language.fit(make_documents_df(spark, rows, n), max_examples=30, steps=3)
        for n in (1, 7)
    )
    assert all(
        np.array_equal(weights_a, weights_b)
        for weights_a, weights_b in zip(model_a.network, model_b.network)
    )


def test_filter_drops_low_confidence_texts_and_preserves_columns(spark, model):
    rng = random.Random(4)
    mixed_text = (
        generate_language_text(rng, "aa", 100)
        + " "
        + generate_language_text(rng, "bb", 100)
    )
    docs = make_documents_df(
        spark,
        [
            (1, generate_language_text(rng, "cc", 30)),
            (2, mixed_text),
            (3, "?"),
            (4, None),
        ],
    )
    assert to_multiset(language.filter_by_language_score(docs, model)) == to_multiset(
        docs.filter("doc_id < 3")
    )
    assert values(
        language.filter_by_language_score(docs, model, min_score=0.8), "doc_id"
    ) == [1]


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents_df(spark, [(1, "words"), (2, "?")])
    model = language.fit(docs)
    assert values(language.identify_language(docs, model), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(language.filter_by_language_score(docs, model), "doc_id") == [1]
