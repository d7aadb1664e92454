"""Tests for GRU gradients and for language identification on held-out and edge-case texts."""

from random import Random

import numpy as np
import pytest

from shelfline.llm import gru
from shelfline.llm.language import identify_languages, train_language_model
from tests.llm.texts import collect_by_doc_id, documents, generate_text

# Three synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "aa": ["kal", "tom", "rin"],
    "bb": ["lak", "mot", "nir"],
    "cc": ["жи", "ло", "ват"],
}
LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    random = Random(1)
    rows = [
        (doc_id, generate_text(random, 30, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate(list(LANGUAGES) * 20)
    ]
    return spark.createDataFrame(
        [*rows, (None, None, "dd"), (98, "123", "ee"), (99, "kal", None)],
        LABELLED_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=80)


def test_gradient_matches_finite_differences():
    random = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 2, random))
    )
    windows = random.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 0] = gru.PAD

    def compute_loss(perturbed_weights: gru.Weights) -> float:
        return -np.log(
            gru.label_probabilities(perturbed_weights, windows)[:, labels, np.arange(3)]
        )[windows != gru.PAD].mean()

    for name, gradient in (
        gru.compute_gradient(weights, windows, labels)._asdict().items()
    ):
        param, step = getattr(weights, name), 1e-6 * random.normal(size=gradient.shape)
        loss_delta = compute_loss(
            weights._replace(**{name: param + step})
        ) - compute_loss(weights._replace(**{name: param - step}))
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_identifies_language_of_held_out_texts(spark, model):
    random = Random(2)
    expected_langs = list(LANGUAGES) * 10
    docs = documents(
        spark,
        enumerate(
            generate_text(random, random.randint(4, 200), LANGUAGES[lang])
            for lang in expected_langs
        ),
    )
    predictions = collect_by_doc_id(identify_languages(docs, model))
    assert model.languages == list(LANGUAGES)
    assert [
        predictions[doc_id].lang for doc_id in range(len(expected_langs))
    ] == expected_langs
    for row in predictions.values():
        assert row.score == max(row.probabilities.values()) and sum(
            row.probabilities.values()
        ) == pytest.approx(1)


def test_segments_and_prediction_cover_entire_text(spark, model):
    prefix = generate_text(Random(3), 300, LANGUAGES["aa"])
    body = generate_text(Random(4), 30_000, LANGUAGES["cc"])
    row = identify_languages(
        documents(spark, [(1, f"{prefix} {body}")]), model, with_segments=True
    ).first()
    assert row.lang == "cc"
    assert [segment.start for segment in row.segments[1:]] == [
        segment.end for segment in row.segments[:-1]
    ]
    assert (row.segments[0].start, row.segments[-1].end) == (
        0,
        len(f"{prefix} {body}".encode()),
    )
    prefix_lang_bytes = sum(
        segment.end - segment.start for segment in row.segments if segment.lang == "aa"
    )
    assert prefix_lang_bytes == pytest.approx(len(prefix), rel=0.1)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "12 + 3 …"), (None, "!"), (3, "12 + 3 …")]
    )
    assert [
        (row.lang, row.score) for row in identify_languages(docs, model).collect()
    ] == [("und", 0.0)] * 5


def test_training_is_independent_of_partitioning(labelled):
    baseline_model, repartitioned_model = (
        train_language_model(df, 5, steps=3)
        for df in (labelled, labelled.repartition(5))
    )
    assert all(map(np.array_equal, baseline_model.weights, repartitioned_model.weights))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], LABELLED_DOCUMENT_SCHEMA)
    )
    assert identify_languages(documents(spark, [(1, "kal")]), empty_model).first()[
        1:3
    ] == ("und", 0.0)
