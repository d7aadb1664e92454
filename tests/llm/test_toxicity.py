"""Tests for exact CRF marginals and for toxic span detection on held-out texts.

The insults are synthetic test data: the word "blorg" and any word that starts with "snarf".
"""

from itertools import product
from random import Random

import numpy as np
import pytest

from shelfline.llm import crf
from shelfline.llm.ragged import SPANS_SCHEMA
from shelfline.llm.toxicity import (
    score_toxicity,
    train_on_spans,
    train_toxicity_model,
    drop_toxic_documents,
)
from tests.compare import values
from tests.llm.texts import collect_by_doc_id, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def text(random: Random, is_toxic: bool) -> str:
    words = generate_text(random, random.randint(30, 200)).split()
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(
            random.randrange(len(words)),
            random.choice(["blorg", "snarf" + generate_text(random, 1)]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    duplicated_text = text(random, True) + " quixotic"
    texts = [text(random, i < 60) for i in range(400)] + [
        f"{duplicated_text} {i}" for i in range(30)
    ]
    labels = [(doc_id, int(not 60 <= doc_id < 400)) for doc_id in range(len(texts))]
    edge_case_labels = [(None, 1), (70, None), (71, 0), (500, 0), (999, 1)]
    return train_toxicity_model(
        documents(spark, [*enumerate(texts), (500, None)]),
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("length", range(1, 10))
def test_crf_marginals_match_brute_force(length):
    random = np.random.default_rng(length)
    scores = random.normal(0, 3, length)
    has_previous = np.append(False, random.random(length - 1) < 0.8)
    tags = np.array(list(product([False, True], repeat=length)))
    pairs = tags & np.roll(tags, 1, axis=1) & has_previous
    weights = np.exp(tags @ scores + 1.7 * pairs.sum(axis=1))
    tag_marginals, pair_marginals = crf.forward_backward(scores, has_previous, 1.7)
    assert tag_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_classifies_held_out_texts_correctly(spark, model):
    random = Random(2)
    docs = documents(
        spark, ((doc_id, text(random, doc_id >= 150)) for doc_id in range(200))
    )
    assert values(drop_toxic_documents(docs, model), "doc_id") == list(range(150))


def test_detects_toxic_spans_at_end_of_very_long_text(spark, model):
    long_text = generate_text(Random(3), 150_000) + " «BLORG, Snarfzzz» ba blorg"
    row = score_toxicity(documents(spark, [(1, long_text)]), model).first()
    assert [long_text[start:end] for start, end in row.spans] == [
        "BLORG, Snarfzzz",
        "blorg",
    ]


def test_edge_case_and_benign_texts_are_not_flagged(spark, model):
    predictions = collect_by_doc_id(
        score_toxicity(
            documents(spark, [(1, None), (2, ""), (None, "?!"), (4, "quixotic " * 3)]),
            model,
        )
    )
    assert len(predictions) == 4 and all(
        0 <= row.score < 0.1 and row.spans == [] for row in predictions.values()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(2, 0)]], ids=["no labels", "only clean", "only empty"]
)
def test_model_trained_without_toxic_examples_keeps_all_documents(spark, labels):
    docs = documents(spark, [(1, "ba de blorg"), (2, "")])
    assert (
        drop_toxic_documents(
            docs,
            train_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA)),
        ).count()
        == 2
    )


def test_span_training_learns_toxic_phrase_of_individually_benign_words(spark):
    random = Random(3)
    schema = f"text string, spans {SPANS_SCHEMA}"

    def make_toxic_example() -> tuple[str, list[tuple[int, int]]]:
        prefix = f"{generate_text(random, 9)} 🙂 "
        return f"{prefix}green turnip {generate_text(random, 9)}", [
            (len(prefix), len(prefix) + len("green turnip"))
        ]

    def make_benign_example() -> tuple[str, list]:
        return (
            f"{generate_text(random, 6)} green {generate_text(random, 6)} turnip {generate_text(random, 6)}",
            [],
        )

    edge_cases = [
        (None, [(0, 3)]),
        ("", None),
        ("ba", [None, (None, 2), (2, 1), (-1, 1)]),
        ("ugh", [(0, 2), (1, 99)]),
    ]
    examples = [
        make_example()
        for make_example in (make_toxic_example, make_benign_example) * 200
    ]
    model = train_on_spans(
        spark.createDataFrame([*examples, *edge_cases, *edge_cases], schema)
    )
    texts, expected_spans = zip(
        *(
            make_example()
            for make_example in (make_toxic_example, make_benign_example) * 10
        )
    )
    predictions = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.score >= 0.5) for row in predictions] == [
        (doc_spans, bool(doc_spans)) for doc_spans in expected_spans
    ]
    empty_model = train_on_spans(spark.createDataFrame([], schema))
    assert (
        score_toxicity(documents(spark, [(1, texts[0])]), empty_model).first().score
        < 0.5
    )
