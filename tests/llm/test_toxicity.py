"""Test the CNN toxicity classifier, using made-up words as toxic terms."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from plumewatch.llm import text_cnn
from plumewatch.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_documents,
    train_classifier,
)
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_TEXTS, VERY_LONG_TEXT, generate_text

INSULTS = ["blorg", "snarfle", "grumpkin"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labeled_examples(rng, count):
    labels = [int(i % 4 == 0) for i in range(count)]
    insults = [rng.choice(INSULTS) * label for label in labels]
    return [
        f"{generate_text(rng, 20)} {insult} {generate_text(rng, 20)}"
        for insult in insults
    ], labels


@pytest.fixture(scope="module")
def classifier(documents, frame):
    texts, labels = generate_labeled_examples(Random(1), 400)
    rows = [*enumerate(labels), (None, 1), (1, None), (2, 7), (9999, 1), (0, 1)]
    return train_classifier(documents(texts), frame(LABELS_SCHEMA, rows), steps=120)


def collect_scores(docs_df, classifier):
    return [
        score
        for _, score in collect_sorted_rows(
            score_documents(docs_df, classifier), "doc_id", "score"
        )
    ]


def test_classifies_unseen_texts(documents, classifier, random):
    texts, labels = generate_labeled_examples(random, 200)
    assert [
        int(score >= 0.7) for score in collect_scores(documents(texts), classifier)
    ] == labels


def test_detects_single_toxic_word_regardless_of_form_or_position(
    documents, classifier
):
    texts = [f"{VERY_LONG_TEXT} the blorg of", "the,SNARFLE!of", "the grumpkins of"]
    assert min(collect_scores(documents(texts), classifier)) >= 0.7


def test_wide_filters_learn_word_order(random):
    def make_text(label):
        return f"{generate_text(random, 3)} {'go away' if label else 'away go'} {generate_text(random, 3)}"

    labels = [0, 1] * 200
    model = text_cnn.fit(pa.array(map(make_text, labels)), labels, steps=300)
    assert (
        np.mean(model.score(pa.array(map(make_text, labels))).round() == labels) > 0.95
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = text_cnn.fit([], []).weights
    weights = {
        name: rng.normal(0, 0.2, array.shape) for name, array in initial_weights.items()
    }
    weights["filters"] *= initial_weights["filters"] != 0
    vectors = rng.normal(size=(9, text_cnn.EMBEDDING_DIM))
    weight_grads, vector_grads = text_cnn.compute_gradients(weights, vectors, 0)

    def compute_loss():
        return -np.log1p(-text_cnn.compute_gradients(weights, vectors, 0)[0]["bias"])

    for array, gradient in [
        (vectors, vector_grads),
        *zip(weights.values(), weight_grads.values()),
    ]:
        base_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, array.shape) * (array != 0)
        array += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_scoring_handles_edge_cases(documents, classifier):
    docs_df = documents(
        EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    scores = collect_scores(docs_df, classifier)
    assert scores[::2] == scores[1::2] and scores[0] == scores[2]
    assert all(0 <= score < 0.7 for score in scores)
    assert collect_sorted_values(
        score_documents(docs_df, classifier, docs_df.columns), "score"
    ) == sorted(scores)
    assert collect_scores(documents([]), classifier) == []


def test_scores_are_constant_for_single_class_or_empty_training_set(documents, frame):
    docs_df = documents(["blorg", None])
    labels_df = frame(LABELS_SCHEMA, [(0, 0), (1, 0)])
    assert collect_scores(
        docs_df, train_classifier(docs_df, labels_df)
    ) == pytest.approx([0.25, 0.25])
    assert collect_scores(
        docs_df, train_classifier(documents([]), labels_df)
    ) == pytest.approx([0.5, 0.5])


def test_calibrates_thresholds_per_language(frame):
    rows = [
        ("en", 0.9, 0),
        ("en", 0.95, 1),
        ("de", 0.1, 0),
        ("de", 0.305, 1),
        ("es", 0.8, 0),
    ]
    rows += [("fr", 0.0, 0), ("fr", 1.0, 1), (None, 0.5, 1), ("de", 0.2, None)]
    schema = "doc_id bigint, lang string, score double, toxic int"
    scored_df = frame(schema, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    thresholds = calibrate_thresholds(scored_df, scored_df)
    assert thresholds == {"en": 0.91, "de": 0.3, "fr": 0.7}
    assert collect_sorted_values(
        flag_toxic(scored_df, thresholds).filter("flagged"), "doc_id"
    ) == [1, 3, 4, 6]
    assert set(collect_sorted_values(flag_toxic(scored_df, {}), "threshold")) == {0.7}
