"""Test the GRU against a reference implementation and check its accuracy on unseen synthetic text."""

from collections import Counter

import numpy as np
import pytest

from tastegrid.llm import gru
from tastegrid.llm.language_id import (
    TrainingSettings,
    fit_languages,
    identify_languages,
    keep_identified,
    language_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    bag,
    documents,
    generate_text,
    with_conflicting_columns,
)

SEQUENCES = [b"abca", b"b", b"\xff\x00cab\x80"]
LABELS = np.array([2, 0, 1])
SHORT_TRAINING = TrainingSettings(steps=60)


@pytest.fixture
def network():
    initial = gru.ByteGru.untrained(3, 4, np.random.default_rng(0))
    return gru.ByteGru(*(3 * weight.astype(float) for weight in initial))


def symbols() -> np.ndarray:
    data = np.frombuffer(b"".join(SEQUENCES), np.uint8)
    return gru.to_padded_symbols(data, np.array([0, 4, 5]), np.array([4, 1, 6]))


def reference_probabilities(network: gru.ByteGru, sequence: bytes) -> np.ndarray:
    logits = np.tile(network.bias.T, (len(sequence), 1))
    for direction, steps in enumerate(
        (range(len(sequence)), reversed(range(len(sequence))))
    ):
        state = np.zeros(network.output.shape[2])
        for t in steps:
            inputs = network.embedding[:, 257 * direction + sequence[t]]
            w_hh = network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-2 * (inputs[:2] + state @ w_hh[:2])))
            state = update * state + (1 - update) * np.tanh(
                inputs[2] + reset * (state @ w_hh[2])
            )
            logits[t] += network.output[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_padded_batch_matches_per_sequence_reference(network):
    actual = network.probabilities(symbols())
    for i, sequence in enumerate(SEQUENCES):
        expected = reference_probabilities(network, sequence)
        np.testing.assert_allclose(actual[: len(sequence), :, i], expected)
        assert not actual[len(sequence) :, :, i].any()


def test_gradients_match_finite_differences(network):
    def loss(weights: gru.ByteGru) -> float:
        probs = [
            reference_probabilities(weights, s)[:, y] for s, y in zip(SEQUENCES, LABELS)
        ]
        return -np.log(np.concatenate(probs)).mean()

    rng = np.random.default_rng(1)
    for name, gradient in network.gradients(symbols(), LABELS)._asdict().items():
        weight, delta = getattr(network, name), 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weight + s * delta})) for s in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def make_labelled_rows(seed: str, count: int) -> list[tuple]:
    languages = ["en"] * 6 + ["de", "ru"]
    return [
        (n, generate_text((seed, n), 5 + n % 90, x), x)
        for n, x in enumerate(languages * count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(spark, make_labelled_rows("train", 12) + EDGE_CASE_ROWS),
        SHORT_TRAINING,
    )


def test_predicts_language_of_unseen_texts(spark, model):
    predictions = identify_languages(
        documents(spark, make_labelled_rows("test", 20)), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert all(1 / 3 <= row.score <= 1 for row in predictions)


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    docs = documents(
        spark, EDGE_CASE_ROWS + make_labelled_rows("train", 12)[::-1]
    ).repartition(5)
    for actual, expected in zip(
        fit_languages(docs, SHORT_TRAINING).network, model.network
    ):
        np.testing.assert_array_equal(actual, expected)


def test_mixed_language_text_is_scored_in_full_and_labelled_per_span(spark, model):
    en_text = generate_text(1, 2000)
    ru_text = generate_text(2, 2000, "ru")
    docs = documents(
        spark, [(1, f"{en_text} {ru_text}"), (2, None), (3, generate_text(3, 40, "de"))]
    )
    prediction = identify_languages(docs, model).filter("doc_id = 1").first()
    ru_fraction = len(ru_text.encode()) / len(prediction.text.encode())
    assert (prediction.lang_pred, prediction.score) == (
        "ru",
        pytest.approx(ru_fraction, abs=0.03),
    )

    lengths = Counter()
    for doc_id, start, end, lang in language_spans(docs, model).collect():
        lengths[doc_id, lang] += end - start
    assert lengths.total() == sum(
        len((row.text or "").encode()) for row in docs.collect()
    )
    assert lengths[1, "en"] == pytest.approx(len(en_text), rel=0.02)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "'x' AS score"
    )
    predictions = identify_languages(docs, model)
    assert predictions.columns == [*docs.columns[:-1], "lang_pred", "score"]
    undetermined = bag(predictions.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == Counter((row[0], 0.0) for row in EDGE_CASE_ROWS[:4])
    assert bag(keep_identified(docs, model, 0)) == bag(
        docs.filter("doc_id > -3 OR doc_id IS NULL")
    )


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words")])
    predictions = identify_languages(docs, fit_languages(docs))
    assert bag(predictions, "lang_pred", "score") == {("und", 0): 1}
