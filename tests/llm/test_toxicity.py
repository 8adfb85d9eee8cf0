"""Tests for the toxicity classifier. The small tests use synthetic texts and toxic words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import assert_same_rows, get_shared_data_dir, collect_tuples
from tillstar.llm import gru, jobs, toxicity
from tillstar.llm.toxicity_model import train


def rant(draw, words):
    tokens = (
        f"zorg{draw.randrange(999)}" if n % 10 == 3 else prose(draw, 1)
        for n in range(words)
    )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    texts = [
        (rant if n % 4 == 0 else prose)(rng, rng.randint(10, 60)) for n in range(400)
    ]
    return train(
        pa.array(texts), (np.arange(400) % 4 == 0).astype(int), steps=60, seed=0
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) + 0.1 for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    lengths = np.array([5, 1, 3])
    d_logits = rng.normal(size=3)
    gradients, d_inputs = gru.forward(weights, inputs, lengths, learning=True)[1](
        d_logits
    )
    for values, expected in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs, lengths)[0] @ d_logits
            values[index] += 1e-7
            numerical_grad = (
                gru.forward(weights, inputs, lengths)[0] @ d_logits - baseline
            ) / 1e-7
            assert numerical_grad == pytest.approx(expected[index], abs=1e-4)


def test_predicts_held_out_labels(spark):
    data_dir = get_shared_data_dir("sf0.1")
    labels = corpus.read_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    eval_rows = [
        (predictions[doc_id], is_toxic, quality)
        for doc_id, is_toxic, quality in labels
        if doc_id in predictions
    ]
    is_flagged, is_toxic, is_prose = np.array(eval_rows, bool).T
    assert (
        is_flagged[~is_toxic].mean() <= 0.01
        and is_flagged[is_toxic & is_prose].mean() >= 0.95
    )
    # Allow lower overall recall: some garbled documents are labelled toxic without toxic content.
    assert is_flagged[is_toxic].mean() >= 0.9


def test_detects_toxic_span_anywhere_in_long_text_regardless_of_batching(model):
    rng = random.Random(1)
    clean = prose(rng, 20_000)
    toxic = rant(rng, 60).upper()
    texts = [
        clean,
        f"{toxic} {clean}",
        f"{clean} {toxic} {clean}",
        f"{clean} {toxic}",
        "w1 w2",
    ]
    scores = model.scores(pa.array(texts))
    assert (scores >= 0.5).tolist() == [False, True, True, True, False]
    assert scores == pytest.approx(
        [model.scores(pa.array([text]))[0] for text in texts], abs=1e-5
    )


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (None, "w1"),
        *[(99, rant(random.Random(2), 40))] * 2,
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    clean_df = toxicity.drop_toxic(docs, model)
    assert_same_rows(
        collect_tuples(clean_df), [row for row in collect_tuples(docs) if row[0] != 99]
    )


def test_training_uses_bounded_sample_of_full_texts_and_excludes_held_out_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, is_toxic, *_: dict(zip(texts.tolist(), is_toxic)),
    )
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(100)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [(None, 1), (5, None)]
    docs = documents(spark, [*rows, (101, None)])
    labels_df = table(spark, "labels", labels)
    assert (
        len(toxicity.fit_toxicity(docs.limit(100), labels_df, examples_per_label=7))
        == 14
    )
    assert len(toxicity.fit_toxicity(docs, labels_df, bytes_per_label=25)) == 6
    expected_examples = {
        text: doc_id % 2 for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 5
    }
    assert (
        jobs.train_toxicity_model(docs, corpus.write_corpus(tmp_path, labels=labels))
        == expected_examples
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([0], 0), ([1], 1)])
def test_empty_or_single_class_training_set_gives_constant_prediction(labels, expected):
    classifier = train(
        pa.array(["a b"] * len(labels), pa.string()), np.array(labels, int), 5, 0
    )
    assert classifier.scores(pa.array(["c d", "", None])) == pytest.approx(
        [expected, 0, 0], abs=1e-6
    )
