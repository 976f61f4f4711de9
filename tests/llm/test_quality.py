"""Tests for the byte network and quality classifier. Low-quality samples are deliberately corrupted."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallystream.llm import quality
from tallystream.llm.byte_network import (
    CHUNK_BYTES,
    KERNEL_WIDTH,
    ByteNetwork,
    chunk_texts,
)
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    make_documents,
    prose,
    table,
    random_words,
)

FAST_TRAINING_CONFIG = quality.TrainingConfig(max_docs=150, steps=150)


def generate_labelled_docs(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    generators = [
        lambda: (prose(rng, 8), 1),
        lambda: (prose(rng, 2), 1),
        lambda: (" ".join(f"{word}$$$" for word in random_words(rng, 60)), 0),
        lambda: ("".join(f"{word} " * 30 for word in random_words(rng, 3)), 0),
    ]
    return [(doc_id, *generators[doc_id % 4]()) for doc_id in range(count)]


def create_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    rows = generate_labelled_docs(200, seed=1)
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (0, None),
        (None, 1),
        (999, 0),
        (1, 1),
    ]
    docs_df = make_documents(spark, [row[:2] for row in rows] + [(0, None)])
    return quality.train_classifier(
        docs_df, create_labels_df(spark, labels), FAST_TRAINING_CONFIG
    )


@pytest.mark.parametrize("length", [0, 5, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_chunks_cover_every_kernel_window(length):
    text = random.Random(length).randbytes(length)
    chunks, offsets = chunk_texts([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[offsets[1] : offsets[2]]]
    assert text_chunks and all(
        any(text[i : i + KERNEL_WIDTH] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteNetwork(
        *(rng.normal(0, 0.2, w.shape) for w in ByteNetwork.untrained(rng))
    )
    batch = rng.integers(256, size=(3, 2, CHUNK_BYTES), dtype=np.uint8), np.array(
        [0, 1, 0.5]
    )
    loss, gradients = model.loss_and_gradient(*batch)
    for name, weights, gradient in zip(model._fields, model, gradients):
        delta = rng.normal(0, 1e-7, weights.shape)
        perturbed_loss = model._replace(**{name: weights + delta}).loss_and_gradient(
            *batch
        )[0]
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_filter_drops_held_out_low_quality_docs_and_preserves_columns(spark, network):
    rows = generate_labelled_docs(200, seed=2)
    docs_df = make_documents(spark, [row[:2] for row in rows])
    filtered_df = quality.filter_by_quality(docs_df, network)
    assert filtered_df.columns == docs_df.columns
    assert sorted_tuples(filtered_df.select("doc_id", "score")) == sorted_tuples(
        [(doc_id, "extra") for doc_id, _, label in rows if label]
    )


def test_score_accounts_for_end_of_long_text(network):
    prefix = prose(random.Random(3), 1500).encode()
    clean_score, corrupted_score = network.probabilities(
        [prefix, prefix + b"buy$$$ now$$$ " * 40_000]
    )
    assert clean_score > 0.9 and corrupted_score < quality.DEFAULT_THRESHOLD


def test_single_duplicate_line_passes_quality_threshold(network):
    rng = random.Random(4)
    texts = [f"{line}\n{line}".encode() for line in (prose(rng, 1) for _ in range(50))]
    assert network.probabilities(texts).min() >= quality.DEFAULT_THRESHOLD


def test_edge_case_scores_depend_only_on_text(spark, network):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    actual = quality.score_documents(make_documents(spark, rows), network).collect()
    assert sorted_tuples([row[:1] for row in actual]) == sorted_tuples(
        [row[:1] for row in rows]
    )
    expected = {
        doc_id: network.probabilities([(text or "").encode()])[0]
        for doc_id, text in rows
    }
    assert dict(actual) == pytest.approx(expected, abs=1e-5)
    assert all(0 <= row.score <= 1 for row in actual)


def test_training_without_labels_rejects_nothing(spark):
    untrained_model = quality.train_classifier(
        make_documents(spark, []), create_labels_df(spark, [])
    )
    assert untrained_model.probabilities([b"", b"any"]).tolist() == [0.5, 0.5]
    assert quality.score_documents(make_documents(spark, []), untrained_model).isEmpty()
