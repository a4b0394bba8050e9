import math
import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from rigline.llm.attention import GatedAttention, Instances
from rigline.llm.passages import WORD_BUCKETS, extract_passage_features
from rigline.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, random_text, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
NUM_PASSAGES = 8


def document(number):
    """Generate an eight-passage document, with one repetitive, low-quality passage if `number` is odd."""
    passages = [random_text(f"{number} {i}", 64) for i in range(NUM_PASSAGES)]
    if number % 2:
        passages[number // 2 % NUM_PASSAGES] = " ".join([random_text(number, 4)] * 16)
    return "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1 - n % 2) for n in range(120)] + [
        (0, 1),
        (9001, 0),
        (9008, None),
        (None, 1),
    ]
    docs = table(spark, make_document_rows(map(document, range(120))) + EDGE_CASE_ROWS)
    return fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))


def test_low_quality_passage_lowers_score_and_gets_highest_attention(spark, model):
    held_out = table(
        spark, make_document_rows(map(document, range(200, 260)), first_id=200)
    )
    for doc_id, score, attention in score_quality(held_out, model).collect():
        assert sum(attention) == pytest.approx(1, abs=1e-5)
        if doc_id % 2:
            assert score < 0.3 and np.argmax(attention) == doc_id // 2 % NUM_PASSAGES
        else:
            assert score > 0.7


def test_separates_classes_that_differ_only_in_vocabulary(spark):
    rng = random.Random(0)
    vocabularies = [random_text(name, 5000).split() for name in ("bad", "good")]
    texts = [" ".join(rng.choices(vocabularies[n % 2], k=80)) for n in range(900)]
    docs = table(spark, make_document_rows(texts))
    model = fit_quality_model(
        docs, table(spark, [(n, n % 2) for n in range(600)], LABELS_SCHEMA)
    )
    held_out = score_quality(docs.filter("doc_id >= 600"), model).collect()
    assert (
        np.mean([(row["score"] >= 0.7) == row["doc_id"] % 2 for row in held_out])
        >= 0.98
    )


def test_scores_match_reference(spark, model):
    def reference_score(text):
        net = model.network
        words = text.split()
        encodings = []
        weights = []
        features = extract_passage_features(pa.array([text]), 64)[0].features
        for i, passage_features in enumerate(features):
            passage = [
                w for n, w in enumerate(words) if n * len(features) // len(words) == i
            ]
            buckets = [
                1 + xxh3_64_intdigest(w.encode()) % (WORD_BUCKETS - 1) for w in passage
            ]
            embedded = (
                sum(net.embeddings[:, b] for b in buckets + [0] * (64 - len(buckets)))
                / 64
            )
            encoding = np.tanh(
                passage_features @ net.encoder
                + embedded @ net.word_encoder
                + net.encoder_bias
            )
            gated = np.tanh(encoding @ net.signal) / (1 + np.exp(-encoding @ net.gate))
            encodings.append(encoding)
            weights.append(math.exp(gated @ net.attention))
        pooled = sum(
            weight * vector for weight, vector in zip(weights, encodings)
        ) / sum(weights)
        return 1 / (1 + math.exp(-pooled @ net.scorer - net.scorer_bias[0]))

    texts = [
        "",
        "one",
        random_text(0, 65),
        random_text(1, 300),
        document(301),
        document(302),
    ]
    actual = sorted(
        score_quality(table(spark, make_document_rows(texts)), model).collect()
    )
    assert [row["score"] for row in actual] == pytest.approx(
        [*map(reference_score, texts)]
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    actual = score_quality(
        table(spark, EDGE_CASE_ROWS), model, keep=["doc_id", "score"]
    ).collect()
    by_id = {row["doc_id"]: row for row in actual}
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in actual
    )
    assert [by_id[n]["score"] for n in (9002, 9003)] == pytest.approx(
        [by_id[9001]["score"]] * 2
    )
    assert len(by_id[9006]["attention"]) == -(-60_000 // 64)


def test_scores_default_to_one_half_without_labels(spark):
    docs = table(spark, EDGE_CASE_ROWS[:3])
    untrained = fit_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert {row["score"] for row in score_quality(docs, untrained).collect()} == {0.5}
    assert score_quality(table(spark, []), untrained).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(rng.normal(0, 0.4, p.shape) for p in GatedAttention.initial(5, 7, rng))
    )
    instances = Instances(rng.normal(size=(9, 5)), rng.integers(7, size=(9, 4)))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        scores = perturbed.forward(instances, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        network.gradients(instances, offsets, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        difference = compute_loss(name, delta) - compute_loss(name, -delta)
        assert difference == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)
