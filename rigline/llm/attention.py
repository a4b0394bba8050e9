"""Gated-attention network for multiple instance learning (Ilse, Tomczak and Welling, 2018).

Each instance is encoded from its features and its mean word embedding. Gated attention with a
per-bag softmax weights the instances, and the weighted mean of the encodings is scored. Only bags
are labelled; the attention weights learn which instances determine the label.
"""

from typing import NamedTuple, Self

import numpy as np

from rigline.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, ranges

_EMBEDDING_SIZE = 2
_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_STEPS, _BAGS_PER_STEP = 1000, 64
_LEARNING_RATE, _WEIGHT_PENALTY = 0.02, 1e-4


class Instances(NamedTuple):
    """Dense ``features`` and ``words`` (as bucket indices), with one row per instance."""

    features: np.ndarray
    words: np.ndarray


class _ForwardPass(NamedTuple):
    """Forward pass activations needed for backpropagation."""

    embedded: np.ndarray
    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Model parameters. Bag ``i`` spans instances ``offsets[i]:offsets[i + 1]`` and must be non-empty."""

    embeddings: np.ndarray
    word_encoder: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def initial(cls, n_features: int, n_buckets: int, rng: np.random.Generator) -> Self:
        """Create an untrained network that scores every bag 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        gating = (init_weights(_ENCODING_SIZE, _ATTENTION_SIZE) for _ in range(2))
        encoder = init_weights(n_features, _ENCODING_SIZE)
        zeros = np.zeros(_ENCODING_SIZE)
        word_params = np.zeros((_EMBEDDING_SIZE, n_buckets)), init_weights(
            _EMBEDDING_SIZE, _ENCODING_SIZE
        )
        return cls(
            *word_params,
            encoder,
            zeros,
            *gating,
            init_weights(_ATTENTION_SIZE),
            zeros,
            np.zeros(1)
        )

    def forward(self, instances: Instances, offsets: np.ndarray) -> _ForwardPass:
        """Compute the activations, including bag ``scores`` in [0, 1] and instance ``weights``."""
        starts = offsets[:-1]
        bag_ids = sizes_to_segment_ids(np.diff(offsets))
        features, words = instances
        embedded = np.column_stack([row[words].mean(axis=1) for row in self.embeddings])
        inputs = features @ self.encoder + embedded @ self.word_encoder
        encodings = np.tanh(inputs + self.encoder_bias)
        signals = np.tanh(encodings @ self.signal)
        gates = _sigmoid(encodings @ self.gate)
        energies = (signals * gates) @ self.attention
        weights = np.exp(energies - np.maximum.reduceat(energies, starts)[bag_ids])
        weights /= np.add.reduceat(weights, starts)[bag_ids]
        pooled = np.add.reduceat(weights[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ self.scorer + self.scorer_bias)
        return _ForwardPass(
            embedded, encodings, signals, gates, weights, pooled, scores
        )

    def gradients(
        self, instances: Instances, offsets: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean bag cross-entropy with respect to each parameter."""
        activations = self.forward(instances, offsets)
        embedded, encodings, signals, gates, weights, pooled, scores = activations
        bag_ids = sizes_to_segment_ids(np.diff(offsets))
        d_logits = (scores - labels) / len(labels)
        d_encodings = np.outer(weights * d_logits[bag_ids], self.scorer)
        d_energies = ((encodings - pooled[bag_ids]) * d_encodings).sum(axis=1)
        d_gated = np.outer(d_energies, self.attention) * gates
        d_signals = d_gated * (1 - signals**2)
        d_gates = d_gated * signals * (1 - gates)
        d_encodings += d_signals @ self.signal.T + d_gates @ self.gate.T
        d_inputs = d_encodings * (1 - encodings**2)
        words = instances.words.ravel()
        width = instances.words.shape[1]
        d_words = np.repeat(self.word_encoder @ d_inputs.T / width, width, axis=1)
        n_buckets = self.embeddings.shape[1]
        return GatedAttention(
            embeddings=np.array(
                [np.bincount(words, row, n_buckets) for row in d_words]
            ),
            word_encoder=embedded.T @ d_inputs,
            encoder=instances.features.T @ d_inputs,
            encoder_bias=d_inputs.sum(axis=0),
            signal=encodings.T @ d_signals,
            gate=encodings.T @ d_gates,
            attention=d_energies @ (signals * gates),
            scorer=d_logits @ pooled,
            scorer_bias=d_logits.sum(keepdims=True),
        )


def fit_attention(
    instances: Instances,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_buckets: int,
    seed: int,
) -> GatedAttention:
    """Train on bags labelled 0 or 1, using Adam with random mini-batches and learning rate decay."""
    rng = np.random.default_rng(seed)
    features, words = instances
    network = GatedAttention.initial(features.shape[1], n_buckets, rng)
    if not len(labels):
        return network
    feature_means = features.mean(axis=0)
    sizes = np.diff(offsets)
    first_moments = [0.0] * len(network)
    second_moments = [0.0] * len(network)
    for step in range(1, _STEPS + 1):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        rows = ranges(offsets[bag_ids], sizes[bag_ids])
        batch = Instances(features[rows] - feature_means, words[rows])
        grads = network.gradients(
            batch, sizes_to_offsets(sizes[bag_ids]), labels[bag_ids]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        updated_params = []
        for i, (param, grad) in enumerate(zip(network, grads)):
            grad = grad + _WEIGHT_PENALTY * param
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * grad
            second_moments[i] = 0.99 * second_moments[i] + 0.01 * grad**2
            updated_params.append(
                param - lr * first_moments[i] / (np.sqrt(second_moments[i]) + 1e-8)
            )
        network = GatedAttention(*updated_params)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
