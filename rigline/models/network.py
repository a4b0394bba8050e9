"""A small neural network per kind, trained on all rows by parallel SGD with weight averaging.

The training rows are split into random shards of bounded size. In each epoch, every shard trains
independently from the shared weights, and Spark averages the results (Zinkevich et al., 2010).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.models.common import Scaling, by_kind, fit_scalings, standardised_vector
from rigline.sources.scratch import stage

HIDDEN_UNITS = 16
EPOCHS = 5
SHARD_ROWS = 16_384
BATCH_ROWS = 128
# Minimum optimiser steps per shard and epoch. Small shards take several passes to reach it.
MIN_STEPS = 400
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Standardised inputs are clipped to this magnitude to limit the effect of outliers on predictions.
INPUT_LIMIT = 4.0


@dataclass(frozen=True)
class Network:
    """A network with one hidden ``tanh`` layer.

    ``means`` and ``deviations`` have one entry per input, followed by one for the target.
    """

    inputs: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]

    def estimate(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the target for each row of inputs."""
        scaled = (inputs - self.means[:-1]) / [
            std or np.inf for std in self.deviations[:-1]
        ]
        _, output = _forward(np.array(self.weights), _prepare_inputs(scaled))
        return self.means[-1] + self.deviations[-1] * output


def fit_networks(
    train_df: DataFrame, input_cols: Sequence[str], target_col: str, row_id_col: str
) -> dict[str, Network]:
    """Train a network for each ``kind``. Sharding and row order depend only on ``row_id_col``."""
    columns = [*input_cols, target_col]
    scalings = fit_scalings(train_df, columns)
    shards = stage(_build_training_shards(train_df, scalings, columns, row_id_col))
    weights = dict.fromkeys(scalings, _init_weights(len(input_cols)))
    for epoch in range(EPOCHS):
        weights = _train_epoch(
            shards, weights, len(columns), LEARNING_RATE * (1 - epoch / EPOCHS)
        )
    return {
        kind: Network(
            list(input_cols),
            [scaling.means[name] for name in columns],
            [scaling.deviations[name] for name in columns],
            weights[kind].tolist(),
        )
        for kind, scaling in scalings.items()
    }


def predict_with_networks(
    networks: Mapping[str, Network], input_cols: Sequence[str]
) -> Column:
    """Return the prediction of the network for each row's ``kind``, or null if there is none."""

    @F.pandas_udf("double")
    def estimate(kinds: pd.Series, features: pd.DataFrame) -> pd.Series:
        predictions = pd.Series(np.nan, index=kinds.index)
        for kind, network in networks.items():
            mask = kinds == kind
            predictions[mask] = network.estimate(
                features.loc[mask, network.inputs].to_numpy()
            )
        return predictions

    return estimate("kind", F.struct(*input_cols))


def _build_training_shards(
    train_df: DataFrame,
    scalings: Mapping[str, Scaling],
    columns: Sequence[str],
    row_id_col: str,
) -> DataFrame:
    """Return one row per shard, holding its standardised rows in random order as a flat array."""
    n_shards = by_kind(
        scalings, lambda scaling: F.lit(math.ceil(scaling.rows / SHARD_ROWS)), "bigint"
    )
    row_hash = F.xxhash64(row_id_col)
    row = F.struct(
        row_hash.alias("draw"), standardised_vector(scalings, columns).alias("values")
    )
    return train_df.groupBy("kind", F.pmod(row_hash, n_shards).alias("shard")).agg(
        F.flatten(F.sort_array(F.collect_list(row))["values"]).alias("values")
    )


def _train_epoch(
    shards: DataFrame,
    weights: Mapping[str, np.ndarray],
    n_columns: int,
    learning_rate: float,
) -> dict[str, np.ndarray]:
    @F.pandas_udf("array<double>")
    def train_shards(kinds: pd.Series, values: pd.Series) -> pd.Series:
        updated_weights = [
            _run_adam(weights[kind], rows.reshape(-1, n_columns), learning_rate)
            for kind, rows in zip(kinds, values)
        ]
        return pd.Series(updated_weights, dtype=object)

    mean_weights_df = (
        shards.select(
            "kind",
            F.posexplode(train_shards("kind", "values")).alias("place", "weight"),
        )
        .groupBy("kind", "place")
        .agg(F.avg("weight"))
    )
    mean_weights = {kind: np.zeros_like(initial) for kind, initial in weights.items()}
    for kind, index, weight in mean_weights_df.collect():
        mean_weights[kind][index] = weight
    return mean_weights


def _init_weights(n_inputs: int) -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.3, (n_inputs + 2) * HIDDEN_UNITS + 1)


def _prepare_inputs(scaled: np.ndarray) -> np.ndarray:
    """Clip the inputs and append a column of ones for the hidden layer's bias."""
    return np.column_stack(
        [np.clip(scaled, -INPUT_LIMIT, INPUT_LIMIT), np.ones(len(scaled))]
    )


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Split the flat weights into the hidden layer matrix, output weights and output bias."""
    split_index = -HIDDEN_UNITS - 1
    return (
        weights[:split_index].reshape(-1, HIDDEN_UNITS),
        weights[split_index:-1],
        weights[-1],
    )


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, output_weights, bias = _unpack_weights(weights)
    hidden = np.tanh(inputs @ hidden_weights)
    return hidden, hidden @ output_weights + bias


def _compute_gradient(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    hidden, output = _forward(weights, inputs)
    error = (output - targets) / len(targets)
    hidden_grad = inputs.T @ (
        np.outer(error, _unpack_weights(weights)[1]) * (1 - hidden**2)
    )
    return (
        np.concatenate([hidden_grad.ravel(), error @ hidden, [error.sum()]])
        + WEIGHT_DECAY * weights
    )


def _run_adam(
    weights: np.ndarray, rows: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) for one or more full passes over a shard."""
    n_batches = math.ceil(len(rows) / BATCH_ROWS)
    batches = [
        (_prepare_inputs(chunk[:, :-1]), chunk[:, -1])
        for chunk in np.array_split(rows, n_batches)
    ]
    avg_grad = np.zeros_like(weights)
    avg_sq_grad = np.zeros_like(weights)
    for step, batch in enumerate(batches * math.ceil(MIN_STEPS / n_batches), start=1):
        grad = _compute_gradient(weights, *batch)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        denominator = np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8
        weights = weights - learning_rate * avg_grad / (1 - 0.9**step) / denominator
    return weights
