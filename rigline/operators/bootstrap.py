"""Bootstrap confidence intervals for group means."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.operators.keyed import attach
from rigline.operators.shards import Shard, sum_over_shards
from rigline.sources.scratch import stage

NUM_REPLICATES = 999
VALUES_PER_SHARD = 1000


def bootstrap_mean_interval(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    row_id_col: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``n_values``, the ``mean`` and its percentile interval (``low``, ``high``) per key.

    Each replicate draws ``n`` times from all ``n`` values regardless of sharding, because per-shard
    draw counts are multinomial. Seeds are derived from the data, so reruns are reproducible.
    """
    values_df = df.withColumn("_number", F.col(value_col).cast("double"))
    stats_df = stage(
        values_df.groupBy(*key_cols).agg(
            F.count("*").alias("n_values"),
            F.avg(value_col).cast("double").alias("mean"),
            F.min("_number").alias("_least"),
            F.max("_number").alias("_greatest"),
        )
    )
    replicates_df = sum_over_shards(
        attach(values_df, stats_df, key_cols),
        [*key_cols, "n_values"],
        ["_number"],
        _compute_replicate_sums,
        size="n_values",
        row_id=row_id_col,
        shard_rows=VALUES_PER_SHARD,
    )

    def quantile(probability: float) -> Column:
        # Round to 12 decimals to mask floating-point differences from the shard summation order.
        return F.bround(
            F.get("sums", int(probability * NUM_REPLICATES)) / F.col("n_values"), 12
        )

    def clip_to_range(name: str) -> Column:
        return F.least(F.greatest(name, "_least"), "_greatest").alias(name)

    tail = (1 - confidence) / 2
    bounds_df = replicates_df.withColumn("sums", F.sort_array("sums")).select(
        *key_cols, quantile(tail).alias("low"), quantile(1 - tail).alias("high")
    )
    return attach(stats_df, bounds_df, key_cols).select(
        *key_cols, "n_values", "mean", clip_to_range("low"), clip_to_range("high")
    )


def count_draws_before(position: int, n: int, seed: int) -> np.ndarray:
    """Count, per replicate, how many of ``n`` draws from ``n`` values fall before ``position``.

    The range is bisected repeatedly, splitting the draws with a binomial sample seeded by the range
    bounds. Shards therefore compute consistent counts without coordination.
    """
    low = 0
    high = n
    n_before = np.zeros(NUM_REPLICATES, int)
    n_within = np.full(NUM_REPLICATES, n)
    while low < position < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        n_left = rng.binomial(n_within, (middle - low) / (high - low))
        if position <= middle:
            high, n_within = middle, n_left
        else:
            low = middle
            n_before = n_before + n_left
            n_within = n_within - n_left
    return n_before + n_within * (position == high)


def _compute_replicate_sums(shard: Shard) -> np.ndarray:
    bounds = (shard.first_row, shard.first_row + len(shard.values))
    start, end = (
        count_draws_before(bound, shard.group_rows, shard.seed) for bound in bounds
    )
    replicate_ids = np.repeat(np.arange(NUM_REPLICATES), end - start)
    rng = np.random.default_rng([shard.seed, shard.first_row])
    return np.bincount(
        replicate_ids,
        rng.choice(shard.values[:, 0], len(replicate_ids)),
        NUM_REPLICATES,
    )
