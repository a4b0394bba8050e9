"""Allocate exact quotas to shards using a tree of multivariate hypergeometric samples.

Each node holds a range of shards and, for each source, a range of draw numbers. It assigns a
uniformly random subset of the required size to the left half of its shards and the rest to the
right half. Shard contents then have the same distribution as after a global shuffle, while every
quota is met exactly (Sanders et al., 2018). Nodes are rows, and sampling uses built-in expressions
seeded by position in the tree, so task retries are deterministic.

The number of sources per node is bounded. Above that limit, sources are grouped into bundles: each
bundle is allocated as a single source, and a separate tree assigns its members to the bundle's
draws. This does not change the distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import alias_columns, integer_divide, stack_rows
from rigline.llm.columns import let, hash_to_uniform
from rigline.sources.scratch import stage

_LEVELS_PER_SHUFFLE = 4
_SOURCES_PER_NODE = 32


def assign_draws_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Generate draws 0 to ``quota - 1`` per ``source_no`` and assign each ``draw`` to a ``shard``.

    Sources are numbered from 0. Shard sizes differ by at most one draw.
    """
    members = F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias(
        "members"
    )
    bundle_id = integer_divide(F.col("source_no"), _SOURCES_PER_NODE).alias("bundle")
    bundles = stage(
        quotas.groupBy(bundle_id).agg(members, F.sum("quota").alias("total"))
    )
    max_bundle_id, max_total = bundles.agg(F.max("bundle"), F.max("total")).first()
    if not max_bundle_id:
        return _split_quotas(bundles, F.lit(shards), shards, seed).drop("bundle")
    # With one shard per draw, the shard number is the draw's position within its bundle.
    positions_df = _split_quotas(
        bundles, F.col("total"), max_total, seed
    ).withColumnRenamed("shard", "place")
    bundle_shards_df = assign_draws_to_shards(
        bundles.selectExpr("bundle source_no", "total quota"), shards, seed + 1
    )
    assignments_df = positions_df.join(
        bundle_shards_df.toDF("bundle", "place", "shard"), ["bundle", "place"]
    )
    return assignments_df.select("source_no", "draw", "shard")


def _split_quotas(
    bundles: DataFrame, shards: Column, max_shards: int, seed: int
) -> DataFrame:
    """Split each bundle's member quotas across its shards, using one tree per bundle."""
    n_partitions = bundles.sparkSession.sparkContext.defaultParallelism
    nodes = bundles.select(
        "bundle",
        F.lit(0).cast("long").alias("shard"),
        shards.cast("long").alias("width"),
        F.expr(
            "transform(members, m -> (m.source_no, 0L AS first, m.quota)) AS members"
        ),
    )
    left_quotas = _sample_left_quotas(seed)
    children = _children()
    for level in range(max(max_shards - 1, 0).bit_length()):
        # Node rows are small but expensive to expand, so their partitions must not be coalesced.
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(n_partitions, "bundle", "shard")
        nodes = (
            nodes.withColumn("left", left_quotas)
            .select("bundle", children)
            .filter("width > 0")
        )
    leaves = nodes.select("bundle", "shard", F.inline("members")).filter("quota > 0")
    draws = F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1))
    return leaves.select("bundle", "source_no", draws.alias("draw"), "shard")


def sample_hypergeometric(
    n_successes: Column, n_total: Column, n_draws: Column, rng_key: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` of ``n_total`` items, without replacement.

    Log probabilities are computed from consecutive probability ratios, and the outcome is chosen
    with the Gumbel-max trick. Tail outcomes with a combined probability below 1e-20 are skipped.
    """
    mean = F.floor(n_draws * (n_successes / F.greatest(n_total, F.lit(1))))
    max_deviation = F.ceil(5 * F.sqrt(F.least(n_successes, n_draws))) + 1
    low = F.greatest(F.lit(0), n_draws - (n_total - n_successes), mean - max_deviation)
    high = F.least(n_successes, n_draws, mean + max_deviation)

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (n_successes - k)
            / (k + 1)
            * ((n_draws - k) / (n_total - n_successes - n_draws + k + 1))
        )
        score = acc["log_weight"] - F.log(-F.log(hash_to_uniform(rng_key, k)))
        next_state = make_state(acc["log_weight"] + F.log(pmf_ratio), score, k)
        return next_state.withField("best", F.greatest(next_state["best"], acc["best"]))

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), low)
    return F.aggregate(F.sequence(low, high), initial_state, update_state)["best"][
        "outcome"
    ]


def _left_child_width() -> Column:
    return integer_divide(F.col("width"), 2)


def _sample_left_quotas(seed: int) -> Column:
    """Sample the left child's quota for each source, conditional on the preceding sources."""

    def make_state(total: Column, n_needed: Column, allocations: Column) -> Column:
        return F.struct(
            *alias_columns({"total": total, "wanted": n_needed, "taken": allocations})
        )

    def allocate_source(acc: Column, quota: Column) -> Column:
        total = acc["total"]
        n_needed = acc["wanted"]
        allocations = acc["taken"]
        rng_key = F.xxhash64(
            F.lit(seed), "bundle", "shard", "width", F.size(allocations)
        )
        return let(
            sample_hypergeometric(quota, total, n_needed, rng_key),
            lambda count: make_state(
                total - quota, n_needed - count, F.array_append(allocations, count)
            ),
        )

    quotas = F.col("members.quota")
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda acc, quota: acc + quota)
    left_remainder = F.least(total % F.col("width"), _left_child_width())
    left_total = (
        integer_divide(total, F.col("width")) * _left_child_width() + left_remainder
    )
    return F.aggregate(
        quotas,
        make_state(total, left_total, F.array().cast("array<long>")),
        allocate_source,
    )["taken"]


def _children() -> Column:
    def build_members(first_sql: str, quota_sql: str) -> Column:
        """Build a child's member array, keeping only sources with a positive quota."""
        member_sql = f"(m.source_no, {first_sql} AS first, {quota_sql} AS quota)"
        return F.expr(
            f"filter(zip_with(members, left, (m, n) -> {member_sql}), m -> m.quota > 0)"
        )

    return stack_rows(
        {
            "shard": F.col("shard"),
            "width": _left_child_width(),
            "members": build_members("m.first", "n"),
        },
        {
            "shard": F.col("shard") + _left_child_width(),
            "width": F.col("width") - _left_child_width(),
            "members": build_members("m.first + n", "m.quota - n"),
        },
    )
