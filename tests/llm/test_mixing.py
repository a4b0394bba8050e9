import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rigline.llm.mixing import MixConfig, build_mix_report, mix_sources
from rigline.llm.splitting_tree import assign_draws_to_shards, sample_hypergeometric
from tests.llm.corpus import EDGE_CASE_ROWS, bag, random_text, table, split_words

MIX = MixConfig((5, 2, 1), budget=1.5, max_epochs=2, block_words=50, min_shards=5)
SOURCES = ["big", "big", "big", "Z", "c", "d", "é", None]
ROWS = [(n, random_text(n, n % 40), "en", SOURCES[n % 8]) for n in range(400)]


def reference_targets(sizes, weights):
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while active_weights := {
        name: weights[name] for name in sizes if name not in targets
    }:
        shares = {
            name: remaining_budget * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def report(spark):
    return build_mix_report(table(spark, ROWS), MIX).collect()


def test_sampled_size_per_source_is_within_half_a_document_of_target(report):
    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        _, text, _, source = ROWS[row["doc_id"]]
        assert row["size"] == len(split_words(text)) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
    targets = reference_targets(
        sizes, {"Z": 5, "big": 2, "c": 1, "d": 5, "é": 2, None: 1}
    )
    assert len(report) == len(ROWS)
    for row in report:
        source = ROWS[row["doc_id"]][3]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - targets[source]) <= 20


def test_mix_matches_report_regardless_of_order_and_partitioning(spark, report):
    docs = table(spark, ROWS[::-1]).repartition(3)
    mixed = mix_sources(docs, MIX, shard_column="shard")
    actual = [(row["doc_id"], row["shard"]) for row in mixed.collect()]
    assert mixed.columns == docs.columns
    assert bag(actual) == bag(
        (row["doc_id"], shard) for row in report for shard in row["shards"]
    )
    first_shard = [doc_id for doc_id, shard in actual if shard == 0]
    assert first_shard != sorted(first_shard)


def test_named_weights_and_edge_case_rows(spark):
    config = MixConfig({"web": 1, None: 3}, budget=3, max_epochs=2, min_shards=1)
    actual = (
        build_mix_report(table(spark, EDGE_CASE_ROWS), config)
        .select("doc_id", "taken")
        .collect()
    )
    expected = [
        (row[0], 2 * len(split_words(row[1])) * (row[3] == "web"))
        for row in EDGE_CASE_ROWS
    ]
    assert bag(actual) == bag(expected)


def test_empty_table(spark):
    assert build_mix_report(table(spark, []), MIX).collect() == []


def test_assigns_each_draw_once_to_balanced_shards(spark):
    quotas = {0: 700, 1: 0, 2: 1, 3: 302}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source_no INT, quota BIGINT"
    )
    assignments = assign_draws_to_shards(quotas_df, 11, seed=1).collect()
    assert bag(row[:2] for row in assignments) == bag(
        (s, n) for s in quotas for n in range(quotas[s])
    )
    assert (
        sorted(Counter(row["shard"] for row in assignments).values())
        == [91] * 9 + [92] * 2
    )
    last_source_counts = Counter(
        row["shard"] for row in assignments if row["source_no"] == 3
    ).values()
    assert 10 < min(last_source_counts) < max(last_source_counts) < 45


def test_grouped_sources_are_distributed_like_a_random_shuffle(spark):
    quotas_df = spark.range(1100).selectExpr(
        "id AS source_no", "if(id = 7, 800, id % 3) AS quota"
    )
    assignments = assign_draws_to_shards(quotas_df, 4, seed=1).collect()
    draws = [(source, n) for source, quota in quotas_df.collect() for n in range(quota)]
    assert bag(row[:2] for row in assignments) == bag(draws)
    assert sorted(Counter(row["shard"] for row in assignments).values()) == [
        474,
        474,
        475,
        475,
    ]
    colocation_counts = Counter(
        Counter((row[0], row[2]) for row in assignments if row[0] % 3 == 2).values()
    )
    assert colocation_counts[2] == pytest.approx(366 / 4, abs=25)


def test_scales_to_one_source_per_document(spark):
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id) AS source"
    )
    actual = (
        build_mix_report(docs, MixConfig((1, 0, 0, 0), budget=0.25))
        .groupBy("taken")
        .count()
        .collect()
    )
    assert sorted(actual) == [(0, 90_000), (2, 30_000)]


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, sample_size = (F.lit(n).cast("long") for n in (7, 12, 8))
    samples = spark.range(20_000).select(
        sample_hypergeometric(successes, population, sample_size, F.col("id")).alias(
            "k"
        )
    )
    frequencies = {
        k: count / 20_000 for k, count in samples.groupBy("k").count().collect()
    }
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert frequencies == pytest.approx(expected_pmf, abs=0.01)
