"""Tests for the general-purpose operators, using groups large enough to be split."""

import random
from bisect import bisect_right
from datetime import datetime
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rigline.experiments.labels import add_dryness
from rigline.operators import ordered
from rigline.operators.bootstrap import bootstrap_mean_interval, count_draws_before
from rigline.operators.components import connected_components
from rigline.operators.decay import fit_decay
from rigline.operators.least_squares import add_fitted_values
from rigline.operators.medians import summarise_with_median
from rigline.operators.offsets import solve_least_squares_offsets
from rigline.operators.pivot import pivot_strict
from rigline.operators.rows import (
    drop_incomplete,
    filter_time_range,
    nulls_last,
    union_by_name,
)
from rigline.operators.search import add_search_rank
from tests.compare import assert_same_rows, table


def test_forward_fill_crosses_chunks_but_not_series(spark):
    rows = [("a", 1, 7), ("a", 10**6, None), ("a", 10**7, 8), ("a", 10**9, None)]
    rows += [(None, 1, None), (None, 2, 9), (None, 10**6, None)]
    df = table(spark, "file STRING, src_row BIGINT, serial BIGINT", rows)
    for fill, cols in [
        (ordered.forward_fill, ["serial"]),
        (ordered.fill_sparse, "serial"),
    ]:
        filled_rows = (
            fill(df, ordered.series_by_line(["file"]), cols)
            .sort("file", "src_row")
            .collect()
        )
        assert [row.serial for row in filled_rows] == [None, 9, 9, 7, 7, 8, 8]


@pytest.mark.parametrize(
    "line", ["id", "id div 7", "id div 9000"], ids=["own", "ties", "floods"]
)
@pytest.mark.parametrize("every", [1, 2, 31, 10_000])
def test_sparse_fill_matches_window_function_at_any_sparsity(spark, line, every):
    serial_expr = (
        f"if(pmod(hash(id), {every}) = 0, pmod(hash(id, 1), 3), NULL) AS serial"
    )
    df = spark.range(20_000).selectExpr(
        "id", "'a' AS file", f"{line} AS src_row", serial_expr
    )
    series = ordered.series_by_line(["file"], ties=["id"])
    window_expr = F.expr(
        "last(serial) IGNORE NULLS OVER (PARTITION BY file ORDER BY id)"
    )
    filled_df = ordered.fill_sparse(df.filter("id % 5 > 0"), series, "serial", whole=df)
    assert_same_rows(
        filled_df, df.withColumn("serial", window_expr).filter("id % 5 > 0").toArrow()
    )


def test_search_rank_matches_bisect_right(spark):
    arrays = [None, *([2 * (n // 2) for n in range(size)] for size in range(17))]
    cases = [(entries, value) for entries in arrays for value in [None, *range(-1, 16)]]
    df = table(spark, "entries ARRAY<INT>, value INT", cases)
    for entries, value, rank in add_search_rank(
        df, "get(entries, {})", "value", 16
    ).collect():
        assert rank == (0 if value is None else bisect_right(entries or [], value))


def test_index_is_gapless_with_duplicates_and_nulls(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 3000, 1, 6).selectExpr("array(1500, NULL, id)[id % 3] AS v")
    chunked_df, series = ordered.range_partition_series(df, [], nulls_last("v"))
    assert chunked_df.filter("v = 1500").select("_chunk").distinct().count() > 1
    indexed_rows = ordered.gapless_index(chunked_df, series).sort("x").collect()
    assert [row.x for row in indexed_rows] == list(range(3000))
    values = sorted([1500] * 1000 + list(range(2, 3000, 3)))
    assert [row.v for row in indexed_rows] == values + [None] * 1000


@pytest.mark.parametrize(("rows", "ticks"), [(5, 5), (19, 19), (25, 13), (100, 10)])
def test_stride_selects_expected_tick_count(spark, rows, ticks):
    assert (
        spark.range(rows).filter(ordered.is_on_stride("id", F.lit(rows), 10)).count()
        == ticks
    )


def test_drop_incomplete_accepts_any_column_name(spark):
    df = table(
        spark,
        "`vib.rms` DOUBLE, b STRING",
        [(1.0, ""), (float("nan"), "x"), (1.0, None)],
    )
    assert drop_incomplete(df).collect() == [(1.0, "")]


def test_time_range_is_inclusive_and_uses_wall_clock_time(spark):
    times = [datetime(2025, 3, 30, 2, minute) for minute in range(4)]
    df = table(spark, "ts TIMESTAMP_NTZ", [(ts,) for ts in times])
    assert [
        row.ts for row in filter_time_range(df, times[1], times[2]).collect()
    ] == times[1:3]


def test_union_aligns_by_name(spark):
    dfs = [
        table(spark, "a INT, b INT", [(1, 2)]),
        table(spark, "c INT, a INT", [(3, 1)]),
    ]
    assert union_by_name(dfs).collect() == [(1, 2, None), (1, None, 3)]


def test_strict_pivot(spark):
    def pivot_rows(*rows):
        return pivot_strict(
            table(spark, "t INT, s STRING, v DOUBLE", rows), ["t"], "s", "v"
        )

    wide_df = pivot_rows((1, "b", 2.0), (2, "a", 1.0))
    assert wide_df.columns == ["t", "a", "b"]
    assert sorted(wide_df.collect()) == [(1, None, 2.0), (2, 1.0, None)]
    for invalid_row in [(1, "b", 2.0), (2, None, 1.0)]:
        with pytest.raises(PySparkException, match="repeated or unnamed cell"):
            pivot_rows((1, "b", 2.0), invalid_row).count()


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (["t_duration", "n_UL", "T_drying"], [0.9, None, None]),
        (["n_UL", "T_drying"], [0.5, 0.5, None]),
        (["n_UL"], [None, None, None]),
    ],
)
def test_label_join_key_depends_on_input_columns(spark, columns, expected):
    setting_ddl = "t_duration DOUBLE, n_UL INT, T_drying INT"
    nan = float("nan")
    rows = [
        (1, 0.0, 600, 0, "old"),
        (2, nan, 600, 0, "old"),
        (3, None, 600, None, "old"),
    ]
    label_rows = [(2, 0.0, 1, 1, 0.2), (1, 0.0, 1, 1, 0.9)]
    label_rows += [(3, nan, 600, 0, 0.5), (4, None, 600, None, 7.0)]
    df = table(spark, f"id INT, {setting_ddl}, dryness STRING", rows).select(
        "id", "dryness", *columns
    )
    candidates_df = table(
        spark, f"line INT, {setting_ddl.lower()}, dryness DOUBLE", label_rows
    )
    labelled = add_dryness(df, candidates_df, ["line"]).sort("id").collect()
    assert [row.dryness for row in labelled] == expected


def test_medians_are_exact_for_groups_larger_than_sketch(spark):
    rng = np.random.default_rng(0)
    groups = {size: rng.normal(size=size) for size in (1, 2, 9, 10, 11, 5000, 5001)}
    groups[-1] = np.repeat([1.0, 3.0], 500)
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values = table(spark, "key INT, v DOUBLE", [*rows, (0, None)]).repartition(5)
    medians_df = summarise_with_median(values, ["key"], ["v"], accuracy=100).select(
        "key", "median"
    )
    expected = {key: np.median(values) for key, values in groups.items()}
    assert dict(medians_df.collect()) == {**expected, 0: None}


def test_sharded_bootstrap_matches_normal_approximation_and_is_deterministic(spark):
    df = spark.range(20_000).selectExpr("0 AS key", "id", "double(id % 2) AS v")
    first, second = (
        bootstrap_mean_interval(
            df.repartition(num_partitions), ["key"], "v", "id"
        ).first()
        for num_partitions in (1, 5)
    )
    margin = 1.96 * 0.5 / 20_000**0.5
    assert (0.5 - first.low, first.high - 0.5) == pytest.approx(
        (margin, margin), rel=0.15
    )
    assert first == second


def test_bootstrap_draw_counts_are_multinomial_across_shards():
    counts = np.diff(
        [
            count_draws_before(position, 3000, seed=7)
            for position in (0, 700, 1999, 3000)
        ],
        axis=0,
    )
    fractions = np.array([700, 1299, 1001]) / 3000
    assert (counts.sum(axis=0) == 3000).all()
    assert counts.mean(axis=1) == pytest.approx(3000 * fractions, abs=3)
    assert counts.var(axis=1) == pytest.approx(
        3000 * fractions * (1 - fractions), rel=0.15
    )


def test_decay_fit_recovers_exact_curves_of_any_length(spark):
    curves = [
        (20_000, 5000.0, 40.0),
        (30, 10.0, -3.0),
        (8, 9000.0, 50.0),
        (50, 77.0, 0.0),
    ]
    points_df = (
        table(spark, "n INT, true_tau DOUBLE, height DOUBLE", curves)
        .withColumn(
            "t", F.explode(F.expr("CAST(sequence(100, 99 + n) AS ARRAY<DOUBLE>)"))
        )
        .withColumn("y", F.expr("30 + height * exp((100 - t) / true_tau)"))
    )
    fits = {
        row.n: row
        for row in fit_decay(points_df, ["n"], "t", "y", (10, 10_000)).collect()
    }
    assert all(fit.rmse < 1e-6 and fit.points == n for n, fit in fits.items())
    for n, tau, amplitude in curves[:2]:
        assert (fits[n].floor, fits[n].amplitude, fits[n].tau) == pytest.approx(
            (30, amplitude, tau)
        )


def test_fitted_values_with_collinear_terms(spark):
    rows = [("one", 3000.0, 2.0), ("two", 3000.0, 1.0), ("two", 3001.0, 5.0)]
    rows += [("three", 3000.0 + step, y) for step, y in enumerate([1.0, 7.0, 2.0])]
    points_df = table(spark, "key STRING, x DOUBLE, y DOUBLE", rows).withColumn(
        "w", F.col("y") + 1
    )
    x = F.col("x")
    fitted = add_fitted_values(
        points_df, ["key"], [x, x * x, 2 * x], "y", "w"
    ).collect()
    assert [row.fitted for row in fitted] == pytest.approx([row.y for row in fitted])


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (400, 400),
    ]
    roots = dict(
        connected_components(table(spark, "a INT, b INT", edges), "a", "b").collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 301), 200
    )


def offsets(spark, edges, tolerance, **options):
    edges_df = table(
        spark, "component INT, a INT, b INT, weight BIGINT, difference DOUBLE", edges
    )
    return dict(solve_least_squares_offsets(edges_df, tolerance, **options).collect())


def test_offsets_converge_on_unevenly_weighted_chain_spanning_blocks(spark):
    rng = random.Random(0)
    edges = [(0, n + 1, n, rng.choice([1, 5000]), rng.random()) for n in range(900)]
    true_offsets = np.array([0, *accumulate(edge[-1] for edge in edges)])
    expected = dict(enumerate(true_offsets - true_offsets.mean())) | {
        1000: 0.875,
        1001: -0.875,
        2000: 0,
        2001: 0,
    }
    edges += [(1, 1000, 1001, 1, 1.0), (1, 1000, 1001, 3, 2.0), (2, 2000, 2001, 1, 0.0)]
    assert offsets(spark, edges, 1e-5) == pytest.approx(expected, abs=1e-5)


def test_offset_solver_raises_if_not_converged_within_max_steps(spark):
    edges = [
        (0, 0, 1, 3, 0.5),
        (0, 1, 2, 1, 0.2),
        (0, 0, 2, 7, -0.1),
        (0, 0, 1, 2, 0.4),
    ]
    with pytest.raises(ArithmeticError, match="after 1 steps"):
        offsets(spark, edges, 0.001, max_steps=1, block_nodes=1)
