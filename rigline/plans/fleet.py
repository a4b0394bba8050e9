"""Fleet-wide aggregate reports."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.labels import labelled_runs
from rigline.experiments.recorder import is_active
from rigline.experiments.runs import join_readings_to_runs, get_runs_with_settings
from rigline.functions.aggregates import correlation, value_range
from rigline.functions.columns import unpivot_columns, alias_columns
from rigline.functions.settings import SETTING_COLUMNS, setting_is_complete
from rigline.functions.times import MINUTE, from_micros, month_start, time_bin
from rigline.operators.keyed import attach
from rigline.sources.tables import CHANNELS, Fleet

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The maximum relative rank error of the quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A HyperLogLog sketch with 2 ** 15 registers has a standard error of 0.6 percent.
SKETCH_BITS = 15


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report experiment volume and label coverage by site, kind and month, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a null site from a subtotal.
    """
    fleet = Fleet(spark, data_dir)
    readings = fleet.readings().select("reading_id", "machine", "ts").distinct()
    monthly_run_counts = (
        join_readings_to_runs(readings, labelled_runs(fleet))
        .groupBy(
            "machine",
            "kind",
            "run_id",
            "dryness",
            month_start("ts").alias("month_start"),
        )
        .agg(F.count("*").alias("readings"), F.count("dryness").alias("labelled"))
    )
    group_cols = ("site", "kind", "month_start")
    depth = len(group_cols) - sum(
        F.grouping(name).cast("bigint") for name in group_cols
    )
    metrics = {
        "machines": F.count_distinct("machine"),
        "runs": F.count_distinct("run_id"),
        "readings": F.sum("readings"),
        "labelled": F.sum("labelled"),
        "mean_dryness": F.try_divide(
            F.sum(F.expr("dryness * labelled")), F.sum("labelled")
        ),
    }
    return (
        _add_site(monthly_run_counts, fleet)
        .rollup(*group_cols)
        .agg(depth.alias("depth"), *alias_columns(metrics))
        .select("depth", *group_cols, *metrics)
    )


def channel_dryness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the channels with lab dryness and with each other, per machine kind."""
    fleet = Fleet(spark, data_dir)
    readings = (
        fleet.readings().select("reading_id", "machine", "ts", *CHANNELS).distinct()
    )
    pairs = list(combinations(sorted([*CHANNELS, "dryness"]), 2))
    # Pairwise deletion: null out both values when either one is null.
    stack_args = ", ".join(
        f"'{a}', '{b}', nvl2({b}, {a}, NULL), nvl2({a}, {b}, NULL)" for a, b in pairs
    )
    both_vary = F.least(value_range("x"), value_range("y")) > 0
    return (
        join_readings_to_runs(readings, labelled_runs(fleet))
        .filter(F.col("dryness").isNotNull())
        .selectExpr(
            "kind",
            f"stack({len(pairs)}, {stack_args}) AS (variable_a, variable_b, x, y)",
        )
        .groupBy("kind", "variable_a", "variable_b")
        .agg(
            F.count("x").alias("n_pairs"),
            F.when(both_vary, correlation("x", "y")).alias("correlation"),
        )
    )


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide quantiles of each channel per machine kind and setting."""
    fleet = Fleet(spark, data_dir)
    runs = get_runs_with_settings(fleet.protocol(), fleet.machines())

    def summarise_channel(channel: str) -> Column:
        quantiles = F.percentile_approx(
            channel, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.count(channel).alias("n_values"),
            F.min(channel).alias("min_value"),
            F.max(channel).alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        ).alias(channel)

    return (
        join_readings_to_runs(fleet.readings(), runs)
        .filter(setting_is_complete())
        .groupBy("kind", *SETTING_COLUMNS)
        .agg(*map(summarise_channel, CHANNELS))
        .select("kind", *SETTING_COLUMNS, unpivot_columns(CHANNELS, "channel"))
        .select("kind", *SETTING_COLUMNS, "channel", "value.*")
        .filter(F.col("n_values") > 0)
    )


def approx_active_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct minutes with an active machine, per site and month, per month and overall.

    Distinct counts are not additive across sites, so their HyperLogLog sketches are merged instead.
    """
    fleet = Fleet(spark, data_dir)
    minute_counts = (
        fleet.readings()
        .filter(F.col("ts").isNotNull() & is_active())
        .groupBy("machine", time_bin("ts", MINUTE).alias("minute"))
        .count()
    )
    sketches = (
        _add_site(minute_counts, fleet)
        .groupBy("site", month_start(from_micros("minute")).alias("month_start"))
        .agg(
            F.sum("count").alias("readings"),
            F.hll_sketch_agg("minute", SKETCH_BITS).alias("sketch"),
        )
    )
    group_cols = ["site", "month_start"]
    scope = (
        F.when(F.grouping("site") == 0, "site_month")
        .when(F.grouping("month_start") == 0, "month")
        .otherwise("all")
    )
    return (
        sketches.groupingSets([group_cols, ["month_start"], []], *group_cols)
        .agg(
            scope.alias("scope"),
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_minutes"),
        )
        .select("scope", *group_cols, "readings", "active_minutes")
    )


def _add_site(df: DataFrame, fleet: Fleet) -> DataFrame:
    return attach(df, fleet.machines().select("machine", "site"), ["machine"], "left")
