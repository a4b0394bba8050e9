"""Jobs that analyse how machine settings affect dryness and energy consumption."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigline.experiments import sheets
from rigline.experiments.labels import build_label_table, labelled_runs
from rigline.experiments.runs import join_machine_kind
from rigline.experiments.sheets import MACHINE_SETTING_KEY
from rigline.functions.aggregates import correlation, value_range
from rigline.functions.columns import snap_to_zero
from rigline.functions.settings import SETTING_COLUMNS, setting_is_complete
from rigline.operators.bootstrap import bootstrap_mean_interval
from rigline.operators.intervals import IntervalJoinSpec, asof_join_backward
from rigline.operators.keyed import attach
from rigline.operators.least_squares import add_fitted_values
from rigline.operators.rows import union_by_name
from rigline.plans.runs import run_energy
from rigline.sources.scratch import stage
from rigline.sources.tables import Fleet

BOOTSTRAP_MIN_WEIGHINGS = 3
CALIBRATION_MIN_POINTS = 3
CALIBRATION_MIN_SPAN = 1e-6
# Minimum fraction of a run that the recorder must cover for its energy to be included.
MIN_COVERAGE_RATIO = 0.75
# Tolerances below which mean energies are treated as equal and a saving as zero.
ENERGY_TIE_TOLERANCE_KWH = 1e-9
MIN_SAVING_KWH = 1e-6

_TARGET_AT_START = IntervalJoinSpec(
    ["machine"], ["target_id"], time="start_time", start="valid_from"
)


def setting_effect_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of dryness by setting for each machine, using weighings as replicates."""
    setting_stats = stage(_aggregate_gains_by_setting(Fleet(spark, data_dir)))
    n = F.col("weighings")
    mean = F.col("observed_mean")
    grand_means = setting_stats.groupBy("machine").agg(
        (F.sum(n * mean) / F.sum(n)).alias("machine_mean")
    )
    sum_of_squares = F.sum(n * (mean - F.col("machine_mean")) ** 2)
    machine_stats = (
        attach(setting_stats, grand_means, ["machine"])
        .groupBy("machine")
        .agg(
            F.count("*").alias("settings"),
            F.sum(n).alias("weighings"),
            F.when(value_range(mean) > 0, sum_of_squares)
            .otherwise(0.0)
            .alias("ss_between"),
            F.sum("squared_deviations").alias("ss_within"),
        )
    )
    ss_between = F.col("ss_between")
    ss_within = F.col("ss_within")
    k = F.col("settings")
    return machine_stats.withColumns(
        {
            "f_statistic": F.try_divide(ss_between * (n - k), ss_within * (k - 1)),
            "explained_share": F.try_divide(ss_between, ss_between + ss_within),
        }
    )


def dryness_response_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each machine's dryness as a smooth function of its settings.

    The model is quadratic in rotation speed or pulse length, and linear in drying temperature.
    """
    speed_or_duration = F.coalesce("n_ul", "t_duration").cast("double")
    drying_temp = F.coalesce("t_drying", F.lit(0)).cast("double")
    observed = _aggregate_gains_by_setting(Fleet(spark, data_dir)).drop(
        "squared_deviations"
    )
    terms = [speed_or_duration, speed_or_duration * speed_or_duration, drying_temp]
    fitted = add_fitted_values(
        observed, ["machine"], terms, "observed_mean", "weighings"
    )
    return fitted.withColumnRenamed("fitted", "fitted_dryness")


def _aggregate_gains_by_setting(fleet: Fleet) -> DataFrame:
    gains = sheets.block_gains(sheets.filter_current_sheet(fleet.lab_sheet()))
    sum_of_squares = F.when(
        value_range("m_diff") > 0, F.var_pop("m_diff") * F.count("*")
    ).otherwise(0.0)
    return (
        join_machine_kind(gains, fleet.machines())
        .filter(setting_is_complete())
        .groupBy(*MACHINE_SETTING_KEY)
        .agg(
            F.count("*").alias("weighings"),
            F.avg("m_diff").cast("double").alias("observed_mean"),
            sum_of_squares.alias("squared_deviations"),
        )
    )


def dryness_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each lab block's mean gain, as samples are small."""
    weighings = sheets.block_gains(Fleet(spark, data_dir).lab_sheet())
    gains = stage(weighings.select("block_id", "machine", "weighing_id", "m_diff"))
    column_renames = {
        "n_values": "weighings",
        "mean": "mean_diff",
        "low": "ci_low",
        "high": "ci_high",
    }
    return (
        bootstrap_mean_interval(gains, ["block_id", "machine"], "m_diff", "weighing_id")
        .filter(F.col("n_values") >= BOOTSTRAP_MIN_WEIGHINGS)
        .withColumnsRenamed(column_renames)
    )


def ir_dryness_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress lab dryness on infrared temperature per machine to see if IR can replace weighing."""
    fleet = Fleet(spark, data_dir)
    machines = fleet.machines()
    temperatures = sheets.compute_mean_ir_temperatures(fleet.ir_sheet(), machines)
    points = attach(
        build_label_table(fleet.lab_sheet(), machines),
        temperatures,
        MACHINE_SETTING_KEY,
    )
    x, y = "ir_temp_c", "dryness"
    both_vary = F.least(value_range(x), value_range(y)) >= CALIBRATION_MIN_SPAN
    is_defined = (F.count("*") >= CALIBRATION_MIN_POINTS) & both_vary
    return points.groupBy("machine").agg(
        F.count("*").alias("points"),
        F.when(is_defined, F.regr_slope(y, x)).alias("slope"),
        F.when(is_defined, F.regr_intercept(y, x)).alias("intercept"),
        F.when(is_defined, correlation(x, y)).alias("correlation"),
    )


def setting_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each machine's settings by dryness and flag the Pareto front of dryness and energy.

    When sorted by dryness, a setting is Pareto-efficient if and only if it has the lowest energy so
    far, so a running minimum over the labelled settings avoids pairwise comparisons.
    """
    fleet = Fleet(spark, data_dir)
    covered_seconds = F.col("covered_seconds")
    energy_by_setting = (
        run_energy(spark, data_dir)
        .filter(
            (covered_seconds > 0)
            & (covered_seconds >= MIN_COVERAGE_RATIO * F.col("run_seconds"))
        )
        .groupBy(*MACHINE_SETTING_KEY)
        .agg(F.count("*").alias("runs"), F.avg("energy_kwh").alias("mean_energy_kwh"))
    )
    labels = build_label_table(fleet.lab_sheet(), fleet.machines())
    dryness_window = Window.partitionBy("machine").orderBy("dryness")
    cost = F.struct("mean_energy_kwh", "dryness")
    return attach(energy_by_setting, labels, MACHINE_SETTING_KEY).withColumns(
        {
            "dryness_rank": F.rank().over(dryness_window).cast("bigint"),
            "efficient": cost == F.min(cost).over(dryness_window),
        }
    )


def setting_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against its dryness target and recommend the lowest-energy setting meeting it.

    Targets are looked up as of the run's start, and the candidates are the machine's settings in
    ``setting_tradeoff``. Energy ties are broken by driest result, then by lowest setting values.
    ``saving_kwh`` is the mean energy of the run's setting minus that of the recommended one, so it
    is negative when meeting the target takes more energy. Runs with incomplete settings are dropped.
    """
    fleet = Fleet(spark, data_dir)
    target_key = ["machine", "target_dryness"]
    settings = stage(setting_tradeoff(spark, data_dir))
    eligible_runs = stage(labelled_runs(fleet).filter(setting_is_complete()))
    runs = asof_join_backward(eligible_runs, fleet.dryness_targets(), _TARGET_AT_START)

    # Recommendations depend only on machine and target, so compute them once per distinct pair.
    energy = F.col("mean_energy_kwh")
    targets = fleet.dryness_targets().select(*target_key).distinct()
    with_minimum = _with_min_value_up_to_limit(
        targets, F.col("target_dryness"), settings, "dryness", energy
    )
    min_energies = with_minimum.withColumnRenamed("least", "least_energy")
    tiebreaker = F.struct("dryness", *SETTING_COLUMNS, energy)
    recommendations = _with_min_value_up_to_limit(
        min_energies,
        F.col("least_energy") + ENERGY_TIE_TOLERANCE_KWH,
        settings,
        energy,
        tiebreaker,
    )

    energy_by_setting = settings.select(*MACHINE_SETTING_KEY, energy)
    return attach(
        attach(runs, energy_by_setting, MACHINE_SETTING_KEY, "left"),
        recommendations,
        target_key,
        "left",
    ).select(
        *("run_id", "machine", "dryness", "target_dryness"),
        F.expr("dryness <= target_dryness AS target_met"),
        *(F.col("least")[name].alias(f"advised_{name}") for name in SETTING_COLUMNS),
        snap_to_zero(energy - F.col("least.mean_energy_kwh"), MIN_SAVING_KWH).alias(
            "saving_kwh"
        ),
    )


def _with_min_value_up_to_limit(
    targets: DataFrame,
    limit: Column,
    settings: DataFrame,
    measure: Column | str,
    value: Column,
) -> DataFrame:
    """Add ``least``, the minimum ``value`` among the machine's settings with ``measure <= limit``.

    Targets with no matching setting are dropped. A running minimum over the union of both inputs
    avoids pairwise comparisons.
    """
    candidates = settings.select("machine", measure, value).toDF(
        "machine", "_measure", "_value"
    )
    running_window = Window.partitionBy("machine").orderBy("_measure")
    combined = union_by_name([targets.withColumn("_measure", limit), candidates])
    return combined.select(
        *targets.columns, F.min("_value").over(running_window).alias("least")
    ).dropna()
