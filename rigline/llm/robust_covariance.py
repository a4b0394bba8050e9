"""Minimum covariance determinant (MCD) estimation for many groups, using built-in expressions.

A group's estimate is the mean and covariance of its most tightly clustered points. It is found by
concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): compute each point's distance under
the current estimate, refit on the nearest points, and repeat while the determinant decreases. Each
group is initialized from both its sample moments and its medians, and keeps the result with the
smaller determinant.

Each C-step is one aggregation over all points. Points are aggregated into narrow distance bins
(``shell``), so the nearest can be selected without sorting a group's points. The boundary bin is
partially weighted.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rigline.functions.columns import alias_columns, integer_divide, stack_rows
from rigline.operators.keyed import attach, first_per_key
from rigline.sources.scratch import LoopState

_SHELLS_PER_LOG_UNIT = 128
_MIN_LOG_GAIN = 0.005
_REWEIGHTING_QUANTILE = 0.999
_QUANTIZATION_STEP = 2.0**-8


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for vectors with ``size`` dimensions.

    ``support`` is the fraction of each group used for the fit; the rest may be arbitrary outliers.
    """

    size: int
    support: float = 0.6

    def __post_init__(self) -> None:
        if self.size < 1 or not 0.5 <= self.support < 1:
            raise ValueError(
                "The size must be positive, and support from 0.5 to below 1."
            )

    def fit(self, points: DataFrame) -> DataFrame:
        """Return ``n_points``, ``centre`` and ``covariance`` of ``vector`` for each ``group``.

        A point's ``noise`` holds the positive measurement variance of each dimension. A group's
        closest points underestimate this variance, and show none at all if they are duplicates or
        zero counts, so the mean noise is added to the diagonal. This bounds the determinant from
        below, which guarantees termination because it must shrink by a fixed factor to continue.
        """
        state = LoopState()
        estimates = state.replace(self._starts(points))
        while not (unconverged_df := estimates.filter("is_moving")).isEmpty():
            updated_df = self._concentrate(points.drop("noise"), unconverged_df)
            estimates = state.replace(
                estimates.filter("NOT is_moving").unionByName(updated_df)
            )
        best_estimates = first_per_key(
            estimates, ["group"], ["log_determinant", "start"]
        )
        covariance = self._regular(self.consistency).alias("covariance")
        return best_estimates.select("group", "n_points", "centre", covariance)

    def reweighted(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Refit the estimates from :meth:`fit` on all points that they classify as inliers.

        Using only the closest points misestimates the spread of a non-normal group.
        """
        precision_df = estimates.select(
            "*", F.inline(F.array(self._inverse(F.col("covariance"))))
        )
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, self.size)
        return (
            attach(points, precision_df, ["group"])
            .filter(self.squared_distance <= cutoff)
            .groupBy("group", "n_points")
            .agg(*self._means)
            .withColumns(self._from_moments)
            .select(
                "group", "n_points", "centre", self._regular(1.0).alias("covariance")
            )
        )

    def pooled(
        self, estimates: DataFrame, prior: Row, prior_weight: float
    ) -> DataFrame:
        """Shrink each estimate toward ``prior``, as if adding ``prior_weight`` points from it.

        The prior dominates small groups, and its influence fades smoothly as group size grows.
        The result includes the ``precision`` matrix required by :attr:`squared_distance`.
        """
        group_weight = F.col("n_points") / (F.col("n_points") + prior_weight)
        mean_diff = F.zip_with(
            "centre", F.lit(prior["centre"]), lambda mean, prior_mean: mean - prior_mean
        )

        def pool_covariance_entry(entry: Column, index: Column) -> Column:
            diff_product = (
                mean_diff[integer_divide(index, self.size)]
                * mean_diff[index % self.size]
            )
            return group_weight * entry + (1 - group_weight) * (
                F.lit(prior["covariance"])[index] + group_weight * diff_product
            )

        centre = F.zip_with(
            "centre", mean_diff, lambda mean, diff: mean - (1 - group_weight) * diff
        )
        precision = self._inverse(F.transform("covariance", pool_covariance_entry))[
            "precision"
        ]
        precision_df = estimates.withColumn("precision", precision)
        return precision_df.select("group", centre.alias("centre"), "precision")

    @cached_property
    def consistency(self) -> float:
        """Consistency factor that scales the support's covariance to the full normal sample's."""
        cutoff = chi_square_quantile(self.support, self.size)
        return self.support / _chi_square_cdf(cutoff, self.size + 2)

    @cached_property
    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of ``vector`` given ``centre`` and ``precision``."""
        size = self.size
        terms = [
            f"{2 - (i == j)} * precision[{i * size + j}]"
            f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(range(size), 2)
        ]
        return F.expr(" + ".join(terms))

    @cached_property
    def _moments(self) -> dict[str, Column]:
        dims = range(self.size)
        pairs = combinations_with_replacement(dims, 2)
        first_moments = {f"m{i}": F.expr(f"vector[{i}]") for i in dims}
        return first_moments | {
            f"m{i}_{j}": F.expr(f"vector[{i}] * vector[{j}]") for i, j in pairs
        }

    @cached_property
    def _means(self) -> list[Column]:
        noise = F.array(*(F.avg(F.col("noise")[i]) for i in range(self.size))).alias(
            "noise"
        )
        return [
            noise,
            *(F.avg(value).alias(name) for name, value in self._moments.items()),
        ]

    @cached_property
    def _from_moments(self) -> dict[str, Column]:
        dims = range(self.size)
        entries = [
            F.expr(f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}")
            for i, j in product(dims, dims)
        ]
        return {
            "centre": F.array(*(f"m{i}" for i in dims)),
            "scatter": F.array(*entries),
        }

    def _starts(self, points: DataFrame) -> DataFrame:
        # Quantize first so the median's memory use scales with occupied bins, not with row count.
        dims = range(self.size)
        medians = [
            F.median(F.rint(F.col("vector")[i] / _QUANTIZATION_STEP))
            * _QUANTIZATION_STEP
            for i in dims
        ]
        group_stats = points.groupBy("group").agg(
            F.count("*").alias("n_points"),
            F.array(*medians).alias("medians"),
            *self._means,
        )
        zero_scatter = F.array_repeat(F.lit(0.0), self.size**2)
        initial_estimates = stack_rows(
            {"start": F.lit("moments"), **self._from_moments},
            {
                "start": F.lit("medians"),
                "centre": F.col("medians"),
                "scatter": zero_scatter,
            },
        )
        is_improving = F.lit(True).alias("is_moving")
        return self._inverted(
            group_stats.select(
                "group", "n_points", "noise", initial_estimates, is_improving
            )
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        key_cols = ["group", "start", "n_points"]
        distance_bin = F.floor(
            F.log1p(self.squared_distance) * _SHELLS_PER_LOG_UNIT
        ).alias("shell")
        bin_stats = (
            attach(points, estimates, ["group"])
            .groupBy(*key_cols, distance_bin)
            .agg(
                F.count("*").alias("n"),
                *(F.avg(value).alias(name) for name, value in self._moments.items()),
            )
        )
        n_closer = F.sum("n").over(
            Window.partitionBy(*key_cols).orderBy("shell")
        ) - F.col("n")
        n_needed = F.ceil(F.col("n_points") * self.support) - n_closer
        refitted_df = (
            bin_stats.withColumn("weight", F.least("n", n_needed))
            .filter("weight > 0")
            .groupBy(*key_cols)
            .agg(
                *(
                    F.expr(f"sum(weight * {m}) / sum(weight) AS {m}")
                    for m in self._moments
                )
            )
            .select(*key_cols, *alias_columns(self._from_moments))
        )
        is_improving = F.col("before") - F.col("log_determinant") > _MIN_LOG_GAIN
        previous_df = estimates.select(
            *key_cols, "noise", F.col("log_determinant").alias("before")
        )
        updated_df = self._inverted(attach(refitted_df, previous_df, key_cols))
        return updated_df.withColumn("is_moving", is_improving).drop("before")

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        return estimates.select("*", self._regular_inverse)

    @cached_property
    def _regular_inverse(self) -> Column:
        return F.inline(F.array(self._inverse(self._regular(1.0))))

    def _regular(self, factor: float) -> Column:
        """Scale ``scatter`` by ``factor`` and regularize it by adding ``noise`` to the diagonal."""
        noise_sql = f"if(place % {self.size + 1} = 0, noise[place div {self.size}], 0)"
        return F.expr(
            f"transform(scatter, (cell, place) -> {factor}D * cell + {noise_sql})"
        )

    def _inverse(self, entries: Column) -> Column:
        """Invert a positive definite matrix by Gauss-Jordan elimination.

        Returns a struct of the inverse (``precision``) and the input's ``log_determinant``.
        """
        size = self.size

        def make_state(matrix: Column, log_determinant: Column) -> Column:
            return F.struct(
                matrix.alias("precision"), log_determinant.alias("log_determinant")
            )

        def eliminate(acc: Column, k: Column) -> Column:
            matrix = acc["precision"]
            pivot = matrix[k * size + k]

            def update_entry(entry: Column, index: Column) -> Column:
                i, j = integer_divide(index, size), index % size
                return (
                    F.when((i == k) & (j == k), 1 / pivot)
                    .when(i == k, entry / pivot)
                    .when(j == k, -entry / pivot)
                    .otherwise(
                        entry - matrix[i * size + k] * matrix[k * size + j] / pivot
                    )
                )

            return make_state(
                F.transform(matrix, update_entry), acc["log_determinant"] + F.log(pivot)
            )

        return F.aggregate(
            F.lit(list(range(size))), make_state(entries, F.lit(0.0)), eliminate
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection.

    This is the squared Mahalanobis distance that encloses ``probability`` of a normal distribution.
    """
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_x = x / 2
    powers = (dof / 2 + term for term in range(100 + int(x)))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )
