"""Exact medians of groups of any size.

Spark's ``median`` holds a whole group in one task's memory. Here a quantile sketch of bounded size
brackets each group's median, and a second pass ranks only the values inside the bracket.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rigline.functions.columns import unpivot_columns, alias_columns
from rigline.operators.keyed import attach
from rigline.sources.scratch import stage

# The reciprocal of the sketch's maximum relative rank error.
PERCENTILE_ACCURACY = 100_000
# Half-width of the bracket around the median, in multiples of that error.
_BRACKET_MARGIN = 4


def summarise_with_median(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    aggregates: Callable[[str], dict[str, Column]] = lambda name: {},
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Return ``n_values``, the exact ``median`` and any extra aggregates per key and ``column``.

    All columns must have the same type, and nulls are ignored. For an even count, the median is
    the mean of the two middle values. Decimal inputs produce a decimal median.
    """
    quantiles = [0.5 - _BRACKET_MARGIN / accuracy, 0.5 + _BRACKET_MARGIN / accuracy]

    def summarise_column(name: str) -> Column:
        bracket = F.percentile_approx(F.col(name).cast("double"), quantiles, accuracy)
        stats = {"n_values": F.count(name), "_bracket": bracket, **aggregates(name)}
        return F.struct(*alias_columns(stats)).alias(name)

    group_key = [*key, "column"]
    summaries = (
        df.groupBy(*key)
        .agg(*map(summarise_column, columns))
        .select(*key, unpivot_columns(columns))
    )
    groups = stage(summaries.select(*group_key, "value.*"))
    values = df.select(*key, unpivot_columns(columns))
    if not isinstance(values.schema["value"].dataType, DoubleType):
        return _rank_inside_brackets(values, groups, group_key)

    # If margin plus sketch error is under half a rank, the bracket bounds are the middle values.
    is_small = F.col("n_values") * (_BRACKET_MARGIN + 1) * 2 < accuracy
    midpoint = (F.col("_bracket")[0] + F.col("_bracket")[1]) / 2
    small_groups = (
        groups.filter(is_small).withColumn("median", midpoint).drop("_bracket")
    )
    large_groups = groups.filter(~is_small)
    if large_groups.isEmpty():
        return small_groups
    return small_groups.unionByName(
        _rank_inside_brackets(values, large_groups, group_key)
    )


def _rank_inside_brackets(
    values: DataFrame, groups: DataFrame, key: Sequence[str]
) -> DataFrame:
    double_value = F.col("value").cast("double")
    lower_bound = F.col("_bracket")[0]
    upper_bound = F.col("_bracket")[1]
    # All values below the bracket are counted in a single null group, which sorts first.
    counts = (
        attach(values, groups.select(*key, "n_values", "_bracket"), key)
        .filter(double_value <= upper_bound)
        .groupBy(
            *key,
            "n_values",
            F.when(double_value >= lower_bound, F.col("value")).alias("_value"),
        )
        .count()
    )
    rank = F.sum("count").over(Window.partitionBy(*key).orderBy("_value"))
    lower_median = F.min(
        F.when(2 * F.col("_rank") >= F.col("n_values"), F.col("_value"))
    )
    upper_median = F.min(
        F.when(2 * F.col("_rank") > F.col("n_values"), F.col("_value"))
    )
    medians = (
        counts.withColumn("_rank", rank)
        .groupBy(*key)
        .agg(((lower_median + upper_median) * F.lit(Decimal("0.5"))).alias("median"))
    )
    return attach(groups.drop("_bracket"), medians, key, "left")
