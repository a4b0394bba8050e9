"""Episode detection with hysteresis: episodes open at one threshold and close below a lower one."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.columns import is_true
from rigline.operators.ordered import (
    range_partition_series,
    latest,
    add_running_aggregates,
    total,
)
from rigline.operators.rows import repartition_by_key


@dataclass(frozen=True)
class Thresholds:
    """Hysteresis thresholds on ``value`` for series grouped by ``key`` and sorted by ``order``."""

    key: Sequence[str]
    order: Sequence[str]
    value: str
    opens_at: float
    closes_below: float

    def spells(self, df: DataFrame, subgroup: Column) -> DataFrame:
        """Collapse consecutive rows with the same threshold band and ``subgroup`` into runs.

        Each run has its first row's ``order`` columns, its maximum value and a ``readings`` count.
        """
        # Chunks are hash-partitioned, so size tasks at half capacity in case one receives two.
        chunked, series = range_partition_series(
            df, self.key, self.order, 2 * df.count()
        )
        band = self._is_high().cast("int") - self._is_low().cast("int")
        partition_key = [*self.key, series.chunk, "_within"]
        chunk_window = Window.partitionBy(*partition_key).orderBy(*self.order)
        return (
            repartition_by_key(
                chunked.withColumn("_within", subgroup), partition_key, series.count
            )
            .withColumn("_changes", band != F.lag(band).over(chunk_window))
            .withColumn("_spell", F.count_if("_changes").over(chunk_window))
            .groupBy(*partition_key, "_spell")
            .agg(
                F.min(F.struct(*self.order)).alias("_first"),
                F.max(self.value).alias(self.value),
                F.count("*").alias("readings"),
            )
            .select(*self.key, "_first.*", self.value, "readings")
        )

    def episodes(self, runs: DataFrame) -> DataFrame:
        """Return one row per episode with ``opening``, ``closing``, ``readings`` and ``peak``.

        ``opening`` and ``closing`` are structs of the ``order`` columns. The closing row is not
        part of the episode, and ``closing`` is null for an open episode. No state machine is
        needed: an episode is open if and only if the last value outside the deadband was high.
        """
        is_high = self._is_high()
        is_low = self._is_low()
        position = F.struct(*self.order)
        running_aggregates = {
            "_was_open": latest(F.when(is_high | is_low, is_high)),
            "_lows": total(is_low.cast("bigint")),
        }
        return (
            add_running_aggregates(
                *range_partition_series(runs, self.key, self.order),
                running_aggregates,
                include_current=False
            )
            .filter(is_high | is_true(F.col("_was_open")))
            .groupBy(*self.key, "_lows")
            .agg(
                F.min(position).alias("opening"),
                F.max(F.when(is_low, position)).alias("closing"),
                F.sum(F.when(~is_low, F.col("readings"))).alias("readings"),
                F.max(self.value).alias("peak"),
            )
            .drop("_lows")
        )

    def _is_high(self) -> Column:
        return F.col(self.value) >= self.opens_at

    def _is_low(self) -> Column:
        return F.col(self.value) < self.closes_below
