"""Deduplication and classification of recorder readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.times import HOUR, SECOND, micros_between
from rigline.operators.keyed import last_per_key
from rigline.operators.rows import repartition_by_key

# An idle machine draws about 0.3 kW.
IDLE_POWER_THRESHOLD_KW = 1.0
LATE_ARRIVAL_THRESHOLD = HOUR
# A gap longer than this between consecutive readings ends a recording session.
SESSION_GAP = 300 * SECOND


def deduplicate_readings(readings: DataFrame, count: int = 0) -> DataFrame:
    """Keep the reading with the highest id for each machine and non-null timestamp.

    This resolves duplicates from retried uploads, overlapping files and clocks that were set back.
    ``count`` is the number of readings, if known, and is used to size the partitions.
    """
    partitioned_df = repartition_by_key(
        readings.filter(F.col("ts").isNotNull()), ["machine", "ts"], count
    )
    return last_per_key(partitioned_df, ["machine", "ts"], ["reading_id"])


def is_active() -> Column:
    """Return true for readings whose power draw is at or above the idle threshold."""
    return F.col("power_kw") >= IDLE_POWER_THRESHOLD_KW


def is_late() -> Column:
    """Return true for readings that arrived more than an hour after their event time."""
    return micros_between("ts", "received_at") > LATE_ARRIVAL_THRESHOLD
