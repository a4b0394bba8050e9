"""Tests for range partitioning that derives boundaries from key counts without sampling rows."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rigline.operators.ranges import PARTITION_COLUMN, Ranges

KEY_COLUMNS = ["name", "step"]


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one name, and some names are null."""
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN concat('é', id % 50) END AS name"
    return spark.range(0, 90_000, 1, 3).selectExpr(name_expr, "id div 300 AS step")


@pytest.mark.parametrize("parts", [1, 2, 7, 16])
def test_partitions_are_balanced_and_ordered(rows, parts):
    partitioned_df = Ranges.of(
        rows.groupBy(*KEY_COLUMNS).count(), KEY_COLUMNS, 90_000, parts
    ).spread(rows)
    key = F.struct(F.coalesce("name", F.lit("")), "step")
    grouped = partitioned_df.withColumn("place", F.spark_partition_id()).groupBy(
        "place", PARTITION_COLUMN
    )
    partition_stats = grouped.agg(F.count("*"), F.min(key), F.max(key)).collect()
    partition_ids, range_ids, sizes, min_keys, max_keys = zip(*sorted(partition_stats))
    assert partition_ids == range_ids == tuple(range(parts))
    assert sum(sizes) == 90_000 and max(sizes) < 1.4 * 90_000 / parts
    assert all(
        max_keys[prev] < min_keys[curr] for prev, curr in pairwise(partition_ids)
    )


def test_rows_are_computed_only_once(spark, rows):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    ranges = Ranges.of(rows.groupBy(*KEY_COLUMNS).count(), KEY_COLUMNS, 90_000, 4)
    assert (
        len(ranges.spread(rows.mapInArrow(count_rows, rows.schema)).toArrow()) == 90_000
    )
    assert row_counter.value == 90_000


@pytest.mark.parametrize(
    "counted", ["false", "name = 'hot' AND step = 7", "name = 'hot'"]
)
def test_preserves_rows_with_keys_missing_from_counts(rows, counted):
    subset_df = rows.filter(counted)
    ranges = Ranges.of(
        subset_df.groupBy(*KEY_COLUMNS).count(), KEY_COLUMNS, subset_df.count(), 4
    )
    assert len(ranges.spread(rows).toArrow()) == 90_000
