"""Tests for collapsing one machine's long series into spells (consecutive rows in one state)."""

from pyspark.sql import functions as F

from rigline.operators.hysteresis import Thresholds


def test_chunk_size_stays_bounded_for_long_series(spark, monkeypatch):
    rows_per_task = 100
    monkeypatch.setattr("rigline.operators.rows.ROWS_PER_TASK", rows_per_task)
    num_rows = 4 * rows_per_task * max(spark.sparkContext.defaultParallelism, 8)
    df = spark.range(num_rows).selectExpr("'m' AS machine", "id", "70.0D AS degrees")
    thresholds = Thresholds(["machine"], ["id"], "degrees", 65.0, closes_below=60.0)
    spells_df = thresholds.spells(df, F.lit(0))
    # The value is constant, so each spell spans a whole chunk.
    assert max(row.readings for row in spells_df.collect()) <= 2 * rows_per_task
    assert [row.readings for row in thresholds.episodes(spells_df).collect()] == [
        num_rows
    ]
