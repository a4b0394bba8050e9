"""Tests for per-machine export overhead in a large fleet."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rigline.sources.exports import CsvExport, read_export_lines, write_exports


def export_machines(spark: SparkSession, root: str, count: int) -> None:
    df = spark.range(count).selectExpr("'m' || id AS machine", "id")
    export = CsvExport(
        "ids", df.select("machine"), df, F.lit("id"), F.expr("string(id)")
    )
    write_exports(root, [export], ["id"])


def test_export_writes_no_checksum_files(spark, tmp_path):
    checksum_session = spark.newSession()
    checksum_session.conf.set("fs.file.impl", "org.apache.hadoop.fs.LocalFileSystem")
    checksum_session.conf.set("fs.file.impl.disable.cache", "true")
    export_machines(checksum_session, str(tmp_path), 3)
    assert {path.suffix for path in tmp_path.glob("exports/*/*/*")} == {".csv"}


def test_file_listing_uses_one_task_per_core(spark, tmp_path):
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    num_machines = sc.defaultParallelism + 40
    original_value = spark.conf.get(conf_key)
    export_machines(spark, str(tmp_path), num_machines)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        lines_df = read_export_lines(spark, str(tmp_path), "ids")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert lines_df.filter("line != 'id'").count() == num_machines
    tracker = sc.statusTracker()
    [job_id] = tracker.getJobIdsForGroup("listing")
    [stage_id] = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
    assert spark.conf.get(conf_key) == original_value
