"""Tests for stored tables and the jobs that update them."""

from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rigline.concurrency import run_concurrently
from rigline.plans.recorder import recorder_timeline
from rigline.plans.updates import recorder_delivery_merge, relabel_after_lab_update
from rigline.sources.scratch import (
    LoopState,
    scratch_scope,
    get_shared_folder,
    stage,
    stage_with_cleanup,
)
from rigline.sources.stored import (
    AppendOnceTable,
    Layout,
    StoredTable,
    overwrite_machine_partitions,
    overwrite_machines_bucketed,
    resolve_table_layout,
)
from tests.compare import assert_same_rows, plain
from tests.stops import stopped_before_note


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "t"), spark.range(0).schema, F.col("id") % 3
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_update_rewrites_only_target_partitions_and_can_empty_one(spark, table):
    table.update(lambda stored_df: spark.range(9))
    untouched_files = sorted(Path(table.path, "part=2").iterdir())
    table.update(lambda stored_df: stored_df.filter("id = 3"), {0, 1})
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [2, 3, 5, 8]
    assert sorted(Path(table.path, "part=2").iterdir()) == untouched_files


@pytest.mark.parametrize("note", ["begun.json", "done.json"])
def test_interrupted_step_is_applied_exactly_once_on_retry(spark, table, note):
    for step in (0, 1):
        with stopped_before_note(note):
            table.update(lambda stored_df: stored_df.union(spark.range(3)), step=step)
        for _ in range(2):
            table.update(lambda stored_df: stored_df.union(spark.range(3)), step=step)
    assert ids(table.read()) == [0, 0, 1, 1, 2, 2]


def test_recovers_partition_corrupted_by_interrupted_update(spark, table):
    table.update(lambda stored_df: spark.range(3))
    with stopped_before_note("done.json"):
        table.update(lambda stored_df: stored_df.union(spark.range(3, 6)), step=1)
    for file in Path(table.path, "part=1").glob("*.parquet"):
        file.write_bytes(b"")
    assert table.has_applied(1)
    assert ids(table.read()) == [0, 1, 2, 3, 4, 5]


def test_batch_append_is_idempotent(spark, table):
    log = AppendOnceTable(spark, table.path, table.schema, table.partition)
    log.append_unseen(spark.range(4), "id", 0)
    for _ in range(2):
        affected_partitions = log.append_unseen(
            spark.range(2, 6).union(spark.range(5, 6)), "id", 1
        )
        assert ids(log.read_batch(1, affected_partitions)) == [4, 5]
    assert ids(log.read()) == [0, 1, 2, 3, 4, 5]


def test_compaction_merges_files_and_preserves_batches(spark, table, monkeypatch):
    monkeypatch.setattr("rigline.sources.stored.COMPACT_EVERY", 3)
    log = AppendOnceTable(spark, table.path, table.schema, table.partition)
    file_counts = []
    for batch_id in range(3):
        log.append_unseen(spark.range(3 * batch_id + 3), "id", batch_id)
        file_counts.append(len(log.read().inputFiles()))
    assert file_counts == [3, 6, 3]
    assert ids(log.read_batch(2, {0, 1, 2})) == [6, 7, 8] and ids(log.read()) == [
        *range(9)
    ]


def test_machine_overwrite_rewrites_only_target_partition_and_can_empty_it(
    spark, tmp_path
):
    names = ["007", "7", "", "a/b *"]
    path = str(tmp_path / "t")
    df = spark.createDataFrame(enumerate(names), "id BIGINT, machine STRING")
    assert ids(overwrite_machine_partitions(df.limit(0), path, None)) == []
    assert sorted(overwrite_machine_partitions(df, path, None).collect()) == list(
        enumerate(names)
    )
    original_files = set(tmp_path.rglob("*.parquet"))

    updated_df = df.filter("id = 1").withColumn("id", F.col("id") + 10)
    assert ids(overwrite_machine_partitions(updated_df, path, "7")) == [11]
    assert len(original_files - set(tmp_path.rglob("*.parquet"))) == 1
    assert ids(overwrite_machine_partitions(df.limit(0), path, "a/b *")) == []
    assert ids(spark.read.parquet(path)) == [0, 2, 11]
    assert (
        ids(overwrite_machine_partitions(updated_df, path, None))
        == ids(spark.read.parquet(path))
        == [11]
    )


def test_switching_from_buckets_to_machine_partitions_requires_full_overwrite(
    spark, tmp_path
):
    df = spark.range(2).selectExpr("id", "string(id) AS machine")
    path = str(tmp_path / "t")
    overwrite_machines_bucketed(df, path, None)
    with pytest.raises(ValueError, match="for all machines"):
        overwrite_machine_partitions(df.filter("id = 1"), path, "1")
    assert ids(overwrite_machine_partitions(df, path, None)) == [0, 1]
    assert ids(overwrite_machine_partitions(df.filter("id = 1"), path, "1")) == [1]


def test_bucketed_overwrite_preserves_other_machines_and_writes_no_marker_files(
    spark, tmp_path
):
    df = spark.range(20).selectExpr("id", "string(id) AS machine")
    path = str(tmp_path / "t")
    overwrite_machines_bucketed(df, path, None)
    assert ids(overwrite_machines_bucketed(df.limit(0), path, "0")) == []
    assert ids(spark.read.parquet(path)) == [*range(1, 20)]
    assert ids(overwrite_machines_bucketed(df.filter("id = 3"), path, None)) == [3]
    overwrite_machines_bucketed(df.limit(0), path, "3")
    assert ids(spark.read.parquet(path)) == [] and not [*tmp_path.rglob("*.json")]


def test_existing_table_layout_takes_precedence(spark, tmp_path):
    assert resolve_table_layout(spark, str(tmp_path), Layout("day", 3)) == Layout(
        "day", 3
    )
    assert resolve_table_layout(spark, str(tmp_path), Layout()) == Layout("day", 3)


def test_loop_cleans_up_intermediate_tables_and_keeps_result(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    def build():
        state = LoopState()
        tables.append(state.replace(spark.range(3)))
        tables.append(state.replace(tables[0].filter("id > 0")))
        assert list(map(exists, tables)) == [False, True]
        return tables[1]

    tables = []
    assert ids(stage_with_cleanup(spark, build)) == [1, 2] and not exists(tables[1])


def test_concurrent_staging_restores_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def build(started, wait_for):
        started.set()
        assert wait_for.wait(60)
        return spark.range(1)

    def run_first():
        stage_with_cleanup(spark, lambda: build(first_started, second_started))
        first_finished.set()

    def run_second():
        assert first_started.wait(60)
        stage_with_cleanup(spark, lambda: build(second_started, first_finished))

    run_concurrently(spark, run_first, run_second)
    assert spark.conf.get(conf_key) == original_value


def test_staged_tables_exist_in_shared_folder_until_scope_exits(spark):
    with scratch_scope():
        file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_timeline_is_written_in_sorted_order(spark, fleet_dir, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    recorder_timeline(spark, fleet_dir, output_root=str(tmp_path))
    part_files = sorted(tmp_path.glob("recorder_timeline.parquet/part-*.parquet"))
    stored_keys = [
        (row["machine"], row["x"])
        for file in part_files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(part_files) > 1 and stored_keys == sorted(set(stored_keys))


def test_relabelling_matches_full_recompute_after_interruption(
    spark, fleet_dir, tmp_path
):
    with stopped_before_note("done.json", times_allowed=1):
        relabel_after_lab_update(spark, fleet_dir, output_root=str(tmp_path))
    report_df = relabel_after_lab_update(spark, fleet_dir, output_root=str(tmp_path))
    assert_same_rows(report_df, plain(fleet_dir, "relabel_after_lab_update"))
    stored_df = spark.read.parquet(str(tmp_path / "labelled_readings/readings")).drop(
        "part"
    )
    assert_same_rows(stored_df, plain(fleet_dir, "labelled_readings"))
