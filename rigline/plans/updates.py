"""Incremental updates to stored tables when files are redelivered.

Both jobs do an initial load under ``output_root`` on the first run only. Every run then rewrites
the changed partitions, so the jobs are idempotent and safe to restart after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.labels import build_label_table, join_labels
from rigline.experiments.runs import join_readings_to_runs, get_runs_with_settings
from rigline.experiments.sheets import MACHINE_SETTING_KEY, filter_superseded_sheets
from rigline.operators.keyed import attach, last_per_key
from rigline.operators.rows import union_by_name
from rigline.plans.intake import load_deliveries
from rigline.plans.labelling import LABELLED_COLUMNS
from rigline.sources.catalog import has_role
from rigline.sources.scans import read_recorder
from rigline.sources.scratch import resolve_output_folder, stage
from rigline.sources.stored import Layout, StoredTable, resolve_table_layout
from rigline.sources.tables import FILE_KEY, Fleet

_INITIAL_LOAD = 0


def recorder_delivery_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    output_root: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Merge delivered recorder files into the stored readings and return a per-file report.

    A delivered file replaces all stored rows with the same machine and file name, even if it has
    fewer rows or is empty.
    """
    fleet = Fleet(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_root)}/merged_readings"
    layout = resolve_table_layout(spark, folder, layout)
    initial_readings = fleet.readings()
    table = StoredTable(
        spark, f"{folder}/readings", initial_readings.schema, layout.place_of("ts")
    )
    table.update(lambda stored: initial_readings, step=_INITIAL_LOAD, distinct=True)

    source = load_deliveries(spark, data_dir, input_root)
    recorder_files = source.catalog().filter(has_role("recorder"))
    latest_files = stage(
        last_per_key(recorder_files, FILE_KEY, ["delivered_at", "file_id"])
    )
    parsed = read_recorder(source.contents(latest_files))
    delivered = stage(
        parsed.select(
            [name for name in initial_readings.columns if name in parsed.columns]
        )
    )
    before = stage(
        table.read()
        .groupBy(*FILE_KEY, table.partition.alias("place"))
        .agg(F.count("*").alias("rows"), F.min("ts").alias("ts"))
    )
    # Anti-join against only the replaced file keys, which are far fewer than the delivered files.
    replaced_files = stage(
        attach(before, latest_files, FILE_KEY, "left_semi").select(*FILE_KEY, "ts")
    )
    table.update(
        lambda stored: union_by_name(
            [attach(stored, replaced_files, FILE_KEY, "left_anti"), delivered]
        ),
        table.touched_by(union_by_name([replaced_files, delivered])),
    )
    return _build_merge_report(before, latest_files, table.read())


def _build_merge_report(
    before: DataFrame, delivered_files: DataFrame, stored: DataFrame
) -> DataFrame:
    was_stored = F.count("rows") > 0
    was_delivered = F.count("file_id") > 0
    action = (
        F.when(~was_delivered, "kept").when(was_stored, "replaced").otherwise("added")
    )
    actions = (
        union_by_name([before, delivered_files.select(*FILE_KEY, "file_id")])
        .groupBy(*FILE_KEY)
        .agg(action.alias("action"), F.sum("rows").alias("rows_before"))
    )
    after = stored.groupBy(*FILE_KEY).agg(
        F.count("*").alias("rows_after"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("power_kw").alias("mean_power_kw"),
    )
    return actions.join(after, list(FILE_KEY), "left").fillna(
        0, ["rows_before", "rows_after"]
    )


def relabel_after_lab_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Relabel the stored readings from each machine's latest lab sheet and report the changes.

    The initial load uses labels from the superseded sheets. A newer sheet fully replaces the older
    one, so settings missing from it lose their label. Readings are not rejoined to runs. The report
    compares the two sheets, so it is unaffected by a partially completed earlier attempt.
    """
    fleet = Fleet(spark, data_dir)
    machines = fleet.machines()
    sheet = fleet.lab_sheet()
    folder = f"{resolve_output_folder(spark, output_root)}/labelled_readings"
    bucket = resolve_table_layout(spark, folder, layout).bucket_of(*MACHINE_SETTING_KEY)
    old_labels = stage(build_label_table(filter_superseded_sheets(sheet), machines))
    new_labels = stage(build_label_table(sheet, machines))

    old_runs = join_labels(
        get_runs_with_settings(fleet.protocol(), machines), old_labels
    )
    initial_readings = join_readings_to_runs(fleet.readings(), old_runs).select(
        *LABELLED_COLUMNS
    )
    table = StoredTable(spark, f"{folder}/readings", initial_readings.schema, bucket)
    table.update(lambda stored: initial_readings, step=_INITIAL_LOAD)

    settings = (
        table.read()
        .groupBy(*MACHINE_SETTING_KEY, F.col("dryness").alias("stored_dryness"))
        .agg(F.count("*").alias("readings"), F.count_distinct("run_id").alias("runs"))
    )
    for name, labels in [("old_dryness", old_labels), ("new_dryness", new_labels)]:
        settings = join_labels(settings, labels).withColumnRenamed("dryness", name)
    settings = stage(settings)
    old_dryness = F.col("old_dryness")
    new_dryness = F.col("new_dryness")
    stale_partitions = table.touched_by(
        settings.filter(~new_dryness.eqNullSafe(F.col("stored_dryness")))
    )
    table.update(lambda stored: join_labels(stored, new_labels), stale_partitions)

    change_type = (
        F.when(old_dryness.isNull(), "added")
        .when(new_dryness.isNull(), "removed")
        .otherwise("changed")
    )
    changes = settings.filter(~old_dryness.eqNullSafe(new_dryness))
    return changes.select(
        *MACHINE_SETTING_KEY,
        change_type.alias("change"),
        old_dryness,
        new_dryness,
        "readings",
        "runs",
    )
