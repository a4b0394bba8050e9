"""Streaming jobs that maintain deduplicated, labelled and aggregated recorder tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigline.experiments.labels import labelled_runs
from rigline.experiments.recorder import is_late, deduplicate_readings
from rigline.experiments.runs import join_readings_to_runs, valid_runs
from rigline.functions.aggregates import means_with_counts, merge_partial_means
from rigline.functions.times import MINUTE, from_micros, time_bin
from rigline.sources.scratch import stage
from rigline.sources.storage import Location
from rigline.sources.stored import (
    MAX_BUCKETS,
    AppendOnceTable,
    Layout,
    collect_partition_values,
    resolve_table_layout,
)
from rigline.sources.tables import CHANNELS, filter_by_machine
from rigline.streaming.job import StreamJob, StreamOptions

_LABELLED_SCHEMA = f"""
    reading_id BIGINT, machine STRING, ts TIMESTAMP_NTZ, {" DOUBLE, ".join(CHANNELS)} DOUBLE,
    run_id BIGINT, n_ul BIGINT, t_drying BIGINT, t_duration BIGINT, dryness DOUBLE"""
_MINUTE_KEY = ("machine", "minute_start")
_MINUTE_MEANS = {
    f"mean_{name}": name for name in ("air_temp_c", "humidity_pct", "power_kw")
}
_PROGRESS_SCHEMA = """
    run_id BIGINT, machine STRING, start_time TIMESTAMP_NTZ, readings BIGINT,
    last_ts TIMESTAMP_NTZ, peak_humidity DOUBLE,
    latest STRUCT<ts: TIMESTAMP_NTZ, reading_id: BIGINT, humidity_pct: DOUBLE>"""


def stream_labelled_readings(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Join incoming readings to labelled runs and append each exactly once to ``labelled``.

    The protocol and lab sheets are reloaded for every batch. Use :func:`read_labelled` to read a
    single machine's rows.
    """
    job = StreamJob(spark, data_dir, "stream_labelled_readings", options)
    labelled = job.appended_table(
        "labelled", _LABELLED_SCHEMA, job.layout.place_of("ts")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_readings = stage(join_readings_to_runs(batch, labelled_runs(job.fleet)))
        labelled.append_unseen(run_readings, "reading_id", batch_id)

    job.run(job.readings(*CHANNELS), process_batch)
    return labelled.read()


def read_labelled(spark: SparkSession, output_root: str, machine: str) -> DataFrame:
    """Read one machine's :func:`stream_labelled_readings` output, listing only its bucket."""
    folder = f"{output_root}/stream_labelled_readings"
    if not Location(spark, folder).exists():
        raise ValueError(f"There are no labelled readings below {output_root}.")
    layout = resolve_table_layout(spark, folder, Layout())
    schema = StructType.fromDDL(_LABELLED_SCHEMA)
    labelled = AppendOnceTable(
        spark, f"{folder}/labelled", schema, layout.place_of("ts")
    )
    [bucket] = collect_partition_values(
        spark.range(1), layout.bucket_of(F.lit(machine))
    )
    bucket_partitions = {
        partition
        for partition in labelled.partitions()
        if partition % MAX_BUCKETS == bucket
    }
    return filter_by_machine(labelled.read(bucket_partitions), machine)


def stream_recorder_upsert(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Upsert readings by machine and timestamp, keeping the highest id regardless of arrival order.

    Rows with a null timestamp go to the job's ``quarantine`` table.
    """
    job = StreamJob(spark, data_dir, "stream_recorder_upsert", options)
    readings = job.readings("src_file", *CHANNELS, "message", "src_row", "received_at")
    output_schema = readings.select(
        "machine", "ts", "reading_id", "src_file", *CHANNELS, "message"
    ).schema
    target = job.updated_table("readings", output_schema, job.layout.place_of("ts"))
    quarantine = job.appended_table(
        "quarantine", readings.schema, job.layout.place_of("received_at")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append_unseen(
            batch.filter(F.col("ts").isNull()), "reading_id", batch_id
        )
        valid_readings = batch.filter(F.col("ts").isNotNull()).select(
            *output_schema.names
        )
        partitions = target.touched_by(valid_readings)
        target.update(
            lambda stored: deduplicate_readings(stored.union(valid_readings)),
            partitions,
            batch_id,
        )

    job.run(readings, process_batch)
    return target.read()


def stream_minute_stats(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain statistics per machine and minute, routing readings over an hour late to ``late``.

    Lateness is evaluated per reading, so it is independent of batching and other machines' clocks.
    """
    job = StreamJob(spark, data_dir, "stream_minute_stats", options)
    readings = job.readings(*CHANNELS, "received_at")
    partition = job.layout.place_of("ts")
    projected = readings.drop("exhaust_temp_c", "speed_rpm", "received_at")
    late = job.appended_table("late", readings.schema, partition)
    received = job.appended_table("received", projected.schema, partition)
    stats_schema = _aggregate_minute_stats(projected).schema
    minutes = job.updated_table(
        "minutes", stats_schema, job.layout.place_of("minute_start")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late.append_unseen(batch.filter(is_late()), "reading_id", batch_id)
        partitions = received.append_unseen(
            batch.filter(~is_late()), "reading_id", batch_id
        )
        new_stats = _aggregate_minute_stats(received.read_batch(batch_id, partitions))
        minutes.update(
            lambda stored: _merge_minute_stats(stored.union(new_stats)),
            partitions,
            batch_id,
        )

    job.run(readings, process_batch)
    air_temp_columns = ("mean_air_temp_c", "max_air_temp_c")
    return minutes.read().select(
        *_MINUTE_KEY,
        "readings",
        *air_temp_columns,
        "mean_humidity_pct",
        "mean_power_kw",
    )


def _aggregate_minute_stats(readings: DataFrame) -> DataFrame:
    binned = readings.withColumn("minute_start", from_micros(time_bin("ts", MINUTE)))
    return binned.groupBy(*_MINUTE_KEY).agg(
        F.count("*").alias("readings"),
        F.max("air_temp_c").alias("max_air_temp_c"),
        *means_with_counts(_MINUTE_MEANS),
    )


def _merge_minute_stats(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_MINUTE_KEY).agg(
        F.sum("readings").alias("readings"),
        F.max("max_air_temp_c").alias("max_air_temp_c"),
        *merge_partial_means(_MINUTE_MEANS),
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain a status row per run. Late readings are counted but never overwrite newer values."""
    job = StreamJob(spark, data_dir, "stream_run_progress", options)
    readings = job.readings("humidity_pct").filter(F.col("ts").isNotNull())
    received = job.appended_table(
        "received", readings.schema, job.layout.place_of("ts")
    )
    status = job.updated_table(
        "status", _PROGRESS_SCHEMA, job.layout.place_of("start_time")
    )
    humidity = F.col("humidity_pct")
    humidity_reading = F.when(
        humidity.isNotNull(), F.struct("ts", "reading_id", humidity)
    )
    agg_funcs = {
        "readings": F.sum,
        "last_ts": F.max,
        "peak_humidity": F.max,
        "latest": F.max,
    }
    run_key = ("run_id", "machine", "start_time")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = received.append_unseen(batch, "reading_id", batch_id)
        new_readings = join_readings_to_runs(
            received.read_batch(batch_id, partitions), valid_runs(job.fleet.protocol())
        )
        partials = new_readings.select(
            *run_key, F.lit(1), "ts", humidity, humidity_reading
        ).toDF(*run_key, *agg_funcs)
        progress = stage(merge_partials(partials))
        status.update(
            lambda stored: merge_partials(stored.union(progress)),
            status.touched_by(progress),
            batch_id,
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*run_key).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )

    job.run(readings, process_batch)
    stored = status.read().withColumn("latest_humidity", F.col("latest.humidity_pct"))
    return stored.drop("start_time", "latest")
