"""Streaming sessionization and overheating alerts, with corrections for late-arriving readings.

Sessions and episodes have unbounded duration, so both tables are partitioned by *end* time. Each
batch scans readings only in the partitions it affects. It then reads the summary rows of its machine
buckets from those partitions onward and rewrites only the partitions in which a row changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.recorder import SESSION_GAP
from rigline.functions.columns import is_true
from rigline.functions.times import micros_between, add_micros
from rigline.operators.hysteresis import Thresholds
from rigline.operators.keyed import attach
from rigline.operators.ordered import (
    series_by_time,
    running_max,
    add_running_aggregates,
)
from rigline.operators.stretches import sessionize
from rigline.sources.scratch import stage
from rigline.sources.stored import (
    partitions_from_earliest_start,
    collect_partition_values,
)
from rigline.streaming.job import StreamJob, StreamOptions

OVERHEATING_THRESHOLDS = Thresholds(
    ["machine"], ["ts", "reading_id"], "air_temp_c", 65.0, closes_below=60.0
)

_SESSIONS_SCHEMA = """
    machine STRING, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, readings BIGINT,
    peak_kw DOUBLE"""
_LEVELS_SCHEMA = "machine STRING, ts TIMESTAMP_NTZ, reading_id BIGINT, air_temp_c DOUBLE, readings BIGINT"
_ALERTS_SCHEMA = """
    open_reading_id BIGINT, machine STRING, opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ,
    readings BIGINT, peak_temp_c DOUBLE"""


def stream_recording_sessions(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain recording sessions per machine, merging sessions when an upload fills their gap."""
    job = StreamJob(spark, data_dir, "stream_recording_sessions", options)
    readings = job.readings("power_kw").dropna(subset="ts")
    partition_of = job.layout.place_of
    received = job.appended_table("received", readings.schema, partition_of("ts"))
    sessions = job.updated_table("sessions", _SESSIONS_SCHEMA, partition_of("last_ts"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = received.append_unseen(batch, "reading_id", batch_id)
        new_readings = received.read_batch(batch_id, partitions).withColumnRenamed(
            "power_kw", "peak_kw"
        )
        new_sessions = stage(
            sessionize(
                new_readings,
                ["machine"],
                max_gap=SESSION_GAP,
                totals={"peak_kw": F.max},
            )
        )
        start_partitions = collect_partition_values(
            new_sessions, partition_of(add_micros("first_ts", -SESSION_GAP))
        )
        sessions.revise_onward(
            lambda stored: _merge_session_spans(stored.unionByName(new_sessions)),
            start_partitions,
            batch_id,
        )

    job.run(readings, process_batch)
    return sessions.read()


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    """Merge each machine's spans that overlap or are at most the session gap apart."""
    max_end_agg = {"reach": running_max(F.col("last_ts"))}
    with_prev_end = add_running_aggregates(
        spans,
        series_by_time(["machine"], "first_ts"),
        max_end_agg,
        include_current=False,
    )
    continues_session = is_true(micros_between("reach", "first_ts") <= SESSION_GAP)
    flagged = stage(with_prev_end.withColumn("continues", continues_session))
    start_agg = {"start": running_max(F.when(~F.col("continues"), F.col("first_ts")))}
    return (
        add_running_aggregates(
            flagged, series_by_time(["machine"], "first_ts", ["continues"]), start_agg
        )
        .groupBy("machine", F.col("start").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.max("peak_kw").alias("peak_kw"),
        )
    )


def stream_overheat_episodes(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain one alert per overheating episode, opening at 65 degrees and closing below 60.

    The ``levels`` table has one row per segment of consecutive cool, warm or hot air readings.
    A machine's episodes are recomputed from these segments, starting at its earliest changed
    segment or, if an episode was open at that point, at the start of that episode.
    """
    job = StreamJob(spark, data_dir, "stream_overheat_episodes", options)
    readings = job.readings("air_temp_c").dropna()
    partition_of = job.layout.place_of
    received = job.appended_table("received", readings.schema, partition_of("ts"))
    levels = job.updated_table("levels", _LEVELS_SCHEMA, partition_of("ts"))
    ends_at = F.coalesce("closed_at", _max_timestamp())
    alerts = job.updated_table("alerts", _ALERTS_SCHEMA, partition_of(ends_at))
    # Sort keys within a machine's time series; reading_id breaks timestamp ties.
    since = F.col("since")
    sort_key = F.struct("ts", "reading_id")
    open_key = F.struct(
        F.col("opened_at").alias("ts"), F.col("open_reading_id").alias("reading_id")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = received.append_unseen(batch, "reading_id", batch_id)
        levels.update(
            lambda stored: OVERHEATING_THRESHOLDS.spells(
                received.read(partitions), levels.partition
            ),
            partitions,
            batch_id,
        )
        earliest_changes = _earliest_per_machine(
            levels.read(partitions).select("machine", sort_key)
        )

        def recompute_alerts(stored: DataFrame) -> DataFrame:
            affected = attach(
                stored, earliest_changes, ["machine"], "left_semi", ends_at >= since.ts
            )
            replay_starts = stage(
                _earliest_per_machine(
                    affected.select("machine", open_key).union(earliest_changes)
                )
            )
            replay_partitions = partitions_from_earliest_start(
                collect_partition_values(replay_starts, partition_of(since.ts)),
                levels.partitions(),
            )
            segments = attach(
                levels.read(replay_partitions),
                replay_starts,
                ["machine"],
                "semi",
                sort_key >= since,
            )
            unchanged = attach(
                stored, replay_starts, ["machine"], "left_anti", open_key >= since
            )
            return unchanged.unionByName(_build_alerts(segments))

        alerts.revise_onward(recompute_alerts, partitions, batch_id)

    job.run(readings, process_batch)
    return alerts.read()


def _build_alerts(segments: DataFrame) -> DataFrame:
    return OVERHEATING_THRESHOLDS.episodes(segments).select(
        F.col("opening.reading_id").alias("open_reading_id"),
        "machine",
        F.col("opening.ts").alias("opened_at"),
        F.col("closing.ts").alias("closed_at"),
        "readings",
        F.col("peak").alias("peak_temp_c"),
    )


def _earliest_per_machine(sort_keys: DataFrame) -> DataFrame:
    return (
        sort_keys.toDF("machine", "at")
        .groupBy("machine")
        .agg(F.min("at").alias("since"))
    )


def _max_timestamp() -> Column:
    return F.expr("TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'")
