"""Streaming jobs that ingest logger data and join it to the recorder stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.loggers import filter_valid_lines, forward_fill_sensor
from rigline.functions.cells import UNREADABLE_COLUMN
from rigline.functions.times import SECOND, add_micros
from rigline.operators.keyed import attach, last_per_key
from rigline.operators.neighbours import add_trailing_totals
from rigline.operators.ordered import series_by_line
from rigline.operators.rows import union_by_name
from rigline.sources.catalog import describe_paths, has_role
from rigline.sources.inbox import Inbox
from rigline.sources.scans import read_logger
from rigline.sources.scratch import stage
from rigline.sources.stored import collect_partition_values
from rigline.sources.tables import FILE_KEY, parse_logger_lines
from rigline.streaming.job import StreamJob, StreamOptions

MATCH_WINDOW = 60 * SECOND

_RECENCY_COLUMNS = ("delivered_at", "file_id")
_DELIVERIES_SCHEMA = "file_path STRING, delivered_at TIMESTAMP_NTZ, file_id BIGINT"
_FILE_LINES_SCHEMA = """
    file_path STRING, file_id BIGINT, src_row BIGINT, machine STRING, src_file STRING,
    ts TIMESTAMP_NTZ, temperature_c DOUBLE, serial_number STRING, sensor STRING"""
_LINES_SCHEMA = "line_id BIGINT, machine STRING, sensor STRING, ts TIMESTAMP_NTZ, temperature_c DOUBLE"
_MATCH_STATS_SCHEMA = "partners BIGINT, recorder_temp_c DOUBLE"
_SERIALS_SCHEMA = "machine STRING, src_file STRING, src_row BIGINT, line_id BIGINT, serial_number STRING"


def stream_logger_files(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Parse logger files as they are delivered and return summary statistics per sensor.

    A delivery overwrites the stored lines for its path unless a newer one was already ingested.
    """
    job = StreamJob(spark, data_dir, "stream_logger_files", options)
    inbox = job.stream("inbox_files")
    bucket = job.layout.bucket_of("file_path")
    deliveries = job.updated_table("deliveries", _DELIVERIES_SCHEMA, bucket)
    lines = job.updated_table("lines", _FILE_LINES_SCHEMA, bucket)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if deliveries.has_applied(batch_id):
            return
        source = Inbox(batch)
        incoming_files = stage(source.catalog())
        buckets = deliveries.touched_by(incoming_files)
        stored_versions = deliveries.read(buckets).select(
            "file_path", F.struct(*_RECENCY_COLUMNS).alias("held")
        )
        is_outdated = F.struct(*_RECENCY_COLUMNS) <= F.col("held")
        new_files = stage(
            attach(
                incoming_files, stored_versions, ["file_path"], "left_anti", is_outdated
            )
        )
        parsed = forward_fill_sensor(
            stage(read_logger(source.contents(new_files))), series_by_line(["file_id"])
        )
        new_lines = attach(
            parsed, new_files.select("file_id", "file_path"), ["file_id"]
        )

        def drop_superseded(stored: DataFrame) -> DataFrame:
            return attach(stored, new_files, ["file_path"], "left_anti")

        lines.update(
            lambda stored: union_by_name([drop_superseded(stored), new_lines]),
            buckets,
            batch_id,
        )
        deliveries.update(
            lambda stored: union_by_name([drop_superseded(stored), new_files]),
            buckets,
            batch_id,
        )

    job.run(
        describe_paths(inbox).filter(has_role("logger")).select(*inbox.columns),
        process_batch,
    )
    return (
        filter_valid_lines(lines.read())
        .groupBy("machine", "sensor")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("lines"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("temperature_c").alias("mean_temp"),
        )
    )


def stream_recorder_logger_join(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Enrich each logger reading with the recorder's mean air temperature over the prior minute.

    Either stream may lag the other by any amount: both are persisted, and the join is recomputed
    for the partitions a batch affects. Each file's last serial number is also stored so it can be
    forward-filled into lines that arrive later.
    """
    job = StreamJob(spark, data_dir, "stream_recorder_logger_join", options)
    readings = job.readings("air_temp_c").dropna()
    partition = job.layout.place_of("ts")
    recorder_table = job.appended_table("recorder", readings.schema, partition)
    logger_table = job.appended_table("logger", _LINES_SCHEMA, partition)
    serials = job.appended_table(
        "serials", _SERIALS_SCHEMA, job.layout.bucket_of(*FILE_KEY)
    )
    joined = job.updated_table(
        "joined", f"{_LINES_SCHEMA}, {_MATCH_STATS_SCHEMA}", partition
    )

    def ingest_lines(lines: DataFrame, batch_id: int) -> set[int]:
        lines_with_serial = lines.filter(F.col("serial_number").isNotNull())
        latest_serials = last_per_key(
            lines_with_serial, FILE_KEY, ["src_row", "line_id"]
        )
        serials.append_unseen(latest_serials, "line_id", batch_id)
        prior_serials = serials.read_before(batch_id, serials.touched_by(lines))
        seed_serials = attach(
            prior_serials, lines.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
        )
        filled = forward_fill_sensor(
            union_by_name([seed_serials, lines]), count=lines.count()
        )
        valid_lines = filled.dropna(subset=logger_table.schema.names).select(
            *logger_table.schema.names
        )
        return logger_table.append_unseen(stage(valid_lines), "line_id", batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch)
        is_logger_line = F.col("line_id").isNotNull()
        partitions = ingest_lines(staged.filter(is_logger_line), batch_id)
        recorder_partitions = recorder_table.append_unseen(
            staged.filter(~is_logger_line), "reading_id", batch_id
        )
        lookahead_partition = job.layout.place_of(add_micros("ts", MATCH_WINDOW))
        partitions |= recorder_partitions | collect_partition_values(
            recorder_table.read_batch(batch_id, recorder_partitions),
            lookahead_partition,
        )

        lines = logger_table.read(partitions)
        lookback_partitions = collect_partition_values(
            lines, job.layout.place_of(add_micros("ts", -MATCH_WINDOW))
        )
        candidate_readings = recorder_table.read(partitions | lookback_partitions)
        row_count = lines.count() + candidate_readings.count()
        joined.update(
            lambda stored: with_recorder_mean(lines, candidate_readings, row_count),
            partitions,
            batch_id,
        )

    logger_lines = parse_logger_lines(job.stream("logger_lines")).drop(
        UNREADABLE_COLUMN
    )
    job.run(union_by_name([logger_lines, readings]), process_batch)
    return joined.read()


def with_recorder_mean(
    lines: DataFrame, readings: DataFrame, row_count: int = 0
) -> DataFrame:
    """Add the reading count and mean air temperature over each line's trailing one-minute window.

    ``row_count`` is the combined row count of both inputs, if known, and is used to size tasks.
    """
    aggregates = {"partners": F.count("air_temp_c"), "degrees": F.sum("air_temp_c")}
    with_totals = add_trailing_totals(
        lines, readings, ["machine"], aggregates, span=MATCH_WINDOW, count=row_count
    )
    return with_totals.withColumn(
        "recorder_temp_c", F.try_divide("degrees", "partners")
    ).drop("degrees")
