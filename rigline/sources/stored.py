"""Incrementally updated, partitioned Parquet tables that any Parquet reader can open.

An update reads and rewrites only the affected partitions. Each table has a single writer.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigline.operators.keyed import attach, disable_broadcast
from rigline.operators.rows import required_task_count
from rigline.sources.scratch import stage
from rigline.sources.storage import (
    Location,
    ManagedFolder,
    escape_glob,
    partition_folder_name,
)

PARTITION_COLUMN = "part"

# A time-and-machine partition ID is the period number followed by a four-digit bucket number.
MAX_BUCKETS = 10_000
# Number of batches between compactions of an append-only table's active partitions.
COMPACT_EVERY = 32

# Prefix for machine partition values, so that readers never infer a name as a number or null.
_MACHINE_PREFIX = "of-"

# The datetime fields that follow the year in the period number, for each granularity.
_PERIOD_FIELDS = {
    "month": [F.month],
    "day": [F.month, F.day],
    "hour": [F.month, F.day, F.hour],
}
PERIODS = tuple(_PERIOD_FIELDS)


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme for a job's tables: a time ``period`` and a number of hash ``buckets``.

    Updates rewrite whole partitions, so choose both to limit each to a few hundred megabytes.
    """

    period: str = "month"
    buckets: int = 8

    def __post_init__(self) -> None:
        if self.period not in PERIODS or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"A layout needs one of {PERIODS} and 1 to {MAX_BUCKETS} buckets."
            )

    def place_of(self, timestamp: Column | str) -> Column:
        """Return a row's partition ID from the timestamp's period and its ``machine`` bucket."""
        return self.period_of(timestamp) * MAX_BUCKETS + self.bucket_of("machine")

    def period_of(self, timestamp: Column | str) -> Column:
        """Return the period as a chronologically sortable number such as 20250304; 0 for null."""
        period = F.year(timestamp).cast("bigint")
        for extract_field in _PERIOD_FIELDS[self.period]:
            period = period * 100 + extract_field(timestamp)
        return F.coalesce(period, F.lit(0))

    def bucket_of(self, *key_columns: Column | str) -> Column:
        """Return the hash bucket for the key columns."""
        return F.pmod(F.xxhash64(*key_columns), F.lit(self.buckets))


def resolve_table_layout(
    spark: SparkSession, folder: str, requested_layout: Layout
) -> Layout:
    """Return the layout saved in a job's folder, saving ``requested_layout`` on the first run."""
    layout_file = Location(spark, f"{folder}/layout.json")
    if (saved_layout := layout_file.read_json()) is not None:
        return Layout(**saved_layout)
    layout_file.write_json(asdict(requested_layout))
    return requested_layout


def partitions_from_earliest_start(
    start_partitions: Collection[int], partitions: Collection[int]
) -> set[int]:
    """Return the :meth:`Layout.place_of` IDs at or after their bucket's earliest start."""
    earliest_by_bucket = {
        start % MAX_BUCKETS: start for start in sorted(start_partitions, reverse=True)
    }
    return {
        partition
        for partition in partitions
        if partition >= earliest_by_bucket.get(partition % MAX_BUCKETS, partition + 1)
    }


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite ``<root>/<name>.parquet`` with a job's full result and read it back."""
    path = f"{root}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dynamic_overwrite_writer(
    df: DataFrame, path: str, partition_columns: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_columns)
    if not Location(df.sparkSession, path).exists():
        return writer
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition values in ``df``: at most one per bucket or time period."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


@dataclass(frozen=True)
class _PartitionedFolder:
    spark: SparkSession
    path: str
    schema: StructType
    partition: Column

    def partitions(self) -> set[int]:
        """Return the IDs of the existing partitions."""
        names = Location(self.spark, self.path).children()
        prefix = f"{PARTITION_COLUMN}="
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the rows of ``df`` belong to."""
        return collect_partition_values(df, self.partition)

    def sizes(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(df.groupBy(self.partition).count().collect())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        reader = self.spark.read.schema(self.schema)
        existing_partitions = sorted(self._existing(partitions))
        paths = [
            f"{self.path}/{PARTITION_COLUMN}={partition}"
            for partition in existing_partitions
        ]
        if not paths:
            return reader.parquet()
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _existing(self, partitions: Collection[int] | None) -> set[int]:
        return (
            self.partitions()
            if partitions is None
            else self.partitions() & set(partitions)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return df.withColumn(PARTITION_COLUMN, self.partition).hint(
            "rebalance", PARTITION_COLUMN
        )

    def _placed_once(self, df: DataFrame, row_counts: Mapping[int, int]) -> DataFrame:
        """Deduplicate ``df`` and repartition it for writing in a single shuffle.

        Based on ``row_counts``, small partitions share a task and large ones are split across tasks.
        """
        total_rows = sum(row_counts.values())
        rows_per_task = total_rows / max(
            required_task_count(total_rows), self.spark.sparkContext.defaultParallelism
        )
        map_entries = []
        last_task_id = 0
        assigned_rows = 0
        for partition, row_count in sorted(row_counts.items()):
            if assigned_rows and assigned_rows + row_count > rows_per_task:
                last_task_id, assigned_rows = last_task_id + 1, 0
            map_entries.append(
                f"{partition}L, array({last_task_id}, {required_task_count(row_count)})"
            )
            last_task_id = last_task_id + required_task_count(row_count) - 1
            assigned_rows = assigned_rows + row_count
        task_range = F.expr(f"map({', '.join(map_entries)})[{PARTITION_COLUMN}]")
        task_id = task_range[0] + F.pmod(F.hash(*self.schema.names), task_range[1])
        assigned_df = df.withColumn(PARTITION_COLUMN, self.partition).withColumn(
            "_task", task_id
        )
        return (
            assigned_df.repartitionById(last_task_id + 1, "_task")
            .distinct()
            .drop("_task")
        )

    def _overwrite(self, df: DataFrame, distinct: bool = False) -> None:
        row_counts = self.sizes(df) if distinct else None
        partitioned_df = (
            self._placed_once(df, row_counts) if row_counts else self._placed(df)
        )
        dynamic_overwrite_writer(partitioned_df, self.path, [PARTITION_COLUMN]).parquet(
            self.path
        )

    def _empty(self, partition: int) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips those with no new rows."""
        self.read(()).write.mode("overwrite").parquet(
            f"{self.path}/{PARTITION_COLUMN}={partition}"
        )


class StoredTable(_PartitionedFolder):
    """A table whose updates are applied exactly once and in full, even if the job is interrupted.

    Partition overwrites are not atomic, and the old rows are lost once one starts. New rows are
    therefore staged next to the table first, with a write-ahead log entry listing the partitions
    they replace. The next writer completes any update that was logged but never committed.
    """

    def has_applied(self, step: int) -> bool:
        """Recover any interrupted update, then return whether this or a later step was applied."""
        last_step = self._recover()
        return last_step is not None and last_step >= step

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None = None,
        step: int | None = None,
        distinct: bool = False,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``transform`` applied to their rows.

        The new rows must belong to the same partitions. A ``step``, such as a micro-batch ID, is
        skipped if it was already applied. With ``distinct``, the new rows are deduplicated.
        """
        last_step = self._recover()
        if step is None:
            step = last_step
        elif last_step is not None and last_step >= step:
            return
        if partitions is not None and not partitions:
            return
        updated_df = transform(self.read(partitions)).select(*self.schema.names)
        log_entry = {
            "id": uuid4().hex,
            "partitions": None if partitions is None else sorted(partitions),
        }
        if self._existing(partitions):
            staging_folder = ManagedFolder(self.spark, f"{self.path}.updates", "rows")
            # Stage the rows unpartitioned, since publishing repartitions them.
            (updated_df.distinct() if distinct else updated_df).write.parquet(
                f"{staging_folder.path}/table"
            )
            self._note("begun").write_json(
                {**log_entry, "rows": staging_folder.path, "step": step}
            )
            self._recover()
            staging_folder.remove()
        else:
            # No existing rows can be lost, so skip staging. Recovery rolls back a partial write.
            self._note("begun").write_json(
                {**log_entry, "rows": None, "step": last_step}
            )
            self._overwrite(updated_df, distinct)
            self._note("done").write_json({"id": log_entry["id"], "step": step})

    def revise_onward(
        self,
        transform: Callable[[DataFrame], DataFrame],
        start_partitions: Collection[int],
        step: int,
    ) -> None:
        """Transform the :func:`partitions_from_earliest_start`, rewriting only those that change."""
        if not start_partitions or self.has_applied(step):
            return
        existing_df = self.read(
            partitions_from_earliest_start(start_partitions, self.partitions())
        )
        updated_df = stage(transform(existing_df).select(*self.schema.names))
        changed_partitions = self.touched_by(
            updated_df.exceptAll(existing_df).union(existing_df.exceptAll(updated_df))
        )
        self.update(
            lambda _: updated_df.filter(self.partition.isin(changed_partitions)),
            changed_partitions,
            step,
        )

    def append_missing(
        self, df: DataFrame, key_column: str, row_counts: Mapping[int, int]
    ) -> None:
        """Append rows whose key is not yet in their partitions; a retry completes a partial append.

        Duplicate rows are appended once. ``row_counts`` is the result of :meth:`sizes` for ``df``.
        """
        self._recover()
        if self._existing(row_counts):
            df = attach(
                df,
                disable_broadcast(self.read(row_counts).select(key_column)),
                [key_column],
                "left_anti",
            )
        # A unique attempt ID stops this write from committing files left by an interrupted one.
        attempt_options = {"mapreduce.job.application.attempt.id": uuid4().int % 2**31}
        writer = self._placed_once(df, row_counts).write.options(**attempt_options)
        writer.parquet(self.path, mode="append", partitionBy=PARTITION_COLUMN)

    def _recover(self) -> int | None:
        """Complete or roll back any uncommitted update, and return the last committed step."""
        begin_entry = self._note("begun").read_json()
        commit_entry = self._note("done").read_json()
        if begin_entry is not None and (
            commit_entry is None or commit_entry["id"] != begin_entry["id"]
        ):
            self._publish(begin_entry["rows"], begin_entry["partitions"])
            commit_entry = {"id": begin_entry["id"], "step": begin_entry["step"]}
            self._note("done").write_json(commit_entry)
        return None if commit_entry is None else commit_entry["step"]

    def _publish(
        self, staged_path: str | None, partitions: Collection[int] | None
    ) -> None:
        partitions_to_truncate = self._existing(partitions)
        if staged_path is not None:
            staged_df = self.spark.read.schema(self.schema).parquet(
                f"{staged_path}/table"
            )
            self._overwrite(staged_df.select(*self.schema.names))
            partitions_to_truncate -= self.touched_by(staged_df)
        for partition in partitions_to_truncate:
            self._empty(partition)

    def _note(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}.updates/{name}.json")


class AppendOnceTable(_PartitionedFolder):
    """An append-only table that records each row's micro-batch ID in a ``batch`` column."""

    def append_unseen(self, df: DataFrame, key_column: str, batch_id: int) -> set[int]:
        """Append the rows with new keys and return the partitions that were checked.

        Rows with the same key must be identical, so only the partition they share is searched.
        """
        row_counts = self.sizes(df)
        partitions = set(row_counts)
        if partitions:
            batch_df = df.select(
                *self.schema.names, F.lit(batch_id).cast("long").alias("batch")
            )
            self._with_batches().append_missing(batch_df, key_column, row_counts)
            if (batch_id + 1) % COMPACT_EVERY == 0:
                self.compact(partitions)
        return partitions

    def compact(self, partitions: Collection[int] | None = None) -> None:
        """Compact small files in the given partitions (all by default)."""
        self._with_batches().update(lambda df: df, partitions)

    def read_before(self, batch_id: int, partitions: Collection[int]) -> DataFrame:
        """Read the rows written to the given partitions by batches before ``batch_id``."""
        return (
            self._with_batches()
            .read(partitions)
            .filter(F.col("batch") < batch_id)
            .drop("batch")
        )

    def read_batch(self, batch_id: int, partitions: Collection[int]) -> DataFrame:
        """Read the rows written to the given partitions by batch ``batch_id``."""
        return (
            self._with_batches()
            .read(partitions)
            .filter(F.col("batch") == batch_id)
            .drop("batch")
        )

    def _with_batches(self) -> StoredTable:
        schema = StructType(list(self.schema)).add("batch", "long")
        return StoredTable(self.spark, self.path, schema, self.partition)


def overwrite_machine_partitions(
    df: DataFrame, path: str, machine: str | None
) -> DataFrame:
    """Overwrite and return the rows for one or all machines in a table partitioned by machine.

    Other machines' rows are not rewritten, so an interrupted write can be fixed by rerunning it.
    """
    spark, output_path = df.sparkSession, path
    if machine is None:
        _overwrite_all(df, path, F.concat(F.lit(_MACHINE_PREFIX), "machine"))
    elif Location(
        spark, f"{escape_glob(path)}/{PARTITION_COLUMN}=[0-9]*"
    ).matches_any():
        raise ValueError(
            f"{path} is not partitioned by machine; write it for all machines."
        )
    else:
        output_path += "/" + partition_folder_name(
            spark, PARTITION_COLUMN, _MACHINE_PREFIX + machine
        )
        df.hint("rebalance").write.parquet(output_path, mode="overwrite")
    return (
        spark.read.schema(df.schema)
        .parquet(escape_glob(output_path))
        .drop(PARTITION_COLUMN)
    )


def overwrite_machines_bucketed(
    df: DataFrame, path: str, machine: str | None
) -> DataFrame:
    """Like :func:`overwrite_machine_partitions`, for tables too small for one file per machine.

    Machines share a few hash buckets, so replacing one machine's rows rewrites its whole bucket.
    """
    spark = df.sparkSession
    table = _PartitionedFolder(spark, path, df.schema, Layout().bucket_of("machine"))
    if machine is None:
        _overwrite_all(df, path, table.partition)
        return table.read()
    [bucket] = table.touched_by(spark.range(1).select(F.lit(machine).alias("machine")))
    is_target_machine = F.col("machine") == machine
    updated_df = stage(table.read([bucket]).filter(~is_target_machine).unionByName(df))
    if updated_df.isEmpty():
        table._empty(bucket)
    else:
        table._overwrite(updated_df)
    return table.read([bucket]).filter(is_target_machine)


def _overwrite_all(df: DataFrame, path: str, partition_expr: Column) -> None:
    writer = (
        df.withColumn(PARTITION_COLUMN, partition_expr)
        .hint("rebalance", PARTITION_COLUMN)
        .write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", PARTITION_COLUMN
    )
