"""Shared setup for streaming jobs: output folder, sources, tables and trigger."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rigline.sources.scratch import resolve_output_folder, scratch_scope
from rigline.sources.stored import (
    AppendOnceTable,
    Layout,
    StoredTable,
    resolve_table_layout,
)
from rigline.sources.tables import Fleet, typed_readings

Schema = StructType | str


@dataclass(frozen=True)
class StreamOptions:
    """Output, trigger and partitioning options for a streaming job.

    By default a job processes all available files in one batch and exits. With ``every_seconds``
    it runs until stopped. Its tables keep the ``layout`` from the first run.
    """

    output_root: str | None = None
    files_per_batch: int | None = None
    every_seconds: int | None = None
    layout: Layout = Layout()


class StreamJob:
    """A streaming job whose checkpoint and tables are stored in ``<output_root>/<name>``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, options: StreamOptions
    ):
        self.fleet = Fleet(spark, data_dir)
        self.folder = f"{resolve_output_folder(spark, options.output_root)}/{name}"
        self.layout = resolve_table_layout(spark, self.folder, options.layout)
        self._options = options

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream using its declared schema."""
        return self.fleet.raw_stream(table, self._options.files_per_batch)

    def readings(self, *columns: str) -> DataFrame:
        """Return the recorder stream with ``reading_id``, ``machine``, ``ts`` and ``columns``."""
        readings = typed_readings(self.stream("recorder_readings"))
        return readings.select("reading_id", "machine", "ts", *columns)

    def appended_table(
        self, name: str, schema: Schema, partition: Column
    ) -> AppendOnceTable:
        """Return an append-only table in this job's folder."""
        path = f"{self.folder}/{name}"
        return AppendOnceTable(self.fleet.spark, path, _fields(schema), partition)

    def updated_table(
        self, name: str, schema: Schema, partition: Column
    ) -> StoredTable:
        """Return an updatable table in this job's folder."""
        return StoredTable(
            self.fleet.spark, f"{self.folder}/{name}", _fields(schema), partition
        )

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id. A restart may replay a batch."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process_with_cleanup)
        if self._options.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self._options.every_seconds} seconds"
            )
        writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).start().awaitTermination()


def _fields(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
