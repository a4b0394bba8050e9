"""Per-machine CSV exports: ``<root>/exports/machine=<machine>/dataset=<name>/part-*.csv``.

Columns vary by machine, but Spark's CSV writer uses one schema per job, so it would need a job per
machine. Instead, rows are formatted as CSV lines, written for the whole fleet in one job with the
text writer, and the part files are renamed to ``.csv``. A machine with many rows gets several part
files. Each includes the header, and sorting them by file name preserves row order.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigline.operators.rows import sort_rows, union_by_name
from rigline.sources.scratch import session_setting
from rigline.sources.storage import Location, escape_glob, partition_folder_name
from rigline.sources.stored import dynamic_overwrite_writer

_PARTITION_COLUMNS = ("machine", "dataset")
_HEADER_COLUMN = "_heading"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Per the Spark docs, monotonically_increasing_id uses 33 bits for the row number in a partition.
_IDS_PER_PARTITION = 2**33

# On local disk, Hadoop writes a checksum file next to each part file. It costs as much as a small
# part file and makes reads fail once a user edits the data. Other file systems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class CsvExport:
    """A dataset to export for each machine in ``machines``; header-only if it has no ``rows``.

    ``header`` is evaluated against both DataFrames, and ``line`` against ``rows``.
    """

    dataset: str
    machines: DataFrame
    rows: DataFrame
    header: Column
    line: Column


def write_exports(
    root: str,
    exports: Sequence[CsvExport],
    order_by: Sequence[Column | str],
    machine: str | None = None,
) -> None:
    """Overwrite only these exports' machine and dataset partitions, sorted by ``order_by``.

    For a single machine, pass ``machine`` to avoid listing the other machines' folders.
    Exports that share the same two DataFrame objects shuffle them only once.
    """
    exports_by_source = defaultdict(list)
    for export in exports:
        exports_by_source[export.machines, export.rows].append(export)
    combined_df = union_by_name(
        df.withColumn("dataset", F.lit(first.dataset))
        for first, *rest in exports_by_source.values()
        for df in (build_header_rows(first, *rest), first.rows)
    )
    sorted_df = _with_sequence_number(
        sort_rows(
            combined_df,
            [*_PARTITION_COLUMNS, F.col(_HEADER_COLUMN).isNull(), *order_by],
        )
    )
    if len(exports_by_source) < len(exports):
        dataset_groups = (
            [export.dataset for export in group] for group in exports_by_source.values()
        )
        target_datasets = F.coalesce(
            *(
                F.when(F.col("dataset") == names[0], F.lit(names))
                for names in dataset_groups
            )
        )
        exploded_df = sorted_df.withColumn("dataset", F.explode(target_datasets))
        sorted_df = exploded_df.sortWithinPartitions(*_PARTITION_COLUMNS, "_number")
    _write_export_files(root, exports, sorted_df, machine)


def write_sorted_export(
    root: str, export: CsvExport, sorted_df: DataFrame, machine: str | None = None
) -> None:
    """Write pre-sorted rows like :func:`write_exports`, but without a shuffle.

    ``sorted_df`` must be sorted by machine, with each machine's :func:`build_header_rows` row first.
    """
    numbered_df = _with_sequence_number(
        sorted_df.withColumn("dataset", F.lit(export.dataset))
    )
    _write_export_files(root, [export], numbered_df, machine)


def build_header_rows(*exports: CsvExport) -> DataFrame:
    """Return one row per machine with the header for each export's first part, even if empty."""
    map_args = (
        expr for export in exports for expr in (F.lit(export.dataset), export.header)
    )
    return exports[0].machines.select(
        "machine", F.create_map(*map_args).alias(_HEADER_COLUMN)
    )


def _with_sequence_number(df: DataFrame) -> DataFrame:
    return df.withColumn("_number", F.monotonically_increasing_id())


def _write_export_files(
    root: str, exports: Sequence[CsvExport], df: DataFrame, machine: str | None
) -> None:
    dataset_conditions = [F.col("dataset") == export.dataset for export in exports]
    header = F.coalesce(
        *map(F.when, dataset_conditions, (export.header for export in exports))
    )
    line = F.coalesce(
        *map(F.when, dataset_conditions, (export.line for export in exports))
    )
    is_first_in_partition = F.expr(f"_number % {_IDS_PER_PARTITION} = 0")
    header_row_text = F.try_element_at(_HEADER_COLUMN, F.col("dataset"))
    text = F.coalesce(
        header_row_text, F.concat_ws("\n", F.when(is_first_in_partition, header), line)
    )
    # A unique basename ensures that only the part files from this write are renamed.
    base_path = f"{root}/exports"
    basename = f"part-{uuid4().hex[:8]}"
    writer = dynamic_overwrite_writer(
        df.select(*_PARTITION_COLUMNS, text.alias("line")),
        base_path,
        _PARTITION_COLUMNS,
    )
    writer.options(**_NO_CHECKSUM_OPTIONS).option(
        "mapreduce.output.basename", basename
    ).text(base_path)
    for export in exports:
        folder_glob = _export_folder_glob(
            df.sparkSession, base_path, export.dataset, machine
        )
        Location(df.sparkSession, f"{folder_glob}/{basename}-*.txt").change_suffixes(
            ".csv"
        )


def _export_folder_glob(
    spark: SparkSession, base_path: str, dataset: str, machine: str | None
) -> str:
    """Return a glob matching a dataset's folders for one machine or all machines."""
    machine_glob = "machine=*"
    if machine is not None:
        machine_glob = escape_glob(partition_folder_name(spark, "machine", machine))
    return f"{escape_glob(base_path)}/{machine_glob}/dataset={dataset}"


def read_export(
    spark: SparkSession,
    root: str,
    dataset: str,
    schema: StructType,
    machine: str | None = None,
) -> DataFrame:
    """Read an export as CSV. Every file must have the columns of ``schema`` except ``machine``."""
    reader = spark.read.format("csv").options(
        header=True, escape='"', multiLine=True, lineSep="\n"
    )
    return _load_export(spark, reader, root, dataset, schema, machine)


def read_export_lines(
    spark: SparkSession, root: str, dataset: str, machine: str | None = None
) -> DataFrame:
    """Read an export as raw text, including headers, with columns ``machine`` and ``line``."""
    schema = StructType().add("machine", "string").add("line", "string")
    return _load_export(
        spark, spark.read.format("text"), root, dataset, schema, machine
    )


def _load_export(
    spark: SparkSession,
    reader: DataFrameReader,
    root: str,
    dataset: str,
    schema: StructType,
    machine: str | None,
) -> DataFrame:
    """Load a dataset for one machine or all machines, without listing files in other folders."""
    base_path = f"{root}/exports"
    if not Location(spark, base_path).exists():
        raise ValueError(f"There are no exports below {root}.")
    folder_glob = _export_folder_glob(spark, base_path, dataset, machine)
    if not Location(spark, folder_glob).matches_any():
        return spark.createDataFrame([], schema)
    reader = reader.schema(StructType(list(schema)).add("dataset", "string"))
    # By default, Spark launches a task per machine folder just to list one or two files.
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        df = reader.load(folder_glob, basePath=base_path)
    # Partition paths do not distinguish an empty string from null, and machine is never null.
    return df.select(*schema.names).fillna("", "machine")
