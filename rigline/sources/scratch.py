"""Staging of intermediate tables in the shared folder configured by ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rigline.operators.rows import exceeds_core_capacity, required_task_count
from rigline.sources.storage import ManagedFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

_log = logging.getLogger(__name__)
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_settings_lock = Lock()
_previous_settings: WeakKeyDictionary[SparkSession, dict[str, list]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _create_local_folder()


@cache
def _create_local_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="rigline-")


def resolve_output_folder(spark: SparkSession, output_root: str | None) -> str:
    """Return ``output_root`` if given, otherwise a new persistent folder in the shared folder."""
    if output_root is not None:
        return output_root
    folder = ManagedFolder(spark, get_shared_folder(spark), "rigline-output")
    _log.info("No output root was given; writing to %s", folder.path)
    return folder.path


def stage(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table to truncate lineage and survive executor loss.

    The table is deleted when the enclosing :func:`scratch_scope` exits or, without one, when the
    application ends. ``split_by`` partitions the table so that filters on that column prune files.
    """
    return _materialize_to_parquet(
        rows, _create_scratch_folder(rows.sparkSession, _scope.get()), split_by
    )


def stage_large(rows: DataFrame, source_row_count: int) -> DataFrame:
    """:func:`stage` ``rows``, using ``source_row_count`` to target a fixed row count per scan task.

    Spark splits files by compressed size, so a split may contain many millions of sensor rows, and
    a task that shuffles them to hundreds of partitions buffers them all until it finishes. Splits
    are still no smaller than ``spark.sql.files.openCostInBytes`` or one row group.
    """
    if not exceeds_core_capacity(rows, source_row_count):
        return stage(rows)
    with session_setting(
        rows.sparkSession,
        _MIN_SCAN_PARTITIONS_KEY,
        str(required_task_count(source_row_count)),
    ):
        return stage(rows)


def stage_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_fn`` and clean up its intermediate files.

    Tables staged by ``build_fn`` are deleted afterwards. Until then, Spark deletes shuffle files as
    each query finishes instead of waiting for garbage collection.
    """
    folder = _create_scratch_folder(spark, _scope.get())
    with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), scratch_scope():
        return _materialize_to_parquet(build_fn(), folder)


class LoopState:
    """Staged state of an iterative computation, retaining only the latest iteration's table.

    The final table belongs to the scratch scope in which this object was created.
    """

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._folder: ManagedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows``, which may depend on the previous table, then delete that table."""
        previous_folder, self._folder = self._folder, _create_scratch_folder(
            rows.sparkSession, self._scope
        )
        staged_df = _materialize_to_parquet(rows, self._folder)
        if previous_folder is not None:
            previous_folder.remove()
        return staged_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged in this context on exit. Required for long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session-wide config. If contexts overlap, the last to exit restores it."""
    with _settings_lock:
        value_stack = _previous_settings.setdefault(spark, {}).setdefault(name, [])
        value_stack.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := value_stack.pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def _create_scratch_folder(
    spark: SparkSession, scope: ExitStack | None
) -> ManagedFolder:
    folder = ManagedFolder(spark, get_shared_folder(spark), "rigline-scratch")
    folder.remove_on_exit()
    if scope is not None:
        scope.callback(folder.remove)
    return folder


def _materialize_to_parquet(
    rows: DataFrame, folder: ManagedFolder, split_by: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows", partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
