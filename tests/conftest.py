import os
from functools import cache
from pathlib import Path

import pytest

from rigline.cli import discover_jobs
from rigline.session import session_builder
from tests import odd_fleet

# Force sorts to spill after this many rows, as they would on large datasets.
SPILL_ROWS = 25_000
# The optimising JIT compiler costs more than it saves on thousands of tiny queries.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone where some test timestamps fall in the DST gap."""
    session = (
        session_builder("rigline-tests")
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        # Without checksum files, a small write takes half as many file operations.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.shuffle.spill.numElementsForceSpillThreshold", SPILL_ROWS)
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Provide a function that lowers ``ROWS_PER_TASK`` to simulate a large fleet.

    The function takes a row count and returns the number of tasks those rows are split into.
    """

    def patch_rows_per_task(row_count):
        num_tasks = spark.sparkContext.defaultParallelism + 1
        monkeypatch.setattr(
            "rigline.operators.rows.ROWS_PER_TASK", row_count / (num_tasks - 0.5)
        )
        return num_tasks

    return patch_rows_per_task


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory containing only the edge-case machines."""
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("odd fleet"), odd_fleet.rows()
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs the sample tables; set TEST_DATA_DIR")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root, tmp_path_factory):
    """Return a data directory with the smallest sample fleet plus the edge-case machines."""
    folder = tmp_path_factory.mktemp("fleet")
    odd_fleet.write_tables(folder, odd_fleet.rows(), beside=data_root / "sf0.001")
    return str(folder)


@pytest.fixture(scope="session")
def larger_dir(data_root):
    """Return a data directory with enough runs to evaluate the models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def result(spark, fleet_dir):
    """Provide a function that runs a named job on the test fleet and caches its result."""
    return cache(lambda job_name: discover_jobs()[job_name](spark, fleet_dir).toArrow())
