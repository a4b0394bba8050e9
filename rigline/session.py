"""SparkSession setup for the CLI. Jobs produce the same results in any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have many short stages; the default of 100 entries forces generated code to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods. Stages over the limit (e.g. a recorder with dozens
    # of channels) skip whole-stage codegen instead of running in the bytecode interpreter.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sensor rows compress so well that a 1 MB partition takes seconds to format and write.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def session_builder(name: str = "rigline") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``, leaving master and resources to ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=SPARK_CONF)


def start_session(builder: SparkSession.Builder) -> SparkSession:
    """Start the session. In local mode, use one shuffle partition per core unless configured."""
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark
