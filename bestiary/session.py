"""Spark sessions for the CLI and for local mode.

These settings only affect performance; the jobs return the same rows in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from bestiary.storage.folder import Folder

# A learnset row takes about four bytes in Parquet and twenty times that in memory, so input
# partitions are smaller than Spark's default of 128 MB.
BYTES_PER_TASK = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 100_000

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs about ten JVM calls each time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that takes its master, memory and parallelism from ``spark-submit``."""
    builder = SparkSession.builder.appName("bestiary")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with shuffles and file splits sized for ``cores`` threads."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.buffer.pageSize": "4m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # The driver and tasks share one JVM in local mode, so let them share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return get_cluster_session({**local_conf, **(settings or {})})


def tune_partition_sizes(spark: SparkSession, folder: str) -> None:
    """Size file splits and shuffle partitions for a folder's data, unless already configured."""
    num_partitions = max(Folder(spark, folder).total_bytes() // BYTES_PER_TASK, 200)
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
        "spark.sql.shuffle.partitions": min(num_partitions, MAX_SHUFFLE_PARTITIONS),
    }
    for key, value in partition_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
