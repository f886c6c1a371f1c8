"""SparkSession configuration and helpers for running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect query results.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hash-aggregate a few years of daily sketches without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(app_name: str = "martkit") -> SparkSession:
    """Create a session whose master and resources are set by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", **conf_overrides: str
) -> SparkSession:
    """Create a local-mode session tuned for megabyte-scale inputs."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("martkit").master(f"local[{cores}]")
    return builder.config(map=SPARK_CONF | local_conf | conf_overrides).getOrCreate()


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply a Spark action to a small number of items concurrently, so that their stages share the cluster.

    Wait for all actions to finish before raising the first exception, if any.
    """
    return [future.result() for future in attempt_concurrently(spark, action, items)]


def attempt_concurrently(
    spark: SparkSession, action: Callable, items: Iterable
) -> list[Future]:
    """Like ``map_concurrently``, but return completed futures, deferring exceptions until ``result`` is called."""
    with ThreadPoolExecutor() as pool:
        return [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
