"""Helpers for creating and configuring a Spark session and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect job results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cap listing parallelism, as running one task per date partition is slower.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Jobs with many small steps overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Parquet data expands about 4x in a shuffle, so this targets 256 MB shuffle partitions.
_STORED_BYTES_PER_PARTITION = 64 * 2**20

# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings.

    If ``master`` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("skyledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that size the initial shuffle partition count for ``input_bytes`` of Parquet.

    Adaptive query execution coalesces the partitions of smaller shuffles. The result is empty if
    the session already has enough partitions or sets its own initial partition count.
    """
    required_partitions = min(
        input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    has_enough_partitions = (
        int(spark.conf.get(SHUFFLE_PARTITIONS)) >= required_partitions
    )
    if has_enough_partitions or spark.conf.get(INITIAL_PARTITIONS, None):
        return {}
    return {INITIAL_PARTITIONS: str(required_partitions)}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
