"""Spark session settings that the jobs depend on."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # All dates and hours in the warehouse are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Parse a message's remaining fields even if one has a type mismatch.
    "spark.sql.json.enablePartialResults": "true",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Performance tuning only, so values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # One interchange or agency can account for a large share of a table. Split skewed join partitions
    # even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a small cached batch would be written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # This is also the minimum split size. Timetables compress so well that the 4 MB default would
    # assign close to a million rows to one task while other cores idle.
    "spark.sql.files.openCostInBytes": "512k",
    # For the same reason, a table must be well below the broadcast threshold on disk to stay below it in memory.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Listing a year of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Unlike the default INT96, this type has the statistics that time filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to a running session."""
    missing_settings = {
        name: value
        for name, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | missing_settings).items():
        spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. `master` defaults to the one set by spark-submit."""
    builder = (
        SparkSession.builder.appName("routeloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Incremental runs and streams reuse more plans than fit in the default codegen cache of 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Capturing the Python call site of every column expression multiplies the calls needed to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
