"""Default Spark configuration for the CLI, and temporary overrides for individual steps."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording Python call sites costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # List up to this many paths (a date's files or a table's daily partitions) on the driver, without a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A daily load generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_lock = threading.Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The settings affect only performance, not results."""
    builder = SparkSession.builder.appName("cardwarden").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings the user has not set. Each is unset when the last context using it exits."""
    with _lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            _conf_override_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            for key in override_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
