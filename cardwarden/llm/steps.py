"""Limit the disk usage of a multi-step job to that of its largest step."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cardwarden.scratch import spill_result

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_active_step_counts: Counter[SparkSession] = Counter()
_saved_cleanup_settings: dict[SparkSession, str] = {}


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly and materialise its result as a table in shared storage.

    Intermediate spilled tables are deleted when the operator finishes. Spark can safely clean up the
    step's shuffle files too, because recovery from executor loss starts from the materialised table.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with _enable_shuffle_cleanup(df.sparkSession):
            return spill_result(df.sparkSession, lambda: operator(df, *args, **kwargs))

    return wrapper


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _lock:
        if not _active_step_counts[spark]:
            _saved_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_step_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_step_counts[spark] -= 1
            if not _active_step_counts[spark]:
                del _active_step_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings.pop(spark)
                )
