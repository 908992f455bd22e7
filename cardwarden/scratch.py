"""Store intermediate results in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardwarden import folders

_intermediate_spills: ContextVar[list[str] | None] = ContextVar(
    "passing_spills", default=None
)

_SCAN_PLAN_NODES = (
    "LogicalRelation",
    "LogicalRDD",
    "LocalRelation",
    "Project",
    "Filter",
    "Union",
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cardwarden-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_folder(spark)}/cardwarden-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that all downstream readers see the same data."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write to Parquet so that the planner has accurate size statistics."""
    return _write(rows, _new_spill_path(rows.sparkSession))


def spill_unless_scan(rows: DataFrame) -> DataFrame:
    """Spill `rows` to make repeated reads cheap, unless the plan is already a simple scan."""
    return rows if is_scan(rows) else spill(rows)


def is_scan(rows: DataFrame) -> bool:
    """Return whether the optimized plan has only scans, filters, projections, unions and broadcast joins."""

    def is_scan_subtree(node) -> bool:
        name, children = node.nodeName(), node.children()
        is_broadcast = name == "Join" and "broadcast" in node.hint().toString()
        return (is_broadcast or name in _SCAN_PLAN_NODES) and all(
            is_scan_subtree(children.apply(i)) for i in range(children.size())
        )

    return is_scan_subtree(rows._jdf.queryExecution().optimizedPlan())


@contextmanager
def passing_spills(spark: SparkSession) -> Iterator[None]:
    """Delete the tables spilled inside this context on exit. Nothing else is ever deleted."""
    spill_paths: list[str] = []
    token = _intermediate_spills.set(spill_paths)
    try:
        yield
    finally:
        _intermediate_spills.reset(token)
        for path in spill_paths:
            fs, hadoop_path = folders.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def spill_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Spill the result of `compute` and delete its intermediate spills."""
    path = _new_spill_path(spark)
    with passing_spills(spark):
        return _write(compute(), path)


def _new_spill_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "spill")
    if (spill_paths := _intermediate_spills.get()) is not None:
        spill_paths.append(path)
    return path


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
