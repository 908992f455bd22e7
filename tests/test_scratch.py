from pathlib import Path
from types import SimpleNamespace

import pytest

from cardwarden.concurrency import run_concurrently
from cardwarden.scratch import passing_spills, get_shared_folder, spill


def test_spill_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in spill(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_failure_is_raised_only_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_context_exit_deletes_only_spills_created_inside_it(spark):
    persistent_df = spill(spark.range(3))
    with passing_spills(spark):
        (temporary_df,) = run_concurrently(spark, lambda: spill(persistent_df))
    assert persistent_df.count() == 3 and not any(
        Path.from_uri(path).exists() for path in temporary_df.inputFiles()
    )
