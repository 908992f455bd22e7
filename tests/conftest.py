import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from cardwarden.queries.catalog import JOBS
from cardwarden.session import start_session
from cardwarden.warehouse.store import Warehouse
from tests.odd_bank import write_edge_case_dataset

LOAD_TIME = datetime(2021, 3, 1, 6)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return start_session("local[*]", spark_conf)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), LOAD_TIME)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, since most tables are too large to broadcast at full scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the sample dataset and a small edge-case bank dataset."""
    edge_case_dir = tmp_path_factory.mktemp("odd_bank")
    write_edge_case_dataset(edge_case_dir)
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": str(edge_case_dir),
    }


def pytest_collection_modifyitems(items):
    """Run catalog job tests last so their jobs execute in the background during the other tests."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request, spark, data_dirs):
    """Submit the catalog jobs needed by the selected tests to a thread pool, and yield their futures."""
    session = spark.newSession()

    def run_job(job, data):
        return JOBS[job](session, data_dirs[data]).toArrow()

    job_tests = (
        item for item in request.session.items if "result" in item.fixturenames
    )
    job_params = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in job_tests
    )
    pool = ThreadPoolExecutor(3)
    yield {params: pool.submit(run_job, *params) for params in job_params}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, data):
    """Return the result of running the catalog `job` on `data` as an Arrow table."""
    return started_jobs[job, data].result()
