import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from depotwatch.operators.skew import GROUP_ROWS_SETTING
from depotwatch.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, where the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="class")
def side_by_side(request):
    """Yield a helper that runs a function concurrently on the parameters of each selected test in the class.

    A single small job would leave most cores idle. The helper returns futures keyed by test name.
    """
    tests = [test for test in request.session.items if test.cls is request.cls]
    pool = ThreadPoolExecutor(5)
    yield lambda function: {
        test.name: pool.submit(function, **test.callspec.params) for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def split_groups(spark):
    """Lower the skew threshold so that all but the smallest groups are split across tasks."""
    spark.conf.set(GROUP_ROWS_SETTING, "3")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(params=["whole", "split"])
def either_grouping(request):
    if request.param == "split":
        request.getfixturevalue("split_groups")


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
