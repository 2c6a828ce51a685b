import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from starcast.queries.catalog import discover_queries
from starcast.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # The recovery tests make the same stage fail far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starcast-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of the smallest dataset whose most popular business is a hub."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def queries():
    return discover_queries()


@pytest.fixture(scope="module")
def running(request, spark, data_dir, queries):
    """Run the queries for the module's selected tests concurrently, since a single query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["result"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), queries[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running):
    """Return the result of the query that the test is parametrized with, as an Arrow table."""
    return running[request.param].result()
