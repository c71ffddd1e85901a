import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import samples
from tests.random_tables import generate_tables
from tiffin.operators.broadcasting import BROADCAST_BYTES
from tiffin.operators.skew import HOT_KEY_ROWS
from tiffin.session import build_session

# Force small datasets through the large-scale code paths: disable broadcasts and lower the hot-key threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tiffin-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny stages, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root):
    """Dataset of 10,000 generated orders, plus a dirty feed of 15,000 more."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Dataset of a few dozen handwritten rows, nearly all of them edge cases."""
    return samples.write_warehouse_export(
        tmp_path_factory.mktemp("awkward"), samples.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Dataset of a few hundred random rows with key collisions, unusual labels, and extreme numbers and timestamps."""
    return samples.write_warehouse_export(
        tmp_path_factory.mktemp("hostile"), generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return samples.write_warehouse_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["generated", "awkward", "empty", "hostile"])
def sample(request):
    """Like ``folder``, plus the ``hostile`` dataset, which ``results`` queries with ``LARGE_SCALE_CONF``."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark):
    """Futures for the result of each ``query`` on each ``sample`` in a module's selected tests.

    Queries on small datasets mostly wait on Spark, so they run concurrently, each in its own session.
    """

    def run_query(query, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return query(session, data_dir).toArrow()

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if test.module is request.module and "results" in test.fixturenames:
                query, name = (
                    test.callspec.params["query"],
                    test.callspec.params["sample"],
                )
                data_dir = request.getfixturevalue(name)
                futures[query, data_dir] = pool.submit(
                    run_query,
                    query,
                    data_dir,
                    LARGE_SCALE_CONF if name == "hostile" else {},
                )
        yield futures
        pool.shutdown(cancel_futures=True)
