import pytest

from tests import support
from tests.odd_tables import generate_edge_case_tables
from tillstar import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow two attempts per task so that tests can inject a failure into the first.
        "local[*,2]",
        {
            # The JVM's optimising JIT compiler is not worth its overhead for many short queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop_dir():
    return support.get_shared_data_dir("sf0.01")


@pytest.fixture
def like_a_cluster(spark):
    with support.settings(spark, support.CLUSTER_LIKE_CONF):
        yield
