from __future__ import annotations

import os

import pytest

from tests import sample_tables
from waybill.queries.dataset import create_exchange, create_warehouse
from waybill.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: its overhead outweighs the gain on small test data.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return sample_tables.write(
        tmp_path_factory.mktemp("awkward"), sample_tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return sample_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(small_tables, awkward_tables, empty_tables):
    return [small_tables, awkward_tables, empty_tables]


@pytest.fixture
def exchange(spark):
    return create_exchange(spark)


@pytest.fixture
def warehouse(spark):
    return create_warehouse(spark)
