"""Shared fixtures for the Spark session and test tables."""

import pytest

from doorpin.plans.geocoding import build_index
from doorpin.session import build_session
from doorpin.sources.scratch import materialize
from doorpin.sources.tables import read_table
from tests.awkward_tables import write_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "doorpin-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    """Yield the Spark session with ``CLUSTER_LIKE_CONF`` applied."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir, seed=1)
    return str(tables_dir)


@pytest.fixture(scope="session")
def index(spark, awkward_dir):
    """Return the materialized lookup index for the edge-case gazetteer."""
    return materialize(build_index(read_table(spark, awkward_dir, "gazetteer")))
