import os

import pytest

from shelfsense.operators.joins import BROADCAST_LIMIT
from shelfsense.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC time zone to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def conf(spark):
    """Override Spark config for one test and restore the original values afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_tables(conf):
    """Disable broadcast joins and partition coalescing to exercise the large-table code paths."""
    conf(BROADCAST_LIMIT, "0")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
