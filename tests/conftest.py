"""Shared fixtures. Sample tables are read from the directory set in TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from nightledger.operators.skew import MAX_GROUP_ROWS, MAX_WINDOW_ROWS
from nightledger.session import build_session
from nightledger.storage.warehouse import Warehouse
from tests.messy_bank import write_messy_bank


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Some tests lose shuffle output far more often than a cluster would.
            "spark.stage.maxConsecutiveAttempts": "20",
            # This zone has a DST transition within the sample dates, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def hot_spark(spark):
    """Return a session that treats most keys as hot and does not coalesce shuffle partitions."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "2")
    session.conf.set(MAX_WINDOW_ROWS, "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_spark(request, spark, hot_spark):
    return spark if request.param == "ordinary keys" else hot_spark


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return write_messy_bank(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
