"""Spark session and sample data fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from nightledger.llm.repeats import FAN_OUT_CONFIG_KEY


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces large-corpus plans: multi-stage shuffles and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(FAN_OUT_CONFIG_KEY, "3")
    session.conf.set("spark.sql.shuffle.partitions", "11")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def sample_texts(medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
