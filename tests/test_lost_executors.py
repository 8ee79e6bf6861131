"""Test that jobs return the same results when shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from nightledger.catalog import discover_queries
from nightledger.plain_sql import load_plain_sql
from tests.support import to_multiset, run_sql


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by unregistering all shuffle output during every third Spark job."""
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            if (
                target_jobs := {
                    job for job in status_tracker.getActiveJobsIds() if job % 3 == 0
                }
                - affected_jobs
            ):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)
                affected_jobs.update(target_jobs)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "name",
    ["fraud_report_build", "decline_streaks", "identity_rings", "card_history_merge"],
)
def test_queries_recover_from_lost_shuffle_output(hot_spark, messy_data, name):
    with losing_executors(hot_spark) as affected_jobs:
        actual = to_multiset(discover_queries()[name](hot_spark, messy_data))
    assert affected_jobs
    assert actual == to_multiset(run_sql(messy_data, load_plain_sql(name)))
