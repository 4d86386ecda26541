import time

import pytest

from txnmart import configure
from txnmart.session import run_in_parallel


def test_configure_sets_utc_and_preserves_cluster_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_parallel_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext

    def run_in_job_group():
        sc.setJobGroup("nightly", "so that cancelling the group reaches them")
        return run_in_parallel(
            spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
        )

    assert run_in_parallel(spark, [run_in_job_group]) == [["nightly", "nightly"]]


def test_error_is_raised_only_after_all_actions_complete(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1 / 0, slow_action])
    assert completed == ["slow"]
