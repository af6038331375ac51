"""Physical plans: filters reach the scan, built-in jobs stay in the JVM, hot
groups are limited or pre-aggregated before shuffles, and scans read only the
columns a job needs."""

import os

import pytest

from rillet.jobs import  rows, windowed


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_filter_chain_is_pushed_into_the_scan(spark, root):
    p = plan(rows.filter_chain_left_to_right(spark, root))
    assert ("PushedFilters: [IsNotNull(amount), Or(EqualTo(kind,settled),StringStartsWith(note,al)), "
            "GreaterThan(amount,50000.0)]") in p


def test_window_totals_pre_aggregate_before_copying_into_windows(spark, root):
    p = plan(windowed.reduce_by_key_and_window_sum(spark, root))
    generate = p.index("Generate explode")
    assert "partial_sum(cast(amount" in p[generate:]
    assert "ReadSchema: struct<ingest_time:timestamp,account:string,amount:double>" in p


@pytest.mark.parametrize("job", [
                                 
                                 windowed.window_sliding_count, rows.key_by_account_city])
def test_built_in_jobs_run_without_python(spark, root, job):
    p = plan(job(spark, root))
    assert "Python" not in p and "Pandas" not in p
