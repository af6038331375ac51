"""Ordered groups that are longer than a partition give the same results as short ones."""

import pytest

from rillet.jobs import lifecycle
from tests.oracle import compare, duck


@pytest.mark.parametrize("partitions", [1, 7])
def test_a_deal_longer_than_a_partition(spark, scratch, partitions):
    # One deal with 200 rows made up for the test, beside small ones.
    rows = [(i, i // 3, "long" if i % 8 else f"d{i % 5}", [None, "a", "a", "", "b"][i % 5], [" New", "new", "Done ", "done", None, ""][i // 4 % 6],
             None if i % 3 else float(i // 20)) for i in range(230)] + [(500, 1, None, "a", "new", 1.0)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "event_seq bigint, t bigint, deal_id string, account string, kind string, amount double")
    (df.selectExpr("event_seq", "timestamp_seconds(t) as event_time", "timestamp_seconds(t) as ingest_time", "deal_id", "account", "kind", "amount",
                   "cast(null as string) as ccy", "if(event_seq % 50 = 0, 'x', null) as note",
                   "cast(null as struct<name: string, geo: struct<city: string, country: string>>) as party", "cast(null as array<string>) as tags")
     .coalesce(1).write.parquet(f"{scratch}/made"))
    import glob
    import os
    os.rename(glob.glob(f"{scratch}/made/*.parquet")[0], f"{scratch}/trade_events.parquet")
    con = duck(scratch)
    assert compare(lifecycle.deal_version_history(spark, scratch, partitions), con, lifecycle.DEAL_VERSION_HISTORY_SQL) is None
    assert compare(lifecycle.deal_transition_times(spark, scratch, partitions), con, lifecycle.DEAL_TRANSITION_TIMES_SQL) is None
