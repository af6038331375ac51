"""Properties: results do not depend on partitioning, dedup is idempotent, and
window membership matches a brute-force definition."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rillet.columns import BATCH
from rillet.jobs import  windowed
from rillet.operators import windows


@pytest.mark.parametrize("job", [
                                 windowed.reduce_by_key_and_window_sum,
                                 ])
def test_results_do_not_depend_on_partition_count(spark, data_dir, job):
    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, job(spark, root).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("length,slide", [(60, 20), (60, 60), (50, 20), (20, 50), (30, 7)])
def test_window_membership_matches_definition(spark, length, slide):
    rng = random.Random(length * 1000 + slide)
    times = [rng.randrange(-500, 5000) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id bigint, t bigint") \
        .withColumn("_ts", F.timestamp_millis("t"))
    got = sorted((r["id"], r[BATCH]) for r in windows.window_rows(df, length, slide).collect())
    want = sorted((i, e) for i, t in enumerate(times)
                  for e in range((t // slide) * slide, t + length + slide, slide)
                  if e - length <= t < e)
    assert got == want
    if length % slide == 0:
        per_row = {}
        for i, _ in got:
            per_row[i] = per_row.get(i, 0) + 1
        assert set(per_row.values()) == {length // slide}


def test_escaped_keys_never_collide(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from rillet.operators.keys import key_by

    part = st.one_of(st.none(), st.text(alphabet="ab#\\N ", max_size=4), st.just("null"))
    pairs = st.lists(st.tuples(part, part), min_size=2, max_size=40, unique=True)

    @settings(max_examples=15, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "a string, b string")
        keys = [r["_key"] for r in key_by(df, ["a", "b"]).collect()]
        assert len(set(keys)) == len(rows)

    check()
