"""Replay-safe sink tables: a replayed micro-batch replaces only its own rows."""

import os

from pyspark.sql import functions as F
from rillet.streaming.sinks import ReplaySafeTable


def test_replayed_batch_replaces_only_its_rows(spark, scratch):
    rows = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "id bigint, hour bigint")
    table = ReplaySafeTable(spark, "sink_replay_test", os.path.join(scratch, "t"), rows.schema,
                            partition_by=["hour"])
    table.write(rows, 0)
    table.write(rows.where("id < 3"), 1)
    # Batch 0 is replayed (same rows), then batch 1 is replayed after a change.
    table.write(rows, 0)
    table.write(rows.where("id = 1"), 1)
    got = sorted((r["id"], r["hour"], r["_trigger"]) for r in table.read().collect())
    assert got == [(1, 10, 0), (1, 10, 1), (2, 10, 0), (3, 20, 0)]


def test_restarted_table_attaches_to_written_files(spark, scratch):
    path = os.path.join(scratch, "t2")
    rows = spark.createDataFrame([(1,), (2,)], "id bigint")
    ReplaySafeTable(spark, "sink_first_run", path, rows.schema).write(rows, 0)
    again = ReplaySafeTable(spark, "sink_second_run", path, rows.schema)
    again.write(rows.withColumn("id", F.col("id") + 10), 1)
    assert sorted(r["id"] for r in again.read().collect()) == [1, 2, 11, 12]
