"""Tables that streams keep up to date: right after every micro-batch, safe to repeat, written in part."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.jobs import positions
from rillet.streaming.parts import PART, PartedTable, keep_result
from tests.oracle import compare, duck
from tests.test_streaming import split_root

SCHEMA = "k string, n bigint"


def pairs(df):
    return sorted((r["k"], r["n"]) for r in df.collect())


def counted(df):
    return df.groupBy("k").agg(F.sum("n").alias("n"))


@pytest.fixture()
def counters(spark, scratch):
    """A stored count per key and the table that shows it, with tiny parts."""
    schema = spark.createDataFrame([], SCHEMA).schema
    return (PartedTable(spark, f"{scratch}/state", schema, ["k"], part_bytes=20_000),
            PartedTable(spark, f"{scratch}/table", schema, ["k"], f"counters_{os.path.basename(scratch).replace('-', '_')}"))


def test_only_parts_with_changed_keys_are_written(spark, counters):
    state, table = counters
    add = lambda rows, i: keep_result(spark.createDataFrame(rows, SCHEMA), i, state, table, counted, lambda df: df)
    add([(f"k{i}", 1) for i in range(20)], 0)
    add([("k3", 5)], 1)
    assert sorted({t for t, _ in table.state()["versions"].values()}) == [0, 1]
    assert sum(t == 1 for t, _ in table.state()["versions"].values()) == 1
    expected = sorted((f"k{i}", 6 if i == 3 else 1) for i in range(20))
    assert pairs(spark.table(table.name)) == pairs(table.read()) == expected


def test_a_repeated_micro_batch_adds_nothing(spark, counters):
    state, table = counters
    add = lambda rows, i: keep_result(spark.createDataFrame(rows, SCHEMA), i, state, table, counted, lambda df: df.where("n > 0"))
    add([("a", 1), (None, 2)], 0)
    add([("a", 1), ("b", 1)], 1)
    add([("a", 1), ("b", 1)], 1)
    assert pairs(spark.table(table.name).where("k is not null")) == [("a", 2), ("b", 1)]
    # A restarted job finds the same rows, and a part that becomes empty disappears.
    again = PartedTable(spark, table.path, table.schema, ["k"], table.name)
    keep_result(spark.createDataFrame([("a", -2), ("b", -1), (None, -2)], SCHEMA), 2, state, again, counted, lambda df: df.where("n > 0"))
    assert spark.table(table.name).count() == 0


def test_parts_are_split_when_they_grow(spark, counters):
    state, table = counters
    for i in range(3):
        rows = spark.range(i * 20_000, (i + 1) * 20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit(1).cast("long").alias("n"))
        keep_result(rows, i, state, table, counted, lambda df: df)
    assert state.state()["parts"] > 4
    assert state.read().count() == spark.table(table.name).select("k").distinct().count() == 60_000
    assert spark.table(table.name).select(PART).distinct().count() == table.state()["parts"]


def test_a_table_with_its_own_files_is_not_replaced(spark, scratch):
    name = f"own_{os.path.basename(scratch).replace('-', '_')}"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError):
        PartedTable(spark, f"{scratch}/t", spark.range(1).schema, ["id"], name)
    assert spark.table(name).count() == 3


def test_positions_follow_moved_and_cancelled_deals(spark, data_dir, scratch):
    work, table = f"{scratch}/work", f"positions_{os.path.basename(scratch).replace('-', '_')}"
    for files in (2, 4):
        root = split_root(data_dir, "odd", scratch, 4, upto=files, table="bus_messages")
        positions.live_account_positions(spark, root, work, 1, table)
        shown = spark.table(table).drop(PART)
        assert compare(shown, duck(root), positions.LIVE_ACCOUNT_POSITIONS_SQL) is None
    assert shown.count() > 0
