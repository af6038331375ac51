"""Idle-timeout deduplication on a stream.

A key's row is kept when it is the key's first or comes more than the timeout after
the key's previous row; every row renews the timer, kept or not.  So the kept rows
are the first rows of the key's bursts.

A burst is stored as its first row with the clock of its last row.  Bursts that turn out
to touch are merged into one, which makes the result independent of how rows are cut
into micro-batches and of the order in which they arrive: a late row may start, extend or
join bursts.  So the table holds the kept rows and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rillet.functions.time import epoch_us
from rillet.operators.partitioning import persisted
from rillet.streaming.parts import PartedTable
from rillet.streaming.sinks import run_available

LAST = "_last_us"
# Bursts are found per key and stretch of this length, so a hot key is spread over tasks.
STRETCH_US = 6 * 3600 * 1_000_000


def burst_schema(schema: StructType) -> StructType:
    """Columns of the table that bursts are written to."""
    return StructType([*schema.fields]).add(LAST, LongType())


def burst_starts(rows: DataFrame, key: str, timeout_us: int, clock: str, seq: str) -> DataFrame:
    """The first row of every burst, with the clock of the burst's last row."""
    t = F.col("_t")
    stretch = Window.partitionBy(key, "_stretch")
    order = stretch.orderBy("_t", seq)
    after = F.lead("_t").over(order)
    # Walking back from a burst's last row, the nearest end at or after each row is its burst's.
    ends = F.when(after.isNull() | (after - t > timeout_us), t)
    before = F.lag("_t").over(order)
    return (rows.withColumn("_t", epoch_us(clock)).withColumn("_stretch", F.floor(t / STRETCH_US))
            .withColumn("_end", ends).withColumn("_start", before.isNull() | (t - before > timeout_us))
            .withColumn(LAST, F.first("_end", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
            .where("_start").select(*rows.columns, LAST))


def merge_bursts(bursts: DataFrame, key: str, timeout_us: int, clock: str, seq: str) -> DataFrame:
    """The bursts that remain when touching ones are joined."""
    order = Window.partitionBy(key).orderBy("_t", seq)
    kept = (bursts.withColumn("_t", epoch_us(clock))
            .withColumn("_reach", F.max(LAST).over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_final", F.max(LAST).over(Window.partitionBy(key)))
            .where(F.col("_reach").isNull() | (F.col("_t") - F.col("_reach") > timeout_us)))
    # What the rows before the next burst reach is where this burst ends.
    return kept.withColumn(LAST, F.coalesce(F.lead("_reach").over(order), "_final")).select(bursts.columns)


def idle_dedup_stream(stream: DataFrame, table: PartedTable, checkpoint: str, key: str, timeout_s: float,
                      clock: str, seq: str) -> DataFrame:
    """Runs the dedup of ``stream`` by ``key`` until caught up and returns all kept rows.

    ``table`` has the ``burst_schema`` of the stream and is parted by ``key``.  Null keys share one
    key, and an exact copy of a row is never kept beside it.
    """
    timeout_us = int(round(timeout_s * 1_000_000))
    run_available(stream.writeStream.foreachBatch(lambda batch, i: table.merge(
        burst_starts(batch, key, timeout_us, clock, seq), i, lambda rows: merge_bursts(rows, key, timeout_us, clock, seq))), checkpoint)
    return table.read().drop(LAST)


# State with timers needs this store, whatever the session uses otherwise.
STATE_SETTINGS = {"spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def session_stream(stream: DataFrame, table: PartedTable, checkpoint: str, key: str, timeout_s: float, late_s: float,
                   arrival: str, clock: str, seq: str, end: str) -> DataFrame:
    """Runs the dedup of ``stream`` by business time until caught up.  Returns the first row of every
    burst, with the time of its last row in the column ``end``.

    Rows come ``late_s`` after their ``clock`` at most, by their time of ``arrival``.  Only bursts that such
    a row can still reach are held beside the checkpoint and read by every micro-batch; the others go to
    ``table`` (``burst_schema``, parted by ``key``).  Should rows arrive in another order than that of
    ``arrival``, bursts of the table are merged, so the result is the same.
    """
    timeout_us, late_us = (int(round(s * 1_000_000)) for s in (timeout_s, late_s))
    merge = lambda bursts: merge_bursts(bursts, key, timeout_us, clock, seq)
    held = _held(table, checkpoint)

    def each_batch(batch: DataFrame, i: int) -> None:
        passed = batch.agg(F.max(epoch_us(arrival))).first()[0]
        if passed is None:
            return
        closed = F.col(LAST) + timeout_us + late_us < passed
        with persisted(merge(held.read(before=i).unionByName(burst_starts(batch, key, timeout_us, clock, seq)))) as bursts:
            table.merge(bursts.where(closed), i, merge)
            held.replace(bursts.where(~closed), 1, [0], i)

    run_available(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return (merge(table.read().unionByName(held.read()))
            .withColumn(end, F.timestamp_micros(LAST)).drop(LAST))


def _held(table: PartedTable, checkpoint: str) -> PartedTable:
    return PartedTable(table.spark, f"{checkpoint}-open", table.schema, [])


def open_sessions(table: PartedTable, checkpoint: str) -> DataFrame:
    """The bursts that a stream of sessions still holds as state."""
    return _held(table, checkpoint).read()
