"""Streams agree with tables, across triggers, replays and restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rillet.streaming.idle import burst_schema, idle_dedup_stream, open_sessions, session_stream
from rillet.streaming.parts import PartedTable
from rillet.streaming.supervise import supervise


def split_root(data_dir: str, tables: str, scratch: str, parts: int,
               upto: int | None = None, table: str = "trade_events") -> str:
    """A table folder whose ``table`` is a folder of ``parts`` files in stored
    order (only the first ``upto`` written), each one trigger of a file stream."""
    src = os.path.join(data_dir, tables)
    root = os.path.join(scratch, "tables")
    hist = os.path.join(root, f"{table}.parquet")
    os.makedirs(hist, exist_ok=True)
    for name in ("known_keys", "unresolved"):
        link = os.path.join(root, f"{name}.parquet")
        if not os.path.exists(link):
            os.symlink(os.path.join(src, f"{name}.parquet"), link)
    table = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = -(-table.num_rows // parts)
    base = time.time() - 1000
    for i in range(parts if upto is None else upto):
        path = os.path.join(hist, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (base + i, base + i))
    return root


def _write_trigger_files(folder, files, start=0):
    import pyarrow as pa
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(files[start:], start):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        table = pa.table({"id": [r[0] for r in rows], "k": [r[1] for r in rows],
                          "t": [r[2] for r in rows]})
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


# (id, key, epoch seconds); each inner list is one trigger.  Key 'a' never goes
# quiet for more than 10 s, so it emits once; 'b' returns after 40 s.
IDLE_FILES = [[(1, "a", 100), (2, "a", 100), (3, "b", 100)], [(4, "a", 108)], [(5, "a", 116)],
              [(6, "a", 124)], [(7, "a", 132)], [(8, "a", 140), (9, "b", 140)]]


# The second file closes the gap between the two rows of the first; the third starts earlier.
LATE_FILES = [[(3, "a", 100), (5, "a", 116), (6, None, 500)], [(4, "a", 108)], [(2, "a", 95), (1, "a", 50), (7, None, 505)]]


@pytest.mark.parametrize("files,kept", [(IDLE_FILES, [1, 3, 9]), (LATE_FILES, [1, 2, 6])], ids=["in order", "late rows"])
def test_idle_dedup_stream_small_case_with_restart(spark, scratch, files, kept):
    from rillet.sources.tables import stream_files

    folder = os.path.join(scratch, "in")
    schema = "id bigint, k string, t bigint"

    def run():
        src = stream_files(spark, folder, schema, max_files_per_trigger=1) \
            .withColumn("ts", F.timestamp_seconds("t"))
        table = PartedTable(spark, os.path.join(scratch, "out"), burst_schema(src.schema), ["k"])
        return idle_dedup_stream(src, table, os.path.join(scratch, "ck"), "k", 10, clock="ts", seq="id")

    _write_trigger_files(folder, files[:2])
    run()
    _write_trigger_files(folder, files, start=2)
    # The restart runs with other shuffle settings.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert sorted(r["id"] for r in run().collect()) == kept
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_flow_that_cannot_start_is_called_back():
    calls = []

    def broken():
        raise ValueError("no such source")

    done = supervise({"broken": broken}, lambda name, cause: calls.append((name, str(cause))))
    assert done["broken"].result() is False and calls == [("broken", "no such source")]


def test_closed_sessions_leave_the_state(spark, scratch):
    schema = "deal string, at long, seq long"
    stream = lambda: (spark.readStream.schema(schema).parquet(f"{scratch}/rows")
                      .withColumn("arrival", F.timestamp_seconds("at")).withColumn("time", F.timestamp_seconds("at")))
    columns = spark.createDataFrame([], schema).withColumn("arrival", F.timestamp_seconds("at")).withColumn("time", F.timestamp_seconds("at"))
    table = PartedTable(spark, f"{scratch}/sessions", burst_schema(columns.schema), ["deal"])

    def arrive(*rows):
        """Runs the stream over new rows; returns the sessions, and how many are stored and held."""
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        found = session_stream(stream(), table, f"{scratch}/checkpoint", "deal", 10, 100, "arrival", "time", "seq", "end")
        seen = sorted((r["deal"] or "", r["at"], r["end"].timestamp()) for r in found.withColumn("end", F.col("end")).collect())
        return [(d, a, int(e) - int(seen[0][2]) + seen[0][1]) for d, a, e in seen], table.read().count(), open_sessions(table, f"{scratch}/checkpoint").count()

    assert arrive(("a", 1000, 1), (None, 1000, 2)) == ([("", 1000, 1000), ("a", 1000, 1000)], 0, 2)
    # Within the timeout the session goes on; a row far behind the others is a session of its own.
    assert arrive(("a", 1010, 3), ("b", 1050, 4)) == ([("", 1000, 1000), ("a", 1000, 1010), ("b", 1050, 1050)], 0, 3)
    # Arrivals have passed what could reach the first sessions.
    assert arrive(("c", 1130, 5)) == ([("", 1000, 1000), ("a", 1000, 1010), ("b", 1050, 1050), ("c", 1130, 1130)], 2, 2)
    # A row out of order joins a closed session all the same.
    assert arrive(("a", 1020, 6), ("d", 2000, 7))[0] == [
        ("", 1000, 1000), ("a", 1000, 1020), ("b", 1050, 1050), ("c", 1130, 1130), ("d", 2000, 2000)]
    assert open_sessions(table, f"{scratch}/checkpoint").count() == 1


def test_sessions_need_no_state_per_key(spark, scratch):
    rows = spark.range(2000).selectExpr("concat('d', id % 500) AS deal", "timestamp_seconds(id div 500 * 1000) AS at", "id AS seq")
    rows.write.parquet(f"{scratch}/rows")
    table = PartedTable(spark, f"{scratch}/sessions", burst_schema(rows.schema), ["deal"])
    found = session_stream(spark.readStream.schema(rows.schema).parquet(f"{scratch}/rows"), table, f"{scratch}/checkpoint",
                           "deal", 10, 100, "at", "at", "seq", "end")
    assert found.count() == 2000 and not os.path.exists(f"{scratch}/checkpoint/state")
