"""Small hand-built inputs with nulls, ties, empty batches and colliding keys."""

import datetime as dt

from pyspark.sql import functions as F

# Rows made up for the tests: seq, t (epoch seconds), uid, kind, amount, note.
# Batches last 10 s; the one ending at 30 s is empty.
FLAT_ROWS = [
    (1, 1, "a", "click", 5, "alpha"),
    (2, 2, "b", "view", 20, ""),
    (3, 8, "a", "click", 5, "alpha"),
    (4, 9, "b", "click", 8, "delta"),
    (5, 10, "c", "view", None, "beta"),
    (6, 16, "a", "purchase", 30, None),
    (7, 31, "a", "click", 7, "alps"),
    (8, 39, "b", "purchase", 20, "gamma"),
]
FLAT_DDL = "seq bigint, t bigint, uid string, kind string, amount bigint, note string"


def flat(spark):
    """The flat rows with ``_seq`` and ``_ts`` (seconds since the epoch, UTC)."""
    df = spark.createDataFrame(FLAT_ROWS, FLAT_DDL)
    return (df.withColumn("_seq", F.col("seq")).withColumn("_ts", F.timestamp_seconds("t"))
              .drop("seq", "t"))


def seqs(df):
    return sorted(r["_seq"] for r in df.select("_seq").collect())


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
