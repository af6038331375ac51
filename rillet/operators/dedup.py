"""Deduplication: against a key store, by idle timeout, and of exact copies.

Store lookups are anti-joins.  Rows whose key is null can never match a stored
key, so they bypass the join instead of piling into one shuffle partition.

Idle-timeout dedup keeps a key's row when it is the key's first or arrives more
than the timeout after the key's previous row; every row renews the timer.  It
only needs each row's predecessor, which is found without gathering a key's rows
into one task: rows are split into (key, time bucket) groups (five minutes by
default), and every group receives one *carry* row holding the last clock of the key's previous non-empty
bucket (found on the small per-bucket aggregate).  A hot key is thus spread over
as many tasks as it has buckets.

Rows stored by the hour stay where they are: only keys and clocks are shuffled, to the
part that holds the hour in which they are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.columns import HOUR, KEY, SEQ, TS
from rillet.functions.numeric import as_money
from rillet.functions.time import HOUR_MS, epoch_us

DEFAULT_BUCKET_S = 300


# --------------------------------------------------------------------------------
# Key stores
# --------------------------------------------------------------------------------

def store_keys(store: DataFrame, column: str = "row_key", out: str = KEY,
               distinct: bool = True) -> DataFrame:
    """Non-null keys of a key store, each once unless ``distinct`` is off (an
    anti-join only tests existence, so it needs no de-duplicating shuffle)."""
    keys = store.select(F.col(column).alias(out)).where(F.col(out).isNotNull())
    return keys.distinct() if distinct else keys


def pending_keys(unresolved: DataFrame, column: str = "row_key", event: str = "event",
                 out: str = KEY) -> DataFrame:
    """Keys of a pending table whose event cell is non-null (an empty cell counts)."""
    return store_keys(unresolved.where(F.col(event).isNotNull()), column, out)


def anti_join_keys(df: DataFrame, keys: DataFrame, key: str = KEY,
                   keys_column: str | None = None) -> DataFrame:
    """Drop rows whose ``key`` equals a key in ``keys`` exactly; null keys stay.

    A null key can match nothing, but joined as is every null would land in one
    shuffle partition.  Null keys are therefore joined on a salt derived from the
    row (a text no stored key has), and the join also requires a non-null key, so
    they spread over partitions and are kept.  Spark picks the join strategy from
    the sizes it measures at run time (adaptive execution broadcasts a small store
    and splits skewed partitions of a large one).
    """
    kc = keys_column or key
    right = keys.select(F.col(kc).alias("_store_key")).where(F.col("_store_key").isNotNull())
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))
    left = df.withColumn("_join_key", F.coalesce(F.col(key).cast("string"), salt))
    kept = left.join(right, (left["_join_key"] == right["_store_key"]) & left[key].isNotNull(),
                     "left_anti")
    return kept.drop("_join_key")


def dedup_against_store(df: DataFrame, store: DataFrame, key: str = KEY,
                        store_column: str = "row_key", hour_parts: int | None = None) -> DataFrame:
    """Drop rows whose business key is already in the store; the store is only read,
    and several rows with the same new key all survive.

    ``hour_parts`` is the number of parts in which the rows are stored by the hour, if they are."""
    keys = store_keys(store, store_column, "_k", distinct=False)
    if not hour_parts or HOUR not in df.columns:
        return anti_join_keys(df, keys, key, "_k")
    rows = df.withColumn("_k", F.col(key).cast("string"))
    asked = rows.select(HOUR, "_k").where(F.col("_k").isNotNull()).distinct()
    known = asked.join(keys, "_k", "left_semi").withColumn("_known", F.lit(True))
    marked = _beside(rows.withColumn("_known", F.lit(False)), known, hour_parts).withColumn(
        "_drop", F.max("_known").over(Window.partitionBy(HOUR, "_k")))
    return marked.where(~F.col("_drop")).select(*df.columns)


def _beside(rows: DataFrame, marks: DataFrame, hour_parts: int) -> DataFrame:
    """Rows stored by the hour, and marks sent to the part that holds their hour."""
    return rows.unionByName(marks.repartition(hour_parts, HOUR), allowMissingColumns=True)


def dedup_against_pending(df: DataFrame, store: DataFrame, unresolved: DataFrame,
                          key: str = KEY, store_column: str = "row_key",
                          event: str = "event") -> DataFrame:
    """Also drop keys with a pending (non-null) event in the unresolved table."""
    keys = store_keys(store, store_column, "_k", distinct=False).unionByName(
        store_keys(unresolved.where(F.col(event).isNotNull()), store_column, "_k", distinct=False))
    return anti_join_keys(df, keys, key, "_k")


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Keep each distinct row once (nulls equal; arrays and structs by element)."""
    return df.dropDuplicates()


# --------------------------------------------------------------------------------
# Idle timeout
# --------------------------------------------------------------------------------

def _with_previous_clock(df: DataFrame, keys: list[str], clock: str, seq: str,
                         bucket_s: int, extra_order: list[Column] = ()) -> DataFrame:
    """Add ``_prev_us``: the clock (epoch microseconds) of the previous row of the
    same key in ``(clock, seq)`` order, or null for the key's first row."""
    bucket_us = int(bucket_s) * 1_000_000
    rows = (df.withColumn("_t", epoch_us(clock))
              .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))
              .withColumn("_carry", F.lit(False)))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max("_t").alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carries = (per_bucket.withColumn("_prev_last", F.lag("_last").over(wb))
                         .where(F.col("_prev_last").isNotNull())
                         .select(*keys, "_b", F.col("_prev_last").alias("_t"),
                                 F.lit(True).alias("_carry")))
    merged = rows.unionByName(carries, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_b").orderBy(
        F.col("_t").asc(), F.col("_carry").desc(), F.col(seq).asc(), *extra_order)
    return merged.withColumn("_prev_us", F.lag("_t").over(w))


def _with_previous_in_hours(df: DataFrame, keys: list[str], timeout_us: int, clock: str, seq: str,
                            hour_parts: int) -> DataFrame:
    """As :func:`_with_previous_clock`, for rows stored by the hour and a timeout of an hour at most.

    A previous row beyond the timeout changes nothing, so an hour needs from the one before only
    the keys' last clocks within the timeout of its end.
    """
    rows = df.withColumn("_t", epoch_us(clock)).withColumn("_carry", F.lit(False))
    next_hour = F.col(HOUR) + F.lit(HOUR_MS)
    carries = (rows.where(F.col("_t") >= next_hour * 1000 - timeout_us).groupBy(HOUR, *keys).agg(F.max("_t").alias("_t"))
                   .withColumn(HOUR, next_hour).withColumn("_carry", F.lit(True)))
    w = Window.partitionBy(HOUR, *keys).orderBy(F.col("_t").asc(), F.col("_carry").desc(), F.col(seq).asc())
    return _beside(rows, carries, hour_parts).withColumn("_prev_us", F.lag("_t").over(w))


def idle_dedup(df: DataFrame, keys: list[str], timeout_s: float, clock: str = TS,
               seq: str = SEQ, bucket_s: int = DEFAULT_BUCKET_S, hour_parts: int | None = None) -> DataFrame:
    """Keep the first row of each burst per key: a row is kept when it is the key's
    first or its clock is more than ``timeout_s`` after the previous row of the key
    (exactly the timeout is a duplicate).  Every row renews the timer; an exact
    copy has gap zero and is never kept.  Null keys form one key.

    ``hour_parts`` is the number of parts in which the rows are stored by the hour of ``clock``, if they are."""
    timeout_us = int(round(timeout_s * 1_000_000))
    marked = (_with_previous_in_hours(df, keys, timeout_us, clock, seq, hour_parts)
              if hour_parts and HOUR in df.columns and timeout_us <= HOUR_MS * 1000
              else _with_previous_clock(df, keys, clock, seq, bucket_s))
    kept = marked.where(~F.col("_carry") & (F.col("_prev_us").isNull()
                                            | (F.col("_t") - F.col("_prev_us") > timeout_us)))
    return kept.select(*df.columns)


def gap_sessions(df: DataFrame, keys: list[str], gap_s: float, amount: str,
                 clock: str = TS, seq: str = SEQ, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Sessions per key: bursts of rows split by more than ``gap_s`` of quiet.

    One row per session with ``session_start`` and ``session_end`` (clock of its
    first and last row), ``n`` rows and ``total`` (exact sum of ``amount``).
    Rows are reduced per (key, bucket, local session) before the sessions that
    span buckets are stitched together on the small partial table.
    """
    gap_us = int(round(gap_s * 1_000_000))
    marked = _with_previous_clock(df, keys, clock, seq, bucket_s)
    is_start = ~F.col("_carry") & (F.col("_prev_us").isNull()
                                   | (F.col("_t") - F.col("_prev_us") > gap_us))
    w = (Window.partitionBy(*keys, "_b")
               .orderBy(F.col("_t").asc(), F.col("_carry").desc(), F.col(seq).asc())
               .rowsBetween(Window.unboundedPreceding, 0))
    local = (marked.withColumn("_start", F.when(is_start, F.col("_t")))
                   .withColumn("_local", F.max("_start").over(w))
                   .where(~F.col("_carry")))
    partials = local.groupBy(*keys, "_b", "_local").agg(
        F.count(F.lit(1)).alias("n"), F.sum(as_money(amount)).alias("_total"),
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    wp = (Window.partitionBy(*keys).orderBy(F.col("_b"), F.col("_local").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, 0))
    stitched = partials.withColumn("_session", F.last("_local", ignorenulls=True).over(wp))
    sessions = stitched.groupBy(*keys, "_session").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.sum("n").alias("n"), F.sum("_total").alias("_total"))
    return sessions.select(
        *keys, F.timestamp_micros("_lo").alias("session_start"),
        F.timestamp_micros("_hi").alias("session_end"), F.col("n").cast("bigint").alias("n"),
        F.col("_total").cast("double").alias("total"))
