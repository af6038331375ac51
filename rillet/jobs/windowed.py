"""Windowed jobs over the deal history, clocked by ingest time.

Windows are aligned to the epoch and labelled by their exclusive end in epoch
milliseconds; a window of length ``L`` ending at ``E`` holds ``E - L <= t < E``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.columns import BATCH
from rillet.functions.time import DAY_MS, HOUR_MS
from rillet.jobs.common import day_of, history
from rillet.operators import windows
from rillet.operators.aggregates import first_rows
from rillet.operators.keys import key_by_column


def _totals():
    return {"n": windows.count(), "total": windows.money_total("amount")}


def reduce_by_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Row count and exact amount total per 6-hour window, sliding every 3 hours."""
    out = windows.window_aggregate(history(spark, root), 6 * HOUR_MS, 3 * HOUR_MS, [], _totals())
    return out.select(F.col(BATCH).alias("window_end_ms"), "n", "total")


REDUCE_BY_WINDOW_SUM_SQL = """
SELECT ((epoch_us(ingest_time) // 1000) // 10800000 + 1 + i) * 10800000 AS window_end_ms, count(*) AS n,
       CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DOUBLE) AS total
FROM trade_events, range(2) r(i) GROUP BY 1
"""


def reduce_by_key_and_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per account, count and exact total over one-day windows sliding every 6 hours."""
    df = key_by_column(history(spark, root), "account")
    out = windows.window_aggregate(df, DAY_MS, 6 * HOUR_MS, ["_key"], _totals())
    return out.select(F.col(BATCH).alias("window_end_ms"), F.col("_key").alias("account"),
                      "n", "total")


REDUCE_BY_KEY_AND_WINDOW_SUM_SQL = """
SELECT ((epoch_us(ingest_time) // 1000) // 21600000 + 1 + i) * 21600000 AS window_end_ms, account,
       count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DOUBLE) AS total
FROM trade_events, range(4) r(i) GROUP BY 1, 2
"""


def window_sliding_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every hour, the rows of the last two hours: one row per (window, row)."""
    out = windows.window_rows(history(spark, root), 2 * HOUR_MS, HOUR_MS)
    return out.select(F.col(BATCH).alias("window_end_ms"), "event_seq", "ingest_time")


WINDOW_SLIDING_ROWS_SQL = """
SELECT ((epoch_us(ingest_time) // 1000) // 3600000 + 1 + i) * 3600000 AS window_end_ms, event_seq, ingest_time
FROM trade_events, range(2) r(i)
"""


def window_fixed_rows(spark: SparkSession, root: str) -> DataFrame:
    """At every 30-minute batch, the rows of the last 3 hours (overlapping outputs)."""
    out = windows.window_fixed_rows(history(spark, root), 3 * HOUR_MS, 30 * 60_000)
    return out.select(F.col(BATCH).alias("window_end_ms"), "event_seq", "ingest_time")


WINDOW_FIXED_ROWS_SQL = """
SELECT ((epoch_us(ingest_time) // 1000) // 1800000 + 1 + i) * 1800000 AS window_end_ms, event_seq, ingest_time
FROM trade_events, range(6) r(i)
"""


def _counts_filled(spark, df, length_ms, slide_ms) -> DataFrame:
    counts = windows.window_aggregate(df, length_ms, slide_ms, [], {"n": windows.count()})
    filled = windows.fill_periods(spark, counts, BATCH, slide_ms, {"n": 0})
    return filled.select(F.col(BATCH).alias("window_end_ms"), "n")


def window_sliding_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per 6-hour window sliding every 4 hours (the slide does not divide the
    length), every window end between the first and last holding rows."""
    return _counts_filled(spark, history(spark, root), 6 * HOUR_MS, 4 * HOUR_MS)


WINDOW_SLIDING_COUNT_SQL = """
WITH c AS (
  SELECT ((epoch_us(ingest_time) // 1000) // 14400000 + 1 + i) * 14400000 AS window_end_ms, count(*) AS n
  FROM trade_events, range(2) r(i)
  WHERE ((epoch_us(ingest_time) // 1000) // 14400000 + 1 + i) * 14400000 - 21600000 <= (epoch_us(ingest_time) // 1000)
  GROUP BY 1),
r AS (
  SELECT unnest(range((SELECT min(window_end_ms) FROM c),
                      (SELECT max(window_end_ms) FROM c) + 14400000, 14400000)) AS window_end_ms)
SELECT r.window_end_ms, coalesce(c.n, 0) AS n FROM r LEFT JOIN c USING (window_end_ms)
"""


def window_fixed_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows over the last 3 hours at every 1-hour batch, empty windows with 0."""
    return _counts_filled(spark, history(spark, root), 3 * HOUR_MS, HOUR_MS)


WINDOW_FIXED_COUNT_SQL = """
WITH c AS (
  SELECT ((epoch_us(ingest_time) // 1000) // 3600000 + 1 + i) * 3600000 AS window_end_ms, count(*) AS n
  FROM trade_events, range(3) r(i) GROUP BY 1),
r AS (
  SELECT unnest(range((SELECT min(window_end_ms) FROM c),
                      (SELECT max(window_end_ms) FROM c) + 3600000, 3600000)) AS window_end_ms)
SELECT r.window_end_ms, coalesce(c.n, 0) AS n FROM r LEFT JOIN c USING (window_end_ms)
"""


def daily_account_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per tumbling UTC day, account and upper-cased currency: count and exact total."""
    df = (history(spark, root).where(F.col("account").isNotNull())
          .withColumn("day", day_of("ingest_time"))
          .withColumn("ccy_norm", F.upper("ccy")))
    out = windows.aggregate_partials(df, ["day", "account", "ccy_norm"], _totals())
    return windows.finish(out, ["day", "account", "ccy_norm"], _totals())


DAILY_ACCOUNT_CURRENCY_TOTALS_SQL = """
SELECT CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS day, account, upper(ccy) AS ccy_norm,
       count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DOUBLE) AS total
FROM trade_events WHERE account IS NOT NULL GROUP BY 1, 2, 3
"""


def window_top_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per tumbling UTC day, the five accounts with most rows (ties by account text)."""
    df = windows.assign_batches(history(spark, root).where(F.col("account").isNotNull()), DAY_MS)
    counts = df.groupBy(BATCH, "account").agg(F.count(F.lit(1)).alias("n"))
    top = first_rows(counts, [BATCH], [F.col("n").desc(), F.col("account").asc()], 5, pos="rank")
    return top.select(F.col(BATCH).alias("window_end_ms"), F.col("rank").cast("int").alias("rank"),
                      "account", "n")


WINDOW_TOP_ACCOUNTS_DAILY_SQL = """
SELECT * FROM (
  SELECT window_end_ms, CAST(row_number() OVER (PARTITION BY window_end_ms
                                                ORDER BY n DESC, account) AS INTEGER) AS rank,
         account, n
  FROM (SELECT ((epoch_us(ingest_time) // 1000) // 86400000 + 1) * 86400000 AS window_end_ms, account,
               count(*) AS n
        FROM trade_events WHERE account IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""
