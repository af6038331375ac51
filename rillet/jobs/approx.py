"""Approximate analytics over the deal history (mergeable sketches, no exact distinct)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.jobs.common import day_of, history
from rillet.operators import sketches


def approx_distinct_deals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct deal ids per UTC day of arrival (HLL sketch, exact while small)."""
    df = history(spark, root).withColumn("day", day_of("ingest_time"))
    return sketches.approx_distinct(df, ["day"], "deal_id", out="deals")


def approx_amount_quantiles_by_ccy(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per upper-cased currency."""
    df = history(spark, root).withColumn("ccy_norm", F.upper("ccy"))
    return sketches.approx_quantiles(df, ["ccy_norm"], "amount",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_heavy_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day the accounts carrying at least 1% of the day's keyed rows."""
    df = history(spark, root).withColumn("day", day_of("ingest_time"))
    hh = sketches.heavy_hitters(df, ["day"], "account", 0.01)
    return hh.select("day", "account", "n_est", "n_day")


APPROX_HEAVY_ACCOUNTS_DAILY_SQL = """
SELECT * FROM (
  SELECT CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS day, account, count(*) AS n_est,
         sum(count(*)) OVER (PARTITION BY CAST(ingest_time AT TIME ZONE 'UTC' AS DATE)) AS n_day
  FROM trade_events WHERE account IS NOT NULL GROUP BY 1, 2)
WHERE n_est >= 0.01 * n_day
"""
