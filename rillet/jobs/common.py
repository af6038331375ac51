"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from rillet.functions.time import utc_day
from rillet.sources.tables import (KNOWN_KEYS_DDL, UNRESOLVED_DDL, history_source,
                                   read_table, table_path)

HISTORY_COLUMNS = ["event_seq", "event_time", "ingest_time", "deal_id", "account", "kind",
                   "amount", "ccy", "note", "party", "tags"]


def history(spark: SparkSession, root: str) -> DataFrame:
    """The deal history with ``_ts`` = ingest time and ``_seq`` = event sequence."""
    return history_source(spark, table_path(root, "trade_events"))


def known_keys(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_keys", KNOWN_KEYS_DDL)


def unresolved(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unresolved", UNRESOLVED_DDL)


def day_of(ts) -> Column:
    """UTC calendar date of a timestamp (independent of the session time zone)."""
    return utc_day(ts)


def history_columns(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(*extra, *HISTORY_COLUMNS)
