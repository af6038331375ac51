"""Deliveries of deal events to a store that the user supplies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from rillet.functions.numeric import exact_total
from rillet.jobs.common import day_of
from rillet.plans.flow import run_flow
from rillet.session import new_run_dir
from rillet.streaming.stores import FileStore


def delivery_flow(store: str, options: dict[str, str], max_files_per_trigger: int | None = None) -> dict:
    """The declared flow that delivers every row of the history once to the store of that name."""
    return {"source": {"table": "trade_events", "max_files_per_trigger": max_files_per_trigger},
            "steps": [{"op": "drop_copies", "columns": ["event_seq"]}],
            "sink": {"store": store, "options": options}}


def delivery_manifest(rows: DataFrame) -> DataFrame:
    """What each delivery (an account's rows of one day of arrival) must hold to be complete."""
    return rows.groupBy(day_of("ingest_time").alias("day"), "account").agg(
        F.count("*").alias("n"), F.min("event_seq").alias("first_seq"), F.max("event_seq").alias("last_seq"),
        exact_total("amount").alias("total"))


def daily_account_deliveries(spark: SparkSession, root: str, work_dir: str | None = None, store: type[DataSource] = FileStore,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver the stream of deal events to a store and return the manifest of what it then holds.

    Copies of a row are delivered once, also when they arrive in different triggers.  A stopped
    run goes on in its ``work_dir``.
    """
    work = work_dir or new_run_dir(spark, "deliveries")
    flow = delivery_flow("store", {"path": f"{work}/store"}, max_files_per_trigger)
    return delivery_manifest(run_flow(spark, flow, root, "stream", work, {"store": store}))


DAILY_ACCOUNT_DELIVERIES_SQL = """
SELECT CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS day, account, count(*) AS n, min(event_seq) AS first_seq,
       max(event_seq) AS last_seq, CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DOUBLE) AS total
FROM (SELECT DISTINCT ON (event_seq) * FROM trade_events) GROUP BY ALL
"""
