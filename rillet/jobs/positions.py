"""Tables about deals that stay right while records change, move or cancel them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numeric import as_money
from rillet.functions.payload import DEAL_PAYLOAD_DDL, with_payload
from rillet.jobs.streams import bus_stream
from rillet.operators.partitioning import persisted, spread_small_input
from rillet.session import new_run_dir, run_tag
from rillet.sources.broker import DEAL_TOPICS
from rillet.streaming.parts import PartedTable, keep_result
from rillet.streaming.sinks import run_available

DEAL = "deal_id string, at struct<timestamp: timestamp, topic: string, partition: int, offset: bigint>, " \
       "account string, ccy_norm string, counts boolean, amount decimal(22,2)"
GROUP = "account string, ccy_norm string, deals bigint, amounts bigint, total decimal(38,2)"
POSITION = "account string, ccy_norm string, deals bigint, total double"


def deal_versions(records: DataFrame) -> DataFrame:
    """What each record says about its deal; records without a deal are left out."""
    p = F.col("_p")
    rows = with_payload(spread_small_input(records.where(F.col("value").isNotNull())), DEAL_PAYLOAD_DDL)
    return rows.where(p["deal_id"].isNotNull()).select(
        p["deal_id"].alias("deal_id"), F.struct("timestamp", "topic", "partition", "offset").alias("at"),
        p["account"].alias("account"), F.upper(p["ccy"]).alias("ccy_norm"),
        (~F.coalesce(F.lower(F.regexp_replace(p["kind"], r"^\s+|\s+$", "")).isin("cancelled", "canceled"), F.lit(False))).alias("counts"),
        as_money(p["amount"]).alias("amount"))


def latest_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per deal its version so far (``before``, null for a new deal) and its latest one (``now``)."""
    row = F.struct("at", *[c for c in new.columns if c not in ("deal_id", "at")])
    both = old.select("deal_id", row.alias("v"), F.lit(True).alias("stored")).union(
        new.select("deal_id", row.alias("v"), F.lit(False)))
    return both.groupBy("deal_id").agg(F.max_by("v", F.struct("v.at")).alias("now"),
                                       F.first(F.when(F.col("stored"), F.col("v")), ignorenulls=True).alias("before"))


def group_changes(deals: DataFrame) -> DataFrame:
    """What changed deals add to their new group and take from their old one."""
    moves = deals.where("before IS NULL OR now.at <> before.at").select(F.inline(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")))))
    counted = moves.where("v.counts").select("sign", "v.*")
    amount = F.col("sign") * F.col("amount")
    return counted.groupBy("account", "ccy_norm").agg(
        F.sum("sign").alias("deals"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("total"))


def _merged(groups: DataFrame) -> DataFrame:
    sums = groups.groupBy("account", "ccy_norm").agg(*[F.sum(c).alias(c) for c in ("deals", "amounts", "total")])
    return sums.where("deals > 0").withColumn("total", F.col("total").cast("decimal(38,2)"))


def live_account_positions(spark: SparkSession, root: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None, table: str | None = None) -> DataFrame:
    """Deals and amounts per account and currency, in a catalog table that every trigger brings
    up to date.

    Only a deal's latest record counts.  When a deal changes, it is taken out of its old group
    and added to its new one; a cancelled deal is taken out.  So a trigger touches the deals and
    groups of its own records only.
    """
    work = work_dir or new_run_dir(spark, "positions")
    empty = lambda ddl: spark.createDataFrame([], ddl).schema
    groups = ["account", "ccy_norm"]
    deals = PartedTable(spark, f"{work}/deals", empty(DEAL), ["deal_id"])
    sums = PartedTable(spark, f"{work}/groups", empty(GROUP), groups)
    positions = PartedTable(spark, f"{work}/positions", empty(POSITION), groups, table or f"account_positions_{run_tag()}")
    total = F.when(F.col("amounts") > 0, F.col("total").cast("double"))

    def each_batch(records: DataFrame, trigger: int) -> None:
        with persisted(deal_versions(records)) as new:
            old, parts, changed = deals.before(new, trigger)
            with persisted(latest_versions(old, new)) as latest:
                deals.replace(latest.select("deal_id", "now.*"), parts, changed, trigger)
                with persisted(group_changes(latest)) as changes:
                    keep_result(changes, trigger, sums, positions, _merged, lambda g: g.withColumn("total", total))

    run_available(bus_stream(spark, root, DEAL_TOPICS, max_files_per_trigger).writeStream.foreachBatch(each_batch), f"{work}/checkpoint")
    return positions.read()


LIVE_ACCOUNT_POSITIONS_SQL = """
WITH v AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS s FROM bus_messages
  WHERE topic IN ('deal-events', 'deal-amends') AND value IS NOT NULL),
o AS (SELECT * FROM v WHERE s IS NOT NULL AND json_valid(s) AND CASE WHEN json_valid(s) THEN json_type(s) END = 'OBJECT'),
d AS (
  SELECT json_extract_string(s, '$.deal_id') AS deal_id, topic, "partition", "offset", "timestamp",
         CASE WHEN json_type(s, '$.account') = 'VARCHAR' THEN json_extract_string(s, '$.account') END AS account,
         CASE WHEN json_type(s, '$.ccy') = 'VARCHAR' THEN upper(json_extract_string(s, '$.ccy')) END AS ccy_norm,
         CASE WHEN json_type(s, '$.kind') = 'VARCHAR' THEN lower(trim(json_extract_string(s, '$.kind'))) END AS kind,
         CASE WHEN json_type(s, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(s -> '$.amount' AS DOUBLE) END AS amount
  FROM o WHERE json_type(s, '$.deal_id') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(s, '$.deal_id')
                             ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1)
SELECT account, ccy_norm, count(*) AS deals, CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DOUBLE) AS total
FROM d WHERE kind IS NULL OR kind NOT IN ('cancelled', 'canceled') GROUP BY ALL
"""
