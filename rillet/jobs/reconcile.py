"""Jobs that compare the broker records, the stored history and the key stores, and that
keep earlier figures traceable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.numeric import MONEY, as_money
from rillet.functions.payload import with_payload
from rillet.jobs.bus import deal_records
from rillet.jobs.common import day_of, history, known_keys, unresolved


def deal_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Deals that are lost, not yet loaded or due to load twice, and where to replay them.

    A deal is ``lost`` when the bus and the key store have it but the history does not,
    ``unloaded`` when only the bus has it, and ``unkeyed`` when it is stored without a
    key.  The position is that of its first bus record.  All four inputs are marked and
    grouped together, so each is reduced before the one shuffle.
    """
    bus = with_payload(deal_records(spark, root), "deal_id string")
    position = F.struct("timestamp", "topic", "partition", "offset")
    seen = [bus.select(F.col("_p.deal_id").alias("deal_id"), F.lit("bus").alias("origin"), position.alias("at")),
            history(spark, root).select("deal_id", F.lit("stored").alias("origin")),
            known_keys(spark, root).select(F.col("row_key").alias("deal_id"), F.lit("keyed").alias("origin")),
            unresolved(spark, root).where("event is not null").select(F.col("row_key").alias("deal_id"), F.lit("pending").alias("origin"))]
    marks = seen[0]
    for more in seen[1:]:
        marks = marks.unionByName(more, allowMissingColumns=True)
    has = lambda origin: F.count_if(F.col("origin") == origin) > 0
    deals = marks.where("deal_id is not null").groupBy("deal_id").agg(
        F.count_if(F.col("origin") == "bus").alias("bus_records"), F.min("at").alias("at"),
        has("stored").alias("stored"), has("keyed").alias("keyed"), has("pending").alias("pending"))
    fault = (F.when(F.col("stored") & ~F.col("keyed"), "unkeyed")
             .when(~F.col("stored") & (F.col("bus_records") > 0), F.when(F.col("keyed"), "lost").otherwise("unloaded")))
    return deals.withColumn("fault", fault).where("fault is not null").select(
        "deal_id", "fault", "pending", "bus_records", "at.topic", "at.partition", "at.offset")


DEAL_LOAD_RECONCILIATION_SQL = """
WITH v AS (
  SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS s
  FROM bus_messages WHERE topic IN ('deal-events', 'deal-amends')),
b AS (
  SELECT CASE WHEN json_type(s, '$.deal_id') = 'VARCHAR' THEN json_extract_string(s, '$.deal_id') END AS deal_id,
         "timestamp", topic, "partition", "offset"
  FROM v WHERE json_type(s) = 'OBJECT'),
f AS (
  SELECT deal_id, count(*) AS bus_records,
         min({'t': "timestamp", 'topic': topic, 'partition': "partition", 'offset': "offset"}) AS p
  FROM b WHERE deal_id IS NOT NULL GROUP BY 1),
d AS (SELECT deal_id FROM f UNION SELECT deal_id FROM trade_events WHERE deal_id IS NOT NULL),
m AS (
  SELECT d.deal_id, d.deal_id IN (SELECT deal_id FROM trade_events WHERE deal_id IS NOT NULL) AS stored,
         d.deal_id IN (SELECT row_key FROM known_keys WHERE row_key IS NOT NULL) AS keyed,
         d.deal_id IN (SELECT row_key FROM unresolved WHERE event IS NOT NULL AND row_key IS NOT NULL) AS pending,
         coalesce(bus_records, 0) AS bus_records, p
  FROM d LEFT JOIN f USING (deal_id))
SELECT deal_id, CASE WHEN stored THEN 'unkeyed' WHEN keyed THEN 'lost' ELSE 'unloaded' END AS fault, pending,
       bus_records, p.topic AS topic, p."partition" AS "partition", p."offset" AS "offset"
FROM m WHERE NOT (stored AND keyed)
"""


def business_day_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Totals per business day and currency as known on each arrival date.

    Late deals restate a day: every date on which rows of it arrived gives a new
    revision over all rows until then.  Exact copies count once; rows with equal
    ``event_seq`` are copies.
    """
    rows = (history(spark, root).where("event_time is not null")
            .select("event_seq", "event_time", "ingest_time", "amount", "ccy").distinct())
    daily = (rows.groupBy(day_of("event_time").alias("day"), F.upper("ccy").alias("ccy_norm"), day_of("ingest_time").alias("as_of"))
             .agg(F.count("*").alias("new"), F.sum(as_money("amount")).alias("added")))
    known = Window.partitionBy("day", "ccy_norm").orderBy("as_of")
    return daily.select("day", "ccy_norm", "as_of", (F.row_number().over(known) - 1).cast("bigint").alias("revision"),
                        F.sum("new").over(known).alias("n"), F.sum("added").over(known).cast("double").alias("total"))


BUSINESS_DAY_RESTATEMENTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (event_seq) CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, upper(ccy) AS ccy_norm,
         CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS as_of, CAST(amount AS {MONEY.simpleString()}) AS amount
  FROM trade_events WHERE event_time IS NOT NULL),
d AS (SELECT DISTINCT day, ccy_norm, as_of FROM r)
SELECT day, ccy_norm, d.as_of, row_number() OVER (PARTITION BY day, ccy_norm ORDER BY d.as_of) - 1 AS revision,
       (SELECT count(*) FROM r WHERE r.day = d.day AND r.ccy_norm IS NOT DISTINCT FROM d.ccy_norm AND r.as_of <= d.as_of) AS n,
       (SELECT CAST(sum(amount) AS DOUBLE) FROM r
        WHERE r.day = d.day AND r.ccy_norm IS NOT DISTINCT FROM d.ccy_norm AND r.as_of <= d.as_of) AS total
FROM d
"""
