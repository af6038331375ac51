"""Jobs that run declared flows."""

from __future__ import annotations

import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.columns import BATCH, KEY, SEQ, TS
from rillet.plans.flow import run_flow

# The declared minimum flow: booked or settled deals above 1000, counted and
# summed per kind over 6-hour windows sliding every 3 hours.
KIND_ACTIVITY_FLOW = {
    "source": {"table": "trade_events", "time": "ingest_time", "sequence": "event_seq"},
    "batch_ms": 3_600_000,
    "steps": [
        {"op": "filter_chain", "clauses": [
            {"column": "kind", "test": "equals", "value": "booked"},
            {"join": "OR", "column": "kind", "test": "equals", "value": "settled"},
            {"join": "AND", "column": "amount", "test": "greater than", "value": 1000}]},
        {"op": "key_by", "fields": ["kind"]},
        {"op": "reduce_by_key_and_window", "window_ms": 21_600_000, "slide_ms": 10_800_000,
         "reducers": {"n": {"agg": "count"}, "total": {"agg": "money", "column": "amount"}}},
    ],
    "sink": {"table": "kind_activity"},
}


def _kind_activity(table: DataFrame) -> DataFrame:
    return table.select(F.col(BATCH).alias("window_end_ms"), F.col(KEY).alias("kind"), "n", "total")


def declared_flow_kind_activity(spark: SparkSession, root: str) -> DataFrame:
    """The declared minimum flow run as a backfill over stored history into a
    catalog table."""
    return _kind_activity(run_flow(spark, KIND_ACTIVITY_FLOW, root, mode="backfill"))


def declared_flow_kind_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same declaration run live on the stream of stored files."""
    return _kind_activity(run_flow(spark, KIND_ACTIVITY_FLOW, root, mode="stream"))


DECLARED_FLOW_KIND_ACTIVITY_SQL = """
SELECT ((epoch_us(ingest_time) // 1000) // 10800000 + 1 + i) * 10800000 AS window_end_ms, kind,
       count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DOUBLE) AS total
FROM trade_events, range(2) r(i)
WHERE (kind = 'booked' OR kind = 'settled') AND amount > 1000
GROUP BY 1, 2
"""

DECLARED_FLOW_KIND_ACTIVITY_STREAM_SQL = DECLARED_FLOW_KIND_ACTIVITY_SQL


def tag_amount_band(df: DataFrame, edges=(1_000, 100_000)) -> DataFrame:
    """A user stream-to-stream step: label each row's amount as small, medium or large."""
    lo, hi = edges
    band = (F.when(F.col("amount").isNull(), F.lit(None))
             .when(F.col("amount") < lo, "small").when(F.col("amount") < hi, "medium")
             .otherwise("large"))
    return df.withColumn("amount_band", band)


CUSTOM_TRANSFORM_FLOW = {
    "source": {"table": "trade_events", "time": "ingest_time", "sequence": "event_seq"},
    "batch_ms": 3_600_000,
    "steps": [
        {"op": "custom_transform", "function": "tag_amount_band"},
        {"op": "key_by", "fields": ["amount_band"]},
        {"op": "reduce_by_key", "reducers": {"n": {"agg": "count"},
                                             "total": {"agg": "money", "column": "amount"}}},
    ],
}


def custom_transform(spark: SparkSession, root: str) -> DataFrame:
    """A declared flow whose first step is a user function (amount bands), then
    counted and summed per band and hourly batch."""
    out = run_flow(spark, CUSTOM_TRANSFORM_FLOW, root, mode="backfill",
                   user_functions={"tag_amount_band": tag_amount_band})
    return out.select(F.col(BATCH).alias("batch_end_ms"), F.col(KEY).alias("amount_band"),
                      "n", "total")


CUSTOM_TRANSFORM_SQL = """
SELECT ((epoch_us(ingest_time) // 1000) // 3600000 + 1) * 3600000 AS batch_end_ms,
       CASE WHEN amount IS NULL THEN '\\N' WHEN amount < 1000 THEN 'small'
            WHEN amount < 100000 THEN 'medium' ELSE 'large' END AS amount_band,
       count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DOUBLE) AS total
FROM trade_events GROUP BY 1, 2
"""


# User functions of the current-state flow: what it keeps, cleans and merges.
CURRENT_STATE_FUNCTIONS = {
    "has_deal": "deal_id is not null",
    "blank_to_null": {c: f"nullif({c}, '')" for c in ("account", "kind", "ccy", "note")},
    "latest": F.max,
}


def deal_current_state(spark: SparkSession, root: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per deal with each field at its latest non-null value, kept up to date by a
    live flow whose filter, mapper and reducer are user functions."""
    order = ["ingest_time", "event_seq"]
    flow = {"source": {"table": "trade_events", "max_files_per_trigger": max_files_per_trigger},
            "steps": [{"op": "filter_custom", "function": "has_deal"}, {"op": "map_rows", "mapper": "blank_to_null"},
                      {"op": "merge_rows", "keys": ["deal_id"], "order": order, "reducer": "latest"}],
            "sink": {"table": "deal_current_state"}}
    state = run_flow(spark, flow, root, "stream", work_dir, CURRENT_STATE_FUNCTIONS)
    return state.select("deal_id", "event_seq", "ingest_time", "event_time", "account", "kind", "amount", "ccy", "note", "party", "tags")


DEAL_CURRENT_STATE_SQL = """
WITH r AS (
  SELECT * REPLACE (nullif(account, '') AS account, nullif(kind, '') AS kind, nullif(ccy, '') AS ccy, nullif(note, '') AS note),
         {'t': ingest_time, 's': event_seq} AS o
  FROM trade_events WHERE deal_id IS NOT NULL)
SELECT deal_id, arg_max(event_seq, o) AS event_seq, max(ingest_time) AS ingest_time,
       arg_max(event_time, o) FILTER (WHERE event_time IS NOT NULL) AS event_time,
       arg_max(account, o) FILTER (WHERE account IS NOT NULL) AS account,
       arg_max(kind, o) FILTER (WHERE kind IS NOT NULL) AS kind,
       arg_max(amount, o) FILTER (WHERE amount IS NOT NULL) AS amount,
       arg_max(ccy, o) FILTER (WHERE ccy IS NOT NULL) AS ccy,
       arg_max(note, o) FILTER (WHERE note IS NOT NULL) AS note,
       arg_max(party, o) FILTER (WHERE party IS NOT NULL) AS party,
       arg_max(tags, o) FILTER (WHERE tags IS NOT NULL) AS tags
FROM r GROUP BY 1
"""


def later_exposure(before: dict, after: dict) -> dict:
    """Puts the running totals of two stretches of time together, the earlier one first."""
    peak = before["total"] + after["peak"]
    best = before if before["peak"] >= peak else after | {"peak": peak}
    return before | {"total": before["total"] + after["total"], "peak": best["peak"], "peak_seq": best["peak_seq"], "n": before["n"] + after["n"]}


MONEY = "CAST(CAST(amount AS DECIMAL(22,2)) AS DECIMAL(38,2))"
EXPOSURE_FLOW = {
    "source": {"table": "trade_events", "time": "ingest_time", "sequence": "event_seq"},
    "steps": [{"op": "filter_custom", "predicate": "account is not null and ccy is not null and amount is not null"},
              {"op": "custom_transform", "function": "one_row_exposure"}, {"op": "distinct"}, {"op": "key_by", "fields": ["account", "ccy_norm"]},
              {"op": "reduce_by_key_and_window", "window_ms": 86_400_000, "slide_ms": 3_600_000, "reducer": "later_exposure"}],
    "sink": {"table": "account_exposure"},
}


def one_row_exposure(df: DataFrame) -> DataFrame:
    """Each row as a running total of its own."""
    return df.select(TS, SEQ, "account", F.upper("ccy").alias("ccy_norm"), F.expr(MONEY).alias("total"), F.expr(MONEY).alias("peak"),
                     F.col("event_seq").alias("peak_seq"), F.lit(1).cast("long").alias("n"))


def account_peak_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each account's worst day per currency: the sliding 24 hours in which its running total rose highest.

    A declared flow folds the rows of every window with a user function.
    """
    windows = run_flow(spark, EXPOSURE_FLOW, root, user_functions={"one_row_exposure": one_row_exposure, "later_exposure": later_exposure})
    best = windows.groupBy("account", "ccy_norm").agg(
        F.max_by(F.struct(BATCH, "peak", "peak_seq", "n"), F.struct("peak", -F.col(BATCH))).alias("best"))
    return best.select("account", "ccy_norm", F.col(f"best.{BATCH}").alias("window_end_ms"),
                       F.col("best.peak").cast("double").alias("peak"), "best.peak_seq", "best.n")


ACCOUNT_PEAK_EXPOSURE_SQL = """
WITH r AS (SELECT DISTINCT event_seq, ingest_time, account, upper(ccy) AS ccy_norm, CAST(amount AS DECIMAL(22,2)) AS amount
           FROM trade_events WHERE account IS NOT NULL AND ccy IS NOT NULL AND amount IS NOT NULL),
w AS (SELECT *, (epoch_us(ingest_time) // 3600000000 + 1 + i) * 3600000 AS e FROM r, range(24) t(i)),
s AS (SELECT *, sum(amount) OVER (PARTITION BY account, ccy_norm, e ORDER BY ingest_time, event_seq ROWS UNBOUNDED PRECEDING) AS running,
             count(*) OVER (PARTITION BY account, ccy_norm, e) AS n FROM w)
SELECT account, ccy_norm, e AS window_end_ms, CAST(running AS DOUBLE) AS peak, event_seq AS peak_seq, n FROM s
QUALIFY row_number() OVER (PARTITION BY account, ccy_norm ORDER BY running DESC, e, ingest_time, event_seq) = 1
"""


def words_of_deal(row: dict) -> list[tuple]:
    """The words in a row's texts, each once.  A word is a run of letters, marks and digits."""
    party = row["party"] or {}
    texts = [row["note"], *(row["tags"] or []), party.get("name"), (party.get("geo") or {}).get("city")]
    words = {w for t in texts if t for w in WORD.findall(unicodedata.normalize("NFC", t.lower()))}
    return [(w, row["deal_id"], row["ingest_time"]) for w in words]


WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
SEARCH_FLOW = {
    "source": {"table": "trade_events", "time": "ingest_time", "sequence": "event_seq"},
    "steps": [{"op": "filter_chain", "clauses": [{"column": "deal_id", "test": "is not null"}]}, {"op": "distinct"},
              {"op": "flat_map", "flat_mapper": "words_of_deal", "schema": "word string, deal_id string, ingest_time timestamp"},
              {"op": "key_by", "fields": ["word", "deal_id"]},
              {"op": "reduce_by_key", "reducers": {
                  "word": {"agg": "min", "column": "word"}, "deal_id": {"agg": "min", "column": "deal_id"},
                  "events": {"agg": "count"}, "last_seen": {"agg": "max", "column": "ingest_time"}}}],
    "sink": {"table": "deal_search_index"},
}


def deal_search_index(spark: SparkSession, root: str) -> DataFrame:
    """An index of deals by the words in their notes, tags, parties and cities, written to a table.

    A declared flow splits the rows with a user function that returns any number of rows.
    """
    index = run_flow(spark, SEARCH_FLOW, root, user_functions={"words_of_deal": words_of_deal})
    return index.select("word", "deal_id", "events", "last_seen")


DEAL_SEARCH_INDEX_SQL = r"""
WITH r AS (SELECT DISTINCT ON (event_seq) * FROM trade_events WHERE deal_id IS NOT NULL),
t AS (SELECT event_seq, deal_id, ingest_time, unnest(list_concat([note, party.name, party.geo.city], coalesce(tags, []))) AS text FROM r),
w AS (SELECT DISTINCT event_seq, deal_id, ingest_time,
             unnest(regexp_extract_all(nfc_normalize(lower(text)), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM t)
SELECT word, deal_id, count(*) AS events, max(ingest_time) AS last_seen FROM w GROUP BY ALL
"""
