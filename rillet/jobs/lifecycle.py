"""How deals change over time: every state they were in, and how long changes take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import epoch_ms
from rillet.jobs.common import history
from rillet.operators.pieces import in_pieces, last_before, running_count
from rillet.operators.sketches import exact_percentiles

ORDER = ["ingest_time", "event_seq"]
STATE = ["account", "kind", "amount", "ccy", "note"]


def with_next(rows: DataFrame, by: str, number: str, columns: dict[str, str]) -> DataFrame:
    """Adds columns of the row that follows in the group, found by its number; null for the last."""
    following = rows.select(by, (F.col(number) - 1).alias(number), *[F.col(c).alias(name) for c, name in columns.items()])
    return rows.join(following, [by, number], "left")


def deal_version_history(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Every state of every deal, from when to when it was valid and how many events it lasted.

    A deal's state holds each field at its latest known value; empty text counts as unknown.  The
    state at a moment is the version with ``valid_from <= moment < valid_to``.
    """
    known = [F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in STATE]
    events = history(spark, root).where("deal_id is not null").dropDuplicates(["event_seq"]).select("deal_id", *ORDER, *known)
    rows = last_before(in_pieces(events, "deal_id", ORDER, partitions), "deal_id", ORDER, ["event_seq", *STATE])
    changed = F.col("before_event_seq").isNull()
    for c in STATE:
        changed = changed | (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"before_{c}")))
    rows = running_count(rows.withColumn("changed", changed), "deal_id", ORDER, "changed", "version")
    state = F.struct(*ORDER, *[F.coalesce(c, f"before_{c}").alias(c) for c in STATE])
    versions = (rows.groupBy("deal_id", "version").agg(F.min_by(state, F.struct(*ORDER)).alias("s"), F.count("*").alias("events"))
                .select("deal_id", "version", "s.event_seq", F.col("s.ingest_time").alias("valid_from"), *[f"s.{c}" for c in STATE], "events"))
    return with_next(versions, "deal_id", "version", {"valid_from": "valid_to"}).select(
        "deal_id", "version", "event_seq", "valid_from", "valid_to", *STATE, "events")


DEAL_VERSION_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (event_seq) deal_id, event_seq, ingest_time, nullif(account, '') AS account, nullif(kind, '') AS kind,
         amount, nullif(ccy, '') AS ccy, nullif(note, '') AS note
  FROM trade_events WHERE deal_id IS NOT NULL),
s AS (
  SELECT deal_id, event_seq, ingest_time,
         {'account': last_value(account IGNORE NULLS) OVER w, 'kind': last_value(kind IGNORE NULLS) OVER w,
          'amount': last_value(amount IGNORE NULLS) OVER w, 'ccy': last_value(ccy IGNORE NULLS) OVER w,
          'note': last_value(note IGNORE NULLS) OVER w} AS s
  FROM r WINDOW w AS (PARTITION BY deal_id ORDER BY ingest_time, event_seq)),
c AS (
  SELECT *, row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w AS starts
  FROM s WINDOW w AS (PARTITION BY deal_id ORDER BY ingest_time, event_seq)),
v AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY deal_id ORDER BY ingest_time, event_seq) AS version FROM c),
n AS (SELECT *, count(*) OVER (PARTITION BY deal_id, version) AS events FROM v)
SELECT deal_id, version, event_seq, ingest_time AS valid_from,
       lead(ingest_time) OVER (PARTITION BY deal_id ORDER BY version) AS valid_to,
       s.account AS account, s.kind AS kind, s.amount AS amount, s.ccy AS ccy, s.note AS note, events
FROM n WHERE starts
"""


def deal_transition_times(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """How often deals go from one state to the next, and how long they stay before they do.

    Rows of equal state in a row are one stay.  A deal's last stay has no next state and no duration.
    """
    state = F.lower(F.regexp_replace("kind", r"^\s+|\s+$", ""))
    events = (history(spark, root).where("deal_id is not null").dropDuplicates(["event_seq"])
              .select("deal_id", *ORDER, state.alias("from_state")).where("from_state != ''"))
    rows = last_before(in_pieces(events, "deal_id", ORDER, partitions), "deal_id", ORDER, ["from_state"])
    rows = rows.withColumn("begins", ~F.col("from_state").eqNullSafe(F.col("before_from_state")))
    stays = (running_count(rows, "deal_id", ORDER, "begins", "stay").where("begins")
             .select("deal_id", "stay", "from_state", epoch_ms("ingest_time").alias("begin_ms")))
    changes = with_next(stays, "deal_id", "stay", {"from_state": "to_state", "begin_ms": "end_ms"})
    pair = ["from_state", "to_state"]
    # Counted per deal first, so that no group has to gather the deals in it.
    counts = (changes.groupBy(*pair, "deal_id").agg(F.count("*").alias("n")).groupBy(*pair)
              .agg(F.sum("n").alias("n"), F.count("*").alias("deals")))
    times = exact_percentiles(changes.where("to_state is not null").select(*pair, (F.col("end_ms") - F.col("begin_ms")).alias("ms")),
                              pair, "ms", {"p50_ms": 0.5, "p90_ms": 0.9, "max_ms": 1.0}).drop("n")
    return counts.join(times, pair, "left").select(*pair, "n", "deals", "p50_ms", "p90_ms", "max_ms")


DEAL_TRANSITION_TIMES_SQL = r"""
WITH r AS (
  SELECT deal_id, ingest_time, event_seq, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS state
  FROM (SELECT DISTINCT ON (event_seq) * FROM trade_events) WHERE deal_id IS NOT NULL),
s AS (
  SELECT *, lag(state) OVER (PARTITION BY deal_id ORDER BY ingest_time, event_seq) AS earlier FROM r WHERE state <> ''),
c AS (
  SELECT deal_id, state AS from_state, lead(state) OVER w AS to_state,
         lead(epoch_us(ingest_time) // 1000) OVER w - epoch_us(ingest_time) // 1000 AS ms
  FROM s WHERE state IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY deal_id ORDER BY ingest_time, event_seq))
SELECT from_state, to_state, count(*) AS n, count(DISTINCT deal_id) AS deals, quantile_disc(ms, 0.5) AS p50_ms,
       quantile_disc(ms, 0.9) AS p90_ms, max(ms) AS max_ms
FROM c GROUP BY ALL
"""
