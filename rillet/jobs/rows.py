"""Row-level jobs over the deal history: rule filters, keys, maps and flat maps."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.columns import KEY
from rillet.functions.text import strip_blanks
from rillet.jobs.common import HISTORY_COLUMNS, history
from rillet.operators import filters as flt
from rillet.operators.filters import Clause
from rillet.operators.keys import key_by, key_by_column
from rillet.operators.mapping import filter_custom, flat_map, map_rows


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root)


def _history_out(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_COLUMNS)


def filter_kind_equals(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose kind equals 'booked' exactly."""
    return _history_out(flt.filter_equals(_rows(spark, root), "kind", "booked"))


FILTER_KIND_EQUALS_SQL = "SELECT * FROM trade_events WHERE kind = 'booked'"


def filter_note_begins_with(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose note begins with 'al' (case-sensitive)."""
    return _history_out(flt.filter_begins_with(_rows(spark, root), "note", "al"))


FILTER_NOTE_BEGINS_WITH_SQL = "SELECT * FROM trade_events WHERE starts_with(note, 'al')"


def filter_note_ends_with(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose note ends with 'ta' (trailing blanks count)."""
    return _history_out(flt.filter_ends_with(_rows(spark, root), "note", "ta"))


FILTER_NOTE_ENDS_WITH_SQL = "SELECT * FROM trade_events WHERE ends_with(note, 'ta')"


def filter_note_is_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose note is null (an empty note is not)."""
    return _history_out(flt.filter_is_null(_rows(spark, root), "note"))


FILTER_NOTE_IS_NULL_SQL = "SELECT * FROM trade_events WHERE note IS NULL"


def filter_note_is_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose note is not null, empty notes included."""
    return _history_out(flt.filter_is_not_null(_rows(spark, root), "note"))


FILTER_NOTE_IS_NOT_NULL_SQL = "SELECT * FROM trade_events WHERE note IS NOT NULL"


def filter_note_is_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose note is neither null nor ''."""
    return _history_out(flt.filter_is_not_empty(_rows(spark, root), "note"))


FILTER_NOTE_IS_NOT_EMPTY_SQL = "SELECT * FROM trade_events WHERE note IS NOT NULL AND note <> ''"


def filter_amount_greater_than(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose amount is strictly above 1000."""
    return _history_out(flt.filter_greater_than(_rows(spark, root), "amount", 1000))


FILTER_AMOUNT_GREATER_THAN_SQL = "SELECT * FROM trade_events WHERE amount > 1000"


def filter_chain_left_to_right(spark: SparkSession, root: str) -> DataFrame:
    """kind = 'settled' OR note begins with 'al', AND amount > 50000, combined left
    to right: ((a OR b) AND c)."""
    clauses = [Clause("kind", "equals", "settled"),
               Clause("note", "begins with", "al", "OR"),
               Clause("amount", "greater than", 50000, "AND")]
    return _history_out(flt.filter_chain(_rows(spark, root), clauses))


FILTER_CHAIN_LEFT_TO_RIGHT_SQL = """
SELECT * FROM trade_events
WHERE (kind = 'settled' OR starts_with(note, 'al')) AND amount > 50000
"""


def filter_city_equals_nested(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose nested party city equals 'Velmora' exactly."""
    return _history_out(flt.filter_equals(_rows(spark, root), "party.geo.city", "Velmora"))


FILTER_CITY_EQUALS_NESTED_SQL = """
SELECT * FROM trade_events WHERE struct_extract(struct_extract(party, 'geo'), 'city') = 'Velmora'
"""


def filter_custom_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Rows a user predicate accepts; here: the tags contain 'urgent'."""
    return _history_out(filter_custom(_rows(spark, root), F.array_contains("tags", "urgent")))


FILTER_CUSTOM_PREDICATE_SQL = "SELECT * FROM trade_events WHERE list_contains(tags, 'urgent')"


KEY_FIELDS = ["account", "party.geo.city"]


def _keyed(spark: SparkSession, root: str, escape: bool) -> DataFrame:
    df = key_by(_rows(spark, root), KEY_FIELDS, escape=escape)
    return df.select("event_seq", "account", F.col("party.geo.city").alias("city"), KEY)


def key_by_account_city(spark: SparkSession, root: str) -> DataFrame:
    """Rows keyed by account and nested city, parts escaped so keys never collide."""
    return _keyed(spark, root, escape=True)


KEY_BY_ACCOUNT_CITY_SQL = r"""
SELECT event_seq, account, struct_extract(struct_extract(party, 'geo'), 'city') AS city,
       concat_ws('#',
         coalesce(replace(replace(account, '\', '\\'), '#', '\#'), '\N'),
         coalesce(replace(replace(struct_extract(struct_extract(party, 'geo'), 'city'), '\', '\\'),
                          '#', '\#'), '\N')) AS _key
FROM trade_events
"""


def key_by_legacy_unescaped(spark: SparkSession, root: str) -> DataFrame:
    """Rows keyed in the older unescaped form (null written 'null')."""
    return _keyed(spark, root, escape=False)


KEY_BY_LEGACY_UNESCAPED_SQL = """
SELECT event_seq, account, struct_extract(struct_extract(party, 'geo'), 'city') AS city,
       concat_ws('#', coalesce(account, 'null'),
                 coalesce(struct_extract(struct_extract(party, 'geo'), 'city'), 'null')) AS _key
FROM trade_events
"""


def nfc(col):
    """Unicode NFC form of a text column (null stays null).

    Spark has no built-in Unicode normalisation, so an Arrow-batched pandas UDF
    does it; ASCII text is already in NFC, so only non-ASCII values are sent to
    Python (the others travel as nulls and are taken back as they are).
    """
    def nfc_texts(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))
    col = F.col(col) if isinstance(col, str) else col
    needs = F.when(col.rlike(r"[^\x00-\x7F]"), col)
    return F.coalesce(F.pandas_udf(nfc_texts, "string")(needs), col)


def map_rows_normalize(spark: SparkSession, root: str) -> DataFrame:
    """A row mapper normalising kind (trimmed, lower case), currency (upper case)
    and city (NFC, trimmed), keeping the row's key (the deal id)."""
    df = key_by_column(_rows(spark, root), "deal_id")
    mapped = map_rows(df, {
        "kind": F.lower(strip_blanks("kind")),
        "ccy": F.upper("ccy"),
        "city": strip_blanks(nfc(F.col("party.geo.city"))),
    })
    return mapped.select("event_seq", KEY, "kind", "ccy", "city", "amount")


MAP_ROWS_NORMALIZE_SQL = r"""
SELECT event_seq, deal_id AS _key,
       lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, upper(ccy) AS ccy,
       regexp_replace(nfc_normalize(struct_extract(struct_extract(party, 'geo'), 'city')),
                      '^\s+|\s+$', '', 'g') AS city,
       amount
FROM trade_events
"""


def flat_map_tags(spark: SparkSession, root: str) -> DataFrame:
    """One unkeyed row per tag element, in array order, with its 1-based position."""
    out = flat_map(_rows(spark, root), "tags", keep=["event_seq"], pos="pos", out="tag")
    return out.select("event_seq", "pos", "tag")


FLAT_MAP_TAGS_SQL = """
SELECT event_seq, CAST(generate_subscripts(tags, 1) AS INTEGER) AS pos, unnest(tags) AS tag
FROM trade_events
"""
