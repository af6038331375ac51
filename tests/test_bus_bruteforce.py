"""Broker-record jobs checked against a plain-Python reading of the same records."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from rillet.sources.broker import read_kafka_messages

DEAL_TOPICS = ("deal-events", "deal-amends")
TEXT_FIELDS = ("deal_id", "account", "kind", "ccy", "note")
EVENT_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$")


def records(root):
    return pq.read_table(os.path.join(root, "bus_messages.parquet")).to_pylist()


def decoded(value):
    """The payload object, or None when the bytes are not UTF-8 JSON holding an object."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def text(v):
    return v if isinstance(v, str) else None


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def party(v):
    if not isinstance(v, dict):
        return None
    geo = v.get("geo")
    geo = {"city": text(geo.get("city")), "country": text(geo.get("country"))} \
        if isinstance(geo, dict) else None
    return {"name": text(v.get("name")), "geo": geo}


def event_time(v):
    if isinstance(v, str) and EVENT_TIME.match(v):
        return dt.datetime.fromisoformat(v.replace(" ", "T").rstrip("Z")).replace(tzinfo=dt.timezone.utc)
    if integer(v) is not None:
        return dt.datetime.fromtimestamp(v / 1000, dt.timezone.utc)
    return None


def as_utc(ts):
    return None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_read_kafka_messages(spark, root):
    want = sorted((r["topic"], r["partition"], r["offset"],
                   None if r["key"] is None else r["key"].decode("utf-8", "replace"),
                   None if r["value"] is None else r["value"].decode("utf-8", "replace"))
                  for r in records(root))
    got = sorted((r["topic"], r["partition"], r["offset"], r["key"], r["value"])
                 for r in read_kafka_messages(spark, root).collect())
    assert got == want
