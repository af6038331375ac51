"""Payloads that look like JSON but break its rules or the declared types.

All payloads are made up for the tests.
"""

import pytest

from rillet.functions.payload import decode_reason, with_payload

BROKEN = ['{"seq":2} trailing', "{'seq':7}", '{"seq":1}{"seq":2}', '{"seq":1},{"seq":2}', "[1]", '{"seq":1', "", "7"]


def decoded(spark, text):
    return with_payload(spark.createDataFrame([(bytearray(text.encode()),)], "value binary")).select("_ok", "_p.*").first()


@pytest.mark.parametrize("text", BROKEN)
def test_not_one_json_object(spark, text):
    assert not decoded(spark, text)["_ok"]
    rows = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    assert rows.select(decode_reason("value")).first()[0] == "syntax"


def test_values_of_another_type_are_null(spark):
    row = decoded(spark, '{"deal_id":123,"amount":"NaN","seq":"5","kind":true,"tags":["a",2],"party":{"name":3,"geo":{"city":"x"}},"event_time":17}')
    assert row["_ok"] and (row.deal_id, row.amount, row.seq, row.kind, row.tags) == (None, None, None, None, None)
    assert row.party.name is None and row.party.geo.city == "x" and row.event_time == "17"


def test_fitting_values_are_kept(spark):
    row = decoded(spark, ' {"deal_id":"D","amount":7,"seq":5,"tags":["a",null],"party":null,"note":"it\'s {fine}","more":[1]} ')
    assert (row.deal_id, row.amount, row.seq, row.tags, row.party, row.note) == ("D", 7.0, 5, ["a", None], None, "it's {fine}")
