"""Raw broker records: text decoding, payload decoding and quarantine reasons."""

from pyspark.sql import functions as F

from rillet.functions.payload import decode_reason, event_time_ts
from rillet.sources.broker import decode_records, kafka_options, records_as_text

# Records made up for the test, in the Kafka source's column layout.
RECORDS = [
    (b"a", b'{"uid":"a","amount":5}', 0),
    (None, b'{"uid":"b"}', 1),
    (b"c", b'{"uid":"c","amount":1,"x":2}', 2),
    (b"d", b"{bad", 3),
    (b"e", None, 4),
    (b"f", b'{"uid":"f","amount":"7.5"}', 5),
    (b"g\xff", b'\xff{"uid":"g"}', 6),
    (b"h", b'[1, 2]', 7),
]


def records(spark):
    df = spark.createDataFrame(RECORDS, "key binary, value binary, offset bigint")
    return df.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def test_decode_records(spark):
    out = decode_records(records(spark), "uid string, amount bigint", keep=["offset"])
    got = {r["offset"]: (r["uid"], r["amount"], r["_corrupt"]) for r in out.collect()}
    assert got == {0: ("a", 5, None), 1: ("b", None, None), 2: ("c", 1, None),
                   3: (None, None, "{bad"), 4: (None, None, None), 5: ("f", None, None),
                   6: (None, None, "�{\"uid\":\"g\"}"), 7: (None, None, "[1, 2]")}


def test_quarantine_reasons(spark):
    out = records(spark).select("offset", decode_reason("value").alias("r")).collect()
    assert {r["offset"]: r["r"] for r in out} == {0: None, 1: None, 2: None, 3: "syntax",
                                                  4: "tombstone", 5: None, 6: "encoding",
                                                  7: "syntax"}


def test_records_as_text_replaces_invalid_bytes(spark):
    out = {r["offset"]: (r["key"], r["value"]) for r in records_as_text(records(spark)).collect()}
    assert out[6] == ("g�", "�{\"uid\":\"g\"}")
    assert out[1][0] is None and out[4][1] is None


def test_event_time_forms(spark):
    df = spark.createDataFrame([("2026-03-01T00:02:55.499Z", None), ("2026-03-01 00:02:55.499", None),
                                ("2026-03-01T00:02:55", None), ("2026-03-01", None), ("x", None),
                                (None, 1772323375499)], "s string, ms bigint")
    got = [r["t"] for r in df.select(F.unix_millis(event_time_ts("s", "ms")).alias("t")).collect()]
    assert got == [1772323375499, 1772323375499, 1772323375000, None, None, 1772323375499]


def test_kafka_options_pass_client_settings_through():
    opts = kafka_options({"bootstrap.servers": "b:9092", "group.id": "g",
                          "auto.offset.reset": "earliest"}, ["t1", "t2"])
    assert opts == {"subscribe": "t1,t2", "kafka.bootstrap.servers": "b:9092",
                    "kafka.group.id": "g", "startingOffsets": "earliest"}
