"""Broker records: a Kafka subscription, or files holding the same record columns.

Both yield the Kafka source schema (binary ``key`` and ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so every later step is
the same whether a flow runs live or replays captured records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.columns import KEY, SEQ, TS
from rillet.functions.payload import DEAL_PAYLOAD_DDL, corrupt_of, with_payload
from rillet.functions.text import utf8_text
from rillet.sources.tables import BROKER_RECORD_DDL, stream_files, table_path, with_clock

DEAL_TOPICS = ("deal-events", "deal-amends")
HEARTBEAT_TOPIC = "ops-heartbeat"


def kafka_options(client: dict, topics: Iterable[str]) -> dict:
    """Reader options for a subscription: client settings pass through with the
    ``kafka.`` prefix the Spark connector expects; reader settings pass as they are."""
    reader_keys = {"startingOffsets", "endingOffsets", "maxOffsetsPerTrigger",
                   "failOnDataLoss", "minPartitions", "includeHeaders"}
    opts = {"subscribe": ",".join(topics)}
    for k, v in (client or {}).items():
        if k in reader_keys:
            opts[k] = str(v)
        elif k == "auto.offset.reset":
            opts["startingOffsets"] = "earliest" if v == "earliest" else "latest"
        else:
            opts[k if k.startswith("kafka.") else f"kafka.{k}"] = str(v)
    return opts


def kafka_source(spark: SparkSession, client: dict, topics: Iterable[str],
                 stream: bool = True) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster (needs the Spark Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**kafka_options(client, topics)).load()


def broker_records(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                   stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records captured in files with the Kafka source columns."""
    if stream:
        df = stream_files(spark, path, BROKER_RECORD_DDL, max_files_per_trigger)
    else:
        df = spark.read.schema(BROKER_RECORD_DDL).parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def records_as_text(df: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (invalid bytes replaced, nulls kept)."""
    return df.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"),
                     "topic", "partition", "offset", "timestamp", "timestampType")


def read_kafka_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every broker record with key and value as text and its position and time."""
    from rillet.operators.partitioning import spread_small_input
    return records_as_text(spread_small_input(broker_records(spark, table_path(root, "bus_messages"))))


def with_broker_clock(df: DataFrame) -> DataFrame:
    """Arrival time as the clock and the record position as the tie-breaker; the
    message key (as text) becomes the flow key."""
    return (df.withColumn(KEY, utf8_text("key"))
              .withColumn(TS, F.col("timestamp"))
              .withColumn(SEQ, F.struct("partition", "offset")))


def decode_records(df: DataFrame, schema=DEAL_PAYLOAD_DDL, value: str = "value",
                   corrupt: str = "_corrupt", keep: Iterable[str] = ()) -> DataFrame:
    """Typed rows from raw payloads by a declared schema, marking undecodable ones.

    ``keep`` names record columns carried next to the payload fields.
    """
    decoded = with_payload(df, schema, value).select(*keep, "_p", corrupt_of(value).alias(corrupt))
    names = [f.name for f in decoded.schema["_p"].dataType.fields]
    return decoded.select(*keep, *[F.col("_p").getField(n).alias(n) for n in names], corrupt)


def payload_rows(records: DataFrame, schema=DEAL_PAYLOAD_DDL) -> DataFrame:
    """Broker records as rows of a flow: the payload's fields, the message key as the
    flow key, arrival time as the clock and the position as the tie-breaker.  A
    payload that cannot be decoded gives null fields."""
    position = ["timestamp", "partition", "offset"]
    rows = decode_records(records.withColumn(KEY, utf8_text("key")), schema, keep=[KEY, *position])
    return with_clock(rows, "timestamp", F.struct("partition", "offset")).drop("_corrupt", *position)
