"""Stored tables as flow sources, read as tables or as streams of their files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.columns import SEQ, TS

# Declared schema of the stored deal history written by the sink.
TRADE_EVENTS_DDL = (
    "event_seq bigint, event_time timestamp, ingest_time timestamp, deal_id string, "
    "account string, kind string, amount double, ccy string, note string, "
    "party struct<name: string, geo: struct<city: string, country: string>>, "
    "tags array<string>"
)

# Columns of a broker record as the Kafka source returns them.
BROKER_RECORD_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

KNOWN_KEYS_DDL = "row_key string, loaded_at timestamp, loaded_by string"
UNRESOLVED_DDL = "row_key string, event string, updated_at timestamp"


def table_path(root: str, name: str) -> str:
    """Path of a named table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_files(spark: SparkSession, path: str, schema,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream over the files of ``path``.

    A folder streams every file in it, in order of modification time.  A single
    file is streamed through its parent folder with a name filter, since a file
    stream watches folders.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = path.rstrip("/")
    if os.path.isfile(target) or target.endswith(f".{fmt}") and not os.path.isdir(target):
        folder, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(target)


def with_clock(df: DataFrame, clock: str, sequence) -> DataFrame:
    """Name the clock and tie-breaker columns of a source as ``_ts`` and ``_seq``.

    A wall-clock column (``timestamp_ntz``) is read as a UTC instant (sessions run
    on UTC), since epoch arithmetic and watermarks need instants.
    """
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    ts = F.col(clock)
    if isinstance(df.schema[clock].dataType, T.TimestampNTZType):
        ts = ts.cast("timestamp")
    return df.withColumn(TS, ts).withColumn(SEQ, seq)


def history_source(spark: SparkSession, path: str, *, stream: bool = False,
                   clock: str = "ingest_time", sequence: str = "event_seq",
                   schema=TRADE_EVENTS_DDL,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored deal history with its declared schema, clock and sequence named."""
    if stream:
        df = stream_files(spark, path, schema, max_files_per_trigger)
    else:
        df = spark.read.schema(schema).parquet(path)
    return with_clock(df, clock, sequence)


def read_history_source(spark: SparkSession, root: str) -> DataFrame:
    """Stored deal history as a flow source: every row, ``_ts`` = ingest time, ``_seq`` = event sequence."""
    return history_source(spark, table_path(root, "trade_events"))
