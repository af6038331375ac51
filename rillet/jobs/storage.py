"""Jobs about reading, writing, caching and spreading the deal history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from rillet.columns import BATCH
from rillet.functions.time import HOUR_MS, epoch_ms, period_end
from rillet.jobs.common import HISTORY_COLUMNS, day_of, history
from rillet.jobs.streams import StreamJob, history_stream
from rillet.operators.partitioning import DEFAULT_PARTITIONS, persisted, storage_level
from rillet.operators.partitioning import repartition_even as spread
from rillet.session import new_run_dir
from rillet.streaming.sinks import run_available
from rillet.sources.tables import TRADE_EVENTS_DDL, read_history_source as _read_history_source

SINK_FOLDER_DDL = TRADE_EVENTS_DDL + ", ingest_date date"


def read_history_source(spark: SparkSession, root: str) -> DataFrame:
    """The stored history as a flow source: ``_ts`` is ingest time, ``_seq`` the event sequence."""
    return _read_history_source(spark, root)


READ_HISTORY_SOURCE_SQL = "SELECT *, ingest_time AS _ts, event_seq AS _seq FROM trade_events"


def write_folder(df: DataFrame, path: str, partition_by: str = "ingest_date") -> None:
    """Write rows as Parquet files partitioned by one column."""
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)


def write_sink_folder(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the history to a folder partitioned by UTC ingest date and read it back."""
    path = out or f"{new_run_dir(spark, 'sink_folder')}/trade_events"
    rows = history(spark, root).select(*HISTORY_COLUMNS) \
        .withColumn("ingest_date", day_of("ingest_time"))
    write_folder(rows, path)
    return spark.read.schema(SINK_FOLDER_DDL).parquet(path).select(*HISTORY_COLUMNS, "ingest_date")


WRITE_SINK_FOLDER_SQL = """
SELECT *, CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS ingest_date FROM trade_events
"""


def persist_batches(spark: SparkSession, root: str, level: str = "MEMORY_AND_DISK_SER",
                    work_dir: str | None = None) -> DataFrame:
    """Stream the history and cache each micro-batch at a named storage level
    while two later steps reuse it (the sink write and a per-batch row count),
    then release it; returns the sink table.  An unknown level name fails before
    the stream starts."""
    storage_level(level)
    job = StreamJob(spark, "persist", work_dir)
    source = history_stream(spark, root).select(*HISTORY_COLUMNS)
    table = job.table("rows", source.schema)
    counts = job.table("batch_counts", StructType([StructField("rows", LongType())]))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch, level) as cached:
            table.write(cached, batch_id)
            counts.write(cached.groupBy().count().withColumnRenamed("count", "rows"), batch_id)

    run_available(source.writeStream.foreachBatch(each_batch), job.checkpoint())
    return table.read().select(*HISTORY_COLUMNS)


PERSIST_BATCHES_SQL = "SELECT * FROM trade_events"


def repartition_even(spark: SparkSession, root: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The history spread over ``n`` partitions (default 4) so that the rows of every
    hourly batch differ by at most one between partitions, whatever the key skew."""
    rows = history(spark, root).select(*HISTORY_COLUMNS, period_end(epoch_ms("ingest_time"), HOUR_MS).alias(BATCH))
    return spread(rows, n, BATCH).drop(BATCH)


REPARTITION_EVEN_SQL = "SELECT * FROM trade_events"
