"""Sinks that survive replays and restarts.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
micro-batch with the same batch id.  A :class:`ReplaySafeTable` therefore writes
every micro-batch into partitions tagged with its batch id, overwriting only
those partitions, so a replayed micro-batch replaces what it wrote before and
never duplicates it.  (A replay reads the same source offsets, so it writes the
same rows into the same partitions; dynamic overwrite replaces exactly those.)
The files live under a caller-chosen folder and are registered as a catalog
table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

TRIGGER = "_trigger"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class ReplaySafeTable:
    """A catalog table appended one micro-batch at a time, idempotently.

    Rows are tagged with the micro-batch's id.  With another ``tag``, a long column of
    the rows that says where they come from, the input may also be written again from
    a new checkpoint or in other micro-batches: all rows of one origin must arrive
    in one micro-batch, and they replace what was written of it before.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: StructType,
                 partition_by: Sequence[str] = (), tag: str = TRIGGER):
        self.spark = spark
        self.name = name
        self.path = path
        self.tag = tag
        self.partition_by = [*partition_by, tag]
        full = StructType([f for f in schema.fields if f.name != tag])
        full = full.add(tag, LongType())
        if not spark.catalog.tableExists(name):
            if path_exists(spark, path):
                # A restarted job attaches to the files its earlier runs wrote.
                spark.catalog.createTable(name, path=path, source="parquet")
                self.refresh()
            else:
                ddl = spark.createDataFrame([], full)._jdf.schema().toDDL()
                parts = ", ".join(f"`{c}`" for c in self.partition_by)
                spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({parts}) "
                          f"LOCATION '{path}'")
        self._fresh = True

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, replacing whatever an earlier attempt of the same
        batch id wrote.

        With data partition columns, rows are first range-partitioned by them (and
        a row hash, so a hot partition value still spreads over several tasks):
        each task then writes files for a few neighbouring partitions instead of
        one file for every partition.
        """
        self._fresh = False
        data_parts = [c for c in self.partition_by if c != TRIGGER]
        if self.tag == TRIGGER:
            df = df.withColumn(TRIGGER, F.lit(int(batch_id)).cast("bigint"))
        if data_parts:
            df = df.repartitionByRange(*[F.col(c) for c in data_parts], F.xxhash64(*df.columns))
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*self.partition_by).parquet(self.path))
        if not data_parts:
            # One new partition per micro-batch: register it so readers of the
            # catalog table see it while the stream runs.
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS "
                           f"PARTITION ({TRIGGER} = {int(batch_id)})")
            self.spark.catalog.refreshTable(self.name)
            self._fresh = True

    def refresh(self) -> None:
        """Register partitions written since the last refresh."""
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(self.name)
        self._fresh = True

    def read(self) -> DataFrame:
        if not self._fresh:
            self.refresh()
        return self.spark.table(self.name)

    def written_before(self, batch_id: int) -> DataFrame:
        """Rows written by micro-batches with a smaller batch id (read by path, so
        rows of the running query are visible without a catalog refresh)."""
        schema = self.spark.table(self.name).schema
        if int(batch_id) == 0 or not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        # With the declared schema a folder without files reads as empty, and any other fault surfaces.
        return self.spark.read.schema(schema).parquet(self.path).where(
            F.col(TRIGGER) < F.lit(int(batch_id)))


def run_available(writer: DataStreamWriter, checkpoint: str, spark: SparkSession | None = None,
                  settings: dict[str, str] | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``.

    ``settings`` of the session ``spark`` hold for this query alone, which copies them when it starts.
    """
    before = {k: spark.conf.get(k, None) for k in settings or {}}
    try:
        for k, v in (settings or {}).items():
            spark.conf.set(k, v)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def append_each_batch(stream: DataFrame, table: ReplaySafeTable, checkpoint: str,
                      transform: Callable[[DataFrame, int], DataFrame] | None = None) -> ReplaySafeTable:
    """Append every micro-batch of ``stream`` (optionally transformed) to ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(transform(batch, batch_id) if transform else batch, batch_id)

    run_available(stream.writeStream.foreachBatch(sink), checkpoint)
    table.refresh()
    return table
