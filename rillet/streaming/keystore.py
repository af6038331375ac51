"""A store of keys that several loaders fill side by side.

A loader claims the keys of a micro-batch before it loads them.  Whoever claims a key first
owns it, so each key is loaded by one loader, and a loader that repeats a micro-batch still
owns what its first attempt has claimed.

Claimed keys are written as a *segment*, in buckets by a hash of the key, with a Bloom filter for
every bucket.  A numbered file lists the segments that count.  It is only ever created, never
replaced: a loader that finds its number taken looks at the segments that came in between and tries
the next.  A lookup reads the filters first, then only the buckets that may hold its keys.
"""

from __future__ import annotations

import json
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a Bloom filter per key, bits that are set for a key, and bits in a stored bitmap.
BITS_PER_KEY = 16
SET_BITS = 5
BITMAP = 32_768
#: Small segments that are merged into one.
MERGED = 4

KEYS = "key string, loader string"
FILTERS = "segment string, bucket bigint, chunk bigint, bits binary"
_locks: dict[str, threading.Lock] = {}


class KeyStore:
    """The keys below ``path``, each with the ``loader`` that owns it.

    ``known`` (one text column) holds the keys that nobody has to load; they are taken in when
    the store is new.  Null keys are ignored.  ``buckets`` is fixed with the first segment; choose it so
    that a bucket of all keys fits well into a task.
    """

    def __init__(self, spark: SparkSession, path: str, known: DataFrame | None = None, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path, buckets
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(conf)
        self._files = hadoop.FileContext.getFileContext(self._path(path).toUri(), conf) if "://" in path else hadoop.FileContext.getFileContext(conf)
        self._no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        # Some local file systems do not create files exclusively; loaders of one process take turns.
        self._lock = _locks.setdefault(path, threading.Lock())
        version, state = self._latest()
        if version < 0:
            first = known.select(F.col(known.columns[0]).cast("string").alias("key")) if known is not None else spark.createDataFrame([], "key string")
            self._add(first.where("key is not null").distinct().withColumn("loader", F.lit(None).cast("string")), version, state)
        else:
            self.buckets = state["buckets"]

    # List of segments -----------------------------------------------------------

    def _latest(self) -> tuple[int, dict]:
        folder = self._path(f"{self.path}/log")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        version = max((int(n) for n in names if n.isdigit()), default=-1)
        if version < 0:
            return version, {"buckets": self.buckets, "segments": {}}
        file = self._fs.open(self._path(f"{self.path}/log/{version}"))
        try:
            return version, json.loads(bytes(file.readAllBytes()).decode())
        finally:
            file.close()

    def _commit(self, version: int, state: dict) -> bool:
        """Creates the list with this number; false if another loader was faster."""
        draft = self._path(f"{self.path}/log/.{uuid.uuid4().hex}")
        final = self._path(f"{self.path}/log/{version}")
        file = self._fs.create(draft, False)
        file.write(bytearray(json.dumps(state).encode()))
        file.close()
        with self._lock:
            try:
                self._files.rename(draft, final, self._no_options)
                return True
            except Py4JJavaError as refused:
                self._fs.delete(draft, False)
                if "FileAlreadyExists" in str(refused.java_exception):
                    return False
                raise

    # Segments -----------------------------------------------------------------------

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.buckets))

    @staticmethod
    def _chunk(chunks: Column) -> Column:
        return F.pmod(F.xxhash64("key", F.lit("chunk")), chunks)

    @staticmethod
    def _positions() -> list[Column]:
        return [F.pmod(F.xxhash64("key", F.lit(i)), F.lit(BITMAP)) for i in range(SET_BITS)]

    def _write(self, keys: DataFrame) -> tuple[str, dict]:
        """A new segment of distinct ``keys`` with their loaders; it does not count yet."""
        name = uuid.uuid4().hex
        folder = f"{self.path}/keys/{name}"
        keys.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        stored = self.spark.read.schema(f"{KEYS}, bucket bigint").parquet(folder)
        n = stored.count()
        chunks = -(-n * BITS_PER_KEY // BITMAP // self.buckets) or 1
        bits = stored.select("bucket", self._chunk(F.lit(chunks)).alias("chunk"), F.explode(F.array(*self._positions())).alias("bit"))
        (bits.groupBy("bucket", "chunk").agg(F.bitmap_construct_agg("bit").alias("bits"))
         .select(F.lit(name).alias("segment"), "bucket", "chunk", "bits").write.parquet(f"{self.path}/filters/{name}"))
        return name, {"keys": n, "chunks": chunks, "buckets": [int(s.getPath().getName().split("=")[1]) for s in
                                                             self._fs.listStatus(self._path(folder)) if "=" in s.getPath().getName()]}

    def _add(self, keys: DataFrame, version: int, state: dict) -> bool:
        name, segment = self._write(keys)
        return self._commit(version + 1, state | {"segments": state["segments"] | {name: segment}})

    def places(self, keys: DataFrame, segments: dict[str, dict]) -> list[tuple[str, int]]:
        """The buckets (segment, number) whose filters do not rule out all of ``keys``."""
        if not segments:
            return []
        listed = F.array(*[F.struct(F.lit(n).alias("segment"), F.lit(s["chunks"]).alias("chunks")) for n, s in segments.items()])
        probes = (keys.select("key", self._bucket().alias("bucket"), F.explode(listed).alias("s"))
                  .select("s.segment", "bucket", self._chunk(F.col("s.chunks")).alias("chunk"),
                          F.array(*self._positions()).alias("positions")))
        filters = self.spark.read.schema(FILTERS).parquet(*[f"{self.path}/filters/{n}" for n in segments])

        def is_set(at: Column) -> Column:
            byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, (at % 8).cast("int")) == 1

        hits = probes.join(filters, ["segment", "bucket", "chunk"]).where(F.forall("positions", is_set))
        return [(r["segment"], r["bucket"]) for r in hits.select("segment", "bucket").distinct().collect()]

    def _owners(self, keys: DataFrame, segments: dict[str, dict]) -> DataFrame:
        """Those of ``keys`` that the segments hold, with their loaders."""
        folders = [f"{self.path}/keys/{s}/bucket={b}" for s, b in self.places(keys, segments)]
        if not folders:
            return self.spark.createDataFrame([], KEYS)
        return self.spark.read.schema(KEYS).parquet(*folders).join(keys, "key", "left_semi")

    # What loaders and readers call ------------------------------------------------------

    def claim(self, keys: DataFrame, loader: str) -> DataFrame:
        """The ``keys`` (distinct, not null) that ``loader`` owns from now on, or did before.

        Reads the store as it is now, so it also sees what other loaders have just claimed.
        """
        seen: set[str] = set()
        owners = self.spark.createDataFrame([], KEYS)
        while True:
            version, state = self._latest()
            since = {n: s for n, s in state["segments"].items() if n not in seen}
            seen |= set(since)
            owners = owners.unionByName(self._owners(keys, since))
            fresh = keys.join(owners, "key", "left_anti")
            if fresh.isEmpty() or self._add(fresh.withColumn("loader", F.lit(loader)), version, state):
                break
        self._merge_small()
        return keys.join(owners.where(~F.col("loader").eqNullSafe(loader)), "key", "left_anti")

    def _merge_small(self) -> None:
        """Merges the smallest segments once there are several of about one size.

        The merged files stay, as other loaders may be reading them.
        """
        version, state = self._latest()
        chosen, total = [], 0
        for name, s in sorted(state["segments"].items(), key=lambda kv: kv[1]["keys"]):
            if len(chosen) >= 2 and s["keys"] > 2 * total:
                break
            chosen.append(name)
            total += s["keys"]
        if len(chosen) < MERGED:
            return
        name, segment = self._write(self._rows(chosen, state).distinct())
        left = {n: s for n, s in state["segments"].items() if n not in chosen}
        # If another loader was faster, the segments stay as they are until the next time.
        self._commit(version + 1, state | {"segments": left | {name: segment}})

    def _rows(self, names: list[str], state: dict) -> DataFrame:
        folders = [f"{self.path}/keys/{n}/bucket={b}" for n in names for b in state["segments"][n]["buckets"]]
        return self.spark.read.schema(KEYS).parquet(*folders) if folders else self.spark.createDataFrame([], KEYS)

    def read(self) -> DataFrame:
        """All keys with their loaders (null for those that were known from the start)."""
        _, state = self._latest()
        return self._rows(list(state["segments"]), state)
