"""Partitioning and caching steps."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.columns import BATCH

DEFAULT_PARTITIONS = 4

# Storage levels by the names flow configs use, including the serialized names the
# JVM API knows; in PySpark data is always stored serialized, so each maps to the
# level with the same memory, disk and replication settings.
STORAGE_LEVELS = {
    "NONE": StorageLevel.NONE if hasattr(StorageLevel, "NONE") else StorageLevel(False, False, False, False),
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "DISK_ONLY_2": StorageLevel.DISK_ONLY_2,
    "DISK_ONLY_3": StorageLevel.DISK_ONLY_3,
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_ONLY_2": StorageLevel.MEMORY_ONLY_2,
    "MEMORY_ONLY_SER": StorageLevel.MEMORY_ONLY,
    "MEMORY_ONLY_SER_2": StorageLevel.MEMORY_ONLY_2,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_2": StorageLevel.MEMORY_AND_DISK_2,
    "MEMORY_AND_DISK_SER": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_SER_2": StorageLevel.MEMORY_AND_DISK_2,
    "MEMORY_AND_DISK_DESER": StorageLevel.MEMORY_AND_DISK_DESER,
    "OFF_HEAP": StorageLevel.OFF_HEAP,
}


def storage_level(name: str) -> StorageLevel:
    """The storage level for a configured name; unknown names fail at once."""
    key = str(name).strip().upper()
    if key not in STORAGE_LEVELS:
        raise ValueError(f"unknown storage level {name!r}")
    return STORAGE_LEVELS[key]


def persist(df: DataFrame, level: str = "MEMORY_AND_DISK") -> DataFrame:
    """Cache the batch at a named storage level (see :func:`persisted` to release)."""
    return df.persist(storage_level(level))


@contextmanager
def persisted(df: DataFrame, level: str = "MEMORY_AND_DISK"):
    """Cache a batch for the steps inside the block and release it afterwards."""
    lvl = storage_level(level)
    cached = df.persist(lvl)
    try:
        yield cached
    finally:
        cached.unpersist()


def repartition_even(df: DataFrame, n: int = DEFAULT_PARTITIONS, batch: str = BATCH) -> DataFrame:
    """Spread rows over ``n`` partitions so that, within each batch, partition
    sizes differ by at most one row whatever the key skew.

    Each row gets its position within its batch (computed distributedly) and goes
    to partition ``position mod n``.
    """
    from rillet.operators.ordering import number_rows

    n = int(n)
    if n <= 0:
        raise ValueError("number of partitions must be positive")
    groups = [batch] if batch in df.columns else []
    # Any order spreads a batch over all range partitions; a row hash needs no sort key.
    numbered = number_rows(df, groups, [F.xxhash64(*df.columns).asc()], pos="_pos")
    return numbered.repartitionById(n, F.pmod(F.col("_pos") - 1, F.lit(n)).cast("int")).drop("_pos")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over the cluster's cores when it arrives in fewer
    splits than there are cores, so CPU-heavy per-row work (payload parsing) runs
    in parallel.  Large inputs already have enough splits and are left as they are,
    so no shuffle is added at scale; streams are left as they are too."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
