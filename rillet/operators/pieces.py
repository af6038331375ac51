"""Looking back along ordered groups of any length.

A group (all rows of one deal, say) may be too long for one task.  Its rows are range-partitioned
by group and order, which cuts long groups into pieces.  Windows run inside the pieces, and
one small row per piece carries what the next pieces need to know of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import work_root

PIECE = "_piece"


def in_pieces(df: DataFrame, by: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Adds the number of each row's piece, which rises with ``order``.

    The rows are kept in the checkpoint folder, since another run might cut them elsewhere.
    """
    work_root(df.sparkSession)
    n = [partitions] if partitions else []
    return df.repartitionByRange(*n, by, *order).withColumn(PIECE, F.spark_partition_id()).checkpoint()


def _carried(df: DataFrame, by: str, sums: list[Column], carry: list[Column]) -> DataFrame:
    """The rows with what ``carry`` makes of the earlier pieces' ``sums``; null in first pieces.

    A piece that is not its group's first begins a partition, so there are fewer of them than partitions.
    """
    pieces = df.groupBy(by, PIECE).agg(*sums)
    before = Window.partitionBy(by).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    later = (pieces.select(by, PIECE, F.lag(PIECE).over(Window.partitionBy(by).orderBy(PIECE)).alias("_earlier"),
                           *[c.over(before).alias(f"_carry{i}") for i, c in enumerate(carry)])
             .where("_earlier is not null").drop("_earlier"))
    return df.join(F.broadcast(later), [by, PIECE], "left")


def last_before(df: DataFrame, by: str, order: list[str], columns: list[str]) -> DataFrame:
    """Adds ``before_<column>``, each column's latest non-null value in the earlier rows of the group."""
    at = F.struct(*order)
    sums = [F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(f"_last{i}") for i, c in enumerate(columns)]
    carried = _carried(df, by, sums, [F.last(f"_last{i}", True) for i in range(len(columns))])
    w = Window.partitionBy(by, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return carried.select(*df.columns, *[F.coalesce(F.last(c, True).over(w), f"_carry{i}").alias(f"before_{c}") for i, c in enumerate(columns)])


def running_count(df: DataFrame, by: str, order: list[str], condition: str, name: str) -> DataFrame:
    """Adds how many rows of the group up to and including this one meet ``condition`` (a boolean column)."""
    carried = _carried(df, by, [F.count_if(condition).alias("_n")], [F.sum("_n")])
    w = Window.partitionBy(by, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return carried.select(*df.columns, (F.count_if(condition).over(w) + F.coalesce("_carry0", F.lit(0))).alias(name))
