"""Mixing document sources to target weights by Pareto order sampling.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import read_table, stash

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a block of the random order, about.
BLOCK_ROWS = 5000
#: Further passes over the block where a source's target is reached, to fill its rest at once.
FILLS = 4


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code-point order, null last.  The targets sum
    to ``share`` of all sizes where the limits allow it: none is above ``most`` times
    its source's size, and what is cut off is shared among the others by weight.
    Sources fill up in the order of limit / weight, so running sums find the level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rows = (sources.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * most)
            .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * share)
            .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("open"))
            .withColumn("free", F.col("level") * F.col("weight") <= F.col("limit")))
    level = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(Window.partitionBy())["level"]
    return (rows.withColumn("at", level)
            .withColumn("target", F.least("limit", F.coalesce(F.col("at") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def _uniform(key: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the key and the seed only."""
    return (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)


def _fill(rows: DataFrame) -> DataFrame:
    """Sets ``more`` for further texts, in their order, that fit the ``gap`` of their source; drops ``gap``."""
    fits = ~F.col("more") & (F.col("size") <= F.col("gap")) & (F.col("size") > 0)
    running = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.where(fits).groupBy("source", "block").agg(F.sum("size").alias("block_size"), F.first("gap").alias("goal"))
              .withColumn("room", F.col("goal") - F.coalesce(F.sum("block_size").over(running), F.lit(0)))
              .select(F.col("source").alias("s"), F.col("block").alias("b"), "block_size", "room"))
    placed = rows.join(blocks, F.expr("s <=> source and b = block"), "left").drop("s", "b")
    at_edge = F.coalesce((F.col("room") < F.col("block_size")) & (F.col("room") > 0), F.lit(False))

    full = placed.where(~at_edge).withColumn("more", F.col("more") | (fits & F.coalesce(F.col("room") >= F.col("block_size"), F.lit(False))))
    edge = placed.where(at_edge).withColumn("gap", F.col("room"))
    for _ in range(1 + FILLS):
        order = Window.partitionBy("source", "block").orderBy("odds", "doc_id", "size")
        edge = (edge.withColumn("sum", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("new", fits & (F.col("sum") <= F.col("gap")))
                .withColumn("gap", F.col("gap") - F.sum(F.when(F.col("new"), F.col("size")).otherwise(0)).over(Window.partitionBy("source", "block")))
                .withColumn("more", F.col("more") | F.col("new")).drop("sum", "new"))
    return full.unionByName(edge).drop("gap", "room", "block_size")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 2) -> DataFrame:
    """How many copies of every document a mix takes so that sources reach their targets.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns per
    row ``doc_id``, ``size`` (words; 0 for null), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words taken).  Every document gets the whole copies that
    its source's ratio of target to size contains.  For the fraction left, documents
    are ranked by random odds divided by inclusion odds, and the first ones that fit
    the rest of the target are taken once more; then smaller ones further down the
    order fill what remains.  Hence no document is taken more than ``ceil(most)``
    times, and a source misses its target by less than its smallest unused texts.
    Reruns agree; equal rows may differ only in which of them is taken.  Rows without
    a word take nothing.

    The order is cut into blocks with known sums, so only the block in which a source
    reaches its target is sorted.  What a long text leaves open there is filled from the
    other blocks in the same way, until no unused text fits.
    """
    sized = stash(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    plan = stash(source_targets(sources.drop("rows"), weights, share, most).alias("t")
                 .join(sources.select(F.col("source").alias("s"), "rows"), F.expr("s <=> source")).drop("s")
                 .withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
                 .withColumn("whole", F.floor(F.col("ratio") + 1e-9))
                 .withColumn("chance", F.greatest(F.lit(0.0), F.col("ratio") - F.col("whole")))
                 .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
                 .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS)), "source-plan")

    u = _uniform(F.struct("doc_id", "size"), seed)
    odds = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    # odds * inclusion odds / (1 + that) is uniform again, so blocks hold like numbers of documents.
    even = F.col("odds") * F.col("chance") / (1 - F.col("chance"))
    ranked = (sized.join(plan.withColumnRenamed("source", "s"), F.expr("s <=> source")).drop("s")
              .withColumn("odds", F.when(F.col("chance") > 0, odds))
              .withColumn("block", F.coalesce(F.floor(even / (1 + even) * F.col("blocks")), F.lit(0))))
    chosen = ranked.withColumn("more", F.lit(False)).withColumn("gap", F.col("rest"))
    while True:
        chosen = stash(_fill(chosen), "mix-order")
        gaps = stash(chosen.groupBy("source").agg((F.first("rest") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("gap"),
                                                  F.min(F.when(~F.col("more") & (F.col("size") > 0), F.col("size"))).alias("least")), "mix-gaps")
        if gaps.where("least <= gap").isEmpty():
            break
        chosen = chosen.join(gaps.select(F.col("source").alias("s"), "gap"), F.expr("s <=> source")).drop("s")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("more").cast("long")).otherwise(F.lit(0)).cast("long")
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of all documents at 150 % of their words, sources weighted 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
