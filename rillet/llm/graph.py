"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import join_large, stash


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every node that has a link.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and self-links
    do not matter.  Returns ``node, component_id``.  Alternates two steps that
    re-attach neighbours to the smallest node seen, which needs about log(n) rounds
    for any shape of component.  No links give an empty table.
    """
    edges = stash(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if now == before or not now[0]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = join_large(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = join_large(up, least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stash(down.select("e.a", "e.b").where("a <> b").distinct(), "links")
