"""How good the documents of a web site and of its sections are, from few ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import read_table

#: How many documents the wider share counts for.
PRIOR = 5


def site_shares(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """The share of good documents per site, and per site and path.

    Needs ``site``, ``path`` and ``good``; other columns are ignored.  Rows without site or rating do
    not count, and those without path count for their site only.  Sites are compared in lower
    case.  Returns ``site``, ``path`` (null for the site as a whole), ``n``, ``raw_share`` and ``share``: the
    estimate after adding ``prior`` documents of the wider share, which is that of all documents for a
    site and that of its site for a path.  No rated documents give no rows.
    """
    counts = (docs.where("site is not null and good is not null").groupBy(F.lower("site").alias("site"), "path")
              .agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("n_good")))
    total = counts.agg(F.sum("n_good") / F.sum("n")).first()[0]
    share = lambda wider: (F.col("n_good") + prior * wider) / (F.col("n") + prior)
    sites = (counts.groupBy("site").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good"))
             .withColumn("share", share(F.lit(total).cast("double"))))
    paths = counts.where("path is not null").join(sites.select("site", F.col("share").alias("wider")), "site").withColumn("share", share(F.col("wider")))
    columns = ["site", "path", "n", (F.col("n_good") / F.col("n")).alias("raw_share"), "share"]
    return sites.withColumn("path", F.lit(None).cast("string")).select(columns).union(paths.select(columns))


def quality_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shares of good documents for all rated sites and paths."""
    return site_shares(read_table(spark, sf_dir, "site_documents"))


QUALITY_BY_SITE_SQL = """
WITH d AS (SELECT lower(site) AS site, path, good FROM site_documents WHERE site IS NOT NULL AND good IS NOT NULL),
s AS (SELECT site, count(*) AS n, avg(good::INT) AS raw_share,
             (count(*) FILTER (WHERE good) + 5 * (SELECT avg(good::INT) FROM d)) / (count(*) + 5) AS share FROM d GROUP BY site)
SELECT site, NULL::VARCHAR AS path, n, raw_share, share FROM s
UNION ALL
SELECT site, d.path, count(*), avg(good::INT), (count(*) FILTER (WHERE good) + 5 * any_value(s.share)) / (count(*) + 5)
FROM d JOIN s USING (site) WHERE d.path IS NOT NULL GROUP BY site, d.path
"""
