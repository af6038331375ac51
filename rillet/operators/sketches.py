"""Approximate analytics: distinct counts, quantiles and heavy hitters.

All of them are single aggregations with mergeable partial states, so they run
with map-side combine and never gather a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Log2 of the HLL sketch size: 2^14 slots, relative error about 0.8% once a group
# is large; smaller groups are held as exact hash coupons.
HLL_LG_K = 14


def distinct_sketch(column) -> "F.Column":
    """Mergeable distinct-count sketch (DataSketches HLL) of a column's non-null values."""
    return F.hll_sketch_agg(column, HLL_LG_K)


def sketch_estimate(sketch) -> "F.Column":
    return F.hll_sketch_estimate(sketch)


def approx_distinct(df: DataFrame, keys: list, column: str, out: str = "distinct") -> DataFrame:
    """Estimated distinct non-null values per group.

    The sketch keeps exact hash coupons while a group is small (so small counts
    are exact) and switches to HLL registers as it grows; partial sketches merge
    across partitions, so no group's values are gathered in one place.
    """
    agg = df.groupBy(*keys).agg(distinct_sketch(column).alias("_sketch"))
    return agg.select(*keys, sketch_estimate("_sketch").alias(out))


def approx_quantiles(df: DataFrame, keys: list, column: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group the exact count ``n`` and values present in the group whose rank is
    within ``1 / accuracy`` of ``n`` of the exact rank of each probability."""
    pct = F.percentile_approx(column, list(probs.values()), accuracy)
    agg = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def heavy_hitters(df: DataFrame, keys: list[str], item: str, min_share: float,
                  count_out: str = "n_est", total_out: str = "n_day") -> DataFrame:
    """Items carrying at least ``min_share`` of their group's rows, with counts.

    Counting per (group, item) is a combinable aggregation whose output is bounded
    by the distinct pairs, so the counts are exact and as cheap as a sketch.
    """
    group = list(keys) or ["_all"]
    rows = df.where(F.col(item).isNotNull())
    if not keys:
        rows = rows.withColumn("_all", F.lit(0))
    counts = rows.groupBy(*group, item).agg(F.count(F.lit(1)).alias(count_out))
    totals = rows.groupBy(*group).agg(F.count(F.lit(1)).alias(total_out))
    kept = counts.join(totals, group).where(F.col(count_out) >= F.lit(min_share) * F.col(total_out))
    return kept.drop("_all")


def exact_percentiles(df: DataFrame, keys: list[str], column: str, probs: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: for each probability ``p`` the
    smallest value with at least ``p`` of the group at or below it (rank
    ``ceil(p * n)``), plus the group size ``n``.

    Values are first counted per (group, value) with map-side combine.  The
    running count over each group's ordered values is then computed without
    gathering a group: the counts are range-partitioned by (group, value) and
    checkpointed, each partition sums its share per group, and those small
    per-partition totals give every partition its starting count.  Ranks use
    exact integer arithmetic on the probability's fraction.
    """
    from fractions import Fraction

    from rillet.session import work_root

    spark = df.sparkSession
    counts = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(
        F.count(F.lit(1)).alias("_c"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    ordered = (counts.repartitionByRange(n_parts, *[F.col(k).asc_nulls_first() for k in keys],
                                         F.col(column).asc())
               .withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    local = Window.partitionBy("_pid", *keys).orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ordered.withColumn("_local", F.sum("_c").over(local))
    totals = ordered.groupBy("_pid", *keys).agg(F.sum("_c").alias("_part"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = (totals.withColumn("_before", F.coalesce(F.sum("_part").over(before), F.lit(0)))
                     .withColumn("_n", F.sum("_part").over(whole)).drop("_part"))
    if offsets.count() <= 2_000_000:
        offsets = F.broadcast(offsets)
    cond = [with_local["_pid"] == offsets["_pid"],
            *[with_local[k].eqNullSafe(offsets[k]) for k in keys]]
    cum = with_local.join(offsets, cond).select(
        *[with_local[k] for k in keys], with_local[column],
        (F.col("_before") + F.col("_local")).alias("_cum"), F.col("_n"))
    picks = []
    for name, p in probs.items():
        frac = Fraction(str(p)).limit_denominator(1_000_000)
        rank = F.floor((F.col("_n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                       .cast("bigint") / F.lit(frac.denominator))
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.col(column))).alias(name))
    return cum.groupBy(*keys).agg(F.max("_n").alias("n"), *picks)
