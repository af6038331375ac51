"""Micro-batches and time windows over the clock column.

Batches and windows are aligned to the epoch and labelled by their exclusive end
in epoch milliseconds.  A window of length ``L`` emitted every ``S`` holds the rows
with ``E - L <= t < E`` for every multiple ``E`` of ``S``; the *fixed* form emits
every batch interval ``B`` whatever slide is declared, so its outputs overlap.

Aggregates over sliding windows are computed in two levels: rows are first
reduced per bucket of ``gcd(L, S)`` (a bucket lies wholly inside or outside every
window), and only those partial results are copied into the windows covering
them.  The copy factor ``L / S`` therefore multiplies partial aggregates, not
rows, and the hot key is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.columns import BATCH, HOUR, TS
from rillet.functions.numeric import as_money
from rillet.functions.time import HOUR_MS, epoch_ms, period_end, window_ends

DEFAULT_BATCH_MS = 30_000
# Start of the stretch of time that a partial aggregate covers.
BUCKET = "_bucket"


def assign_batches(df: DataFrame, batch_ms: int = DEFAULT_BATCH_MS, clock: str = TS,
                   out: str = BATCH) -> DataFrame:
    """Label each row with the end of its micro-batch: ``floor(t / B) * B + B``."""
    if batch_ms <= 0:
        raise ValueError("batch interval must be positive")
    if HOUR_MS % batch_ms:
        df = df.drop(HOUR)
    return df.withColumn(out, period_end(epoch_ms(clock), batch_ms))


def window_rows(df: DataFrame, length_ms: int, slide_ms: int, clock: str = TS,
                out: str = BATCH) -> DataFrame:
    """Every slide, emit the rows of the last ``length``: one output row per
    (window, row) pair, trailing windows included.  Tumbling when slide = length."""
    _check(length_ms, slide_ms)
    return df.drop(HOUR).withColumn(out, F.explode(window_ends(epoch_ms(clock), length_ms, slide_ms)))


def window_fixed_rows(df: DataFrame, length_ms: int, batch_ms: int, clock: str = TS,
                      out: str = BATCH) -> DataFrame:
    """The fixed form: at every batch end, the rows of the last ``length``."""
    return window_rows(df, length_ms, batch_ms, clock, out)


def _check(length_ms: int, slide_ms: int) -> None:
    if length_ms <= 0 or slide_ms <= 0:
        raise ValueError("window length and slide must be positive")


# --------------------------------------------------------------------------------
# Decomposable aggregates
# --------------------------------------------------------------------------------

@dataclass(frozen=True)
class Agg:
    """An aggregate that can be computed per bucket and merged across buckets.

    ``kind`` is one of ``count``, ``count_col``, ``sum``, ``money``, ``min``, ``max``.
    ``money`` is the exact two-place decimal sum, returned as double.
    """
    kind: str
    column: str | None = None

    def partial(self) -> Column:
        c = F.col(self.column) if self.column else None
        return {
            "count": lambda: F.count(F.lit(1)),
            "count_col": lambda: F.count(c),
            "sum": lambda: F.sum(c),
            "money": lambda: F.sum(as_money(c)),
            "min": lambda: F.min(c),
            "max": lambda: F.max(c),
        }[self.kind]()

    def merge(self, name: str) -> Column:
        c = F.col(name)
        if self.kind in ("count", "count_col", "sum", "money"):
            return F.sum(c)
        return F.min(c) if self.kind == "min" else F.max(c)

    def final(self, name: str) -> Column:
        c = F.col(name)
        return c.cast("double") if self.kind == "money" else c


def count() -> Agg:
    return Agg("count")


def money_total(column: str) -> Agg:
    return Agg("money", column)


def aggregate_partials(df: DataFrame, keys: list, aggs: dict[str, Agg]) -> DataFrame:
    return df.groupBy(*keys).agg(*[a.partial().alias(n) for n, a in aggs.items()])


def finish(df: DataFrame, keys: list, aggs: dict[str, Agg]) -> DataFrame:
    return df.select(*keys, *[a.final(n).alias(n) for n, a in aggs.items()])


def combine_partials(parts: DataFrame, keys: list, aggs: dict[str, Agg]) -> DataFrame:
    """One partial aggregate per key from any number of them."""
    merged = parts.groupBy(*keys).agg(*[a.merge(n).alias(n) for n, a in aggs.items()])
    # Sums of decimals grow wider; partial ones keep their type.
    return merged.select(*[F.col(c).cast(parts.schema[c].dataType).alias(c) for c in parts.columns])


def merge_partials(parts: DataFrame, keys: list, aggs: dict[str, Agg]) -> DataFrame:
    """Final aggregates from any number of partial ones per key."""
    return finish(parts.groupBy(*keys).agg(*[a.merge(n).alias(n) for n, a in aggs.items()]), keys, aggs)


def window_aggregate(df: DataFrame, length_ms: int, slide_ms: int, keys: list[str],
                     aggs: dict[str, Agg], clock: str = TS, out: str = BATCH) -> DataFrame:
    """Per window and key, decomposable aggregates over sliding windows.

    One row per window end and key holding rows.  Rows are reduced per
    ``gcd(L, S)`` bucket first, then each bucket's partial is merged into the
    windows that cover it.
    """
    parts = bucket_partials(df, length_ms, slide_ms, keys, aggs, clock)
    return merge_buckets(parts, length_ms, slide_ms, keys, aggs, out)


def bucket_partials(df: DataFrame, length_ms: int, slide_ms: int, keys: list[str],
                    aggs: dict[str, Agg], clock: str = TS) -> DataFrame:
    """Partial aggregates per key and bucket.  Those of several inputs can be put
    together in any order before :func:`merge_buckets`."""
    _check(length_ms, slide_ms)
    t = epoch_ms(clock)
    return aggregate_partials(df.withColumn(BUCKET, t - F.pmod(t, F.lit(gcd(length_ms, slide_ms)))),
                              [*keys, BUCKET], aggs)


def merge_buckets(parts: DataFrame, length_ms: int, slide_ms: int, keys: list[str],
                  aggs: dict[str, Agg], out: str = BATCH) -> DataFrame:
    """Windows from the partial aggregates of their buckets."""
    exploded = parts.withColumn(out, F.explode(window_ends(F.col(BUCKET), length_ms, slide_ms)))
    return merge_partials(exploded, [out, *keys], aggs)


def window_aggregate_exprs(df: DataFrame, length_ms: int, slide_ms: int, keys: list[str],
                           exprs: dict[str, Column | str], clock: str = TS,
                           out: str = BATCH) -> DataFrame:
    """Per window and key, arbitrary aggregate expressions (SQL text or Columns).

    Non-decomposable expressions cannot be pre-aggregated per bucket, so each row is
    copied into its windows first.
    """
    cols = [(F.expr(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()]
    return window_rows(df, length_ms, slide_ms, clock, out).groupBy(out, *keys).agg(*cols)


def fill_periods(spark: SparkSession, df: DataFrame, column: str, step_ms: int,
                 fills: dict[str, object]) -> DataFrame:
    """Add a row for every multiple of ``step_ms`` between the smallest and largest
    value of ``column`` that ``df`` lacks, with the given fill values.

    Only the two bounds reach the driver; the range of ends is generated by Spark.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df
    ends = spark.range(int(bounds["lo"]), int(bounds["hi"]) + step_ms, step_ms).toDF(column)
    other = [c for c in df.columns if c != column]
    filled = ends.join(df, column, "left")
    return filled.select(column, *[F.coalesce(F.col(c), F.lit(fills[c])).alias(c)
                                   if c in fills else F.col(c) for c in other])
