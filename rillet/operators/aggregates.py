"""Per-batch aggregates: count, distinct, first row per key and reducers.

Each result is per ``_batch`` (or per window when a window step comes first);
without a ``_batch`` column the whole input is one batch.  Native aggregates use
Spark's partial (map-side) aggregation, so a hot key is combined before the
shuffle.  Custom Python reducers are folded in two phases for the same reason.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.columns import BATCH, HOUR, KEY, SEQ, TS
from rillet.operators.windows import Agg, aggregate_partials, fill_periods, finish


def _batch_cols(df: DataFrame, batch: str = BATCH) -> list[str]:
    return [batch] if batch in df.columns else []


def batch_groups(df: DataFrame, batch: str = BATCH) -> list[str]:
    """The columns that tell batches apart, with the hour where rows are stored by it."""
    return [c for c in (HOUR, batch) if c in df.columns] if batch in df.columns else []


def _null_safe_keys(df: DataFrame, keys: list[str]) -> list[str]:
    return [k for k in keys if k in df.columns]


def count_per_batch(df: DataFrame, spark: SparkSession | None = None, batch_ms: int | None = None,
                    batch: str = BATCH, out: str = "n") -> DataFrame:
    """One row per batch with its row count.  With ``batch_ms`` every batch between
    the first and the last non-empty one is reported, empty ones with 0."""
    counts = df.groupBy(*_batch_cols(df, batch)).agg(F.count(F.lit(1)).alias(out))
    if batch_ms and batch in df.columns:
        counts = fill_periods(spark or df.sparkSession, counts, batch, batch_ms, {out: 0})
    return counts


def distinct_per_batch(df: DataFrame, batch: str = BATCH) -> DataFrame:
    """Remove whole-row duplicates within each batch, ignoring the key.

    Nulls equal nulls; arrays and structs compare element by element.  The
    clock and sequence columns are not compared (the earliest copy's are kept) and
    the key is dropped: a distinct batch is unkeyed.
    """
    cols = [c for c in df.columns if c != KEY]
    compare = [c for c in cols if c not in (TS, SEQ)]
    clock = [c for c in cols if c in (TS, SEQ)]
    if not clock:
        return df.select(*cols).dropDuplicates()
    earliest = df.groupBy(*compare).agg(F.min(F.struct(*clock)).alias("_earliest"))
    return earliest.select(*[F.col("_earliest")[c].alias(c) if c in clock else F.col(c) for c in cols])


def first_rows(df: DataFrame, partition: list[str], order: list[Column], n: int = 1,
               pos: str | None = None) -> DataFrame:
    """The first ``n`` rows of each partition group by ``order``.

    A ``row_number`` filter lets Spark insert a group limit before the shuffle, so
    a hot group sends at most ``n`` rows per input partition.
    """
    rn = "_rn" if pos is None else pos
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n)
    return out.drop(rn) if pos is None else out


def first_per_key(df: DataFrame, order: list[Column] | None = None, key: str = KEY,
                  batch: str = BATCH) -> DataFrame:
    """Keep one row per key and batch: the lowest ``(_ts, _seq)``.  No list is built."""
    order = order or [F.col(TS).asc(), F.col(SEQ).asc()]
    return first_rows(df, [*batch_groups(df, batch), key], order)


def reduce_batches(df: DataFrame, aggs: dict[str, Agg | Column | str],
                   batch: str = BATCH) -> DataFrame:
    """Fold each batch to one record; an empty batch gives no record."""
    return reduce_by_keys(df, _batch_cols(df, batch), aggs)


def reduce_by_key(df: DataFrame, aggs: dict[str, Agg | Column | str], key: str = KEY,
                  batch: str = BATCH) -> DataFrame:
    """Fold each key's rows per batch; null keys form one group."""
    return reduce_by_keys(df, [*_batch_cols(df, batch), key], aggs)


def reduce_by_keys(df: DataFrame, keys: list, aggs: dict[str, Agg | Column | str]) -> DataFrame:
    if all(isinstance(a, Agg) for a in aggs.values()):
        return finish(aggregate_partials(df, keys, aggs), keys, aggs)
    cols = [(a.partial() if isinstance(a, Agg) else F.expr(a) if isinstance(a, str) else a).alias(n)
            for n, a in aggs.items()]
    return df.groupBy(*keys).agg(*cols)


def max_row_by_key(df: DataFrame, value: str, tie: str, key: str = KEY,
                   batch: str = BATCH) -> DataFrame:
    """Per key and batch the row with the largest ``value`` (nulls lose), ties to
    the lowest ``tie``: the fold of a reducer that keeps the larger of two rows."""
    return first_rows(df, [*_batch_cols(df, batch), key],
                      [F.col(value).desc_nulls_last(), F.col(tie).asc()])


def fold_by_key(df: DataFrame, keys: list[str], fold: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str | None = None) -> DataFrame:
    """Fold each group with a user function, combining map-side first.

    ``fold`` takes the rows of one group (or partial results of it) as a pandas
    DataFrame and returns one row with the same columns.  It must be associative
    and commutative, as any distributed reducer must be.  Phase one folds each
    group within each input partition (``mapInPandas``), so a hot key reaches the
    shuffle as one row per partition; phase two folds those partial rows.
    """
    schema = schema or df.schema

    def fold_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pdf
        parts = [fold(g) for _, g in pdf.groupby(keys, dropna=False, sort=False)]
        return pd.concat(parts, ignore_index=True)

    def per_partition(batches):
        frames = list(batches)
        if frames:
            yield fold_groups(pd.concat(frames, ignore_index=True))

    partial = df.mapInPandas(per_partition, schema)
    return partial.groupBy(*keys).applyInPandas(lambda pdf: fold(pdf), schema)


def pairwise(reducer: Callable[[dict, dict], dict]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Turn a two-row reducer ``(row, row) -> row`` into a group fold for
    :func:`fold_by_key`.  This is the slow path: it calls Python once per row."""
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.to_dict("records")
        acc = rows[0]
        for r in rows[1:]:
            acc = reducer(acc, r)
        return pd.DataFrame([acc], columns=pdf.columns)
    return fold
