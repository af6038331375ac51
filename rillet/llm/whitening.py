"""Whitening of embeddings with exact covariances.

Vectors are rounded to whole numbers, so sums of squares are exact, however many rows
there are and in whatever order they are added.  No products of two dimensions are
summed: the variance of the sum of two dimensions, less the variances of both, is twice
their covariance (polarisation).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.blocks import matrix
from rillet.llm.tables import read_table, stash

#: Steps per unit to which entries are rounded down.
STEPS = 256
#: Sums of two numbers below this can be squared and added up over a slice of rows in 64 bits.
SMALL = 2**22
#: Rows that are summed together.
ROWS = 4096
COMPONENTS = 4


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries times 256 rounded down, of every usable vector.

    Vectors that are null or hold a null, infinite or NaN entry are left out.  Entries
    beyond 64 bits become the nearest number that fits.  Vectors shorter than the longest one
    are filled up with zeros.
    """
    entry = lambda c: F.floor(c.cast("double") * STEPS)
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", entry).alias("x")))
    least, most = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if least == most:
        return rows
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(most) - F.size("x"))))


def _less(x: np.ndarray, centre: list[int]) -> np.ndarray:
    """``x`` less a whole number per dimension; Python's own numbers where squares could pass 64 bits."""
    if np.abs(x - np.array(centre, float)).max(initial=0) < SMALL:
        return x - np.array(centre, np.int64)
    return x.astype(object) - np.array(centre, object)


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, matrix(pa.chunked_array([part["x"]]), width)


def _totals(rows: DataFrame, width: int, sums: Callable[[np.ndarray], list[np.ndarray]]) -> dict[int, np.ndarray]:
    """Adds up what ``sums`` makes of the slices of ``rows``: a list of arrays, ``width`` at most.

    Every task adds its own slices first.  What it comes to is passed on as text, since
    totals may need more than 64 bits.
    """
    def add(total: dict[int, np.ndarray], k: int, more: np.ndarray) -> None:
        total[k] = total[k] + more if k in total else more

    def out(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if total:
            yield pa.RecordBatch.from_pydict({"k": list(total), "sums": [[str(v) for v in t] for t in total.values()]})

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for _, x in _slices(batches, width):
            for k, found in enumerate(sums(x)):
                add(total, k, found.astype(object))
        yield from out(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, found in zip(batch["k"].to_pylist(), batch["sums"].to_pylist()):
                add(total, k, np.array([int(v) for v in found], object))
        yield from out(total)

    schema = "k long, sums array<string>"
    merged = rows.select("x").mapInArrow(local, schema).repartition("k").mapInArrow(merge, schema)
    return {r["k"]: np.array([int(v) for v in r["sums"]], object) for r in merged.collect()}


def rounded_means(n: int, sums: list[int]) -> tuple[list[int], list[int]]:
    """Each dimension's mean as a whole number, and n times that less the sum."""
    centre = [(2 * s + n) // (2 * n) for s in sums]
    return centre, [n * c - s for c, s in zip(centre, sums)]


@dataclass
class Whitening:
    """What is needed to whiten vectors: the number of distinct vectors, the sum of each
    dimension over them, and the leading components with their variances."""
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviation(self, x: np.ndarray) -> list[int]:
        """Per row, the exact sum over dimensions of (n * x - sum)²."""
        centre, rest = rounded_means(self.n, self.sums)
        y = _less(x, centre)
        # n * x - sum = n * y + rest, squared term by term.
        squares, mixed = (y * y).sum(1).tolist(), (y.astype(object) * np.array(rest, object)).sum(1).tolist()
        constant = sum(r * r for r in rest)
        return [self.n * self.n * a + 2 * self.n * b + constant for a, b in zip(squares, mixed)]

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates, one column per component; NaN where a component has no variance."""
        centred = x - np.array([s / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.axes / np.sqrt(self.variances), np.nan)


def covariances(distinct: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """The number of rows, the sum of each dimension and the covariance matrix (divisor n).

    Squares are taken of entries less their dimension's rounded mean.  What the rounding
    leaves is settled in whole numbers, so each entry is off by one division only.
    """
    first = _totals(distinct, width, lambda x: [np.append(_less(x, [0] * width).sum(0), len(x))])[0].tolist()
    n, sums = first[-1], first[:-1]
    centre, rest = rounded_means(n, sums)

    def squares(x: np.ndarray) -> list[np.ndarray]:
        y = _less(x, centre).T.copy()
        # Row i: the squares of dimension i alone, then of its sums with each later dimension.
        return [np.append((y[i] * y[i]).sum(), ((y[i + 1:] + y[i]) ** 2).sum(1)) for i in range(width)]

    found = _totals(distinct, width, squares)
    # n times the sum of squares about the true mean, in whole numbers.
    alone = [n * found[i][0] - rest[i] ** 2 for i in range(width)]
    cov = np.zeros((width, width))
    for i in range(width):
        cov[i, i] = alone[i] / n**2
        for j in range(i + 1, width):
            both = n * found[i][j - i] - (rest[i] + rest[j]) ** 2
            cov[i, j] = cov[j, i] = (both - alone[i] - alone[j]) / (2 * n**2)
    return n, sums, cov


def fit_whitening(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of the vectors ``x`` in ``distinct``, each of them counted once."""
    n, sums, cov = covariances(distinct, width)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] < 0, -1.0, 1.0)
    trace = np.trace(cov)
    values = np.where(values > trace * width * np.finfo(float).eps, values, 0.0)
    return Whitening(n, sums, axes, values, values / trace if trace else np.full(len(values), np.nan))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened coordinates of every usable vector, one row for each.

    Needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored.
    Returns ``vec_id``, ``component`` (1 has the greatest variance), ``n`` (distinct vectors
    after rounding; they alone decide the whitening, so copies have no weight),
    ``deviation`` (see :class:`Whitening`; null beyond 38 digits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of the
    whitened distinct vectors is from the identity, at most).  Unusable vectors are left out
    (see :func:`whole_vectors`), and a repeated row is returned again.  Where a component has no
    variance, as with a single vector, ``whitened`` is null.  Without vectors, or with
    empty ones only, there are no rows.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double")
    x = whole_vectors(vectors.withColumn("vec_id", F.col("vec_id").cast("long")))
    distinct = stash(x.select("x").distinct(), "distinct-vectors")
    one = distinct.first()
    if one is None or not one["x"]:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    width = len(one["x"])
    fit = fit_whitening(distinct, width, components)
    found = len(fit.variances)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _slices(batches, width):
            yield pa.RecordBatch.from_pydict({f"c{i}": column for i, column in enumerate(fit.project(rows).T)})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers in _slices(batches, width):
            again = pa.array(np.repeat(np.arange(len(numbers)), found))
            deviation = pa.array([d if d < 10**38 else None for d in fit.deviation(numbers)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                part["vec_id"].take(again), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(numbers))),
                pa.array(np.full(len(again), fit.n)), deviation.take(again),
                pa.array(fit.project(numbers).ravel(), from_pandas=True),
                pa.array(np.tile(fit.explained, len(numbers)), from_pandas=True),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    varied = [i for i in range(found) if fit.variances[i] > 0]
    pairs = [F.abs(F.covar_pop(f"c{i}", f"c{j}") - float(i == j)) for i in varied for j in varied if i <= j]
    error = (distinct.mapInArrow(coordinates, ", ".join(f"c{i} double" for i in range(found)))
             .agg(F.array_max(F.array(*pairs))).first()[0] if pairs else None)
    return x.mapInArrow(rows, schema).withColumn("identity_error", F.lit(error).cast("double"))


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened coordinates of all embeddings; ``deviation`` is null beyond 64 bits."""
    return (whiten(read_table(spark, sf_dir, "embeddings"))
            .withColumn("deviation", F.expr("try_cast(deviation AS bigint)")))
