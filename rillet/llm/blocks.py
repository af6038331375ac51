"""Comparing the members of groups with each other inside tasks.

A group is compared in blocks of bounded size, and a task returns links that connect
whatever is alike, not all alike pairs.  Rows in and out grow with the members, also
where a group holds thousands of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import join_large


def forest(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (as two index arrays) that connect whatever the matrix connects."""
    left = np.ones(len(alike), bool)
    one, two = [], []
    for root in range(len(alike)):
        if not left[root]:
            continue
        left[root] = False
        todo = [root]
        while todo:
            i = todo.pop()
            near = np.flatnonzero(alike[i] & left)
            left[near] = False
            one += [i] * len(near)
            two += near.tolist()
            todo += near.tolist()
    return np.array(one, np.int64), np.array(two, np.int64)


def link_groups(members: DataFrame, group: list[str], alike: Callable[[pa.Table], np.ndarray], most: int = 500) -> DataFrame:
    """Links (``a``, ``b``) between the alike members of every group.

    ``members`` has the columns ``group``, ``id`` (long) and what ``alike`` reads.  That
    function gets up to ``2 * most`` members as an Arrow table and returns a matrix of
    flags.  A larger group is cut into parts by a hash of ``id``, and every two of
    its parts meet in a block, so that no pair is left out.
    """
    size = (members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
            .select(*group, F.ceil(F.col("n") / most).alias("parts")))
    part = F.pmod(F.xxhash64("id"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = (join_large(members, size, group).withColumn("part", part).withColumn("other", other)
              .withColumn("block", F.xxhash64(*group, F.least("part", "other"), F.greatest("part", "other")))
              .drop(*group, "parts", "part", "other"))

    def link(table: pa.Table) -> dict[str, np.ndarray]:
        ids = table["id"].to_numpy()
        one, two = forest(alike(table)) if len(table) > 1 else (slice(0), slice(0))
        return {"a": ids[one], "b": ids[two]}

    return map_blocks(placed, link, "a long, b long")


def map_blocks(rows: DataFrame, fn: Callable[[pa.Table], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Runs ``fn`` over all rows of each ``block`` (a long), many blocks to a task.

    ``fn`` gets an Arrow table and returns equally long columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        done: list[dict[str, np.ndarray]] = []

        def close() -> None:
            done.append(fn(pa.Table.from_batches(waiting)))
            waiting.clear()

        def out() -> pa.RecordBatch:
            joined = {k: np.concatenate([d[k] for d in done]) for k in done[0]}
            done.clear()
            return pa.RecordBatch.from_pydict(joined)

        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = batch["block"].to_numpy()
            starts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            for start, end in zip(starts, starts[1:]):
                if waiting and blocks[start] != last:
                    close()
                waiting.append(batch.slice(start, end - start))
                last = blocks[start]
            if done:
                yield out()
        if waiting:
            close()
            yield out()

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
