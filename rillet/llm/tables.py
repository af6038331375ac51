"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import new_run_dir


def stash(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the shared work folder and reads it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later steps may use the rows several times.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def map_rows(df: DataFrame, fn: Callable[[dict], list], schema: str, per_call: int = 256) -> DataFrame:
    """Runs ``fn`` over slices of Arrow batches inside Spark tasks.

    ``fn`` gets a dict of column lists, at most ``per_call`` rows long, and returns
    one list per output column.  Small slices keep very long texts from piling up.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    parsed = _parse_datatype_string(schema)
    arrow = to_arrow_schema(parsed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, per_call):
                columns = fn(batch.slice(at, per_call).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, parsed)


def join_large(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Joins two tables that both grow with the input, by a shuffle of both.

    Spark judges a stored table by its compressed files.  Ids and counts compress so
    well that millions of rows would pass for few, and go whole through the driver.
    """
    return left.join(right.hint("merge"), on, how)


#: Rows of up to two numbers that may go to every executor (about 32 MB).
BROADCAST_ROWS = 1_000_000


def join_small(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Joins wide rows with narrow ones on ``doc_id``.

    ``ids`` holds ``doc_id`` and at most one more number.  It is counted first and
    sent to every executor if it is small, so the texts stay where they are; else
    both sides are shuffled.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", how)
