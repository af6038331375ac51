"""Load each new key once: claim the keys of a micro-batch in a shared key store, keep the
earliest row of every key that this loader owns, and store it in a sink table.

Later micro-batches may bring an earlier row of a key that this loader has loaded; it then takes
the place of the loaded one.  So the result does not depend on arrival order or micro-batches.  A
repeated micro-batch owns the same keys again and writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.aggregates import first_rows
from rillet.operators.partitioning import persisted
from rillet.streaming.keystore import KeyStore
from rillet.streaming.parts import PartedTable
from rillet.streaming.sinks import run_available


def load_new_keys(stream: DataFrame, key: str, order: Sequence[str], store: KeyStore, loader: str,
                  sink: PartedTable, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                  blocked: DataFrame | None = None) -> DataFrame:
    """Run the loader over ``stream`` until caught up and return the rows it has loaded.

    ``sink`` is parted by ``key``.  ``loader`` names this loader in the store, also after a
    restart.  ``prepare`` turns each raw micro-batch into keyed rows (decoding, say); it runs on the
    micro-batch as a table, so it can use any batch operation.  ``blocked`` is a table with one
    column of further keys that are not to be loaded.
    """
    ascending = [F.col(c).asc() for c in order]
    first = lambda rows: first_rows(rows, [key], ascending)

    def each_batch(batch: DataFrame, trigger: int) -> None:
        rows = (prepare(batch) if prepare else batch).where(F.col(key).isNotNull())
        with persisted(first(rows.select(*sink.schema.names))) as rows:
            keys = rows.select(F.col(key).alias("key"))
            if blocked is not None:
                keys = keys.join(blocked.toDF("key"), "key", "left_anti")
            with persisted(keys) as keys:
                owned = store.claim(keys, loader)
                with persisted(rows.join(owned.withColumnRenamed("key", key), key, "left_semi")) as new:
                    sink.merge(new, trigger, first)

    run_available(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return sink.read()
