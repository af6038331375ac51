"""Tables that a stream keeps up to date, part by part.

Rows are dealt to parts by a hash of their key.  A micro-batch reads and writes only the
parts that its keys belong to.  It writes new versions of them beside the old ones, so a
repeated micro-batch starts from what was there before its first attempt and comes to the
same rows.  A small file per micro-batch names the valid version of every part.

Parts are split when they grow, so the work of a micro-batch follows its keys and not the
size of the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"
#: Parts of a new table, and bytes in a part (on average) beyond which all are split.
FIRST_PARTS = 4
PART_BYTES = 128 * 2**20
#: Micro-batches whose lists of versions are kept.
KEPT_STATES = 10


class PartedTable:
    """Rows in versioned parts below ``path``, by a hash of the columns ``by`` (none: one part).

    With a ``name``, the catalog table of that name always shows the valid versions.  It has
    one more column, the part.  An earlier table of that name is replaced if its files lie elsewhere;
    they stay.  A table that keeps its own files was not made here and is refused.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, by: Sequence[str],
                 name: str | None = None, fmt: str = "parquet", part_bytes: int = PART_BYTES):
        self.spark, self.path, self.schema = spark, path, schema
        self.by, self.name, self.fmt, self.part_bytes = list(by), name, fmt, part_bytes
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: set[tuple[int, int]] = set()
        self._outdated: list[tuple[int, int]] = []
        self._saved: list[int] = []
        if name:
            self._declare()

    # Versions ------------------------------------------------------------------

    def _list(self, folder: str) -> dict[str, object]:
        at = self._path(folder)
        return {s.getPath().getName(): s for s in self._fs.listStatus(at)} if self._fs.exists(at) else {}

    def state(self, before: int | None = None) -> dict:
        """The number of parts and the ``[micro-batch, bytes]`` of each, as the last micro-batch before
        ``before`` left them (the last of all if that is None)."""
        done = [int(n) for n in self._list(f"{self.path}/versions") if n.isdigit() and (before is None or int(n) < before)]
        if not done:
            return {"parts": FIRST_PARTS if self.by else 1, "versions": {}}
        file = self._fs.open(self._path(f"{self.path}/versions/{max(done)}"))
        try:
            text = bytes(file.readAllBytes()).decode()
        finally:
            file.close()
        found = json.loads(text)
        return {"parts": found["parts"], "versions": {int(p): v for p, v in found["versions"].items()}}

    def _save(self, trigger: int, state: dict) -> None:
        draft, final = (self._path(f"{self.path}/versions/{n}") for n in (f".{trigger}", str(trigger)))
        file = self._fs.create(draft, True)
        file.write(bytearray(json.dumps(state).encode()))
        file.close()
        if self._fs.exists(final):  # written by an earlier attempt of the same micro-batch
            self._fs.delete(final, False)
        self._fs.rename(draft, final)
        self._saved.append(trigger)
        if len(self._saved) > KEPT_STATES and self._saved[0] != trigger:
            self._fs.delete(self._path(f"{self.path}/versions/{self._saved.pop(0)}"), False)

    def _folder(self, trigger: int, part: int) -> str:
        return f"{self.path}/batch-{trigger}/{PART}={part}"

    # Rows ------------------------------------------------------------------------

    def part_of(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(parts)) if self.by else F.lit(0).cast("long")

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of some parts (all if None) as they were before a micro-batch (now if None)."""
        versions = self.state(before)["versions"]
        chosen = versions if parts is None else [p for p in parts if p in versions]
        folders = [self._folder(versions[p][0], p) for p in chosen]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.format(self.fmt).schema(self.schema).load(folders)

    def before(self, rows: DataFrame, trigger: int) -> tuple[DataFrame, int, list[int]]:
        """What the parts that ``rows`` change held before this micro-batch, the number of
        parts from now on and the numbers of those that change (all when there are more than before)."""
        state = self.state(trigger)
        parts, size = state["parts"], sum(v[1] for v in state["versions"].values())
        while self.by and size > parts * self.part_bytes:
            parts *= 2
        if parts != state["parts"]:
            return self.read(None, trigger), parts, list(range(parts))
        changed = sorted(r[0] for r in rows.select(self.part_of(parts)).distinct().collect())
        return self.read(changed, trigger), parts, changed

    def merge(self, new: DataFrame, trigger: int, merge: Callable[[DataFrame], DataFrame]) -> tuple[int, list[int]]:
        """Puts a micro-batch's rows together with those of the parts that they belong to.

        Returns the number of parts and the numbers of those that changed.
        """
        old, parts, changed = self.before(new, trigger)
        if changed:
            self.replace(merge(old.unionByName(new)), parts, changed, trigger)
        return parts, changed

    def replace(self, rows: DataFrame, parts: int, changed: list[int], trigger: int) -> None:
        """Makes ``rows`` all that the ``changed`` ones of ``parts`` parts hold after this micro-batch."""
        state = self.state(trigger)
        folder = f"{self.path}/batch-{trigger}"
        (rows.select(*self.schema.names, self.part_of(parts).alias(PART)).hint("rebalance", PART)
         .write.format(self.fmt).mode("overwrite").partitionBy(PART).save(folder))
        found = {int(n.split("=")[1]): s for n, s in self._list(folder).items() if n.startswith(f"{PART}=")}
        kept = {p: v for p, v in state["versions"].items() if p not in changed and parts == state["parts"]}
        versions = kept | {p: [trigger, self._fs.getContentSummary(s.getPath()).getLength()] for p, s in found.items()}
        self._save(trigger, {"parts": parts, "versions": versions})
        if self.name:
            self._show(versions)
        self._clear([(v[0], p) for p, v in state["versions"].items() if versions.get(p) != v], {(trigger, p) for p in found})

    def _clear(self, outdated: list[tuple[int, int]], written: set[tuple[int, int]]) -> None:
        """Removes versions that this object has written and the micro-batch before outdated.

        Those that this micro-batch outdates stay for readers and for a repeated attempt.
        """
        for version in self._outdated:
            if version in self._written:
                self._fs.delete(self._path(self._folder(*version)), True)
                self._written.discard(version)
        self._outdated = outdated
        self._written |= written

    # Catalog ---------------------------------------------------------------------

    def _declare(self) -> None:
        catalog = self.spark.catalog
        if "." in self.name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name.split('.')[0]}`")
        if catalog.tableExists(self.name):
            if catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(f"table {self.name} keeps its own files and is not replaced")
            self.spark.sql(f"DROP TABLE {self.name}")
        ddl = self.spark.createDataFrame([], self.schema)._jdf.schema().toDDL()
        self.spark.sql(f"CREATE TABLE {self.name} ({ddl}, {PART} BIGINT) USING {self.fmt} PARTITIONED BY ({PART}) "
                       f"LOCATION '{self.path}/table'")
        self._shown: dict[int, list[int]] = {}
        self._show(self.state()["versions"])

    def _show(self, versions: dict[int, list[int]]) -> None:
        """Points the catalog table's partitions to the valid versions."""
        spec = lambda p: f"PARTITION ({PART} = {p})"
        new = [f"{spec(p)} LOCATION '{self._folder(v[0], p)}'" for p, v in versions.items() if p not in self._shown]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new)}")
        for p, v in versions.items():
            if p in self._shown and self._shown[p] != v:
                self.spark.sql(f"ALTER TABLE {self.name} {spec(p)} SET LOCATION '{self._folder(v[0], p)}'")
        gone = [spec(p) for p in self._shown if p not in versions]
        if gone:
            self.spark.sql(f"ALTER TABLE {self.name} DROP {', '.join(gone)}")
        self._shown = dict(versions)
        self.spark.catalog.refreshTable(self.name)


def keep_result(new: DataFrame, trigger: int, state: PartedTable, table: PartedTable,
                merge: Callable[[DataFrame], DataFrame], result: Callable[[DataFrame], DataFrame], apart: bool = True) -> None:
    """Adds a micro-batch's rows to ``state`` and brings ``table`` up to date.

    ``merge`` puts old and new rows of a part together, ``result`` makes the table's rows from
    them.  Where that needs the rows of all parts (not ``apart``), the whole table is written.
    """
    parts, changed = state.merge(new, trigger, merge)
    if not changed:
        return
    if apart:
        table.replace(result(state.read(changed, trigger + 1)), parts, changed, trigger)
    else:
        table.replace(result(state.read(None, trigger + 1)), 1, [0], trigger)
