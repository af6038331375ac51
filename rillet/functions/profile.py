"""Which fields and JSON types payloads hold."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct (group, path, type) entries that a task gathers before it passes them on.
FLUSH = 100_000


class _Decimal:
    """Stands for a number written with a fraction or an exponent."""

    def __init__(self, text: str):
        pass


def _refuse(text: str):
    raise ValueError(f"{text} is not JSON")


NAMES = {str: "string", int: "integer", _Decimal: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def field_types(value: bytes | None) -> set[tuple[str, str]]:
    """Every (path, type) of a payload; none if it is not one JSON object in UTF-8.

    Levels are joined by ``.``, and ``[]`` stands for the elements of a list.
    """
    try:
        # An integer's digits do not matter, so very long ones are not converted.
        top = json.loads(value.decode("utf-8"), parse_float=_Decimal, parse_int=lambda digits: 0, parse_constant=_refuse)
    except (AttributeError, ValueError, RecursionError):
        return set()
    found, left = set(), [("", top)] if isinstance(top, dict) else []
    while left:
        path, at = left.pop()
        below = ([(f"{path}.{name}" if path else name, x) for name, x in at.items()] if isinstance(at, dict)
                 else [(f"{path}[]", x) for x in at])
        found.update((p, NAMES[type(x)]) for p, x in below)
        left += [(p, x) for p, x in below if isinstance(x, (dict, list))]
    return found


def profile_payloads(records: DataFrame, group: str, value: str, time: str) -> DataFrame:
    """Per ``group``, path and JSON type: how many payloads hold it, and when first and last.

    Tasks count their own records first, so only their totals are shuffled.
    """
    schema = f"{group} string, path string, json_type string, n bigint, first_us bigint, last_us bigint"

    def table(found: dict) -> pa.RecordBatch:
        rows = [(g, p.encode("utf-8", "replace").decode(), t, *counts) for (g, p, t), counts in found.items()]
        kinds = [pa.string()] * 3 + [pa.int64()] * 3
        names = [group, "path", "json_type", "n", "first_us", "last_us"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for name, payload, us in zip(*(c.to_pylist() for c in batch.columns)):
                for path, kind in field_types(payload):
                    n, first, last = found.get((name, path, kind), (0, us, us))
                    found[name, path, kind] = n + 1, min(first, us), max(last, us)
                if len(found) > FLUSH:
                    yield table(found)
                    found = {}
        yield table(found)

    counted = records.select(group, value, F.unix_micros(time).alias("us")).mapInArrow(count, schema)
    return counted.groupBy(group, "path", "json_type").agg(
        F.sum("n").alias("n"), F.timestamp_micros(F.min("first_us")).alias("first_seen"),
        F.timestamp_micros(F.max("last_us")).alias("last_seen"))
