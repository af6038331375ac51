"""Composite keys: one or more fields, possibly nested, joined by ``#``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.columns import KEY
from rillet.functions.text import KEY_SEPARATOR, escape_key_part, legacy_key_part


def parse_key_fields(spec: str) -> list[str]:
    """Fields from a declared ``keyFields`` text such as ``"a,b.c:string"``.

    The list ends at the first colon, so ``"a:string,b:string"`` keys on ``a``.
    """
    head = spec.split(":", 1)[0]
    fields = [f.strip() for f in head.split(",") if f.strip()]
    if not fields:
        raise ValueError(f"no key fields in {spec!r}")
    return fields


def key_expr(fields: list[str], escape: bool = True):
    part = escape_key_part if escape else legacy_key_part
    return F.concat_ws(KEY_SEPARATOR, *[part(F.col(f)) for f in fields])


def key_by(df: DataFrame, fields, escape: bool = True) -> DataFrame:
    """Replace the key with the given fields joined by ``#``.

    With ``escape`` (the default) backslash and ``#`` are escaped inside each part
    and null is written ``\\N``, so different field values never share a key.
    ``escape=False`` gives the older form (parts as stored, null as ``null``) used
    to match keys written by earlier jobs.  A field under a null struct is null.
    """
    if isinstance(fields, str):
        fields = parse_key_fields(fields)
    return df.withColumn(KEY, key_expr(list(fields), escape))


def key_by_column(df: DataFrame, column: str) -> DataFrame:
    """Use one column's value as the key, null staying null."""
    return df.withColumn(KEY, F.col(column).cast("string"))
