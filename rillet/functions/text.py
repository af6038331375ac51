"""Text helpers for raw broker bytes and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.time import col_of

# Marker written for a null key part, and the characters escaped inside a part.
NULL_PART = "\\N"
KEY_SEPARATOR = "#"
ESCAPE = "\\"


def utf8_text(c) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def is_utf8(c) -> Column:
    return F.is_valid_utf8(col_of(c).cast("string"))


def escape_key_part(c) -> Column:
    """Escape ``\\`` and ``#`` in one key part and write null as ``\\N``.

    With this encoding two different tuples of parts never join to the same key.
    """
    s = col_of(c).cast("string")
    escaped = F.replace(F.replace(s, F.lit(ESCAPE), F.lit(ESCAPE + ESCAPE)),
                        F.lit(KEY_SEPARATOR), F.lit(ESCAPE + KEY_SEPARATOR))
    return F.coalesce(escaped, F.lit(NULL_PART))


def legacy_key_part(c) -> Column:
    """The unescaped form older jobs stored: parts as they are, null as ``null``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def strip_blanks(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col_of(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
