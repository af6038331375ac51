"""Clock arithmetic on epoch milliseconds.

Batches and windows are aligned to the epoch, so a batch of length ``B`` ending at
``E`` holds the rows with ``E - B <= t < E``.  All arithmetic is integer arithmetic
on JVM longs and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp (truncating microseconds)."""
    return F.unix_millis(col_of(ts))


def epoch_us(ts) -> Column:
    return F.unix_micros(col_of(ts))


def period_end(ms, period_ms: int) -> Column:
    """Exclusive end of the epoch-aligned period of length ``period_ms`` holding ``ms``."""
    ms = col_of(ms)
    return ms - F.pmod(ms, F.lit(period_ms)) + F.lit(period_ms)


def period_start(ms, period_ms: int) -> Column:
    ms = col_of(ms)
    return ms - F.pmod(ms, F.lit(period_ms))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, from epoch milliseconds, so it does not
    depend on the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(DAY_MS)).cast("int"))


def window_ends(ms, length_ms: int, slide_ms: int) -> Column:
    """Array of the ends ``E`` (multiples of ``slide_ms``) with ``E - length <= ms < E``.

    A row falls in ``length / slide`` windows when the slide divides the length, and
    in none when the slide exceeds the length and the row lies in a gap.
    """
    ms = col_of(ms)
    first = ms - F.pmod(ms, F.lit(slide_ms)) + F.lit(slide_ms)
    upper = ms + F.lit(length_ms)
    last = upper - F.pmod(upper, F.lit(slide_ms))
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_ms))) \
        .otherwise(F.array().cast("array<bigint>"))
