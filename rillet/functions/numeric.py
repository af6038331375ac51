"""Exact money arithmetic.

Amounts are doubles in storage.  Totals are computed as decimals with two places
and returned as doubles, so that the result does not depend on the order in which
partial sums are merged across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rillet.functions.time import col_of

MONEY = DecimalType(22, 2)


def as_money(c) -> Column:
    return col_of(c).cast(MONEY)


def exact_total(c) -> Column:
    """Exact decimal sum (two places) of the non-null values, as a double."""
    return F.sum(as_money(c)).cast("double")
