"""Rule filters: clauses combined strictly left to right.

A chain ``a OR b AND c`` means ``(a OR b) AND c``; there is no AND precedence.
Logic is three-valued and a row whose final predicate is null is dropped.  The
whole chain becomes one ``where`` so Catalyst can push it into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Test names accepted in a clause (case-sensitive, as declared in flow configs).
TESTS = ("equals", "begins with", "ends with", "is null", "is not null", "greater than")
# An extra test: not null and not the empty string.
NOT_EMPTY = "is not empty"
JOINS = ("NONE", "AND", "OR")


class FilterConfigError(ValueError):
    """A clause names an unknown test or join, or a later clause uses NONE."""


@dataclass(frozen=True)
class Clause:
    column: str
    test: str
    value: Any = None
    join: str = "NONE"


def _field_type(df: DataFrame, column: str) -> T.DataType:
    dtype: T.DataType = df.schema
    for part in column.split("."):
        dtype = dtype[part].dataType
    return dtype


def _number(value) -> Decimal | None:
    try:
        return Decimal(str(value).strip())
    except (InvalidOperation, ValueError):
        return None


def _typed_literal(dtype: T.DataType, value) -> Column:
    """The literal in the column's own type, so comparisons never hit ANSI cast errors."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        n = _number(value)
        if n is None:
            raise FilterConfigError(f"literal {value!r} is not a number")
        return F.lit(str(n)).cast("decimal(38,10)")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        n = _number(value)
        if n is None:
            raise FilterConfigError(f"literal {value!r} is not a number")
        return F.lit(float(n)) if not isinstance(dtype, T.DecimalType) else F.lit(str(n)).cast("decimal(38,10)")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(str(value)).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(str(value).strip().lower() == "true")
    return F.lit(None if value is None else str(value))


def clause_predicate(df: DataFrame, clause: Clause) -> Column:
    """The predicate of one clause against the columns of ``df``."""
    col = F.col(clause.column)
    test = clause.test
    if test == "is null":
        return col.isNull()
    if test == "is not null":
        return col.isNotNull()
    if test == NOT_EMPTY:
        return col.isNotNull() & (col.cast("string") != F.lit(""))
    dtype = _field_type(df, clause.column)
    if test == "begins with":
        return col.cast("string").startswith(F.lit(str(clause.value)))
    if test == "ends with":
        return col.cast("string").endswith(F.lit(str(clause.value)))
    if test == "equals":
        return col == _typed_literal(dtype, clause.value)
    if test == "greater than":
        if isinstance(dtype, T.StringType) and _number(clause.value) is not None:
            return col.try_cast("double") > F.lit(float(_number(clause.value)))
        return col > _typed_literal(dtype, clause.value)
    raise FilterConfigError(f"unknown filter test {test!r}")


def chain_predicate(df: DataFrame, clauses: list[Clause]) -> Column:
    """Left fold of the clauses with AND / OR, no precedence."""
    if not clauses:
        raise FilterConfigError("a filter needs at least one clause")
    pred = None
    for i, clause in enumerate(clauses):
        if clause.test not in TESTS and clause.test != NOT_EMPTY:
            raise FilterConfigError(f"clause {i + 1}: unknown test {clause.test!r}")
        join = (clause.join or "NONE").upper() if i == 0 else clause.join
        if join not in JOINS:
            raise FilterConfigError(f"clause {i + 1}: unknown join {clause.join!r}")
        p = clause_predicate(df, clause)
        if i == 0:
            pred = p
        elif join == "AND":
            pred = pred & p
        elif join == "OR":
            pred = pred | p
        else:
            raise FilterConfigError(f"clause {i + 1}: NONE is only allowed on the first clause")
    return pred


def filter_chain(df: DataFrame, clauses: list[Clause]) -> DataFrame:
    """Keep rows passing the left-to-right chain; unknown (null) results fail."""
    return df.where(chain_predicate(df, clauses))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return filter_chain(df, [Clause(column, "equals", value)])


def filter_begins_with(df: DataFrame, column: str, prefix: str) -> DataFrame:
    return filter_chain(df, [Clause(column, "begins with", prefix)])


def filter_ends_with(df: DataFrame, column: str, suffix: str) -> DataFrame:
    return filter_chain(df, [Clause(column, "ends with", suffix)])


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    return filter_chain(df, [Clause(column, "is null")])


def filter_is_not_null(df: DataFrame, column: str) -> DataFrame:
    return filter_chain(df, [Clause(column, "is not null")])


def filter_is_not_empty(df: DataFrame, column: str) -> DataFrame:
    return filter_chain(df, [Clause(column, NOT_EMPTY)])


def filter_greater_than(df: DataFrame, column: str, value) -> DataFrame:
    return filter_chain(df, [Clause(column, "greater than", value)])


def clauses_from_config(section: dict) -> list[Clause]:
    """Clauses from a declared ``filter`` section: ``count`` and, for each ``i``,
    ``logicalOperator_i``, ``column_i`` (``name:type``), ``operator_i`` and
    ``filterValue_i``.  Only the text before the colon names the column."""
    try:
        count = int(str(section.get("count", "0")).strip())
    except ValueError as exc:
        raise FilterConfigError(f"filter count {section.get('count')!r} is not a number") from exc
    clauses = []
    for i in range(1, count + 1):
        column = section.get(f"column_{i}")
        if column is None:
            raise FilterConfigError(f"clause {i}: column_{i} is missing")
        if ":" not in column:
            raise FilterConfigError(f"clause {i}: column {column!r} lacks ':type'")
        clauses.append(Clause(column.split(":", 1)[0], section.get(f"operator_{i}"),
                              section.get(f"filterValue_{i}"),
                              section.get(f"logicalOperator_{i}", "NONE")))
    return clauses
