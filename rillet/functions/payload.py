"""Decoding of JSON message payloads into typed rows.

A payload is *decodable* when its bytes are valid UTF-8 and the text is one JSON
object with nothing after it.  Fields of a decodable payload take their JSON value
when it fits the declared type and are null otherwise: text fields take JSON text
only and number fields JSON numbers only.  An array with an element of another type
is null as a whole; unknown fields are ignored.  An undecodable payload yields null fields
and its text, with invalid bytes replaced, in a corrupt-record column.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, LongType, StringType,
                               StructField, StructType, VariantType)

from rillet.functions.text import is_utf8, utf8_text
from rillet.functions.time import col_of

# Declared payload of the deal topics.
DEAL_PAYLOAD_DDL = (
    "seq bigint, deal_id string, account string, kind string, amount double, "
    "ccy string, event_time string, note string, "
    "party struct<name: string, geo: struct<city: string, country: string>>, "
    "tags array<string>"
)

# Payload of the heartbeat topic.
HEARTBEAT_PAYLOAD_DDL = "svc string, ok boolean, at bigint"

# Date-time text accepted as an event time: date, 'T' or a blank, time with an
# optional fraction, optional trailing 'Z'; always read as UTC.
EVENT_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def schema_of(schema) -> StructType:
    """A ``StructType`` from itself, its JSON form or a DDL string."""
    if isinstance(schema, StructType):
        return schema
    text = schema.strip()
    if text.startswith("{"):
        return StructType.fromJson(json.loads(text))
    return StructType.fromDDL(text)


# JSON types (as Spark names them) that fit a declared type.
FITTING = {StringType: "STRING", LongType: "BIGINT", DoubleType: "BIGINT|DECIMAL.*|DOUBLE", BooleanType: "BOOLEAN"}
# Text fields that also take a number, as its digits.
NUMERIC_TEXT = ("event_time",)


def untyped(kind: DataType) -> DataType:
    """The declared type with variants for single values, which keep their JSON type."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, untyped(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(untyped(kind.elementType))
    return VariantType() if type(kind) in FITTING else kind


def typed(value: Column, kind: DataType, name: str = "") -> Column:
    """A value parsed as ``untyped(kind)`` in its declared type; null where it does not fit."""
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[typed(value.getField(f.name), f.dataType, f.name).alias(f.name) for f in kind]))
    if isinstance(kind, ArrayType):
        one = kind.elementType
        fits = F.forall(value, lambda x: F.coalesce(_fits(x, one, "|VOID"), F.lit(True))) if type(one) in FITTING else F.lit(True)
        return F.when(fits, F.transform(value, lambda x: typed(x, one)))
    if type(kind) not in FITTING:
        return value
    return F.when(_fits(value, kind, "|BIGINT|DECIMAL.*|DOUBLE" if name in NUMERIC_TEXT else ""), F.try_variant_get(value, "$", kind.simpleString()))


def _fits(value: Column, kind: DataType, more: str) -> Column:
    return F.schema_of_variant(value).rlike(f"^({FITTING[type(kind)]}{more})$")


def is_json_object(text: str | Column) -> Column:
    """Whether a text is one JSON object; text after it and single quotes are not JSON."""
    text = col_of(text)
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<`_`: string>>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(alone) == 1), F.lit(False))


def payload_text(value) -> Column:
    return col_of(value).cast("string")


def decode_reason(value) -> Column:
    """Why a payload cannot be decoded: tombstone, encoding or syntax; null when it can."""
    v = col_of(value)
    return (F.when(v.isNull(), F.lit("tombstone"))
            .when(~is_utf8(v), F.lit("encoding"))
            .when(~is_json_object(payload_text(v)), F.lit("syntax")))


def event_time_ts(text_field, millis_field) -> Column:
    """Event time from date-time text (UTC) or an epoch-millisecond number."""
    text = col_of(text_field)
    bare = F.regexp_replace(F.replace(text, F.lit(" "), F.lit("T")), "Z$", "")
    from_text = F.when(text.rlike(EVENT_TIME_TEXT),
                       F.try_to_timestamp(F.concat(bare, F.lit("Z")).cast("string")))
    return F.coalesce(from_text, F.timestamp_millis(col_of(millis_field)))


def with_payload(df, schema=DEAL_PAYLOAD_DDL, value: str = "value", longs: tuple = (),
                 struct: str = "_p", ok: str = "_ok"):
    """Parse each payload once: add ``ok`` (decodable), ``struct`` (the declared
    fields, null when not decodable) and ``_long_<name>`` for each name in
    ``longs`` (that field read as a JSON integer).

    Each step is its own projection so the text, the validity test and the parse
    are computed once per record, not once per field that reads them (Spark does
    not share subexpressions that sit inside conditional expressions).
    """
    text = payload_text(value)
    staged = df.withColumn("_text", text).withColumn(
        ok, F.coalesce(F.is_valid_utf8("_text") & is_json_object("_text"), F.lit(False)))
    kind = schema_of(schema)
    cols = {struct: F.when(F.col(ok), F.from_json("_text", untyped(kind)))}
    for name in longs:
        cols[f"_long_{name}"] = F.when(F.col(ok), F.from_json("_text", f"`{name}` bigint").getField(name))
    return staged.withColumns(cols).withColumn(struct, typed(F.col(struct), kind)).drop("_text")


def corrupt_of(value: str = "value", ok: str = "_ok") -> Column:
    """The payload text (invalid bytes replaced) when present but not decodable."""
    return F.when(F.col(value).isNotNull() & ~F.col(ok), utf8_text(value))
