"""Typed access to fields of a parsed JSON line.

Dump lines are parsed once into Spark's VARIANT type, which keeps the JSON type
of every value. That lets the normalisers tell ``"12"`` from ``12``, ``false``
from ``0``, and a missing key from an explicit ``null`` without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"
NULL = "null"
STRING = "string"
BOOLEAN = "boolean"
INTEGER = "integer"
NUMBER = "number"
OTHER = "other"

# JSON white space around a line: space, tab, line feed, carriage return, plus
# vertical tab and form feed, which no JSON value may start or end with anyway.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def trim_space(line: Column) -> Column:
    return F.regexp_replace(line, _EDGE_SPACE, "")


def parse_single_object(trimmed: Column) -> tuple[Column, Column]:
    """Parse a trimmed line that must be exactly one JSON object.

    Returns ``(obj, ok)``: ``obj`` is the VARIANT of the object, ``ok`` is true
    when the whole line is one object with nothing after it.

    Spark's JSON parser stops after the first complete value and ignores the
    rest of the text, so the line is parsed inside an array, ``[line]``, which
    fails on any trailing text other than ``]``; a line holding exactly one
    element there can still hide trailing text that starts with ``]``, which
    the second wrapping ``{"k": line}`` rejects. The second parse only runs
    for lines that contain a ``]`` at all.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    obj = F.variant_get(wrapped, "$[0]", "variant")
    one_element = wrapped.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull()
    closed = ~F.contains(trimmed, F.lit("]")) | F.try_parse_json(
        F.concat(F.lit('{"k":'), trimmed, F.lit("}"))
    ).isNotNull()
    ok = F.startswith(trimmed, F.lit("{")) & one_element & closed
    return obj, ok


def field(obj: Column, key: str) -> Column:
    """The VARIANT value under ``key``; SQL NULL when the key is absent."""
    return F.variant_get(obj, f"$.{key}", "variant")


def kind_of_schema(schema: Column) -> Column:
    """The JSON kind of a value from its ``schema_of_variant`` text.

    ``schema_of_variant`` of an absent key is NULL, of a JSON null ``VOID``.
    """
    return (
        F.when(schema.isNull(), F.lit(MISSING))
        .when(schema == "VOID", F.lit(NULL))
        .when(schema == "STRING", F.lit(STRING))
        .when(schema == "BOOLEAN", F.lit(BOOLEAN))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(INTEGER))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit(NUMBER))
        .otherwise(F.lit(OTHER))
    )


def kind(value: Column) -> Column:
    """The JSON kind of a field value."""
    return kind_of_schema(F.schema_of_variant(value))


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_boolean(value: Column) -> Column:
    return F.try_variant_get(value, "$", "boolean")


def truncated(value: Column, spark_type: str) -> Column:
    """A JSON number cast toward zero to ``spark_type``; NULL when out of range."""
    return F.try_variant_get(value, "$", spark_type)
