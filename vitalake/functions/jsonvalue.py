"""JSON helpers over Spark's VARIANT type.

``try_parse_json`` reads the first JSON value of a text and ignores anything
after it, so on its own it cannot tell ``{"a":1}`` from ``{"a":1}{"b":2}``.
``parse_whole`` therefore parses the text inside a two-element array whose
second element is an end marker: the marker only comes back when the parser
consumed the whole text as exactly one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.text import DECIMAL_TEXT, strip_ws

# End marker appended after the text: a JSON string holding U+0001 and a word.
_END_MARK_JSON = '"\\u0001end-of-value"'
_END_MARK = "\u0001end-of-value"

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def parse_whole(text: Column) -> Column:
    """VARIANT array of ``text`` and the end marker, for ``object_of``; parsing costs most, so do it once."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARK_JSON + "]")))


def object_of(parsed: Column, text: Column, kind: str = "variant") -> Column:
    """The object in ``parse_whole(text)`` as type ``kind``, when the text is exactly one JSON object.

    In a struct type, members that are missing or don't fit are null.
    """
    whole = (F.variant_get(parsed, "$[1]", "string") == F.lit(_END_MARK)) & F.variant_get(
        parsed, "$[2]", "variant"
    ).isNull()
    return F.when(whole & text.startswith("{"), F.try_variant_get(parsed, "$[0]", kind))


def single_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object with nothing after it."""
    return object_of(parse_whole(text), text)


def json_error(text: Column) -> Column:
    """Short label of why a non-blank text is not exactly one JSON object."""
    first = F.try_parse_json(text)
    return (
        F.when(first.isNull(), F.lit("malformed_json"))
        .when(~text.startswith("{"), F.lit("not_an_object"))
        .otherwise(F.lit("trailing_content"))
    )


def member(obj: Column, path: str) -> Column:
    """The VARIANT at ``path`` (e.g. ``$.data.heart_rate``, or ``$`` for all of it), null when missing."""
    return obj if path == "$" else F.variant_get(obj, path, "variant")


def value_type(value: Column) -> Column:
    """Spark's type name of a VARIANT value: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(value)


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    t = value_type(value)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t.rlike(NUMBER_TYPES), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
    )


def json_text(obj: Column, path: str = "$") -> Column:
    """A JSON string kept exactly; numbers, booleans, null or missing give null."""
    v = member(obj, path)
    return F.when(value_type(v) == "STRING", F.variant_get(v, "$", "string"))


def json_number(obj: Column, path: str = "$") -> Column:
    """A JSON number as double; anything else gives null."""
    v = member(obj, path)
    return F.when(value_type(v).rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "double"))


def json_integer(obj: Column, path: str = "$") -> Column:
    """An integral JSON number (no fraction or exponent) as int; else null."""
    v = member(obj, path)
    return F.when(value_type(v).rlike(INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def json_boolean(obj: Column, path: str = "$") -> Column:
    """A JSON boolean; anything else gives null."""
    v = member(obj, path)
    return F.when(value_type(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def json_lenient_number(obj: Column, path: str = "$") -> Column:
    """A JSON number, or a string whose trimmed text is a decimal number, as double."""
    v = member(obj, path)
    t = value_type(v)
    as_text = strip_ws(F.variant_get(v, "$", "string"))
    return F.when(t.rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "double")).when(
        (t == "STRING") & as_text.rlike(DECIMAL_TEXT), as_text.try_cast("double")
    )
