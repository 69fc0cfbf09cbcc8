"""JSON message fields as Spark column expressions.

Messages are parsed into variants, which reject malformed text and repeated keys in any
object. The ``details`` map is read a second time with the JSON reader into
``map<string,string>``: that reader keeps string values as they are and renders every
other value as compact JSON text in message order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8, or NULL when NULL or not valid UTF-8."""
    return F.when(F.call_function("is_valid_utf8", value), value.cast("string"))


def in_array(text: Column) -> Column:
    """A variant of the text as the only content of an array; NULL when that is malformed.

    The parser stops after one value, so text after it shows only where something must follow.
    """
    return F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit("]")))


def only_value(array: Column, text: Column) -> Column:
    """The value of a text that is exactly one JSON value; NULL otherwise. ``array`` is ``in_array(text)``.

    A text can pass as an array by closing it early, and as a member of an object likewise, but not as
    both; the second is tried only where the text has a closing bracket.
    """
    item = lambda i: F.call_function("try_variant_get", array, F.lit(f"$[{i}]"), F.lit("variant"))
    member = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(item(1).isNull() & (~text.contains("]") | member.isNotNull()), item(0))


def object_or_null(value: Column) -> Column:
    """A variant when it is an object; NULL otherwise."""
    return F.when(F.call_function("schema_of_variant", value).startswith("OBJECT<"), value)


def field_type(obj: Column, name: str) -> Column:
    """Variant type name of a top-level member (``BIGINT``, ``STRING``, ``VOID`` for
    JSON null, ...), or NULL when the member is missing."""
    member = F.call_function("try_variant_get", obj, F.lit(f"$.{name}"), F.lit("variant"))
    return F.call_function("schema_of_variant", member)


def _get(obj: Column, name: str, sql_type: str) -> Column:
    return F.call_function("try_variant_get", obj, F.lit(f"$.{name}"), F.lit(sql_type))


def coerce_int(obj: Column, name: str) -> Column:
    """A member converted to a 32-bit integer, or NULL when it cannot be.

    Integers convert when in range; strings when they are an optional sign and ASCII
    digits; decimals and floats truncate toward zero; booleans give 1 and 0. Anything
    else (missing, null, objects, arrays, other text) gives NULL.
    """
    t = field_type(obj, name)
    text = _get(obj, name, "string")
    numeric = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    digits = F.regexp_replace(text, r"^\+", "")
    return (
        F.when(numeric | (t == "BOOLEAN"), _get(obj, name, "int"))
        .when((t == "STRING") & text.rlike(r"^[+-]?[0-9]+\z"), digits.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def string_member(obj: Column, name: str) -> Column:
    """A member's value when it is a JSON string, else NULL."""
    return F.when(field_type(obj, name) == "STRING", _get(obj, name, "string"))


def is_object_member(obj: Column, name: str) -> Column:
    return F.coalesce(field_type(obj, name).startswith("OBJECT<"), F.lit(False))


def details_map(text: Column) -> Column:
    """The ``details`` object as ``map<string,string>``: string values as they are,
    other values as compact JSON text in message order, null-valued entries dropped."""
    parsed = F.from_json(text, "struct<details: map<string,string>>")["details"]
    return F.map_filter(parsed, lambda k, v: v.isNotNull())
