"""JSON attribute access on text columns, through Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` (invalid text becomes
NULL) and navigated with ``try_variant_get``; everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed(doc: Column | str) -> Column:
    """The document as VARIANT; NULL unless the whole text is one JSON value.

    The parser stops after the first value, so the text is read inside a list
    and inside an object: only a single whole value fits in both.
    """
    text = F.col(doc) if isinstance(doc, str) else doc
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(F.size(listed) == 1, F.try_variant_get(member, "$.v", "variant"))


def invalid(doc: Column | str) -> Column:
    """True for a text that is not one JSON value; NULL is no text."""
    return (F.col(doc) if isinstance(doc, str) else doc).isNotNull() & parsed(doc).isNull()


def value_at(doc: Column, path: str) -> Column:
    """VARIANT at ``path``; SQL NULL when the member is missing or the text invalid."""
    return F.try_variant_get(doc, path, "variant")


def json_extract(doc: Column, path: str) -> Column:
    """Compact JSON text of the value at ``path`` (strings keep their quotes)."""
    return F.to_json(value_at(doc, path))


def json_length(doc: Column, path: str) -> Column:
    """Elements of an array, members of an object, 1 for a scalar or JSON null; NULL when missing."""
    v = value_at(doc, path)
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(kind.startswith("ARRAY"), F.json_array_length(F.to_json(v)))
            .when(kind.startswith("OBJECT"), F.size(F.json_object_keys(F.to_json(v))))
            .otherwise(F.lit(1))).cast("int")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def json_contains_string(doc: Column, path: str, candidate: str) -> Column:
    """True when the value at ``path`` is the JSON string ``candidate`` or an array holding it."""
    v = value_at(doc, path)
    as_text = F.try_variant_get(v, "$", "string")
    elements = F.try_variant_get(v, "$", "array<variant>")
    in_array = F.exists(elements, lambda e: _is_string(e) & (F.try_variant_get(e, "$", "string") == F.lit(candidate)))
    return F.coalesce((_is_string(v) & (as_text == F.lit(candidate))) | in_array, F.lit(False))


def string_elements(doc: Column, path: str) -> Column:
    """The string elements of the array at ``path`` (empty for anything else)."""
    elements = F.coalesce(F.try_variant_get(doc, path, "array<variant>"), F.array().cast("array<variant>"))
    strings = F.filter(elements, _is_string)
    return F.transform(strings, lambda e: F.try_variant_get(e, "$", "string"))
