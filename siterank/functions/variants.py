"""Small helpers over VARIANT values parsed from stored JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (false for null, arrays and scalars)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_whole_json(text: Column) -> Column:
    """The JSON value that makes up the whole text, or null.

    The JSON reader stops after the first value of a text. Here the text becomes the first of
    two elements of an array, so anything that follows its value spoils the array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of text"]')))
    whole = lambda doc: F.when(
        (F.try_variant_get(doc, "$[1]", "string") == "end of text") & F.try_variant_get(doc, "$[2]", "variant").isNull(),
        F.try_variant_get(doc, "$[0]", "variant"))
    return F.transform(F.array(wrapped), whole)[0]


def present_but_not_object(v: Column, path: str) -> Column:
    """True when ``path`` exists in ``v`` but holds JSON null or a non-object value."""
    child = F.try_variant_get(v, path, "variant")
    return child.isNotNull() & (F.is_variant_null(child) | ~is_object(child))


def titles(elements: Column, title_key: str = "title") -> Column:
    """An ``array<variant>`` of objects or strings to the objects' titles or the strings."""
    return F.transform(
        elements,
        lambda e: F.when(is_object(e), F.try_variant_get(e, f"$.{title_key}", "string"))
        .otherwise(F.try_variant_get(e, "$", "string")),
    )
