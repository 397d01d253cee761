"""Stored restaurant search pages to the embedded restaurant items.

A page carries several ``<script type="application/json">`` elements. A script is used
when its text parses as JSON and holds a non-empty array at
``windowVariables.__INITIAL_STATE__.multiSearch.restaurants``. Each element of that
array is one item, flattened to 25 fields. Everything runs as JVM expressions: a regular
expression finds the scripts, the JSON reader keeps each item's raw text (so the key order
of ``features`` survives) and a VARIANT of the item drives the validity rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType, VariantType

from siterank.functions.variants import is_object, present_but_not_object
from siterank.schemas import PAGE_ITEM_FIELDS

# Script elements of type application/json; group 1 is the end of the start tag and the script text.
# Other scripts and comments match too, without the group, so that nothing inside them counts.
SCRIPT_PATTERN = (
    r"(?is)<script(?=\s)[^>]*?\stype\s*=\s*(?:\"application/json\"|'application/json'|application/json(?=[\s>]))[^>]*(>.*?)</script\s*>"
    r"|<script\b[^>]*>.*?</script\s*>|<!--.*?-->")


def _listing_script(item_type: DataType) -> ArrayType:
    return ArrayType(StructType([
        StructField("end of text", BooleanType()),
        StructField("windowVariables", StructType([
            StructField("__INITIAL_STATE__", StructType([
                StructField("multiSearch", StructType([
                    StructField("restaurants", ArrayType(item_type)),
                ])),
            ])),
        ])),
    ]))


# The start of a JSON string whose text starts like an object, after any spaces; escapes included.
_QUOTED_BRACE = r'"(?:\s|\\[nrt]|\\u00(?:20|09|0[aAdD]))*(?:\{|\\u007[bB])'

# Parent objects of the flat fields: present but null or not an object drops the item.
ITEM_OBJECT_PATHS = [
    "$.urls", "$.urls.profileLink", "$.priceBand", "$.neighborhood", "$.statistics",
    "$.statistics.reviews", "$.statistics.reviews.ratings", "$.statistics.reviews.ratings.overall",
    "$.primaryCuisine", "$.coordinates", "$.address", "$.topReview", "$.contactInformation",
    "$.features",
]


def scripts(html: Column) -> Column:
    """The texts of the page's application/json scripts, in document order."""
    found = F.filter(F.regexp_extract_all(html, F.lit(SCRIPT_PATTERN), 1), lambda x: x != "")
    return F.transform(found, lambda x: F.substr(x, F.lit(2)))


def restaurants(script_text: Column) -> Column:
    """The raw item texts of a listing script, or null when the script is not one.

    An item that is a JSON string becomes null, since its text may look like an object.
    """
    # Read as the first of two elements of an array, which text after the script's JSON value would spoil.
    wrapped = F.concat(F.lit("["), script_text, F.lit(',{"end of text":true}]'))
    items_of = lambda elements: F.get(elements, F.lit(0))["windowVariables"]["__INITIAL_STATE__"]["multiSearch"]["restaurants"]

    def listing(elements: Column) -> Column:
        return F.when((F.size(elements) == 2) & F.get(elements, F.lit(1))["end of text"] & (F.size(items_of(elements)) > 0), items_of(elements))

    def without_strings(texts: Column) -> Column:
        # Only a script with a quoted brace can hold such a string; it is read again for the items' types.
        types = F.when(script_text.rlike(_QUOTED_BRACE), items_of(F.from_json(wrapped, _listing_script(VariantType()))))
        is_text = lambda i: F.coalesce(F.schema_of_variant(F.get(types, i)) == "STRING", F.lit(False))
        return F.when(types.isNull(), texts).otherwise(F.transform(texts, lambda text, i: F.when(~is_text(i), text)))

    return F.transform(F.transform(F.array(F.from_json(wrapped, _listing_script(StringType()))), listing), without_strings)[0]


def _valid(v: Column) -> Column:
    bad = None
    for path in ITEM_OBJECT_PATHS:
        cond = present_but_not_object(v, path)
        bad = cond if bad is None else (bad | cond)
    return is_object(v) & ~bad


def item_is_valid(item_text: Column) -> Column:
    """An item is kept when it is an object and none of its parent objects is malformed."""
    return _valid(F.try_parse_json(item_text))


def _not_object_sql(v: str, path: str) -> str:
    child = f"try_variant_get({v}, '{path}', 'variant')"
    return (f"({child} IS NOT NULL AND (is_variant_null({child}) "
            f"OR NOT coalesce(startswith(schema_of_variant({child}), 'OBJECT'), false)))")


def _items_sql(items_col: str) -> str:
    """SQL of the item structs of one script: struct(position, _ok, 25 fields) per item.

    Each item is parsed once into a VARIANT bound as the lambda variable ``v``, so the
    validity rule and every field read the same parse; only the feature flags read the
    text again, because a VARIANT does not keep the key order. The expression is built as
    SQL text so that Spark receives it in one call.
    """
    ok = (f"coalesce(startswith(schema_of_variant(v), 'OBJECT'), false) AND NOT ("
          + " OR ".join(_not_object_sql("v", p) for p in ITEM_OBJECT_PATHS) + ")")
    fields = ["'position', CAST(i AS INT)", f"'_ok', {ok}"]
    for name, path, dtype in PAGE_ITEM_FIELDS:
        if name == "features":
            fields.append(
                "'features', coalesce(map_keys(map_filter("
                "from_json(item, 'struct<features: map<string, variant>>').features, (k, x) -> to_json(x) = 'true')), "
                "CAST(array() AS ARRAY<STRING>))")
        else:
            fields.append(f"'{name}', try_variant_get(v, '$.{path}', '{dtype.simpleString()}')")
    struct = "named_struct(" + ", ".join(fields) + ")"
    return (f"transform({items_col}, (item, i) -> transform(array(try_parse_json(item)), v -> {struct})[0])")


def restaurant_items(pages: DataFrame, observation=None) -> DataFrame:
    """One row per kept item of a used script of a status-200 page (repeats stay).

    With an ``observation``, the totals of scripts found and used and of items kept and
    dropped are counted during this same pass.
    """
    per_script = pages.where(F.col("status") == 200).select(
        "page_id", "cluster_id", "probe_seq",
        F.posexplode(scripts(F.col("html"))).alias("script_ordinal", "_script"),
    )
    per_script = per_script.withColumn("_texts", restaurants(F.col("_script"))).select(
        "page_id", "cluster_id", "probe_seq", "script_ordinal", F.expr(_items_sql("_texts")).alias("_items"))
    if observation is not None:
        per_script = per_script.observe(
            observation, F.count(F.lit(1)).alias("scripts"),
            F.count("_items").alias("used_scripts"),
            F.coalesce(F.sum(F.size("_items")), F.lit(0)).alias("items"),
            F.coalesce(F.sum(F.size(F.filter("_items", lambda i: i["_ok"]))), F.lit(0)).alias("kept_items"),
        )
    per_item = per_script.select(
        "page_id", "cluster_id", "probe_seq", F.col("script_ordinal").cast("int").alias("script_ordinal"),
        F.explode("_items").alias("_i"),
    )
    names = ["position"] + [name for name, _, _ in PAGE_ITEM_FIELDS]
    return per_item.where(F.col("_i._ok")).select(
        "page_id", "cluster_id", "probe_seq", "script_ordinal", *[F.col(f"_i.{n}").alias(n) for n in names])


def extract_report(pages: DataFrame) -> DataFrame:
    """Per page: scripts found, scripts used, items in them, items kept and dropped.

    Computed row by row with array expressions, so it needs no shuffle. The found and used
    script arrays are each bound once as lambda variables and then counted.
    """
    ok = F.col("status") == 200
    found = F.when(ok, scripts(F.col("html"))).otherwise(F.array().cast("array<string>"))

    def counts(found_scripts: Column) -> Column:
        def of_used(used: Column) -> Column:
            items = F.aggregate(used, F.lit(0), lambda acc, a: acc + F.size(a))
            kept = F.aggregate(used, F.lit(0), lambda acc, a: acc + F.size(F.filter(a, item_is_valid)))
            return F.struct(
                F.size(found_scripts).alias("scripts"), F.size(used).alias("used_scripts"),
                items.alias("items"), kept.alias("kept_items"),
            )
        used_scripts = F.filter(F.transform(found_scripts, restaurants), lambda a: a.isNotNull())
        return F.transform(F.array(used_scripts), of_used)[0]

    report = pages.select("page_id", "status", F.transform(F.array(found), counts)[0].alias("_r"))
    return report.select(
        "page_id", "status",
        *[F.col(f"_r.{c}").cast("int").alias(c) for c in ("scripts", "used_scripts", "items", "kept_items")],
        (F.col("_r.items") - F.col("_r.kept_items")).cast("int").alias("dropped_items"),
    )
