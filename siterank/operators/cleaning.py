"""The generic table cleaner: distinct rows, completeness, fills, names, type inference.

Steps whose output type depends on the data (median fill, numeric and boolean inference)
gather what they need for every column in one aggregate job, which returns one row; the
rewrite of the table is then a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from siterank.config import materialize

# Share of filled columns a row needs to be kept.
COMPLETENESS_THRESHOLD = 0.8

# Word that replaces a missing text value.
TEXT_FILL = "unknown"

# Texts read as booleans, and their values.
BOOLEAN_WORDS = {"true": True, "True": True, "false": False, "False": False}

# A whole number: optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _is_float(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(_q(name))
    if _is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def clean_distinct(df: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls compare equal."""
    return df.dropDuplicates()


def clean_completeness(df: DataFrame, threshold: float = COMPLETENESS_THRESHOLD) -> DataFrame:
    """Rows whose share of filled columns is at least ``threshold``; NaN counts as missing."""
    filled = sum((F.when(_missing(df, c), 0).otherwise(1) for c in df.columns), F.lit(0))
    return df.where(filled / F.lit(len(df.columns)) >= F.lit(threshold))


def clean_fill_text(df: DataFrame, word: str = TEXT_FILL) -> DataFrame:
    """Null text becomes ``word``; other columns, timestamps included, are untouched."""
    return df.select(*[
        F.coalesce(F.col(_q(f.name)), F.lit(word)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(_q(f.name))
        for f in df.schema.fields
    ])


def exact_medians(df: DataFrame, names: list[str]) -> dict[str, float | None]:
    """The exact median of each numeric column, missing values left out; None for a column without values.

    Values are counted and dealt into ranges. The sizes of the ranges tell in which one the middle of a
    column lies, and only that range is searched, so no task ever holds a whole column.
    """
    values = F.array(*[F.struct(F.lit(i).alias("i"), F.when(~_missing(df, name), F.col(_q(name)).cast("double")).alias("v")) for i, name in enumerate(names)])
    counts = df.select(F.inline(values)).where("v is not null").groupBy("i", "v").agg(F.count("*").alias("n"))
    dealt = materialize(counts.repartitionByRange("i", "v").withColumn("part", F.spark_partition_id()), "value_counts")
    parts = dealt.groupBy("i", "part").agg(F.sum("n").alias("size")).selectExpr(
        "i", "part", "sum(size) over (partition by i) as total", "size", "sum(size) over (partition by i order by part) - size as before")
    # The middle value, or the two middle ones, by rank from 1.
    middle = parts.where("before < total div 2 + 1 and before + size >= (total + 1) div 2").drop("size")
    ranked = dealt.join(F.broadcast(middle), ["i", "part"]).withColumn("upto", F.expr("before + sum(n) over (partition by i, part order by v)"))
    found = ranked.where("upto >= (total + 1) div 2 and upto - n < total div 2 + 1").groupBy("i").agg(((F.min("v") + F.max("v")) / 2).alias("median"))
    medians = {row["i"]: row["median"] for row in found.collect()}
    return {name: medians.get(i) for i, name in enumerate(names)}


def numeric_medians(df: DataFrame) -> dict[str, tuple[float | None, bool]]:
    """Exact median and whether a value is missing, for every numeric column.

    A first job finds the columns with a missing value; only those get a median.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if not numeric:
        return {}
    gaps = df.agg(*[F.max(_missing(df, name).cast("int")).alias(f"n{i}") for i, name in enumerate(numeric)]).first()
    holed = [name for i, name in enumerate(numeric) if gaps[f"n{i}"]]
    medians = exact_medians(df, holed) if holed else {}
    return {name: (medians.get(name), name in medians) for name in numeric}


def clean_fill_median(df: DataFrame, medians: dict[str, tuple[float | None, bool]] | None = None) -> DataFrame:
    """Missing numbers become their column's exact median; such columns become DOUBLE."""
    medians = numeric_medians(df) if medians is None else medians
    cols = []
    for f in df.schema.fields:
        if f.name in medians and medians[f.name][1]:
            median = medians[f.name][0]
            value = F.when(~_missing(df, f.name), F.col(_q(f.name)).cast("double"))
            cols.append(F.coalesce(value, F.lit(median).cast("double")).alias(f.name))
        else:
            cols.append(F.col(_q(f.name)))
    return df.select(*cols)


def standard_name(name: str) -> str:
    """A column name in lower case with spaces as underscores."""
    return name.lower().replace(" ", "_")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names with spaces as underscores; two names becoming one is an error."""
    names = [standard_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        clashes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after standardizing: {clashes}")
    return df.toDF(*names)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def infer_numeric_types(df: DataFrame) -> list[tuple[str, str]]:
    """(column, 'bigint' | 'double' | 'string') for every text column, in one job."""
    text = _text_columns(df)
    if not text:
        return []
    aggs = []
    for i, name in enumerate(text):
        c = F.col(_q(name))
        is_int = c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.coalesce(F.bool_and(F.when(c.isNotNull(), is_int)), F.lit(True)).alias(f"i{i}"),
            F.coalesce(F.bool_and(F.when(c.isNotNull(), c.rlike(DECIMAL_PATTERN))), F.lit(True)).alias(f"d{i}"),
        ]
    row = df.agg(*aggs).first()
    out = []
    for i, name in enumerate(text):
        if row[f"n{i}"] == 0:
            out.append((name, "string"))
        elif row[f"i{i}"]:
            out.append((name, "bigint"))
        elif row[f"d{i}"]:
            out.append((name, "double"))
        else:
            out.append((name, "string"))
    return out


def apply_types(df: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """Casts each column inferred as bigint or double; text columns stay as they are."""
    change = {name: t for name, t in types if t != "string"}
    return df.select(*[
        F.col(_q(c)).cast(change[c]).alias(c) if c in change else F.col(_q(c)) for c in df.columns
    ])


def infer_boolean_columns(df: DataFrame) -> list[tuple[str, bool]]:
    """(column, is_boolean) for every text column: every value, nulls included, is a
    true or false word. An empty table gives true. One job for all columns."""
    text = _text_columns(df)
    if not text:
        return []
    words = list(BOOLEAN_WORDS)
    row = df.agg(*[
        F.coalesce(F.bool_and(F.coalesce(F.col(_q(name)).isin(words), F.lit(False))), F.lit(True)).alias(f"b{i}")
        for i, name in enumerate(text)
    ]).first()
    return [(name, bool(row[f"b{i}"])) for i, name in enumerate(text)]


def apply_booleans(df: DataFrame, flags: list[tuple[str, bool]]) -> DataFrame:
    """Turns each column flagged boolean into true (true, True) or false (false, False)."""
    convert = {name for name, ok in flags if ok}
    truthy = [w for w, v in BOOLEAN_WORDS.items() if v]
    return df.select(*[
        F.when(F.col(_q(c)).isNull(), F.lit(None).cast("boolean")).otherwise(F.col(_q(c)).isin(truthy)).alias(c)
        if c in convert else F.col(_q(c))
        for c in df.columns
    ])


def clean_table(df: DataFrame, unfilled: tuple[str, ...] = ()) -> DataFrame:
    """The whole cleaner, in order: distinct rows, completeness filter, text and median
    fills, standard names, numeric then boolean inference. Gaps in the numeric columns
    ``unfilled`` stay."""
    step = clean_completeness(clean_distinct(df))
    step = clean_fill_text(step)
    step = clean_fill_median(step, numeric_medians(step.drop(*unfilled)))
    step = clean_column_names(step)
    step = apply_types(step, infer_numeric_types(step))
    return apply_booleans(step, infer_boolean_columns(step))


def union_sources(tables: list[DataFrame]) -> DataFrame:
    """All rows of unlike tables stacked by column name; absent columns are null.

    Columns come in order of first appearance; a name whose types differ between tables
    comes out as text.
    """
    types: dict[str, set[str]] = {}
    order: list[str] = []
    for t in tables:
        for f in t.schema.fields:
            if f.name not in types:
                types[f.name] = set()
                order.append(f.name)
            types[f.name].add(f.dataType.simpleString())
    clash = {n for n, ts in types.items() if len(ts) > 1}
    out = None
    for t in tables:
        t = t.select(*[F.col(_q(c)).cast("string").alias(c) if c in clash else F.col(_q(c)) for c in t.columns])
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out.select(*[_q(c) for c in order])


def with_suffixes(left: DataFrame, right: DataFrame, keep: set[str], left_suffix: str = "_x",
                  right_suffix: str = "_y") -> tuple[DataFrame, DataFrame]:
    """Renames columns present on both sides, except ``keep``, with side suffixes."""
    both = (set(left.columns) & set(right.columns)) - keep
    left = left.select(*[F.col(_q(c)).alias(c + left_suffix if c in both else c) for c in left.columns])
    right = right.select(*[F.col(_q(c)).alias(c + right_suffix if c in both else c) for c in right.columns])
    return left, right



def clean_sources(tables: dict[str, DataFrame], merge=None, unfilled: tuple[str, ...] = ()) -> DataFrame:
    """Cleans each named table and combines them.

    A table whose cleaning fails is skipped. With both 'zoning' and 'permits' cleaned,
    ``merge(zoning, permits)`` (an as-of join) is the result and other tables are ignored;
    otherwise the cleaned tables are stacked by column name. Gaps in the numeric columns ``unfilled`` stay.
    """
    import logging

    cleaned = {}
    for name, df in tables.items():
        try:
            cleaned[name] = clean_table(df, unfilled)
        except Exception as exc:
            logging.getLogger(__name__).warning("skipping table %s: %s", name, exc)
    if not cleaned:
        raise ValueError("no table could be cleaned")
    if merge is not None and "zoning" in cleaned and "permits" in cleaned:
        return merge(cleaned["zoning"], cleaned["permits"])
    return union_sources(list(cleaned.values()))
