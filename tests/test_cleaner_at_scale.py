"""Exact medians over many ranges of values, and the converted permit tables."""

from __future__ import annotations

import random
from statistics import median

import pytest

from siterank.operators.cleaning import exact_medians, numeric_medians
from siterank.plans import cleaning


@pytest.mark.parametrize("n", [1, 2, 7, 400, 401])
def test_medians_equal_brute_force(spark, n):
    rng = random.Random(n)
    rows = [(rng.choice([None, 1, 5, 5, rng.randint(-9, 9)]), rng.choice([None, float("nan"), -0.0, rng.random()]), None, i) for i in range(n)]
    rows += [(3, 0.5, None, 0)]
    df = spark.createDataFrame(rows, "a int, b double, c double, d long").repartition(7)
    values = [[r[i] for r in rows if r[i] is not None and r[i] == r[i]] for i in range(4)]
    assert exact_medians(df, ["a", "b", "c", "d"]) == {name: median(v) if v else None for name, v in zip("abcd", values, strict=True)}
    assert numeric_medians(df)["d"] == (None, False)


def test_one_value_may_fill_most_of_a_column(spark):
    df = spark.range(10_000).selectExpr("if(id % 10 < 6, 4, id) as v")
    assert exact_medians(df, ["v"]) == {"v": 4.0}


def test_inferred_types_are_applied_to_the_written_permits(spark, odd):
    types = {r["column_name"]: r["inferred_type"] for r in cleaning.clean_infer_numeric(spark, odd).collect()}
    flags = {r["column_name"]: r["is_boolean"] for r in cleaning.clean_infer_boolean(spark, odd).collect()}
    stored = cleaning.clean_distinct_rows(spark, odd).count()
    numbers = cleaning.converted_permits(spark, odd, "permits_with_numeric_types")
    booleans = cleaning.converted_permits(spark, odd, "permits_with_booleans")
    assert {c: t for c, t in numbers.dtypes if c in types} == types and "bigint" in types.values()
    assert {c for c, t in booleans.dtypes if t == "boolean"} == {c for c, ok in flags.items() if ok}
    assert numbers.distinct().count() == stored
