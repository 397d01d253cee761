"""Text labels: site centres, reservation slots and strategy names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def centre_label(lat: Column, long: Column) -> Column:
    """'(lat, long)' with four decimals, after rounding half to even at four decimals."""
    def four(x: Column) -> Column:
        rounded = F.rint(x * F.lit(1e4)) / F.lit(1e4)
        # A decimal of scale 4 prints with exactly four digits after the point.
        return rounded.cast("decimal(38,4)").cast("string")
    return F.concat(F.lit("("), four(lat), F.lit(", "), four(long), F.lit(")"))


def parse_centre_label(label: Column) -> Column:
    """'(lat, long)' back to ``struct<lat double, long double>``."""
    parts = F.split(F.btrim(label, F.lit("()")), ",")
    return F.struct(
        F.trim(parts[0]).cast("double").alias("lat"),
        F.trim(parts[1]).cast("double").alias("long"),
    )


def utc_date(ts: Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def next_saturday_slot(d: Column) -> Column:
    """The Saturday strictly after date ``d`` at 21:00, as yyyyMMdd + 'T2100'."""
    return F.concat(F.date_format(F.next_day(d, "Sat"), "yyyyMMdd"), F.lit("T2100"))


def strategy_display(strategy: Column) -> Column:
    """'Low_Capital_High_Risk' to 'Low Capital High Risk'."""
    return F.initcap(F.regexp_replace(strategy, "_", " "))


def strategy_from_display(display: Column) -> Column:
    """'Low Capital High Risk' to 'Low_Capital_High_Risk'."""
    return F.regexp_replace(display, " ", "_")
