"""Series that misspelt keys have split: sales under one spelling, stock under another.

Product ids lose outer spaces and the ``.0`` that spreadsheets add; city names
that differ only by case or outer spaces are one city, named by its most used
spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS
from shelfwise.operators import panel as P
from shelfwise.operators.stock import urgent_flag
from shelfwise.settings import DEFAULT, Settings


def repaired_product(product_id: str) -> Column:
    return F.regexp_replace(F.trim(F.col(product_id)), r"^([0-9]+)\.0$", "$1")


def city_names(clean: DataFrame, counts: DataFrame) -> DataFrame:
    """Every spelling of ``city_name`` with the ``city`` it means.

    That is the spelling with most sales lines; ties, and cities without
    sales, take the smallest.
    """
    lines = clean.groupBy("city_name").agg(F.count("*").alias("lines"))
    known = lines.unionByName(counts.select("city_name", F.lit(0).cast("long").alias("lines")).distinct()).groupBy("city_name").agg(F.sum("lines").alias("lines"))
    known = known.withColumn("_same", F.lower(F.trim("city_name")))
    best = known.groupBy("_same").agg(F.min_by("city_name", F.struct((-F.col("lines")).alias("less"), F.col("city_name").alias("name"))).alias("city"))
    return known.join(best, "_same").select("city_name", "city")


def _repaired(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` under their repaired keys."""
    kept = [c for c in rows.columns if c not in KEYS]
    return rows.join(names, "city_name").select(repaired_product("product_id").alias("product_id"), F.col("city").alias("city_name"), *kept)


def merge_split_series(clean: DataFrame, daily: DataFrame, counts: DataFrame, urgent: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The latest day of every series under its repaired key, and what the repair changed.

    ``spellings`` counts the keys that a series' sales came under, and
    ``urgent_before`` those of them in ``urgent``, the urgent series under the
    keys as given. Where counts of one time meet, the greatest holds.
    """
    names = city_names(clean, counts)
    whole = _repaired(daily, names)
    stock = _repaired(counts, names).groupBy(*KEYS).agg(F.max(F.struct("counted_at", F.coalesce("stock_quantity", F.lit(0.0)).alias("units"))).alias("last"))
    snapshot = P.latest_snapshot(P.daily_sales(whole), stock.select(*KEYS, F.col("last.units").alias("stock_quantity")), settings)
    count = lambda rows, name: _repaired(rows.select(*KEYS).distinct(), names).groupBy(*KEYS).agg(F.count("*").alias(name))
    found = snapshot.join(count(daily, "spellings"), KEYS).join(count(urgent, "urgent_before"), KEYS, "left").fillna(0, ["urgent_before"])
    return found.select(*KEYS, "spellings", "units_sold", "avg_3", "stock_quantity", urgent_flag(settings).alias("urgent"), "urgent_before")
