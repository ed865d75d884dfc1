"""KPIs, rankings and display tables from the snapshot and daily sales.

Rankings are descending with ties broken by key ascending (code point).
Global top-k uses an ordered limit, which Spark runs as a per-task top-k and
one small merge; per-group top-k uses ``row_number`` with a rank filter,
which Spark plans as a group limit before the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS, bround, stock_status, whole
from shelfwise.operators.panel import Bounds
from shelfwise.settings import DEFAULT, Settings


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def overall_kpis(snapshot: DataFrame) -> DataFrame:
    return snapshot.agg(
        F.sum("units_sold").alias("latest_units"),
        F.sum("stock_quantity").alias("total_stock"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("city_name").alias("cities"),
    )


def city_kpis(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("city_name").agg(
        F.sum("units_sold").alias("latest_units"),
        F.sum("stock_quantity").alias("total_stock"),
        F.count_distinct("product_id").alias("products"),
        F.avg("avg_7").alias("mean_avg_7"),
    )


def product_kpis(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("product_id").agg(
        F.sum("units_sold").alias("latest_units"),
        F.sum("stock_quantity").alias("total_stock"),
        F.count(F.lit(1)).alias("cities"),
        F.avg("avg_7").alias("mean_avg_7"),
    )


def city_totals(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("city_name").agg(whole(F.sum("units_sold")).alias("total"))


def compare_cities(snapshot: DataFrame) -> DataFrame:
    """Every unordered pair of cities: totals, winner, gap and gap percent.

    The result has one row per pair, so it grows with the square of the
    number of cities; Spark chooses how to form the pairs by their number.
    """
    totals = city_totals(snapshot)
    a = totals.select(F.col("city_name").alias("city_1"), F.col("total").alias("sales_1"))
    b = totals.select(F.col("city_name").alias("city_2"), F.col("total").alias("sales_2"))
    pairs = a.join(b, F.col("city_1") < F.col("city_2"), "inner")
    return _pair_outcome(pairs)


def compare_city_pairs(snapshot: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare requested ``(city_1, city_2)`` pairs; unknown cities total 0."""
    totals = city_totals(snapshot)
    t1 = totals.select(F.col("city_name").alias("city_1"), F.col("total").alias("sales_1"))
    t2 = totals.select(F.col("city_name").alias("city_2"), F.col("total").alias("sales_2"))
    joined = pairs.join(t1, "city_1", "left").join(t2, "city_2", "left")
    joined = joined.withColumn("sales_1", F.coalesce("sales_1", F.lit(0).cast("long")))
    joined = joined.withColumn("sales_2", F.coalesce("sales_2", F.lit(0).cast("long")))
    return _pair_outcome(joined)


def _pair_outcome(pairs: DataFrame) -> DataFrame:
    s1, s2 = F.col("sales_1"), F.col("sales_2")
    larger = F.greatest(s1, s2)
    diff = F.abs(s1 - s2)
    return pairs.select(
        "city_1",
        "city_2",
        s1.alias("sales_1"),
        s2.alias("sales_2"),
        F.when(s1 > s2, F.col("city_1"))
        .when(s2 > s1, F.col("city_2"))
        .otherwise(F.lit("Tie"))
        .alias("winner"),
        diff.alias("difference"),
        F.when(larger > 0, diff.cast("double") * 100.0 / larger).otherwise(F.lit(0.0)).alias("pct"),
    )


def high_demand_products(filled: DataFrame, lookback_days: int = 7, n: int = 5) -> DataFrame:
    """Top products by units over the last ``lookback_days`` of the range."""
    hi = filled.select(F.max("date")).scalar()
    recent = filled.where(F.col("date") >= F.date_sub(hi, lookback_days - 1))
    units = recent.groupBy("product_id").agg(F.sum("units_sold").alias("units"))
    return _ranked(units, [F.col("units").desc(), F.col("product_id").asc()], n)


def recent_product_units(daily: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Units per product over the last days of the range, from daily totals.

    Equal to summing the filled calendar (filled days add zero), without
    expanding it.
    """
    hi = Bounds.of(daily).hi
    recent = daily.where(F.col("date") >= F.date_sub(hi, lookback_days - 1))
    return recent.groupBy("product_id").agg(F.sum("units_sold").alias("units"))


def high_demand_from_daily(daily: DataFrame, lookback_days: int = 7, n: int = 5) -> DataFrame:
    units = recent_product_units(daily, lookback_days)
    return _ranked(units, [F.col("units").desc(), F.col("product_id").asc()], n)


def top_products(snapshot: DataFrame, n: int = 5) -> DataFrame:
    units = snapshot.groupBy("product_id").agg(F.sum("units_sold").alias("latest_units"))
    return _ranked(units, [F.col("latest_units").desc(), F.col("product_id").asc()], n)


def top_products_by_city(snapshot: DataFrame, n: int = 5) -> DataFrame:
    w = Window.partitionBy("city_name").orderBy(F.col("units_sold").desc(), F.col("product_id").asc())
    return (
        snapshot.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("city_name", "rank", "product_id", "units_sold", "stock_quantity")
    )


def top_cities_by_product(snapshot: DataFrame, n: int = 5) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy(F.col("units_sold").desc(), F.col("city_name").asc())
    return (
        snapshot.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("product_id", "rank", "city_name", "units_sold", "stock_quantity")
    )


def lead_city(daily: DataFrame) -> DataFrame:
    """Each product's best city over its whole history (ties: smallest name)."""
    totals = daily.groupBy(*KEYS).agg(F.sum("units_sold").alias("total_units"))
    best = totals.groupBy("product_id").agg(
        F.min(F.struct((-F.col("total_units")).alias("neg"), F.col("city_name"))).alias("b")
    )
    return best.select(
        "product_id",
        F.col("b.city_name").alias("city_name"),
        (-F.col("b.neg")).alias("total_units"),
    )


def snapshot_preview(snapshot: DataFrame, n: int = 20) -> DataFrame:
    return snapshot.orderBy(*KEYS).limit(n)


def attach_product(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog attributes for every snapshot row, with placeholders when unknown."""
    cat = catalog.select(
        "product_id",
        F.col("product_name").alias("_name"),
        F.col("category").alias("_cat"),
        F.col("sub_category").alias("_sub"),
        F.lit(True).alias("_known"),
    )
    joined = snapshot.join(cat, "product_id", "left")
    return joined.select(
        "product_id",
        "city_name",
        F.coalesce(F.col("_name"), F.concat(F.lit("Product "), F.col("product_id"))).alias("product_name"),
        F.coalesce(F.col("_cat"), F.lit("Unknown")).alias("category"),
        F.coalesce(F.col("_sub"), F.lit("Unknown")).alias("sub_category"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "units_sold",
        "stock_quantity",
        "avg_7",
    )


def product_breakdown(snapshot: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    named = attach_product(snapshot, catalog)
    return named.select(
        "city_name",
        "product_id",
        F.substring("product_name", 1, 50).alias("product_name"),
        whole("units_sold").alias("sales"),
        whole("stock_quantity").alias("stock"),
        bround("avg_7", 1).alias("avg_7"),
        stock_status("stock_quantity", settings).alias("status"),
    )


def cities_per_product(daily: DataFrame) -> DataFrame:
    """Each product's distinct cities, sorted, and their number."""
    return daily.groupBy("product_id").agg(
        F.array_sort(F.collect_set("city_name")).alias("cities")
    ).withColumn("n_cities", F.size("cities"))


def uncataloged_products(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products that sell but are missing from the product master.

    Lines are summed per product first, so a hot product isn't moved line by line.
    """
    sold = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_sold").alias("units"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return sold.join(catalog.select("product_id"), "product_id", "left_anti")


def report_labels(snapshot: DataFrame, catalog: DataFrame, name_width: int = 30) -> DataFrame:
    """Display labels: 'name (id)', shortened names, title-cased cities, grouped
    thousands, ISO dates and low-high ranges of the three-day to 14-day means."""
    named = snapshot.join(catalog.select("product_id", "product_name"), "product_id", "left")
    name = F.trim(F.coalesce("product_name", F.concat(F.lit("Product "), F.col("product_id"))))
    short = F.when(
        F.length(name) > name_width, F.concat(F.substring(name, 1, name_width - 3), F.lit("..."))
    ).otherwise(name)
    lo = F.least("avg_3", "avg_7", "avg_14")
    hi = F.greatest("avg_3", "avg_7", "avg_14")
    return named.select(
        *KEYS,
        F.concat(name, F.lit(" ("), F.col("product_id"), F.lit(")")).alias("product_label"),
        short.alias("short_name"),
        F.initcap(F.trim(F.col("city_name"))).alias("city_label"),
        F.format_number(F.col("stock_quantity"), 0).alias("stock_label"),
        F.format_number(F.col("units_sold"), 0).alias("units_label"),
        F.date_format("date", "yyyy-MM-dd").alias("date_label"),
        F.concat(F.format_number(lo, 1), F.lit("-"), F.format_number(hi, 1)).alias("demand_range"),
    )


def city_name_variants(daily: DataFrame) -> DataFrame:
    """City names that differ only by case or surrounding spaces, with their sales.

    Keys are compared exactly everywhere else, so 'Caddon', 'caddon' and
    'Caddon ' are three cities; this report lists such groups so the master
    data can be fixed at the source. One row per spelling of a city that has
    more than one spelling; ``canonical`` is the best-selling spelling (ties:
    smallest by code point).
    """
    per_name = daily.groupBy("city_name").agg(
        F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("series_days")
    ).withColumn("normalized", F.lower(F.trim(F.col("city_name"))))
    w = Window.partitionBy("normalized")
    best = F.min_by("city_name", F.struct((-F.col("units")).alias("neg"), F.col("city_name"))).over(w)
    out = per_name.select(
        "normalized",
        "city_name",
        "units",
        "series_days",
        F.count(F.lit(1)).over(w).alias("spellings"),
        best.alias("canonical"),
    )
    return out.where(F.col("spellings") > 1)
