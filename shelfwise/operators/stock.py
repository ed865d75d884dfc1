"""Urgency, restock quantities and stock labels from the latest snapshot.

Every operator here reads one row per series (the snapshot), so the grouped
ones aggregate at most one row per product and city; products are spread
by hash, and the aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS, bround, stock_status, whole
from shelfwise.settings import DEFAULT, Settings

TIERS = ["CRITICAL", "HIGH", "MEDIUM"]


def urgent_flag(settings: Settings = DEFAULT) -> Column:
    """Stock strictly below a fifth of the three-day mean demand."""
    return F.col("stock_quantity") < F.lit(settings.urgent_ratio) * F.col("avg_3")


def urgent_stock(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return snapshot.where(urgent_flag(settings))


def priority_tier(need: Column, settings: Settings = DEFAULT) -> Column:
    rounded = F.round(need, 6)
    return (
        F.when(rounded > settings.priority_critical_above, F.lit("CRITICAL"))
        .when(rounded > settings.priority_high_above, F.lit("HIGH"))
        .otherwise(F.lit("MEDIUM"))
    )


def urgent_products(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per product with urgent cities: their count, a week's need and a tier."""
    agg = (
        urgent_stock(snapshot, settings)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("urgent_cities"),
            (F.sum("avg_7") * F.lit(float(settings.cover_days))).alias("need"),
        )
    )
    return agg.withColumn("priority", priority_tier(F.col("need"), settings))


def priority_distribution(urgent: DataFrame) -> DataFrame:
    """Products per tier, with a row for every tier even when empty."""
    counts = urgent.agg(*[F.count_if(F.col("priority") == t).alias(t) for t in TIERS])
    return counts.unpivot([], TIERS, "priority", "products").select(
        "priority", F.col("products").cast("long")
    )


def stock_status_rows(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return snapshot.select(*KEYS, "stock_quantity", stock_status("stock_quantity", settings).alias("status"))


def city_metrics(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Display metrics per product and city with an URGENT/OK flag."""
    return snapshot.select(
        *KEYS,
        whole("stock_quantity").alias("stock"),
        bround("avg_3", 1).alias("avg_3"),
        bround("avg_7", 1).alias("avg_7"),
        bround("avg_14", 1).alias("avg_14"),
        bround("days_of_stock", 1).alias("days_of_stock"),
        F.when(urgent_flag(settings), F.lit("URGENT")).otherwise(F.lit("OK")).alias("status"),
    )


def unsold_products(stock: DataFrame, daily: DataFrame) -> DataFrame:
    """Products held in stock with no sales history in any city."""
    sold = daily.select("product_id").distinct()
    return (
        stock.join(sold, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("cities"), F.sum("stock_quantity").alias("total_stock"))
    )


def restock_lines(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """A week of cover per urgent product and city, with the product's total."""
    lines = urgent_stock(snapshot, settings).select(
        *KEYS,
        "stock_quantity",
        "avg_3",
        "avg_7",
        whole(F.col("avg_7") * F.lit(float(settings.cover_days))).alias("qty"),
        F.lit("HIGH").alias("priority"),
    )
    return lines.withColumn("product_total", F.sum("qty").over(Window.partitionBy("product_id")))


def reorder_quantities(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One quantity per urgent product, rounded once on the product total."""
    agg = (
        urgent_stock(snapshot, settings)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("urgent_cities"),
            whole(F.sum("avg_7") * F.lit(float(settings.cover_days))).alias("qty"),
        )
    )
    return agg.where(F.col("qty") > 0).select("product_id", "urgent_cities", "qty")


def most_urgent_products(urgent: DataFrame, n: int = 5) -> DataFrame:
    """The n products of largest need, and how many urgent products remain."""
    total = urgent.select(F.count(F.lit(1))).scalar()
    top = urgent.orderBy(F.col("need").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("need").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "product_id",
        "urgent_cities",
        "need",
        "priority",
        F.greatest(total - F.lit(n), F.lit(0)).cast("long").alias("more"),
    )
