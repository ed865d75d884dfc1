"""Planning tables: when stock runs out, what is on order, how cover and ranges develop.

Series are compared with counts in time by putting both in one order per
series (a window), never by joining every sale with every count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS, epoch_day
from shelfwise.operators.panel import Bounds, add_rolling, days_of_stock, expand, series_maps
from shelfwise.operators.stock import urgent_flag
from shelfwise.settings import DEFAULT, Settings


def projected_stockouts(snapshot: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per series: forecast demand, the first day it exceeds the stock, and the units it lacks.

    Negative stock counts as none. ``forecast`` has one row per series and ``ds``.
    """
    stock = snapshot.select(*KEYS, "stock_quantity", F.greatest("stock_quantity", F.lit(0.0)).alias("_available"))
    so_far = F.sum("yhat").over(Window.partitionBy(*KEYS).orderBy("ds"))
    needs = stock.join(forecast.select(*KEYS, "ds", "yhat"), KEYS, "left").withColumn("_needed", so_far)
    return (
        needs.groupBy(*KEYS, "stock_quantity", "_available")
        .agg(
            F.coalesce(F.sum("yhat"), F.lit(0.0)).alias("demand_7"),
            F.min(F.when(F.col("_needed") > F.col("_available"), F.col("ds"))).alias("stockout_date"),
        )
        .select(
            *KEYS, "stock_quantity", "demand_7", "stockout_date",
            F.greatest(F.lit(0.0), F.col("demand_7") - F.col("_available")).alias("shortfall"),
        )
    )


def open_orders(actions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per product with open orders at ``as_of`` (UTC): ``open_orders``, units ``on_order`` and ``next_arrival``.

    An order arrives ``eta_days`` after it was raised (7 if unknown or outside
    0 to 365) and is open until then, unless the product's orders were
    cancelled at the same time or later.
    """
    now = F.timestamp_micros(F.lit(int(as_of.replace(tzinfo=dt.UTC).timestamp()) * 1_000_000))
    log = actions.where(F.col("valid") & (F.col("logged_at") < now))
    cancelled = log.where(F.col("action") == "po_cancelled").groupBy("product_id").agg(F.max("logged_at").alias("_cancelled"))
    eta = F.when(F.col("eta_days").between(0, 365), F.col("eta_days")).otherwise(F.lit(7))
    raised = log.where((F.col("action") == "raise_po") & (F.col("qty") > 0)).select(
        "product_id", "logged_at", F.col("qty").alias("_ordered"), F.date_add(epoch_day("logged_at"), eta).alias("_arrives")
    )
    still_open = F.col("_cancelled").isNull() | (F.col("logged_at") > F.col("_cancelled"))
    return (
        raised.where(F.col("_arrives") >= F.lit(as_of.date()))
        .join(cancelled, "product_id", "left")
        .where(still_open)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.sum("_ordered").alias("on_order"), F.min("_arrives").alias("next_arrival"))
    )


def outstanding_orders(quantities: DataFrame, actions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per product to reorder: its open orders at ``as_of`` and what is still to be ordered."""
    none = F.lit(0).cast("long")
    on_order = F.coalesce("on_order", none)
    return quantities.select("product_id", "qty").join(open_orders(actions, as_of), "product_id", "left").select(
        "product_id", "qty", F.coalesce("open_orders", none).alias("open_orders"), on_order.alias("on_order"),
        "next_arrival", F.greatest(none, F.col("qty") - on_order).alias("to_order"),
    )


def stock_cover_trend(daily: DataFrame, counts: DataFrame, days: int = 30, settings: Settings = DEFAULT) -> DataFrame:
    """Days of stock of every series on each of the last ``days`` days, by the stock known on that day.

    ``counts`` are all inventory counts, not only the latest. A day without a
    count up to then has no stock.
    """
    bounds = Bounds.of(daily)
    first = F.date_sub(bounds.hi, days - 1)
    rows = expand(series_maps(daily), F.greatest(bounds.lo, F.date_sub(first, max(settings.spans) - 1)), bounds.hi)
    demand = add_rolling(rows, settings.spans).where(F.col("date") >= first).select(
        *KEYS, "date", "avg_3", "avg_7", F.lit(None).cast("double").alias("_counted")
    )
    counted = (
        counts.groupBy(*KEYS, epoch_day("counted_at").alias("date"))
        .agg(F.max_by(F.coalesce("stock_quantity", F.lit(0.0)), "counted_at").alias("_counted"))
    )
    # within a day the count sorts first, as its demand row has means and the count has none
    known = Window.partitionBy(*KEYS).orderBy("date", F.col("avg_3").asc_nulls_first())
    both = demand.unionByName(counted, allowMissingColumns=True)
    stock = F.coalesce(F.last("_counted", ignorenulls=True).over(known), F.lit(0.0))
    return both.withColumn("stock_quantity", stock).where(F.col("avg_3").isNotNull()).select(
        *KEYS, "date", "avg_3", "avg_7", "stock_quantity",
        days_of_stock(settings).alias("days_of_stock"), urgent_flag(settings).alias("urgent"),
    )


def stock_reconciliation(daily: DataFrame, counts: DataFrame) -> DataFrame:
    """Each count beside the one before it and the sales in between; the difference is stock that came in or is missing.

    Every day's sales belong to the first count on that day or later, so they
    are summed once per count. Counts without a quantity are left out.
    """
    counted = counts.where(F.col("stock_quantity").isNotNull() & F.col("counted_at").isNotNull()).select(
        *KEYS, epoch_day("counted_at").alias("_day"), "counted_at", "stock_quantity"
    )
    sold = daily.select(*KEYS, F.col("date").alias("_day"), "units_sold")
    ahead = Window.partitionBy(*KEYS).orderBy("_day", F.col("counted_at").asc_nulls_first()).rowsBetween(0, Window.unboundedFollowing)
    per_count = (
        sold.unionByName(counted, allowMissingColumns=True)
        .withColumn("_next", F.first("counted_at", ignorenulls=True).over(ahead))
        .where(F.col("_next").isNotNull())
        .groupBy(*KEYS, F.col("_next").alias("counted_at"))
        .agg(F.max("stock_quantity").alias("stock_quantity"), F.coalesce(F.sum("units_sold"), F.lit(0.0)).alias("units_sold"))
    )
    order = Window.partitionBy(*KEYS).orderBy("counted_at")
    before = per_count.withColumns(
        {"previous_at": F.lag("counted_at").over(order), "previous_quantity": F.lag("stock_quantity").over(order)}
    )
    return before.where(F.col("previous_at").isNotNull()).select(
        *KEYS, "counted_at", "stock_quantity", "previous_at", "previous_quantity", "units_sold",
        (F.col("stock_quantity") - (F.col("previous_quantity") - F.col("units_sold"))).alias("difference"),
    )


def category_sales(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly units by category and sub-category, with subtotals and the month before.

    Sales are summed per product and month before they meet the catalog.
    """
    unknown = F.lit("Unknown")
    per_product = daily.groupBy("product_id", F.trunc("date", "month").alias("month")).agg(F.sum("units_sold").alias("_units"))
    named = per_product.join(catalog.select("product_id", "category", "sub_category"), "product_id", "left").withColumns(
        {c: F.coalesce(c, unknown) for c in ("category", "sub_category")}
    )
    levels = (
        named.rollup("month", "category", "sub_category")
        .agg(F.sum("_units").alias("units"), F.count(F.lit(1)).alias("products"), F.grouping_id().alias("_grouped"))
        .where(F.col("_grouped") < 7)
        .withColumn("level", F.when(F.col("_grouped") == 0, "sub_category").when(F.col("_grouped") == 1, "category").otherwise("total"))
    )
    months = Window.partitionBy("level", "category", "sub_category").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    return levels.select(
        "level", "month", "category", "sub_category", "units", "products",
        F.when(follows, F.lag("units").over(months)).alias("previous_units"),
    )
