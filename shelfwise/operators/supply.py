"""Ending shortages: stock moved between cities, supplier delivery times and order dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS, epoch_day, whole
from shelfwise.operators.orders import price_orders
from shelfwise.operators.planning import open_orders
from shelfwise.operators.stock import restock_lines, urgent_flag
from shelfwise.settings import DEFAULT, Settings

#: Days of mean demand that a city keeps when it gives stock away.
SAFETY_DAYS = 3
#: Days a delivery takes where nothing is known about the supplier.
USUAL_DAYS = 7
#: Cover beyond this many days needs no order date.
FURTHEST = 365


def stock_transfers(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Units of each product to move from cities with spare stock to cities with an urgent shortage.

    Cities with the most spare units give first, and those that want the most
    are served first. All units given and all units wanted are laid end to end
    in these orders; the ends of both, sorted together, cut them into pieces
    with one giver and one taker each.
    """
    wants = restock_lines(snapshot, settings).select(*KEYS, F.lit("to_city").alias("side"), F.col("qty").alias("units"))
    spare = whole(F.col("stock_quantity") - SAFETY_DAYS * F.greatest("avg_7", F.lit(0.0)))
    offers = snapshot.where(~urgent_flag(settings)).select(*KEYS, F.lit("from_city").alias("side"), spare.alias("units"))
    line = Window.partitionBy("product_id", "side").orderBy(F.desc("units"), "city_name").rowsBetween(Window.unboundedPreceding, 0)
    ends = wants.unionByName(offers).where("units > 0").withColumn("end", F.sum("units").over(line))
    order = Window.partitionBy("product_id").orderBy("end", "side")
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    city = lambda side: F.first(F.when(F.col("side") == side, F.col("city_name")), ignorenulls=True).over(onward).alias(side)
    pieces = ends.select("product_id", city("from_city"), city("to_city"), (F.col("end") - F.lag("end", 1, 0).over(order)).alias("units"))
    return pieces.where("units > 0 and from_city is not null and to_city is not null")


def shortage_plan(snapshot: DataFrame, actions: DataFrame, catalog: DataFrame, as_of: dt.datetime, settings: Settings = DEFAULT) -> DataFrame:
    """How each product's shortages end: units moved between cities, units on order, and the priced rest to order."""
    need = restock_lines(snapshot, settings).where("qty > 0").groupBy("product_id").agg(F.sum("qty").alias("need"))
    moved = stock_transfers(snapshot, settings).groupBy("product_id").agg(F.sum("units").alias("moved"))
    plan = need.join(moved, "product_id", "left").join(open_orders(actions, as_of).select("product_id", "on_order"), "product_id", "left").fillna(0, ["moved", "on_order"])
    plan = plan.withColumn("to_order", F.greatest(F.lit(0), F.col("need") - F.col("moved") - F.col("on_order")))
    priced = price_orders(plan.select("product_id", F.col("to_order").alias("qty")), catalog).select("product_id", "grand_total")
    return plan.join(catalog.select("product_id", "supplier_id"), "product_id", "left").join(priced, "product_id").select(
        "product_id", "supplier_id", "need", "moved", "on_order", "to_order", "grand_total"
    )


def arrivals(orders: DataFrame, counts: DataFrame) -> DataFrame:
    """``supplier_id`` of every order of at least a unit, and the ``days`` until a count shows its arrival (null if none does).

    That is the first count after the order that exceeds the one before it by
    half of the ordered units. A series' rises are collected once, which are
    at most as many as its counts.
    """
    before = F.lag("units_on_hand").over(Window.partitionBy(*KEYS).orderBy("counted_at"))
    known = counts.where(F.col("units_on_hand").isNotNull()).select(*KEYS, "counted_at", "units_on_hand").distinct()
    rises = known.withColumn("rise", F.col("units_on_hand") - before).where("rise > 0").groupBy(*KEYS).agg(
        F.array_sort(F.collect_list(F.struct("counted_at", "rise"))).alias("rises")
    )
    sent = orders.where("units_ordered > 0").select("supplier_id", *KEYS, "ordered_at", "units_ordered")
    shown = F.filter("rises", lambda r: (r["counted_at"] > F.col("ordered_at")) & (2 * r["rise"] >= F.col("units_ordered")))
    return sent.join(rises, KEYS, "left").select("supplier_id", F.datediff(epoch_day(F.get(shown, 0)["counted_at"]), epoch_day("ordered_at")).alias("days"))


def delivery_times(orders: DataFrame, counts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: orders, how many arrived, and their mean, 90th percentile and longest time in days."""
    by_days = arrivals(orders, counts).groupBy("supplier_id", "days").agg(F.count("*").alias("n"))
    w = Window.partitionBy("supplier_id")
    came = F.when(F.col("days").isNotNull(), F.col("n"))
    so_far = by_days.withColumns({
        "came": F.sum(came).over(w), "by_then": F.sum(came).over(w.orderBy(F.asc_nulls_last("days")).rowsBetween(Window.unboundedPreceding, 0)),
    })
    found = so_far.groupBy("supplier_id").agg(
        F.sum("n").alias("orders"), F.coalesce(F.max("came"), F.lit(0)).alias("arrived"),
        (F.sum(F.col("days") * F.col("n")) / F.max("came")).alias("mean_days"),
        F.min(F.when(10 * F.col("by_then") >= 9 * F.col("came"), F.col("days"))).alias("days_90"), F.max("days").alias("max_days"),
    )
    return found.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "supplier_id", "supplier_name", "orders", "arrived", "mean_days", "days_90", "max_days"
    )


def order_deadlines(snapshot: DataFrame, catalog: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The last day to order each series so that the delivery comes before its stock runs out at the weekly mean."""
    days = deliveries.select("supplier_id", F.col("days_90").alias("delivery_days"))
    covered = whole(F.greatest("stock_quantity", F.lit(0.0)) / F.when(F.col("avg_7") > 0, F.col("avg_7"))).cast("int")
    rows = snapshot.join(catalog.select("product_id", "supplier_id"), "product_id", "left").join(days, "supplier_id", "left")
    rows = rows.fillna(USUAL_DAYS, ["delivery_days"]).withColumn("lasts_until", F.when(covered <= FURTHEST, F.date_add("date", covered)))
    rows = rows.withColumn("order_by", F.date_sub("lasts_until", F.col("delivery_days")))
    overdue = F.coalesce(F.col("order_by") < F.col("date"), F.lit(False)).alias("overdue")
    return rows.select(*KEYS, "supplier_id", "stock_quantity", "avg_7", "delivery_days", "lasts_until", "order_by", overdue)
