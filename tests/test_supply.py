"""Transfers, delivery times and order dates against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfwise.operators import supply
from shelfwise.plans import jobs

SNAPSHOT = "product_id string, city_name string, date date, avg_3 double, avg_7 double, stock_quantity double"
DAY = dt.date(2025, 12, 31)


def moved(rows):
    """One product's transfers, one giver and taker at a time."""
    urgent = [r for r in rows if r.stock_quantity < 0.2 * r.avg_3]
    wants = sorted(((-int(round(r.avg_7 * 7, 6)), r.city_name) for r in urgent))
    offers = sorted(((-int(round(r.stock_quantity - 3 * max(r.avg_7, 0), 6)), r.city_name) for r in rows if r not in urgent))
    wants, offers = ([[-n, c] for n, c in side if n < 0] for side in (wants, offers))
    out = {}
    for want in wants:
        for offer in offers:
            if units := min(want[0], offer[0]):
                out[offer[1], want[1]] = units
                want[0] -= units
                offer[0] -= units
    return out


def test_transfers_of_the_worked_example(spark):
    # Offers A 50, B 20; wants C 60, D 30.
    rows = [("1", "A", DAY, 0.0, 0.0, 50.0), ("1", "B", DAY, 1.0, 0.0, 20.0), ("1", "C", DAY, 9.0, 60 / 7, 0.0), ("1", "D", DAY, 9.0, 30 / 7, 0.0), ("2", "C", DAY, 9.0, 9.0, 0.0)]
    found = supply.stock_transfers(spark.createDataFrame(rows, SNAPSHOT)).collect()
    assert {tuple(r) for r in found} == {("1", "A", "C", 50), ("1", "B", "C", 10), ("1", "B", "D", 10)}


def test_transfers_equal_dealing_them_one_by_one(spark, mid_dir):
    by_product = defaultdict(list)
    for r in jobs.latest_snapshot(spark, mid_dir).collect():
        by_product[r.product_id].append(r)
    found = defaultdict(dict)
    for r in jobs.stock_transfers(spark, mid_dir).collect():
        found[r.product_id][r.from_city, r.to_city] = r.units
    assert found and found == {p: m for p, rows in by_product.items() if (m := moved(rows))}


def test_shortage_plan_adds_up(spark, mid_dir):
    plan = {r.product_id: r for r in jobs.shortage_plan(spark, mid_dir).collect()}
    need, sent = defaultdict(int), defaultdict(int)
    for r in jobs.restock_lines(spark, mid_dir).where("qty > 0").collect():
        need[r.product_id] += r.qty
    for r in jobs.stock_transfers(spark, mid_dir).collect():
        sent[r.product_id] += r.units
    assert {p: r.need for p, r in plan.items()} == need
    for p, r in plan.items():
        assert r.moved == sent[p] <= r.need and r.to_order == max(0, r.need - r.moved - r.on_order)
        assert (r.grand_total == Decimal("0.00")) == (r.to_order == 0)


def test_delivery_times_equal_plain_python(spark, small_dir):
    tables = {t: [r.asDict() for r in spark.read.parquet(f"{small_dir}/{t}.parquet").collect()] for t in ("supplier_orders", "store_counts")}
    counts = defaultdict(set)
    for r in tables["store_counts"]:
        if r["units_on_hand"] is not None:
            counts[r["product_id"], r["city_name"]].add((r["counted_at"], r["units_on_hand"]))
    days, orders = defaultdict(list), defaultdict(int)
    for o in tables["supplier_orders"]:
        if not o["units_ordered"] or o["units_ordered"] <= 0:
            continue
        orders[o["supplier_id"]] += 1
        series = sorted(counts[o["product_id"], o["city_name"]])
        for (_, before), (at, units) in zip(series, series[1:]):
            if at > o["ordered_at"] and units - before >= o["units_ordered"] / 2:
                days[o["supplier_id"]].append((at.date() - o["ordered_at"].date()).days)
                break
    found = jobs.supplier_delivery_times(spark, small_dir).collect()
    assert {r.supplier_id: r.orders for r in found} == orders
    for r in found:
        took = sorted(days[r.supplier_id])
        assert r.arrived == len(took)
        if took:
            assert (r.mean_days, r.days_90, r.max_days) == (pytest.approx(sum(took) / len(took)), took[math.ceil(0.9 * len(took)) - 1], took[-1])


def test_order_dates_of_the_worked_example(spark):
    rows = [("1", "A", DAY, 9.0, 10.0, 65.0), ("1", "B", DAY, 9.0, 0.0, 65.0), ("2", "A", DAY, 9.0, 10.0, -5.0), ("3", "A", DAY, 9.0, 0.1, 99.0), ("2", "C", DAY, 9.0, 1.0, 7.0)]
    catalog = spark.createDataFrame([("1", 5), ("2", None)], "product_id string, supplier_id long")
    deliveries = spark.createDataFrame([(5, 9), (None, 1)], "supplier_id long, days_90 int")
    found = {(r.product_id, r.city_name): (r.delivery_days, r.lasts_until, r.order_by, r.overdue) for r in supply.order_deadlines(spark.createDataFrame(rows, SNAPSHOT), catalog, deliveries).collect()}
    assert found == {
        ("1", "A"): (9, dt.date(2026, 1, 6), dt.date(2025, 12, 28), True), ("1", "B"): (9, None, None, False),
        ("2", "A"): (7, DAY, dt.date(2025, 12, 24), True), ("3", "A"): (7, None, None, False), ("2", "C"): (7, dt.date(2026, 1, 7), DAY, False),
    }
