"""Planning tables on small made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import json

from shelfwise.operators import planning

KEY = "product_id string, city_name string"
D = lambda day: dt.date(2026, 1, day)
T = lambda day, hour=12: dt.datetime(2026, 1, day, hour)


def test_stock_runs_out_on_the_first_day_demand_exceeds_it(spark):
    snapshot = spark.createDataFrame([("1", "Avon", 20.0), ("2", "Avon", -3.0)], f"{KEY}, stock_quantity double")
    days = [10.0, 10.0, 12.0, 12.0, 12.0, 6.0, 6.0]
    rows = [("1", "Avon", D(i + 1), y) for i, y in enumerate(days)] + [("2", "Avon", D(i + 1), 0.0) for i in range(7)]
    got = planning.projected_stockouts(snapshot, spark.createDataFrame(rows, f"{KEY}, ds date, yhat double"))
    assert sorted(map(tuple, got.collect())) == [("1", "Avon", 20.0, 68.0, D(3), 48.0), ("2", "Avon", -3.0, 0.0, None, 0.0)]


def test_orders_are_open_until_they_arrive_or_are_cancelled(spark):
    wanted = spark.createDataFrame([("1", 50), ("2", 5), ("3", 9)], "product_id string, qty bigint")
    log = [
        (True, "raise_po", "1", 20, None, T(30)), (True, "raise_po", "1", 10, 2, T(20)), (True, "raise_po", "1", 7, 999, T(28)),
        (True, "raise_po", "2", 4, 30, T(10)), (True, "po_cancelled", "2", None, None, T(10)), (True, "raise_po", "2", 8, 30, T(11)),
        (False, None, None, None, None, T(30)), (True, "raise_po", "3", 9, 5, dt.datetime(2026, 2, 1)),
    ]
    actions = spark.createDataFrame(log, "valid boolean, action string, product_id string, qty bigint, eta_days int, logged_at timestamp")
    got = planning.outstanding_orders(wanted, actions, dt.datetime(2026, 2, 1))
    assert sorted(map(tuple, got.collect())) == [
        ("1", 50, 2, 27, dt.date(2026, 2, 4), 23), ("2", 5, 1, 8, dt.date(2026, 2, 10), 0), ("3", 9, 0, 0, None, 9),
    ]


def test_counts_meet_the_sales_between_them(spark):
    daily = spark.createDataFrame([("1", "Avon", D(1), 4.0), ("1", "Avon", D(3), 20.0), ("1", "Avon", D(5), 5.0), ("1", "Avon", D(9), 1.0)], f"{KEY}, date date, units_sold double")
    counts = [("1", "Avon", 40.0, T(2)), ("1", "Avon", 10.0, T(5)), ("1", "Avon", 10.0, T(5)), ("1", "Avon", 12.0, T(5, 18)), ("1", "Avon", None, T(6)), ("2", "Avon", 3.0, T(6))]
    table = spark.createDataFrame(counts, f"{KEY}, stock_quantity double, counted_at timestamp")
    got = planning.stock_reconciliation(daily, table).select("counted_at", "previous_quantity", "units_sold", "difference")
    assert sorted(map(tuple, got.collect())) == [(T(5), 40.0, 25.0, -5.0), (T(5, 18), 10.0, 0.0, 2.0)]
    trend = {r.date: r for r in planning.stock_cover_trend(daily, table, days=6).collect()}
    assert {d.day: r.stock_quantity for d, r in trend.items()} == {4: 40.0, 5: 12.0, 6: 0.0, 7: 0.0, 8: 0.0, 9: 0.0}
    assert trend[D(5)].avg_3 == 25 / 3 and trend[D(9)].urgent and not trend[D(4)].urgent


def test_category_levels_add_up_and_name_the_month_before(spark):
    rows = [("1", "Avon", D(1), 4.0), ("2", "Avon", D(2), 6.0), ("1", "Avon", dt.date(2026, 2, 1), 1.0), ("9", "Avon", dt.date(2026, 4, 1), 2.0)]
    daily = spark.createDataFrame(rows, f"{KEY}, date date, units_sold double")
    catalog = spark.createDataFrame([("1", "Food", "Seeds"), ("2", "Food", None)], "product_id string, category string, sub_category string")
    got = {(r.level, r.month.month, r.category, r.sub_category): (r.units, r.products, r.previous_units) for r in planning.category_sales(daily, catalog).collect()}
    assert got[("total", 1, None, None)] == (10.0, 2, None)
    assert got[("category", 2, "Food", None)] == (1.0, 1, 10.0)
    assert got[("sub_category", 1, "Food", "Unknown")] == (6.0, 1, None)
    assert got[("total", 4, None, None)] == (2.0, 1, None) and len(got) == 10
