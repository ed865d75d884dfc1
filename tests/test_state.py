"""Stored tables after reruns, replays and runs that broke off. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators import forecast, panel
from shelfwise.sources.action_log import parse_action_records
from shelfwise.sources.outbox import OUTBOX_COLUMNS, read_outbox, write_outbox
from shelfwise.streaming.sales_stream import SALES_SCHEMA, SalesStreamTables, apply_batch

LOADED = dt.datetime(2025, 3, 1)


def lines(spark, rows):
    """Raw sales lines of (day, product, units), numbered within one file."""
    names = StructType.fromDDL(SALES_SCHEMA).names
    made = []
    for i, (day, product, units) in enumerate(rows, 2):
        known = {"date": day, "product_id": product, "city_name": "Pune", "units_sold": str(units), "source_file": f"{day}.csv", "line_no": i, "loaded_at": LOADED}
        made.append(tuple(known.get(n) for n in names))
    return spark.createDataFrame(made, SALES_SCHEMA)


def counts(spark, quantity):
    schema = "product_id string, city_name string, stock_quantity double, product_name string, category string, sub_category string, counted_at timestamp"
    return spark.createDataFrame([("1", "Pune", quantity, None, None, None, LOADED)], schema)


def test_outbox_rerun_without_orders_clears_the_run(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in OUTBOX_COLUMNS)
    one = spark.createDataFrame([tuple("x" for _ in OUTBOX_COLUMNS)], schema)
    path = f"{tmp_path}/outbox"
    write_outbox(one.limit(0), path, "first")
    assert read_outbox(spark, path, "first").count() == 0
    for run in ("first", "second"):
        write_outbox(one, path, run)
        write_outbox(one, path, run)
    write_outbox(one.limit(0), path, "first")
    assert [r["run_id"] for r in read_outbox(spark, path).collect()] == ["second"]


def test_replayed_batch_and_cleared_alerts(spark, tmp_path):
    tables = SalesStreamTables(f"{tmp_path}/stream")
    stock = spark.createDataFrame([("1", "Pune", 1.0)], "product_id string, city_name string, stock_quantity double")
    first = lines(spark, [("2025-01-01", "1", 90)])
    for _ in range(2):
        apply_batch(spark, first, 0, tables, stock)
    assert tables.read_daily(spark).count() == 1
    assert tables.read_alerts(spark).count() == 1
    later = lines(spark, [("2025-02-01", "2", 0)])
    apply_batch(spark, later, 1, tables, stock)
    assert tables.read_alerts(spark).where("product_id = '1'").count() == 0


def daily(spark, rows):
    return spark.createDataFrame([(p, "Pune", dt.date(2025, 1, 1) + dt.timedelta(d), float(u)) for p, d, u in rows], "product_id string, city_name string, date date, units_sold double")


def test_calendar_fills_gaps_before_between_and_after(spark):
    filled = panel.fill_calendar(daily(spark, [("a", 0, 1), ("a", 9, 2), ("b", 3, 5), ("b", 4, 6)])).toPandas()
    b = filled[filled.product_id == "b"].sort_values("date")
    assert b.units_sold.tolist() == [0, 0, 0, 5, 6, 0, 0, 0, 0, 0]
    assert len(filled) == 20 and not filled.duplicated(["product_id", "date"]).any()


def test_late_product_is_forecast_over_the_range_of_all(spark):
    rows = [("early", d, 10 + d % 7) for d in range(0, 60, 30)] + [("late", d, 20) for d in range(40, 50)]
    every = daily(spark, rows)
    whole = forecast.demand_forecast(forecast.history(every)).where("product_id = 'late'").agg(F.sum("yhat")).first()[0]
    assert forecast.product_forecast(every).where("product_id = 'late'").first()["total"] == pytest.approx(whole)


def test_no_backtest_without_history(spark):
    assert forecast.backtest_pairs(daily(spark, [("a", d, 3) for d in range(7)])).count() == 0


def test_text_after_a_payload_makes_it_invalid(spark):
    payloads = ['{"action":"x"}', '{"action":"x"} trailing', '{"action":"x"},{"action":"y"}', '{"action":']
    rows = spark.createDataFrame([(i, LOADED, p) for i, p in enumerate(payloads)], "record_id long, logged_at timestamp, payload string")
    assert [r["valid"] for r in parse_action_records(rows).orderBy("record_id").collect()] == [True, False, False, False]
