"""Misspelt keys, display labels and allocation records on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import reports
from shelfwise.plans import jobs
from tests.fixtures import SALES_SCHEMA, STOCK_SCHEMA

DAY = dt.date(2025, 1, 31)


def test_split_series_are_merged(spark, tmp_path):
    # Made-up misspellings: a float id, lower case and a trailing space; the last day is the 3rd.
    sold = [("1", "Avon", 1, 30), ("1", "Avon", 3, 30), ("1.0", "Avon", 2, 30), (" 1", "avon", 3, 15), ("2", "brill ", 3, 6), ("2", "Brill", 3, 3), ("x.0", "Brill", 1, 1)]
    rows = [(f"2025-01-0{d}", p, c, str(u), None, None, None, "a.csv", i, None) for i, (p, c, d, u) in enumerate(sold)]
    at = lambda day: dt.datetime(2025, 1, day)
    stock = [("1", "AVON", 20.0, at(2)), ("1.0", "Avon", None, at(2)), ("1", "Avon", 2.0, at(1)), ("2", "BRILL", 1.0, at(1)), ("3", "corby", 9.0, at(1))]
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(f"{tmp_path}/sales_log.parquet")
    spark.createDataFrame([(p, c, q, None, None, None, t) for p, c, q, t in stock], STOCK_SCHEMA).write.parquet(f"{tmp_path}/stock_levels.parquet")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.merge_split_series(spark, str(tmp_path)).collect()}
    assert found == {
        ("1", "Avon"): (3, 45.0, 35.0, 20.0, False, 3),
        ("2", "Brill"): (2, 9.0, 3.0, 1.0, False, 2),
        ("x.0", "Brill"): (1, 0.0, 1 / 3, 0.0, True, 1),
    }


def test_repair_keeps_all_units(spark, odd_dir):
    merged, given = jobs.merge_split_series(spark, odd_dir), jobs.latest_snapshot(spark, odd_dir)
    assert merged.agg(F.sum("units_sold")).first() == given.agg(F.sum("units_sold")).first()
    assert merged.agg(F.sum("spellings")).first()[0] == given.count() > merged.count()
    assert merged.agg(F.sum("urgent_before")).first()[0] == jobs.urgent_stock(spark, odd_dir).count()


def test_labels_for_reports(spark):
    long = " Family Seed Mix of Many Colours (250 ml)"
    rows = [("1", "new AVON ", DAY, 1234567.0, 2.0, 10.04, 1000.0, 12.5), ("2", "brill", DAY, 0.0, 0.0, 0.0, 0.0, -3.0)]
    snapshot = spark.createDataFrame(rows, "product_id string, city_name string, date date, units_sold double, avg_3 double, avg_7 double, avg_14 double, stock_quantity double")
    found = {r.product_id: r for r in reports.report_labels(snapshot, spark.createDataFrame([("1", long)], "product_id string, product_name string")).collect()}
    assert tuple(found["1"])[2:] == (f"{long.strip()} (1)", "Family Seed Mix of Many Col...", "New Avon", "12", "1,234,567", "2025-01-31", "2.0-1,000.0")
    assert tuple(found["2"])[2:] == ("Product 2 (2)", "Product 2", "Brill", "-3", "0", "2025-01-31", "0.0-0.0")
