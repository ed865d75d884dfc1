"""CSV uploads with loose headers, imported once, again and in parts. All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from shelfwise.sources import catalog, sales, stock
from shelfwise.sources.table_store import TableStore

ODD = [' outer "spaces" ', "a,b", "line\nbreak\r\nand\rmore", "東京 é ☃ x", '"', "\\", "#x", "tab\t"]


def put(path, name, header, rows):
    """A CSV file as spreadsheets write it."""
    path.mkdir(parents=True, exist_ok=True)
    with open(path / name, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])


@pytest.fixture
def files(tmp_path):
    put(tmp_path / "sales", "mon+day 100%.csv", [" Date", "PRODUCT_ID", "city_name ", "Units_Sold", "Product_Name"], [["2025-01-01", "1", "Pune", "3", name] for name in ODD])
    put(tmp_path / "sales", "tue.csv", ["﻿units_sold", "extra", "city_name", "date", "product_id"], [["2", "x", "Avon", "2025-01-02", "2"], ["abc", "", "Avon", "2025-01-03", "2"], ["1", "", "", "2025-01-03", "2"]])
    put(tmp_path / "stock", "counts.csv", ["counted_at", "city_name", "stock_quantity", "product_id", "product_name"], [["2025-01-05 10:00:00", "Pune", "4.5", "1", "Soap"], ["2025-01-04 10:00:00", "Pune", "9", "1", "Soap"], ["", "Pune", "9", "1", ""]])
    return tmp_path


def tables(store):
    return {name: sorted(map(str, store.read(name).select(sorted(store.read(name).columns)).collect())) for name in ("sales", "stock", "catalog", "receipts")}


def test_readers_see_whole_changes(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    assert store.read("a") is None and store.tables() == []
    first, second = store.change(), store.change()
    first.append("a", spark.range(2))
    first.append("b", spark.range(3))
    assert store.read("a") is None
    assert first.commit() == 1
    second.replace("a", spark.range(9))
    with pytest.raises(RuntimeError, match="run it again"):
        second.commit()
    third = store.change()
    third.replace("a", store.read("a").where("id = 1"))
    third.append("b", spark.range(1))
    third.commit()
    assert [r.id for r in store.read("a").collect()] == [1] and store.read("b").count() == 4


def raw_tables(spark, folder, stock_rows, catalog_rows):
    """A folder of raw tables, written over as deliveries are."""
    rows = [("2025-01-0%d" % d, p, "Pune", u, None, None, None, "a.csv", i, None) for i, (d, p, u) in enumerate([(1, "1", "90"), (2, "1", "90"), (2, "2", "50")])]
    made = {
        "sales_log": spark.createDataFrame(rows, "date string, product_id string, city_name string, units_sold string, product_name string, category string, sub_category string, source_file string, line_no long, loaded_at timestamp"),
        "stock_levels": spark.createDataFrame([(p, "Pune", q, dt.datetime(2025, 1, day)) for p, q, day in stock_rows], "product_id string, city_name string, stock_quantity double, counted_at timestamp"),
        "product_catalog": spark.createDataFrame(catalog_rows, "product_id string, product_name string"),
        "supplier_terms": spark.createDataFrame([], "supplier_id bigint, supplier_name string, city_name string, address string, tax_code string, contact_email string"),
    }
    for name, df in made.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_jobs_update_what_the_run_before_left(spark, tmp_path):
    from shelfwise.plans import jobs

    raw_tables(spark, tmp_path, [("1", 1.0, 5), ("2", 1.0, 5)], [("1", "Soap"), ("2", "Tea")])
    assert {r.product_id for r in jobs.ingest_catalog(spark, str(tmp_path)).collect()} == {"1", "2"}
    assert jobs.ingest_stock_levels(spark, str(tmp_path)).count() == 2
    assert {r.po_number[-1] for r in jobs.auto_purchase_orders(spark, str(tmp_path)).collect()} == {"1", "2"}
    assert {(r.product_id, r.qty) for r in jobs.manual_purchase_orders(spark, str(tmp_path)).collect()} == {("1", 630), ("2", 175)}
    # The next delivery: a newer and an older count, a new one, and another master.
    raw_tables(spark, tmp_path, [("1", 500.0, 6), ("2", 700.0, 4), ("3", 3.0, 4)], [("3", "Salt")])
    assert {r.product_id: r.stock_quantity for r in jobs.ingest_stock_levels(spark, str(tmp_path)).collect()} == {"1": 500.0, "2": 1.0, "3": 3.0}
    assert [r.product_name for r in jobs.ingest_catalog(spark, str(tmp_path)).collect()] == ["Salt"]
    assert jobs.auto_purchase_orders(spark, str(tmp_path)).count() == 0
    assert jobs.manual_purchase_orders(spark, str(tmp_path)).count() == 0
