"""The demand panel on the worked example, and its laws on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import panel as P
from shelfwise.operators import reports as R
from shelfwise.operators import stock as K
from shelfwise.sources import sales as S
from shelfwise.sources import stock as ST
from shelfwise.sources.tables import read_table
from tests import fixtures


@pytest.fixture(scope="module")
def example(spark):
    log = fixtures.sales_log(spark)
    clean = S.clean_sales(log)
    daily = P.daily_sales(clean)
    stock = ST.current_stock(fixtures.stock_levels(spark))
    return log, clean, daily, stock


def test_cleaning_daily_and_fill_counts(example):
    log, clean, daily, _ = example
    assert clean.count() == 8
    assert daily.count() == 7
    filled = P.fill_calendar(daily)
    assert filled.count() == 28
    total = filled.agg(F.sum("units_sold")).first()[0]
    assert total == daily.agg(F.sum("units_sold")).first()[0]


def test_rejects_and_clean_partition_the_records(example):
    log, clean, _, _ = example
    rejects = S.sales_rejects(log)
    assert rejects.count() == 1
    assert rejects.first()["reason"] == "missing_field"
    distinct = log.select("source_file", "line_no").distinct().count()
    assert clean.count() + rejects.count() == distinct


def test_snapshot_matches_worked_example(example):
    _, _, daily, stock = example
    snap = {(r.product_id, r.city_name): r for r in P.latest_snapshot(daily, stock).collect()}
    a = snap[("101", "Avon")]
    assert a.date == dt.date(2024, 1, 7)
    assert (a.units_sold, a.avg_3, a.avg_7, a.avg_14) == (21.0, 7.0, 6.0, 6.0)
    assert a.days_of_stock == pytest.approx(1 / 6)
    b = snap[("101", "Brill")]
    assert b.avg_3 == pytest.approx(14 / 3) and b.avg_7 == 2.0 and b.days_of_stock == 30.0
    c = snap[("102", "Brill")]
    assert c.days_of_stock == pytest.approx(20_000_000.0)


def test_snapshot_equals_last_panel_row(example):
    _, _, daily, stock = example
    panel = P.demand_panel(daily, stock)
    last = panel.where(F.col("date") == panel.agg(F.max("date")).first()[0])
    snap = P.latest_snapshot(daily, stock)
    assert sorted(last.collect()) == sorted(snap.select(*last.columns).collect())


def test_tail_panel_equals_full_panel_tail(example):
    _, _, daily, stock = example
    full = P.demand_panel(daily, stock).where(F.col("date") >= "2024-01-05")
    tail = P.recent_history(daily, stock, n=3)
    assert sorted(full.collect()) == sorted(tail.collect())


def test_urgency_priority_and_restock(example):
    _, _, daily, stock = example
    snap = P.latest_snapshot(daily, stock)
    urgent = K.urgent_products(snap).collect()
    assert [(r.product_id, r.urgent_cities, r.need, r.priority) for r in urgent] == [
        ("101", 1, 42.0, "MEDIUM")
    ]
    dist = {r.priority: r.products for r in K.priority_distribution(K.urgent_products(snap)).collect()}
    assert dist == {"CRITICAL": 0, "HIGH": 0, "MEDIUM": 1}
    status = {(r.product_id, r.city_name): r.status for r in K.stock_status_rows(snap).collect()}
    assert status[("101", "Avon")] == "URGENT" and status[("102", "Brill")] == "LOW"


def test_high_demand_and_comparison(example):
    _, _, daily, stock = example
    top = R.high_demand_from_daily(daily, lookback_days=7, n=5).collect()
    assert [(r.rank, r.product_id, r.units) for r in top] == [(1, "101", 56.0), (2, "102", 7.0)]
    snap = P.latest_snapshot(daily, stock)
    pairs = {(r.city_1, r.city_2): r for r in R.compare_cities(snap).collect()}
    ab = pairs[("Avon", "Brill")]
    assert (ab.sales_1, ab.sales_2, ab.winner, ab.difference, ab.pct) == (21, 0, "Avon", 21, 100.0)


def test_units_parsing_and_dates(spark):
    rows = [
        ("2025-01-01 09:15:00", "1", "X", " 3 "),
        ("2025-01-01T18:40:00", "1", "X", "1,200"),
        ("2025-02-30", "1", "X", "1"),
        ("2025-01-02", "1", "X", "nan"),
        ("2025-01-02", "1", "X", "-2.5"),
        ("n/a", "1", "X", "1"),
    ]
    log = fixtures.sales_log(spark, rows, repeat_first=False)
    clean = {r.line_no: r for r in S.clean_sales(log).collect()}
    assert clean[2].units_sold == 3.0 and clean[2].date == dt.date(2025, 1, 1)
    assert clean[3].units_sold == 0.0
    assert clean[6].units_sold == -2.5
    reasons = {r.line_no: r.reason for r in S.sales_rejects(log).collect()}
    assert reasons == {4: "bad_date", 5: "missing_field", 7: "bad_date"}


def test_latest_count_wins_in_any_order(spark):
    early = dt.datetime(2025, 1, 1)
    late = dt.datetime(2025, 2, 1)
    schema = fixtures.STOCK_SCHEMA
    a = spark.createDataFrame([("1", "X", 5.0, None, None, None, early)], schema)
    b = spark.createDataFrame([("1", "X", None, None, None, None, late)], schema)
    empty = spark.createDataFrame([], ", ".join(
        ["product_id string", "city_name string", "stock_quantity double", "counted_at timestamp",
         "product_name string", "category string", "sub_category string"]))
    one = ST.merge_counts(ST.merge_counts(empty, a), b).collect()
    two = ST.merge_counts(ST.merge_counts(empty, b), a).collect()
    assert one == two and one[0].stock_quantity == 0.0 and one[0].counted_at == late


def test_odd_tables_keep_every_record_once(spark, odd_dir):
    log = read_table(spark, odd_dir, "sales_log")
    clean = S.clean_sales(log)
    rejects = S.sales_rejects(log)
    distinct = log.select("source_file", "line_no").distinct().count()
    assert clean.count() + rejects.count() == distinct
    assert clean.select("source_file", "line_no").distinct().count() == clean.count()


def test_sparse_augmentation_only_touches_zero_days(spark, mid_dir):
    log = read_table(spark, mid_dir, "sales_log")
    filled = P.fill_calendar(P.daily_sales(S.clean_units(log)))
    aug = P.augment_sparse(filled)
    joined = aug.alias("a").join(filled.alias("f"), ["product_id", "city_name", "date"])
    changed = joined.where(F.col("a.units_sold") != F.col("f.units_sold"))
    assert changed.where(F.col("f.units_sold") != 0).count() == 0
    per_series = aug.where("imputed").groupBy("product_id", "city_name").count()
    assert per_series.where(F.col("count") > 5).count() == 0


def test_profile_without_calendar_equals_profile_of_calendar(example):
    _, _, daily, _ = example
    full = {(r.product_id, r.city_name): r for r in P.series_profile(P.fill_calendar(daily)).collect()}
    quick = {(r.product_id, r.city_name): r for r in P.series_profile_from_daily(daily).collect()}
    assert full.keys() == quick.keys()
    for k, a in full.items():
        b = quick[k]
        assert (a.days, a.selling_days, a.last_date, a.sparse) == (b.days, b.selling_days, b.last_date, b.sparse)
        for f in ("mean_units", "mean_selling", "std_units"):
            assert (a[f] is None and b[f] is None) or a[f] == pytest.approx(b[f], rel=1e-12)


def test_only_records_that_may_have_copies_are_shuffled(spark, tmp_path):
    """Made-up lines: one of 4,000 comes three times, and lines without a number stay apart unless they are equal."""
    one = fixtures.sales_log(spark, [("2024-01-01", "101", "Avon", "1")], repeat_first=False)
    lines = one.withColumn("line_no", F.explode(F.sequence(F.lit(2), F.lit(4001)).cast("array<bigint>")))
    again = lines.where("line_no = 77")
    unnumbered = one.withColumn("line_no", F.lit(None).cast("long"))
    lines.unionByName(again).unionByName(again).unionByName(unnumbered).unionByName(unnumbered).write.parquet(f"{tmp_path}/log")
    found = S.distinct_records(spark.read.parquet(f"{tmp_path}/log"))
    assert found.count() == 4001
    assert found.where("line_no = 77").count() == 1 and found.where("line_no is null").count() == 1
    marked = S._with_copies(spark.read.parquet(f"{tmp_path}/log"))
    assert marked.where("copied").count() < 40
