"""Forecast tiers, the seasonal fit and the error metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast as FC


def _history(spark, values, start=dt.date(2025, 1, 6)):
    rows = [("P", "C", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "product_id string, city_name string, date date, units_sold double")


def test_mean_forecast_short_history(spark):
    out = FC.mean_forecast(_history(spark, [10, 10])).orderBy("step").collect()
    assert [r.yhat for r in out] == [10, 10, 13, 13, 14, 6, 6]
    assert [r.yhat_lower for r in out] == [6, 6, 8, 8, 8, 4, 4]
    assert [r.yhat_upper for r in out] == [14, 14, 18, 18, 20, 8, 8]


def test_mean_forecast_mid_history_and_zero(spark):
    out = FC.mean_forecast(_history(spark, [10] * 10)).orderBy("step").collect()
    assert [r.yhat for r in out] == [10, 10, 12, 12, 12, 6, 6]
    assert [r.yhat_lower for r in out] == [5, 5, 6, 6, 6, 3, 3]
    zero = FC.mean_forecast(_history(spark, [0] * 10)).collect()
    assert all(r.yhat == 0 and r.yhat_upper == 0 for r in zero)


def test_seasonal_fit_recovers_trend_and_weekdays(spark):
    pattern = [5, 1, 1, 1, 1, 1, 9]
    values = [pattern[i % 7] + 0.5 * i for i in range(28)]
    out = FC.seasonal_forecast(_history(spark, values)).orderBy("step").collect()
    for r in out:
        i = 28 + r.step
        assert r.yhat == pytest.approx(pattern[i % 7] + 0.5 * i, abs=1e-9)
        assert r.yhat_upper - r.yhat == pytest.approx(0.0, abs=1e-6)


def test_demand_forecast_picks_method(spark):
    short = FC.demand_forecast(_history(spark, [3] * 5)).select("method").distinct().collect()
    long = FC.demand_forecast(_history(spark, [3] * 30)).select("method").distinct().collect()
    assert [r.method for r in short] == ["mean"] and [r.method for r in long] == ["seasonal"]


def test_error_metrics_example(spark):
    pairs = spark.createDataFrame([(0.0, 1.0), (2.0, 2.0), (4.0, 2.0)], "y double, p double")
    r = FC.error_metrics(pairs).first()
    assert r.n == 3 and r.mae == pytest.approx(1.0) and r.rmse == pytest.approx(1.2910, abs=1e-4)
    assert r.mape == pytest.approx(25.0) and r.smape == pytest.approx(88.8889, abs=1e-4)
    zeros = spark.createDataFrame([(0.0, 1.0)], "y double, p double")
    assert FC.error_metrics(zeros).first().mape is None


def test_forecast_summary_peak_date(spark):
    fc = FC.demand_forecast(_history(spark, [3] * 5))
    s = FC.forecast_summary(fc).first()
    peak = fc.where(F.col("yhat") == s.peak_yhat).agg(F.min("ds")).first()[0]
    assert s.peak_date == peak


def test_seasonal_fit_needs_no_sort(spark):
    """Made-up series: a straight line with a weekly step is found exactly, without windows over its days."""
    days = spark.range(70).select(F.lit("101").alias("product_id"), F.lit("Avon").alias("city_name"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"), (F.col("id") * 0.5 + F.when(F.col("id") % 7 == 2, 10.0).otherwise(3.0)).alias("units_sold"))
    stats = FC.series_stats(days)
    row = stats.first()
    assert (row.n, row.b, row.a_by_day[2], row.a_by_day[3]) == pytest.approx((70, 0.5, 10.0, 3.0))
    assert row.sse == pytest.approx(0.0, abs=1e-6)
    assert "Window" not in stats._jdf.queryExecution().optimizedPlan().toString()
