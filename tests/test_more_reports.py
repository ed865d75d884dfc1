"""City spellings, supplier exposure and the forecast method mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs


def test_city_variants_group_spellings(spark, odd_dir):
    out = jobs.city_name_variants(spark, odd_dir)
    assert out.where(F.col("spellings") < 2).count() == 0
    per_group = out.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("n"), F.max("spellings").alias("s"), F.countDistinct("canonical").alias("c")
    )
    assert per_group.where((F.col("n") != F.col("s")) | (F.col("c") != 1)).count() == 0
    daily = jobs.daily_sales(spark, odd_dir)
    low = F.lower(F.trim(F.col("city_name")))
    groups = daily.select(low.alias("g"), "city_name").distinct().groupBy("g").count().where("count > 1")
    assert per_group.count() == groups.count()


def test_supplier_exposure_adds_up(spark, mid_dir):
    exposure = jobs.supplier_exposure(spark, mid_dir)
    orders = jobs.purchase_orders(spark, mid_dir)
    assert exposure.agg(F.sum("products")).first()[0] == orders.count()
    assert exposure.agg(F.sum("order_value")).first()[0] == orders.agg(F.sum("grand_total")).first()[0]


def test_method_mix_pools_backtest(spark, small_dir):
    mix = jobs.forecast_method_mix(spark, small_dir).collect()
    pooled = jobs.forecast_errors(spark, small_dir).first()
    assert sum(r.n for r in mix) == pooled.n
    if len(mix) == 1:
        assert mix[0].mae == pytest.approx(pooled.mae)
