"""Demand models against simple baselines, and their exact laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import jobs


def test_recursive_forecast_steps(spark, small_dir):
    fc = jobs.sequence_forecast(spark, small_dir)
    per_series = fc.groupBy("product_id", "city_name").agg(F.count(F.lit(1)).alias("n"), F.min("step"), F.max("step"))
    assert per_series.where("n != 7").count() == 0


def test_range_training_takes_a_slice_and_rejects_short_ones(spark, small_dir):
    got = jobs.train_sequence_range(spark, small_dir, start="2025-08-01", end="2025-10-31").first()
    assert got.train_windows > got.test_windows > 0 and got.mae >= 0 and got.loss_history
    with pytest.raises(ValueError, match="too few"):
        jobs.train_sequence_range(spark, small_dir, start="2025-08-01", end="2025-08-10")
