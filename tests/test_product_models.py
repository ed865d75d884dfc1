"""Per-product models and requested forecasts against NumPy on made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shelfwise.operators import  panel, product_models

FIRST = dt.date(2025, 1, 1)


def demand(spark, series, days):
    """A panel of ``(product, city, units of a day)`` without stock."""
    rows = [(p, c, FIRST + dt.timedelta(d), float(units(d))) for p, c, units in series for d in range(days) if units(d)]
    daily = spark.createDataFrame([*rows, ("range", "of all", FIRST, 0.0), ("range", "of all", FIRST + dt.timedelta(days - 1), 0.0)], "product_id string, city_name string, date date, units_sold double")
    stock = spark.createDataFrame([], "product_id string, city_name string, stock_quantity double")
    return panel.demand_panel(daily, stock)


def test_fit_equals_least_squares_with_a_pull(spark):
    noise = np.random.default_rng(1).poisson(9, 200)
    made = demand(spark, [("a", "x", lambda d: noise[d] + d % 7 * 3), ("a", "y", lambda d: noise[-d] if d > 30 else 0), ("late", "x", lambda d: 4 if d >= 88 else 0), ("never", "x", lambda d: -1)], 100)
    periods = product_models.selling_periods(made)
    windows = product_models.product_windows(made, periods).cache()
    fitted = product_models.fit_products(windows)
    found = {r.product_id: r for r in product_models.score_products(periods, windows, fitted).collect()}
    assert tuple(found["a"])[1:5] == (FIRST, 100, 2 * (80 - 14), 2 * 20) and found["a"].error is None
    assert tuple(found["late"]) == ("late", FIRST + dt.timedelta(88), 12, 0, 0, None, None, "insufficient_data")
    assert tuple(found["never"]) == ("never", None, 0, 0, 0, None, None, "insufficient_data")

    model = fitted.where("product_id = 'a'").first()
    rows = windows.where("product_id = 'a'").toPandas()
    x, y = rows[list(product_models.INPUTS)].to_numpy(), rows.units.to_numpy()
    train = ~rows.held_out.to_numpy()
    lows, ranges = np.array(model.lows), np.array(model.ranges)
    assert np.allclose(lows, [*x[train].min(0), y[train].min()]) and np.allclose(lows + ranges, [*x[train].max(0), y[train].max()])
    scaled = np.c_[np.ones(len(x)), (x - lows[:-1]) / ranges[:-1]]
    plain = np.array([(lows[1] - lows[-1]) / ranges[-1], 0, ranges[1] / ranges[-1], 0, 0, 0])  # predicts the weekly mean
    pull = np.sqrt(product_models.FORCE) * np.eye(6)
    want = np.linalg.lstsq(np.r_[scaled[train], pull], np.r_[(y[train] - lows[-1]) / ranges[-1], pull @ plain], rcond=None)[0]
    assert np.allclose(model.weights, want, atol=1e-8)
    assert found["a"].mae == pytest.approx(np.abs(lows[-1] + scaled @ want * ranges[-1] - y)[~train].mean())
    assert found["a"].baseline_mae == pytest.approx(np.abs(x[~train, 1] - y[~train]).mean())


def test_error_stays_near_the_weekly_mean(spark, small_dir):
    from shelfwise.plans import jobs

    found = jobs.train_product_models(spark, small_dir).where("error is null").toPandas()
    assert (found.mae * found.test_windows).sum() <= 1.2 * (found.baseline_mae * found.test_windows).sum()


class Model:
    """A made-up linear model."""

    rng = np.random.default_rng(3)
    coefficients = type("Vector", (), {"toArray": staticmethod(lambda values=rng.normal(size=70) / 20: values)})
    intercept = 0.2
