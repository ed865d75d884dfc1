"""One small demand model per product, all fitted in one aggregation.

A model predicts a day's units in a city from the fourteen days before it: the
rolling means of the last day and of about a week ago, each scaled by bounds
of its own product. Least squares needs only sums over a product's windows, so
Spark adds those up for all products at once, and solving them is a small step
per product. Weights are drawn towards the plain weekly mean, which is what a
product with few windows predicts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS
from shelfwise.operators.panel import series_window

#: Days of a window, and the values of it that a model sees, with how many days before the predicted one they lie.
LOOKBACK = 14
INPUTS = {"last_3": ("avg_3", 1), "last_7": ("avg_7", 1), "last_14": ("avg_14", 1), "week_3": ("avg_3", 6), "week_7": ("avg_7", 8)}
#: The input that weights are drawn towards, and with how many windows' force.
PLAIN, FORCE = "last_7", 5.0
#: Days that a training part must have.
LEAST_DAYS = 15
TERMS = ["one", *INPUTS, "units"]


def selling_periods(panel: DataFrame, percent: int = 80) -> DataFrame:
    """``start_date``, ``days`` and ``train_days`` of every product, from its first sale in any city to the last panel date."""
    sold = F.min(F.when(F.col("units_sold") > 0, F.col("date")))
    days = F.coalesce(F.datediff("last_date", "start_date") + 1, F.lit(0))
    found = panel.groupBy("product_id").agg(sold.alias("start_date"), F.max("date").alias("last_date"))
    return found.select("product_id", "start_date", days.alias("days"), F.floor(days * percent / 100).cast("int").alias("train_days"))


def product_windows(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """The ``INPUTS`` and ``units`` of every day that has ``LOOKBACK`` earlier ones in its product's period, marked ``held_out`` after the training days."""
    w = series_window()
    day = F.datediff("date", "start_date")
    lagged = panel.select(*KEYS, "date", F.col("units_sold").alias("units"), *(F.lag(c, n).over(w).alias(name) for name, (c, n) in INPUTS.items()))
    return (
        lagged.join(periods.where(F.col("train_days") >= LEAST_DAYS), "product_id")
        .where(day >= LOOKBACK)
        .select("product_id", *INPUTS, "units", (day >= F.col("train_days")).alias("held_out"))
    )


def _solved(sums: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights for scaled inputs and the inputs' ranges, for many products at once.

    ``sums`` are the products' summed products of all pairs of ``TERMS``.
    Inputs and units are scaled to [0, 1] by their bounds, ``lows`` and ``highs``.
    """
    n = len(TERMS)
    ranges = np.where(highs > lows, highs - lows, 1.0)
    scaling = np.zeros((len(sums), n, n))
    scaling[:, 0, 0] = 1
    for i in range(1, n):
        scaling[:, i, i], scaling[:, 0, i] = 1 / ranges[:, i - 1], -lows[:, i - 1] / ranges[:, i - 1]
    scaled = np.einsum("pki,pkl,plj->pij", scaling, sums, scaling, optimize=True)
    at = TERMS.index(PLAIN)
    plain = np.zeros((len(sums), n - 1))
    plain[:, at] = ranges[:, at - 1] / ranges[:, -1]
    plain[:, 0] = (lows[:, at - 1] - lows[:, -1]) / ranges[:, -1]
    pull = FORCE * np.eye(n - 1)
    weights = np.linalg.solve(scaled[:, :-1, :-1] + pull, (scaled[:, :-1, -1] + plain @ pull)[..., None])[..., 0]
    return weights, ranges


def fit_products(windows: DataFrame) -> DataFrame:
    """A model per product from its windows that aren't held out.

    Returns ``product_id``, ``weights`` (the constant first, then one per
    input) and the bounds ``lows`` and ``ranges`` of the inputs and the units.
    """
    n = len(TERMS)
    values = [F.lit(1.0), *(F.col(c) for c in TERMS[1:])]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = F.array(*(F.sum(values[i] * values[j]) for i, j in pairs)).alias("sums")
    bounds = [F.array(*(of(c) for c in TERMS[1:])).alias(name) for name, of in (("lows", F.min), ("highs", F.max))]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat, lows, highs = (np.array(batch.column(c).to_pylist(), float) for c in ("sums", "lows", "highs"))
            full = np.zeros((len(flat), n, n))
            for k, (i, j) in enumerate(pairs):
                full[:, i, j] = full[:, j, i] = flat[:, k]
            weights, ranges = _solved(full, lows, highs)
            columns = [batch.column("product_id"), *(pa.array(x.tolist(), pa.list_(pa.float64())) for x in (weights, lows, ranges))]
            yield pa.RecordBatch.from_arrays(columns, names=["product_id", "weights", "lows", "ranges"])

    # Ship this module's code with the tasks, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    added = windows.where(~F.col("held_out")).groupBy("product_id").agg(sums, *bounds)
    return added.mapInArrow(solve, "product_id string, weights array<double>, lows array<double>, ranges array<double>")


def predicted_units() -> F.Column:
    """The units that a window's model predicts, over the columns of both."""
    scaled = [F.lit(1.0), *((F.col(c) - F.col("lows")[i]) / F.col("ranges")[i] for i, c in enumerate(INPUTS))]
    total = sum((F.col("weights")[i] * x for i, x in enumerate(scaled)), F.lit(0.0))
    return F.col("lows")[len(INPUTS)] + total * F.col("ranges")[len(INPUTS)]


def score_products(periods: DataFrame, windows: DataFrame, models: DataFrame) -> DataFrame:
    """Each product's period, numbers of windows, and mean absolute error in units on those held out.

    ``baseline_mae`` is the error of predicting the weekly mean of the day
    before. Products with fewer than ``LEAST_DAYS`` training days have the
    error ``insufficient_data``.
    """
    held = F.col("held_out")
    miss = lambda of: F.avg(F.when(held, F.abs(F.col("units") - of)))
    scored = windows.join(models, "product_id").groupBy("product_id").agg(
        F.count_if(~held).alias("train_windows"), F.count_if(held).alias("test_windows"), miss(predicted_units()).alias("mae"), miss(F.col(PLAIN)).alias("baseline_mae")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return periods.join(scored, "product_id", "left").select(
        "product_id", "start_date", "days", count("train_windows"), count("test_windows"), "mae", "baseline_mae",
        F.when(F.col("train_days") < LEAST_DAYS, "insufficient_data").alias("error"),
    )
