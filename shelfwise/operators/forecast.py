"""Seven-day demand forecasts for every series at once, and their scores.

Two methods, chosen per series by length of history:

* mean: the history mean shaped by fixed factors for the horizon position
  (weekend positions 5 and 6, midweek positions 2 to 4) and a small trend,
  rounded half to even, with multiplicative bands. Used under 15 rows.
* seasonal: ordinary least squares of ``y = a[weekday] + b * t`` with
  ``y = max(0.1, units)`` and ``t`` the days since the history's first day,
  with an 80% interval from the residual spread. From 15 rows on.

The seasonal fit is closed form: with ``t`` and ``y`` centred within each
weekday, ``b = sum(t'y') / sum(t't')`` and ``a[d] = mean_d(y) - b mean_d(t)``.
Every sum is a grouped aggregate over the series partitioning, so fitting all
series is one pass with no exchange beyond the panel's own and no sort; no
Python runs per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS, bround
from shelfwise.operators.panel import Bounds, expand, series_maps

FORECAST_COLUMNS = ["product_id", "city_name", "step", "ds", "yhat", "yhat_lower", "yhat_upper"]
Z80 = 1.2816


def history(
    daily: DataFrame, days: int | None = None, end_offset: int = 0, bounds: Bounds | None = None
) -> DataFrame:
    """The filled rows each forecast learns from.

    ``days`` keeps the last ``days`` of the range; ``end_offset`` drops that
    many days from its end (to hold them out for scoring). ``bounds`` is the
    date range of all series, for a ``daily`` that has only some of them.
    """
    bounds = bounds or Bounds.of(daily)
    end = F.date_sub(bounds.hi, end_offset) if end_offset else bounds.hi
    start = bounds.lo if days is None else F.greatest(bounds.lo, F.date_sub(end, days - 1))
    return expand(series_maps(daily), start, end).select(*KEYS, "date", "units_sold")


def forecast_calendar(daily: DataFrame, periods: int = 7, end: str | None = None) -> DataFrame:
    """Future dates per series: ``periods`` days after the last, or through ``end``."""
    last = Bounds.of(daily).hi
    series = daily.select(*KEYS).distinct().withColumn("_last", last)
    if end is None:
        steps = F.sequence(F.lit(0), F.lit(periods - 1))
    else:
        n = F.datediff(F.lit(end).cast("date"), F.col("_last"))
        steps = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    out = series.select(*KEYS, "_last", F.explode(steps).alias("step"))
    return out.select(*KEYS, F.col("step").cast("int"), F.date_add("_last", F.col("step") + 1).alias("ds"))


def _steps(horizon: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("step")


def _position_factors(step: Column) -> tuple[Column, Column]:
    pos = F.pmod(step, F.lit(7))
    weekend = pos.isin(5, 6)
    midweek = pos.isin(2, 3, 4)
    return weekend, midweek


def series_stats(hist: DataFrame) -> DataFrame:
    """Per series: rows, mean, first and last day, and the seasonal fit.

    A weekday's deviations and their products are added up as its rows come,
    so no series is sorted or held whole.
    """
    day = F.unix_date("date").cast("double")
    y = F.greatest(F.col("units_sold"), F.lit(0.1))
    per_day = hist.groupBy(*KEYS, F.weekday("date").alias("wd")).agg(
        F.count(F.lit(1)).alias("n_d"),
        F.sum("units_sold").alias("units_d"),
        F.avg(day).alias("day"),
        F.avg(y).alias("y"),
        *((F.count(F.lit(1)) * F.covar_pop(p, q)).alias(name) for name, p, q in (("sxx", day, day), ("sxy", day, y), ("syy", y, y))),
        F.min("date").alias("first_d"),
        F.max("date").alias("last_d"),
    )
    stats = per_day.groupBy(*KEYS).agg(
        F.sum("n_d").alias("n"),
        (F.sum("units_d") / F.sum("n_d")).alias("mean"),
        F.min("first_d").alias("first"),
        F.max("last_d").alias("last"),
        *(F.sum(c).alias(c) for c in ("sxx", "sxy", "syy")),
        F.collect_list(F.struct("wd", "day", "y")).alias("means"),
    )
    stats = stats.withColumn("b", F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")))
    level = lambda m: m["y"] - F.col("b") * (m["day"] - F.unix_date("first"))
    return stats.select(
        *KEYS, "n", "mean", "first", "last", "b",
        F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0)).alias("sse"),
        F.map_from_entries(F.transform("means", lambda m: F.struct(m["wd"], level(m)))).alias("a_by_day"),
    )


def mean_stats(hist: DataFrame) -> DataFrame:
    return hist.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("units_sold").alias("mean"),
        F.max("date").alias("last"),
    )


def _mean_values(fallback: Column | None = None) -> tuple[Column, Column, Column]:
    """yhat, lower and upper of the mean method, over columns n, mean and step.

    Rows where ``fallback`` holds use k 1.2, no trend and band (0.6, 1.4).
    """
    step = F.col("step")
    weekend, midweek = _position_factors(step)
    short = F.col("n") < 3
    k = F.when(short, F.lit(1.3)).otherwise(F.lit(1.2))
    trend = F.lit(1.0) + F.when(short, F.lit(0.01)).otherwise(F.lit(0.005)) * step
    low = F.when(short, F.lit(0.6)).otherwise(F.lit(0.5))
    high = F.when(short, F.lit(1.4)).otherwise(F.lit(1.5))
    if fallback is not None:
        k = F.when(fallback, F.lit(1.2)).otherwise(k)
        trend = F.when(fallback, F.lit(1.0)).otherwise(trend)
        low = F.when(fallback, F.lit(0.6)).otherwise(low)
        high = F.when(fallback, F.lit(1.4)).otherwise(high)
    w = F.when(weekend, F.lit(0.6)).otherwise(F.lit(1.0))
    kk = F.when(midweek, k).otherwise(F.lit(1.0))
    yhat = bround(F.greatest(F.lit(0.5), F.col("mean") * w * kk * trend))
    return yhat, bround(yhat * low), bround(yhat * high)


def _seasonal_values() -> tuple[Column, Column, Column]:
    """Unrounded fitted yhat, lower and upper over columns of ``series_stats``."""
    ds = F.date_add("last", F.col("step") + 1)
    t = F.datediff(ds, F.col("first")).cast("double")
    coefs = F.map_values("a_by_day")
    present_mean = F.aggregate(coefs, F.lit(0.0), lambda acc, v: acc + v) / F.size(coefs)
    a = F.coalesce(F.try_element_at(F.col("a_by_day"), F.weekday(ds)), present_mean)
    yhat = a + F.col("b") * t
    s = F.sqrt(F.col("sse") / (F.col("n") - F.lit(8)))
    return yhat, yhat - F.lit(Z80) * s, yhat + F.lit(Z80) * s


def _shaped(yhat: Column, lower: Column, upper: Column) -> tuple[Column, Column, Column]:
    weekend, midweek = _position_factors(F.col("step"))
    f = F.when(weekend, F.lit(0.7)).when(midweek, F.lit(1.2)).otherwise(F.lit(1.0))
    zero = F.lit(0.0)
    return (
        F.greatest(zero, bround(yhat * f)),
        F.greatest(zero, bround(lower)),
        F.greatest(zero, bround(upper)),
    )


def _emit(stats: DataFrame, horizon: int, values, extra: list[Column] | None = None) -> DataFrame:
    df = stats.select("*", _steps(horizon))
    yhat, lower, upper = values()
    return df.select(
        *KEYS,
        F.col("step").cast("int").alias("step"),
        F.date_add("last", F.col("step") + 1).alias("ds"),
        *(extra or []),
        yhat.alias("yhat"),
        lower.alias("yhat_lower"),
        upper.alias("yhat_upper"),
    )


def mean_forecast(hist: DataFrame, horizon: int = 7) -> DataFrame:
    """Mean forecasts of the given history rows (every series, any length)."""
    return _emit(mean_stats(hist), horizon, _mean_values)


def seasonal_forecast(hist: DataFrame, horizon: int = 7, min_rows: int = 15) -> DataFrame:
    """Unrounded least-squares forecasts of every series with ``min_rows`` rows."""
    stats = series_stats(hist).where((F.col("n") >= min_rows) & F.col("b").isNotNull())
    return _emit(stats, horizon, _seasonal_values)


def shape_forecast(fitted: DataFrame) -> DataFrame:
    """Horizon-position factors on the fitted values, rounded and floored at 0."""
    yhat, lower, upper = _shaped(F.col("yhat"), F.col("yhat_lower"), F.col("yhat_upper"))
    return fitted.select(
        *KEYS, "step", "ds", yhat.alias("yhat"), lower.alias("yhat_lower"), upper.alias("yhat_upper")
    )


def demand_forecast(hist: DataFrame, horizon: int = 7, min_rows: int = 15) -> DataFrame:
    """Forecast every series, choosing the method by its number of history rows.

    Under ``min_rows`` rows: mean. From there: the shaped seasonal fit, or the
    fallback mean when the fit is singular. One pass: the method is a column
    and each row evaluates the chosen formula.
    """
    stats = series_stats(hist)
    method = (
        F.when(F.col("n") < min_rows, F.lit("mean"))
        .when(F.col("b").isNull(), F.lit("fallback"))
        .otherwise(F.lit("seasonal"))
    )
    stats = stats.withColumn("method", method)

    def values():
        seasonal = _shaped(*_seasonal_values())
        mean = _mean_values(fallback=F.col("method") == "fallback")
        use = F.col("method") == "seasonal"
        return tuple(F.when(use, s).otherwise(m) for s, m in zip(seasonal, mean))

    return _emit(stats, horizon, values, extra=[F.col("method")])


def forecast_bands(forecast: DataFrame, low: float = 0.8, high: float = 1.2) -> DataFrame:
    return forecast.select(
        *KEYS,
        "step",
        "ds",
        "yhat",
        (F.col("yhat") * F.lit(low)).alias("band_low"),
        (F.col("yhat") * F.lit(high)).alias("band_high"),
    )


def forecast_summary(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy(*KEYS).agg(
        F.avg("yhat").alias("mean_yhat"),
        F.max("yhat").alias("peak_yhat"),
        F.min("yhat").alias("min_yhat"),
        F.sum("yhat").alias("total_yhat"),
        F.min_by("ds", F.struct((-F.col("yhat")).alias("neg"), F.col("ds"))).alias("peak_date"),
    )


def error_metrics(pairs: DataFrame, actual: str = "y", predicted: str = "p", by: list[str] | None = None) -> DataFrame:
    """MAE, RMSE, MAPE (non-zero actuals; null if none) and SMAPE, per group."""
    y, p = F.col(actual), F.col(predicted)
    e = y - p
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(y != 0, F.abs(e / y)))).alias("mape"),
        (
            F.lit(100.0)
            * F.avg(F.lit(2.0) * F.abs(e) / (F.abs(y) + F.abs(p) + F.lit(1e-8)))
        ).alias("smape"),
    ]
    if by:
        return pairs.groupBy(*by).agg(*aggs)
    return pairs.agg(*aggs)


def backtest_pairs(daily: DataFrame, holdout: int = 7, horizon: int = 7) -> DataFrame:
    """Forecasts made without the last ``holdout`` days, next to the actual units."""
    hist = history(daily, end_offset=holdout)
    forecast = demand_forecast(hist, horizon)
    bounds = Bounds.of(daily)
    actual = expand(series_maps(daily), F.date_sub(bounds.hi, holdout - 1), bounds.hi).select(
        *KEYS, F.col("date").alias("ds"), F.col("units_sold").alias("y")
    )
    return forecast.join(actual, [*KEYS, "ds"], "inner").select(
        *KEYS, "step", "ds", "method", F.col("yhat").alias("p"), "y"
    )


def product_forecast(daily: DataFrame, max_cities: int = 5, min_rows: int = 7, horizon: int = 7) -> DataFrame:
    """Seven-day totals for each product's first cities by name."""
    series = daily.select(*KEYS).distinct()
    w = Window.partitionBy("product_id").orderBy("city_name")
    first = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_cities)
    picked = daily.join(first.select(*KEYS), KEYS, "left_semi")
    hist = history(picked, bounds=Bounds.of(daily))
    stats_rows = hist.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    fc = demand_forecast(hist, horizon)
    totals = fc.groupBy(*KEYS).agg(F.sum("yhat").alias("total"))
    kept = totals.join(stats_rows.where(F.col("_rows") >= min_rows), KEYS, "left_semi")
    return kept.select(*KEYS, "total", (F.col("total") / F.lit(float(horizon))).alias("daily_avg"))


def portfolio_forecast(
    daily: DataFrame, top: DataFrame, leads: DataFrame, n: int = 5, min_rows: int = 7, horizon: int = 7
) -> DataFrame:
    """Forecast candidate products in their lead cities; top n and the overall total.

    ``top`` holds the candidate product ids, ``leads`` each product's lead city.
    """
    chosen = top.select("product_id").join(leads.select(*KEYS), "product_id", "inner")
    picked = daily.join(chosen, KEYS, "left_semi")
    hist = history(picked, bounds=Bounds.of(daily))
    rows = hist.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    fc = demand_forecast(hist, horizon).join(rows.where(F.col("_rows") >= min_rows), KEYS, "left_semi")
    totals = fc.groupBy(*KEYS).agg(F.sum("yhat").alias("forecast"))
    grand = totals.select(F.sum("forecast")).scalar()
    order = [F.col("forecast").desc(), F.col("product_id").asc()]
    ranked = totals.orderBy(*order).limit(n)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "product_id",
        "city_name",
        "forecast",
        (F.col("forecast") / F.lit(float(horizon))).alias("daily_avg"),
        grand.alias("all_total"),
    )


def method_mix(pairs: DataFrame) -> DataFrame:
    """Per forecast method: series served and their pooled backtest errors."""
    series = pairs.groupBy("method").agg(
        F.count_distinct(*KEYS).alias("series")
    )
    return series.join(error_metrics(pairs, by=["method"]), "method").select(
        "method", "series", "n", "mae", "rmse", "mape", "smape"
    )
