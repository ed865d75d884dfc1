"""The daily demand panel: one row per product, city and day, no gaps.

Plan shape. Clean records are summed per series and day (partial aggregation
before the shuffle, so a hot product or city costs one row per task and day).
Each series' days are then collected in one place — bounded by the days in the
range, not by the raw line count — and the zero days between them are added
there.
The rolling windows and the latest-row pick reuse the series partitioning, so
the whole panel needs one exchange on the series key after daily totals.

The global date range comes from a scalar subquery, not from a cross join or
a driver-side collect.

Snapshot-only jobs never expand the calendar: the last day's trailing means
are sums over the last days, so they cost one row per series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS, bround, hash_uniform, seeded_digest, date_text
from shelfwise.settings import DEFAULT, Settings

PANEL_COLUMNS = [
    "product_id",
    "city_name",
    "date",
    "units_sold",
    "avg_3",
    "avg_7",
    "avg_14",
    "stock_quantity",
    "days_of_stock",
]


def series_window() -> Window:
    return Window.partitionBy(*KEYS).orderBy("date")


def daily_sales(clean: DataFrame) -> DataFrame:
    """Units per product, city and day; keys compared exactly."""
    return clean.groupBy(*KEYS, "date").agg(F.sum("units_sold").alias("units_sold"))


@dataclass(frozen=True)
class Bounds:
    """The global first and last day, as lazy scalar-subquery columns."""

    lo: Column
    hi: Column

    @classmethod
    def of(cls, daily: DataFrame) -> "Bounds":
        return cls(
            daily.select(F.min("date")).scalar(),
            daily.select(F.max("date")).scalar(),
        )

    @classmethod
    def read(cls, daily: DataFrame) -> "Bounds":
        """The same as constants, read first, so that scans can skip files by them."""
        lo, hi = daily.agg(F.min("date"), F.max("date")).first()
        return cls(F.lit(lo).cast("date"), F.lit(hi).cast("date"))

    def days(self) -> Column:
        return F.datediff(self.hi, self.lo) + 1


def series_maps(daily: DataFrame) -> DataFrame:
    """One row per series with its date-to-units map."""
    return daily.groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("date", "units_sold"))).alias("units_by_day")
    )


def expand(series: DataFrame, start: Column, end: Column, extra: list[str] | None = None) -> DataFrame:
    """Rows for every day from ``start`` to ``end`` of every series; none if the range is empty.

    The days with sales are put in order once, and each brings the zero days
    up to the next one, so the work grows with the number of days.
    """
    extra = extra or []
    # Bounds may be scalar subqueries, which higher-order functions cannot
    # hold; they become plain columns first.
    series = series.withColumns({"_start": start, "_end": end})
    sold = F.filter(
        F.array_sort(F.map_entries("units_by_day")),
        lambda e: (e["key"] >= F.col("_start")) & (e["key"] <= F.col("_end")),
    )
    series = series.withColumn("_sold", sold)
    begin = F.struct(F.col("_start").alias("key"), F.lit(None).cast("double").alias("value"))
    ends = F.concat(F.transform("_sold", lambda e: e["key"]), F.array(F.date_add("_end", 1)))
    spans = F.arrays_zip(F.concat(F.array(begin), F.col("_sold")).alias("from"), ends.alias("until"))

    def days(span: Column) -> Column:
        first, until = span["from"]["key"], span["until"]
        dates = F.when(until > first, F.sequence(first, F.date_sub(until, 1))).otherwise(F.array().cast("array<date>"))
        units = F.coalesce(span["from"]["value"], F.lit(0.0))
        real = span["from"]["value"].isNotNull()
        return F.transform(
            dates,
            lambda d: F.struct(
                d.alias("date"),
                F.when(d == first, units).otherwise(F.lit(0.0)).alias("units_sold"),
                (~(real & (d == first))).alias("filled"),
            ),
        )

    return series.withColumn("_spans", spans).select(*KEYS, *extra, F.inline(F.flatten(F.transform("_spans", days))))


def fill_calendar(daily: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Every observed series gets every day of the global range; gaps are 0."""
    bounds = bounds or Bounds.of(daily)
    return expand(series_maps(daily), bounds.lo, bounds.hi)


def add_rolling(filled: DataFrame, spans: tuple[int, ...] = DEFAULT.spans) -> DataFrame:
    """Trailing means over the current row and the n-1 rows before it."""
    w = series_window()
    return filled.select(
        "*",
        *[F.avg("units_sold").over(w.rowsBetween(1 - n, 0)).alias(f"avg_{n}") for n in spans],
    )


def rolling_demand(daily: DataFrame) -> DataFrame:
    return add_rolling(fill_calendar(daily)).select(
        *KEYS, "date", "units_sold", "avg_3", "avg_7", "avg_14"
    )


def attach_stock(series: DataFrame, stock: DataFrame) -> DataFrame:
    """Left join current stock on the exact series key; no count means 0."""
    current = stock.select(*KEYS, F.col("stock_quantity").alias("stock_in"))
    return series.join(current, KEYS, "left").withColumn(
        "stock_quantity", F.coalesce(F.col("stock_in"), F.lit(0.0))
    ).drop("stock_in")


def days_of_stock(settings: Settings = DEFAULT) -> Column:
    avg7 = F.col("avg_7")
    guard = F.when(avg7 == 0, F.lit(settings.zero_demand)).otherwise(avg7)
    return F.col("stock_quantity") / guard


def demand_panel(
    daily: DataFrame,
    stock: DataFrame,
    since: Column | None = None,
    settings: Settings = DEFAULT,
    bounds: Bounds | None = None,
) -> DataFrame:
    """The full panel, or its rows from ``since`` on.

    With ``since`` only the days needed are expanded: the requested tail plus
    the 13 warm-up days the 14-day mean looks back over. ``bounds`` overrides
    the date range, for building some series against the range of all.
    """
    bounds = bounds or Bounds.of(daily)
    start = bounds.lo
    series = series_maps(daily)
    if since is not None:
        warmup = max(settings.spans) - 1
        start = F.greatest(bounds.lo, F.date_sub(since, warmup))
        # Series without sales in these days have rows too.
        none = F.create_map().cast("map<date,double>")
        recent = series_maps(daily.where(F.col("date") >= start))
        series = daily.select(*KEYS).distinct().join(recent, KEYS, "left").withColumn("units_by_day", F.coalesce("units_by_day", none))
    series = attach_stock(series, stock)
    rows = expand(series, start, bounds.hi, extra=["stock_quantity"])
    panel = add_rolling(rows, settings.spans).withColumn("days_of_stock", days_of_stock(settings))
    if since is not None:
        panel = panel.where(F.col("date") >= since)
    return panel.select(*PANEL_COLUMNS)


def _units_since(last: Column, days: int) -> Column:
    return F.sum(F.when(F.col("date") > F.date_sub(last, days), F.col("units_sold")).otherwise(F.lit(0.0)))


def latest_snapshot(daily: DataFrame, stock: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The last panel row of every series, computed without the full calendar.

    Every series spans the global range, so its last row is the global last
    day, and its trailing means are sums over the last days, which combine
    before the shuffle.
    """
    bounds = Bounds.of(daily)
    hi = F.col("_hi")
    sums = (
        daily.withColumns({"_days": bounds.days(), "_hi": bounds.hi})
        .groupBy(*KEYS, "_days", "_hi")
        .agg(*[_units_since(hi, n).alias(f"_sum_{n}") for n in (1, *settings.spans)])
    )
    snap = attach_stock(sums, stock).select(
        *KEYS,
        hi.alias("date"),
        F.col("_sum_1").alias("units_sold"),
        *[(F.col(f"_sum_{n}") / F.least(F.lit(n), "_days")).alias(f"avg_{n}") for n in settings.spans],
        "stock_quantity",
    )
    return snap.withColumn("days_of_stock", days_of_stock(settings)).select(*PANEL_COLUMNS)


def latest_rows(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Last row per key of any dated table (per product if there is no city)."""
    keys = keys or [k for k in KEYS if k in panel.columns]
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return panel.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def recent_history(daily: DataFrame, stock: DataFrame, n: int = 30) -> DataFrame:
    """The last ``n`` days of every series (all of it when shorter)."""
    bounds = Bounds.read(daily)
    return demand_panel(daily, stock, since=F.date_sub(bounds.hi, n - 1), bounds=bounds)


def series_slice(
    clean: DataFrame,
    stock: DataFrame,
    product_id: str | None = None,
    city_name: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Panel rows of one product and/or city over a date range.

    Series are independent, so the key filters are applied to the clean
    sales before the panel is built (they reach the Parquet scan); the
    calendar bounds still come from all series, and the date range is cut
    after the rolling means are computed.
    """
    daily_all = daily_sales(clean)
    bounds = Bounds.of(daily_all)
    picked = clean
    if product_id is not None:
        picked = picked.where(F.col("product_id") == product_id)
    if city_name is not None:
        picked = picked.where(F.col("city_name") == city_name)
    series = attach_stock(series_maps(daily_sales(picked)), stock)
    first = bounds.lo
    if start is not None:
        first = F.greatest(bounds.lo, F.date_sub(F.lit(start).cast("date"), 13))
    rows = expand(series, first, bounds.hi, extra=["stock_quantity"])
    panel = add_rolling(rows).withColumn("days_of_stock", days_of_stock())
    if start is not None:
        panel = panel.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        panel = panel.where(F.col("date") <= F.lit(end).cast("date"))
    return panel.select(*PANEL_COLUMNS)


def series_profile(filled: DataFrame) -> DataFrame:
    """Per series: length, selling days, means, spread, last date, sparsity."""
    positive = F.col("units_sold") > 0
    prof = filled.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(positive).alias("selling_days"),
        F.avg("units_sold").alias("mean_units"),
        F.avg(F.when(positive, F.col("units_sold"))).alias("mean_selling"),
        F.stddev_samp("units_sold").alias("std_units"),
        F.max("date").alias("last_date"),
    )
    sparse = (F.col("selling_days") > 0) & (F.col("selling_days") < F.col("days") * F.lit(0.10))
    return prof.withColumn(
        "std_units", F.when(F.col("days") >= 2, F.col("std_units"))
    ).withColumn("sparse", sparse)


def series_profile_from_daily(daily: DataFrame) -> DataFrame:
    """``series_profile`` of the filled calendar, without expanding it.

    Every series spans the global range of D days; days without a daily row
    are zeros, so they add nothing to sums, count as non-selling days, and
    contribute ``mean ** 2`` each to the squared deviations.
    """
    bounds = Bounds.of(daily)
    series = series_maps(daily).withColumns({"_d": bounds.days().cast("long"), "_hi": bounds.hi})
    values = F.map_values("units_by_day")
    d = F.col("_d")
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    mean = total / d
    positives = F.filter(values, lambda v: v > 0)
    selling = F.size(positives).cast("long")
    df = series.select(*KEYS, d.alias("days"), selling.alias("selling_days"), mean.alias("mean_units"),
                       F.when(selling > 0, F.aggregate(positives, F.lit(0.0), lambda a, v: a + v) / selling)
                       .alias("mean_selling"), F.col("_hi").alias("last_date"), values.alias("_v"))
    m = F.col("mean_units")
    observed = F.aggregate(F.col("_v"), F.lit(0.0), lambda acc, v: acc + (v - m) * (v - m))
    missing = (F.col("days") - F.size("_v")).cast("double") * m * m
    variance = (observed + missing) / (F.col("days") - 1).cast("double")
    sparse = (F.col("selling_days") > 0) & (F.col("selling_days") < F.col("days") * F.lit(0.10))
    return df.select(
        *KEYS, "days", "selling_days", "mean_units", "mean_selling",
        F.when(F.col("days") >= 2, F.sqrt(variance)).alias("std_units"),
        "last_date", sparse.alias("sparse"),
    )


def eligible_series(daily: DataFrame) -> DataFrame:
    """Whether each series has enough rows for reports, sequences and training."""
    bounds = Bounds.of(daily)
    rows = bounds.days().cast("long")
    return daily.select(*KEYS).distinct().select(
        *KEYS,
        rows.alias("rows"),
        (rows >= 7).alias("report_ok"),
        (rows >= 14).alias("sequence_ok"),
        (rows >= 15).alias("train_ok"),
    )


def augment_sparse(filled: DataFrame, seed: int = 42, max_days: int = 5) -> DataFrame:
    """Impute sales on up to five zero days of each sparse series, flagged.

    The days are picked by a seeded md5 digest of series and date, so the
    choice and the noise are reproducible on any engine and partitioning.
    """
    w_series = Window.partitionBy(*KEYS)
    positive = F.col("units_sold") > 0
    digest = seeded_digest(seed, F.col("product_id"), F.col("city_name"), date_text("date"))
    df = filled.select(
        *KEYS,
        "date",
        "units_sold",
        F.count(F.lit(1)).over(w_series).alias("_days"),
        F.count_if(positive).over(w_series).alias("_selling"),
        F.avg(F.when(positive, F.col("units_sold"))).over(w_series).alias("_mean_pos"),
        digest.alias("_h"),
    )
    zero = F.col("units_sold") == 0
    w_zero = Window.partitionBy(*KEYS, zero).orderBy("_h", "date")
    df = df.withColumn("_zrank", F.when(zero, F.row_number().over(w_zero)))
    sparse = (F.col("_selling") > 0) & (F.col("_selling") < F.col("_days") * F.lit(0.10))
    picked = sparse & zero & (F.col("_zrank") <= max_days)
    wd = F.weekday("date")
    factor = (
        F.when(wd >= 5, F.lit(0.6)).when(wd.between(2, 4), F.lit(1.2)).otherwise(F.lit(1.0))
    )
    v = hash_uniform(F.col("_h"))
    imputed_units = F.greatest(
        F.lit(0.0), bround(F.col("_mean_pos") * factor * (F.lit(0.7) + F.lit(0.6) * v))
    )
    return df.select(
        *KEYS,
        "date",
        F.when(picked, imputed_units).otherwise(F.col("units_sold")).alias("units_sold"),
        picked.alias("imputed"),
    )


def holdout_split(daily: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Label each date of the range train, valid or test, latest dates held out.

    With D dates, T = floor((1 - f) D) and V = floor((1 - f) T); computed in
    integers so 0.8 * D never lands a hair under a whole number.
    """
    keep = round((1 - fraction) * 100)
    span = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    dates = span.select(
        (F.datediff("hi", "lo") + 1).alias("d"),
        F.posexplode(F.sequence("lo", "hi")).alias("pos", "date"),
    )
    df = dates.select("date", (F.col("pos") + 1).alias("r"), "d")
    t = F.floor(F.col("d") * keep / 100)
    v = F.floor(t * keep / 100)
    split = F.when(F.col("r") <= v, "train").when(F.col("r") <= t, "valid").otherwise("test")
    return df.select("date", split.alias("split"))


def holdout_split_of(span_lo: Column, span_hi: Column, fraction: float = 0.2) -> tuple[Column, Column]:
    """Last train date and last valid date as columns, for joins-free tagging."""
    keep = round((1 - fraction) * 100)
    d = F.datediff(span_hi, span_lo) + 1
    t = F.floor(d * keep / 100)
    v = F.floor(t * keep / 100)
    return F.date_add(span_lo, (v - 1).cast("int")), F.date_add(span_lo, (t - 1).cast("int"))


def sample_rows(panel: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows without replacement (all if fewer), reproducibly.

    Rows are ordered by a seeded md5 digest of their key, so the sample does
    not depend on partitioning; Spark runs the ordered limit as a per-task
    top-k followed by one small merge.
    """
    digest = seeded_digest(seed, F.col("product_id"), F.col("city_name"), date_text("date"))
    return (
        panel.withColumn("_h", digest)
        .orderBy("_h", *KEYS, "date")
        .limit(n)
        .drop("_h")
    )


def late_arrivals(clean_with_load: DataFrame) -> DataFrame:
    """Per load day: lines, late lines (two days or more), worst lag, oldest sale."""
    from shelfwise.functions.columns import epoch_day

    df = clean_with_load.select(
        epoch_day("loaded_at").alias("load_day"), F.col("date")
    ).withColumn("lag_days", F.datediff("load_day", "date"))
    return df.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag_days") >= 2).alias("late_lines"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.min("date").alias("earliest_sale_date"),
    )
