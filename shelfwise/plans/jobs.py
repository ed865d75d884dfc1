"""Named jobs: each takes a session and a folder of raw tables and returns a result.

Jobs that the business runs to keep tables (ingest, panel, plans, orders)
write them under the shared store folder and return what they wrote; the
reports return lazy DataFrames that Spark plans end to end, from the Parquet
scan of the raw lines to the result.
"""

from __future__ import annotations

import datetime as _dt
import inspect

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS
from shelfwise.operators import allocation as A
from shelfwise.operators import answers as ANS
from shelfwise.operators import orders as O
from shelfwise.operators import forecast as FC
from shelfwise.operators import models as M
from shelfwise.operators import panel as P
from shelfwise.operators import planning as PL
from shelfwise.operators import product_models as PM
from shelfwise.operators import repair as RP
from shelfwise.operators import reports as R
from shelfwise.operators import requests as RQ
from shelfwise.operators import stock as K
from shelfwise.operators import supply as SU
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.restock_cycle import restock_run, stored_orders
from shelfwise.session import input_fingerprint, job_dir, job_tag
from shelfwise.sources import catalog as C
from shelfwise.sources import model_store as MS
from shelfwise.sources import sales as S
from shelfwise.sources import stock as ST
from shelfwise.sources.action_log import action_log_summary as summarize_actions
from shelfwise.sources.outbox import read_outbox, write_outbox
from shelfwise.sources.table_store import TableStore


# ----------------------------------------------------------------- ingest


def ingest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, type and deduplicate the sales lines; write clean and quarantine."""
    path = job_dir(spark, "sales_ingest", base_dir)
    S.write_ingest(Inputs(spark, base_dir).sales_log, path)
    return S.read_clean(spark, path)


def sales_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantined sales records with the first failing check."""
    path = job_dir(spark, "sales_ingest", base_dir)
    S.write_ingest(Inputs(spark, base_dir).sales_log, path)
    return S.read_rejects(spark, path)


def ingest_stock_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the inventory counts into the kept current-stock table."""
    return ST.upsert_counts(TableStore.of(spark, base_dir, "stock"), Inputs(spark, base_dir).stock_levels)


def _replaced(spark: SparkSession, base_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` as the whole of a kept table."""
    change = TableStore.of(spark, base_dir, name).change()
    written = change.replace(name, rows)
    change.commit()
    return written


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle the product master into one row per product, in place of the kept ones."""
    return _replaced(spark, base_dir, "catalog", Inputs(spark, base_dir).catalog)


def build_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product list from sales and stock, for when no master exists, in place of the kept one."""
    inputs = Inputs(spark, base_dir)
    return _replaced(spark, base_dir, "built_catalog", C.build_catalog(inputs.clean, ST.prepare_counts(inputs.stock_levels)))


def duplicate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.duplicate_listings(Inputs(spark, base_dir).raw("product_catalog"))


def read_action_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).actions


def action_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize_actions(Inputs(spark, base_dir).actions)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.late_arrivals(S.clean_sales_with_load(Inputs(spark, base_dir).sales_log))


# ------------------------------------------------------------------ panel


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).daily


def fill_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).filled


def rolling_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rolling_demand(Inputs(spark, base_dir).daily)


def demand_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the panel from clean inputs and store it for reuse."""
    path = job_dir(spark, "demand_panel", base_dir)
    Inputs(spark, base_dir).panel.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).snapshot


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.series_profile_from_daily(Inputs(spark, base_dir).daily)


def eligible_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.eligible_series(Inputs(spark, base_dir).daily)


def recent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return P.recent_history(inputs.daily, inputs.stock, n=30)


def series_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return P.series_slice(
        inputs.clean_units, inputs.stock, product_id="1000007", city_name="Caddon",
        start="2025-06-01", end="2025-08-31",
    )


def augment_sparse(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.augment_sparse(Inputs(spark, base_dir).filled, seed=42)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.holdout_split(Inputs(spark, base_dir).daily, fraction=0.2)


def sample_panel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.sample_rows(Inputs(spark, base_dir).panel, n=10_000, seed=42)


# ------------------------------------------------------------------ stock


def urgent_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.urgent_stock(Inputs(spark, base_dir).snapshot)


def urgent_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.urgent_products(Inputs(spark, base_dir).snapshot)


def priority_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.priority_distribution(K.urgent_products(Inputs(spark, base_dir).snapshot))


def stock_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.stock_status_rows(Inputs(spark, base_dir).snapshot)


def city_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.city_metrics(Inputs(spark, base_dir).snapshot)


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return K.unsold_products(inputs.stock, inputs.daily)


def restock_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.restock_lines(Inputs(spark, base_dir).snapshot)


def reorder_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.reorder_quantities(Inputs(spark, base_dir).snapshot)


def most_urgent_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.most_urgent_products(K.urgent_products(Inputs(spark, base_dir).snapshot), n=5)


# ---------------------------------------------------------------- reports


def overall_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.overall_kpis(Inputs(spark, base_dir).snapshot)


def city_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.city_kpis(Inputs(spark, base_dir).snapshot)


def product_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.product_kpis(Inputs(spark, base_dir).snapshot)


def compare_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.compare_cities(Inputs(spark, base_dir).snapshot)


def high_demand_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.high_demand_from_daily(Inputs(spark, base_dir).daily, lookback_days=7, n=5)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_products(Inputs(spark, base_dir).snapshot, n=5)


def top_products_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_products_by_city(Inputs(spark, base_dir).snapshot, n=5)


def top_cities_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_cities_by_product(Inputs(spark, base_dir).snapshot, n=5)


def lead_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.lead_city(Inputs(spark, base_dir).daily)


def snapshot_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.snapshot_preview(Inputs(spark, base_dir).snapshot, n=20)


def product_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return R.product_breakdown(inputs.snapshot, inputs.catalog)


def attach_product(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return R.attach_product(inputs.snapshot, inputs.catalog)


def clean_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.operators.requests import with_clean_names

    return with_clean_names(Inputs(spark, base_dir).catalog).select(
        "product_id", "product_name", "clean_name"
    )


def cities_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.cities_per_product(Inputs(spark, base_dir).daily)


def uncataloged_products(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return R.uncataloged_products(inputs.clean_units, inputs.catalog)


def report_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return R.report_labels(inputs.snapshot, inputs.catalog)



# ------------------------------------------------------------- allocation



AS_OF = _dt.date(2026, 2, 1)
RUN_ID = "run-20260201"


def _plan(inputs: Inputs) -> DataFrame:
    return A.allocation_plan(inputs.snapshot, inputs.stock, inputs.allocation_requests)


def allocate_by_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return A.allocate_by_demand(inputs.snapshot, inputs.allocation_requests)


def allocate_equally(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return A.allocate_equally(inputs.snapshot, inputs.stock, inputs.allocation_requests)


def allocation_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every allocation request and store the plan table."""
    path = job_dir(spark, "allocation_plan", base_dir)
    _plan(Inputs(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def allocation_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.allocation_detail(_plan(Inputs(spark, base_dir)))


def allocation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.allocation_summary(_plan(Inputs(spark, base_dir)))


def top_allocations(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_allocations(_plan(Inputs(spark, base_dir)), n=3)


def allocation_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return A.allocation_documents(_plan(inputs), inputs.catalog)


# ----------------------------------------------------------------- orders


def price_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return O.price_orders(K.reorder_quantities(inputs.snapshot), inputs.catalog)


def _orders(inputs: Inputs, quantities: DataFrame) -> DataFrame:
    priced = O.price_orders(quantities, inputs.catalog)
    return O.purchase_orders(priced, inputs.catalog, inputs.suppliers, AS_OF, priority="HIGH")


def purchase_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return _orders(inputs, K.reorder_quantities(inputs.snapshot))


def order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return O.order_documents(_orders(inputs, K.reorder_quantities(inputs.snapshot)))


def _raise_run(spark: SparkSession, base_dir: str, quantities_of, job: str, run_id: str = RUN_ID) -> tuple[DataFrame, DataFrame]:
    """Orders and outbox messages of a run, in place of those it has in the kept tables."""
    inputs = Inputs(spark, base_dir)
    change = TableStore.of(spark, base_dir, f"{job}_orders").change()
    orders = change.replace(run_id, _orders(inputs, quantities_of(inputs)))
    change.commit()
    outbox = TableStore.of(spark, base_dir, f"{job}_outbox").path
    write_outbox(O.outbox_messages(orders, run_id), outbox, run_id)
    return orders, read_outbox(spark, outbox, run_id)


def auto_purchase_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urgent stock to priced orders in the outbox of one run."""
    return _raise_run(spark, base_dir, lambda i: K.reorder_quantities(i.snapshot), "auto")[1]


def _manual_quantities(inputs: Inputs) -> DataFrame:
    lines = K.restock_lines(inputs.snapshot)
    per_product = lines.groupBy("product_id").agg(F.max("product_total").alias("qty"))
    return per_product.where(F.col("qty") > 0)


def manual_purchase_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restock lines summed per product, priced and raised for one run."""
    orders, _ = _raise_run(spark, base_dir, _manual_quantities, "manual")
    return orders.select(
        "po_number",
        "product_id",
        F.col("items")[0]["quantity"].alias("qty"),
        F.col("items")[0]["rate"].alias("rate"),
        "total_amount",
        "discount",
        "grand_total",
    )


def reorder_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.reorder_payloads(K.restock_lines(Inputs(spark, base_dir).snapshot))


# --------------------------------------------------------------- forecast


def forecast_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.forecast_calendar(Inputs(spark, base_dir).daily, periods=7, end=None)


def mean_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean forecasts from each series' last ten days."""
    return FC.mean_forecast(FC.history(Inputs(spark, base_dir).daily, days=10))


def seasonal_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.seasonal_forecast(FC.history(Inputs(spark, base_dir).daily))


def shape_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.shape_forecast(FC.seasonal_forecast(FC.history(Inputs(spark, base_dir).daily)))


def _demand_forecast(inputs: Inputs) -> DataFrame:
    return FC.demand_forecast(FC.history(inputs.daily))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast every series with its method and store the forecasts."""
    path = job_dir(spark, "demand_forecast", base_dir)
    _demand_forecast(Inputs(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def forecast_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.forecast_bands(_demand_forecast(Inputs(spark, base_dir)))


def forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.forecast_summary(_demand_forecast(Inputs(spark, base_dir)))


def product_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.product_forecast(Inputs(spark, base_dir).daily, max_cities=5)


def portfolio_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    top = R.top_products(inputs.snapshot, n=10)
    return FC.portfolio_forecast(inputs.daily, top, R.lead_city(inputs.daily), n=5)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = FC.backtest_pairs(Inputs(spark, base_dir).daily, holdout=7)
    return FC.error_metrics(pairs, by=KEYS).select(*KEYS, "n", "mae", "rmse", "mape", "smape")


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = FC.backtest_pairs(Inputs(spark, base_dir).daily, holdout=7)
    return FC.error_metrics(pairs)


# --------------------------------------------------------------- requests


def tag_intents(spark: SparkSession, base_dir: str) -> DataFrame:
    return RQ.tag_intents(Inputs(spark, base_dir).chat_requests)


def extract_request_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return RQ.extract_request_fields(Inputs(spark, base_dir).chat_requests)


def link_products(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return RQ.link_products(inputs.chat_requests, inputs.catalog)


def link_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities named in each request; the known cities are those of the latest
    snapshot, which are exactly the cities of the daily totals."""
    inputs = Inputs(spark, base_dir)
    return RQ.link_cities(inputs.chat_requests, inputs.daily)


def answer_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag, parse and link every chat request, then answer each in bulk."""
    inputs = Inputs(spark, base_dir)
    reqs = inputs.chat_requests
    parsed = (
        RQ.tag_intents(reqs)
        .join(RQ.extract_request_fields(reqs), "request_id")
        .join(RQ.link_products(reqs, inputs.catalog).select("request_id", "product_id"), "request_id")
        .join(RQ.link_cities(reqs, inputs.daily).drop("cities"), "request_id")
    )
    return ANS.answer_requests(parsed, inputs.snapshot, inputs.daily, inputs.stock)


# ----------------------------------------------------------------- models


def _stored_panel(spark: SparkSession, inputs: Inputs, base_dir: str) -> DataFrame:
    """Write the panel once and read it back: model jobs scan it several times."""
    path = job_dir(spark, "model_panel", base_dir)
    inputs.panel.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _stored_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    frame = M.training_frame(_stored_panel(spark, inputs, base_dir))
    path = job_dir(spark, "training_frame", base_dir)
    frame.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.training_frame(Inputs(spark, base_dir).panel)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale the training frame to [0, 1]; the bounds are stored for the model."""
    frame = _stored_frame(spark, base_dir)
    bounds_path = job_dir(spark, "scaler_bounds", base_dir)
    M.minmax_bounds(frame, M.SCALED).write.mode("errorifexists").parquet(bounds_path)
    bounds = spark.read.parquet(bounds_path)
    return M.scale(frame, bounds, M.SCALED).select(*KEYS, "date", *M.SCALED)


_FIGURES = "trees int, train_rows bigint, valid_rows bigint, test_rows bigint, valid_mae double, test_mae double"


def _fit_boosted(spark: SparkSession, base_dir: str, reuse: bool = True) -> tuple[DataFrame, M.BoostedFit]:
    """The training frame and its boosted model: with ``reuse`` the last one fitted to these exact inputs, if any.

    Every model is saved in a folder of its own, and the record that names it
    is written last, so an interrupted save is never found. Records lie under
    a digest of the input files and of the code that fits: changes in either
    get a new model.
    """
    frame = _stored_frame(spark, base_dir)
    tables = [f"{base_dir.rstrip('/')}/{t}.parquet" for t in ("sales_log", "stock_levels")]
    store = TableStore.of(spark, base_dir, f"boosted-{input_fingerprint(spark, tables)}-{job_tag(inspect.getsource(M))}")
    if reuse and (found := store.read("current")) is not None:
        r = found.first()
        if (model := MS.load_pipeline(r["path"])) is not None:
            rows = {"train": r["train_rows"], "valid": r["valid_rows"], "test": r["test_rows"]}
            return frame, M.BoostedFit(model, store.read("averages"), r["trees"], r["valid_mae"], r["test_mae"], rows)
    fit = M.fit_boosted(frame)
    path = job_dir(spark, "boosted_model", base_dir)
    fit.model.save(path)
    change = store.change()
    fit.averages = change.replace("averages", fit.averages)
    change.replace("current", spark.createDataFrame([(*_figures(fit), path)], f"{_FIGURES}, path string"))
    change.commit()
    return frame, fit


def _figures(fit: M.BoostedFit) -> tuple:
    counts = (fit.rows.get(part, 0) for part in ("train", "valid", "test"))
    return fit.trees, *counts, float(fit.valid_mae), float(fit.test_mae)


def train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit boosted trees with early stopping on validation MAE; store the model."""
    _, fit = _fit_boosted(spark, base_dir, reuse=False)
    return spark.createDataFrame([_figures(fit)], _FIGURES)


def predict_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, fit = _fit_boosted(spark, base_dir)
    return M.predict(fit.model, fit.averages, frame)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    _, fit = _fit_boosted(spark, base_dir)
    return M.feature_importance(fit.model, spark)


def evaluate_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, predict the held-out days and report errors and the top feature; stored."""
    frame, fit = _fit_boosted(spark, base_dir)
    scored = M.tag_split(M.predict(fit.model, fit.averages, frame)).where(F.col("split") == "test")
    top = M.feature_importance(fit.model, spark).where(F.col("rank") == 1).select("feature")
    metrics = FC.error_metrics(scored, actual="label", predicted="prediction").crossJoin(
        top.withColumnRenamed("feature", "top_feature")
    )
    out = job_dir(spark, "boosted_metrics", base_dir)
    metrics.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("n", "mae", "rmse", "mape", "smape", "top_feature")


def _sequence_inputs(spark: SparkSession, base_dir: str):
    inputs = Inputs(spark, base_dir)
    panel = _stored_panel(spark, inputs, base_dir)
    bounds_path = job_dir(spark, "sequence_bounds", base_dir)
    M.minmax_bounds(panel.withColumn("label", F.col("units_sold")), M.SCALED).write.mode(
        "errorifexists"
    ).parquet(bounds_path)
    return panel, spark.read.parquet(bounds_path), bounds_path


def sequence_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    panel, bounds, _ = _sequence_inputs(spark, base_dir)
    return M.sequence_windows(panel, bounds)


def _train_sequence(spark: SparkSession, base_dir: str, panel_filter=None, solver: str = "auto"):
    panel, bounds, bounds_path = _sequence_inputs(spark, base_dir)
    windows = M.sequence_windows(panel, bounds)
    if panel_filter is not None:
        windows = panel_filter(windows)
    path = job_dir(spark, "sequence_windows", base_dir)
    M.window_split(windows).write.mode("errorifexists").parquet(path)
    windows = spark.read.parquet(path)
    model = M.fit_sequence(windows.where(~F.col("held_out")), solver=solver)
    model_path = job_dir(spark, "sequence_model", base_dir)
    model.save(model_path)
    lo = bounds.select("label__lo").scalar()
    r = bounds.select("label__range").scalar()
    scored = M.score_sequence(model, windows, lo, r)
    pred_path = f"{model_path}-predictions"
    scored.write.mode("errorifexists").parquet(pred_path)
    return model, windows, spark.read.parquet(pred_path), model_path, bounds_path


def train_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the global sequence model; store it, its scaler bounds and its metrics."""
    _, windows, scored, model_path, bounds_path = _train_sequence(spark, base_dir)
    counts = windows.agg(
        F.count_if(~F.col("held_out")).alias("train_windows"),
        F.count_if(F.col("held_out")).alias("test_windows"),
    )
    metrics = M.sequence_metrics(scored).drop("n").crossJoin(counts)
    out = f"{model_path}-metrics"
    metrics.write.mode("errorifexists").json(out)
    change = TableStore.of(spark, base_dir, "sequence_model").change()
    change.replace("current", spark.createDataFrame([(model_path, bounds_path)], "model string, bounds string"))
    change.commit()
    return spark.read.schema(
        "train_windows bigint, test_windows bigint, mae double, rmse double, mape double, smape double"
    ).json(out)


#: Days to predict that a slice must have to be trained and scored on.
LEAST_DAYS = 15


def train_sequence_range(
    spark: SparkSession, base_dir: str, product_id: str | None = "1000007", city_name: str | None = None,
    start: str = "2025-06-01", end: str = "2025-11-30",
) -> DataFrame:
    """Train on the days from ``start`` to ``end``, of one product or city if named; report metrics and losses.

    Raises ``ValueError`` if the slice has data on fewer than ``LEAST_DAYS`` days.
    """

    def narrow(w: DataFrame) -> DataFrame:
        for key, value in zip(KEYS, (product_id, city_name), strict=True):
            if value is not None:
                w = w.where(F.col(key) == value)
        w = w.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        days = w.agg(F.count_distinct("date")).first()[0]
        if days < LEAST_DAYS:
            raise ValueError(f"{days} days from {start} to {end} are too few to train on; {LEAST_DAYS} are needed")
        return w

    model, windows, scored, _, _ = _train_sequence(spark, base_dir, narrow, solver="l-bfgs")
    counts = windows.agg(
        F.count_if(~F.col("held_out")).alias("train_windows"),
        F.count_if(F.col("held_out")).alias("test_windows"),
    )
    losses = [float(x) for x in model.summary.objectiveHistory]
    hist = spark.createDataFrame([(losses,)], "loss_history array<double>")
    return M.sequence_metrics(scored).drop("n").crossJoin(counts).crossJoin(hist)


def sequence_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day recursive forecasts of every long-enough series with the stored model."""
    model, bounds = _sequence_model(spark, base_dir)
    inputs = Inputs(spark, base_dir)
    lo, r = (bounds.select(f"label__{c}").scalar() for c in ("lo", "range"))
    return M.recursive_forecast(_last_windows(inputs, bounds), model.coefficients.toArray().tolist(), model.intercept, lo, r)


def _sequence_model(spark: SparkSession, base_dir: str) -> tuple[LinearRegressionModel, DataFrame]:
    """The model that ``train_sequence`` stored last, and its scaling bounds; it is only trained here if there is none."""
    store = TableStore.of(spark, base_dir, "sequence_model")
    for _ in range(2):
        if (current := store.read("current")) is not None:
            paths = current.first()
            model, bounds = MS.load_sequence_model(paths["model"]), MS.load_bounds(spark, paths["bounds"])
            if model is not None and bounds is not None:
                return model, bounds
        train_sequence(spark, base_dir)
    raise RuntimeError("the sequence model was stored but can't be read")


def _last_windows(inputs: Inputs, bounds: DataFrame) -> DataFrame:
    """The last scaled days of every series, from the end of the panel alone."""
    span = P.Bounds.read(inputs.daily)
    tail = P.demand_panel(inputs.daily, inputs.stock, since=F.date_sub(span.hi, M.LOOKBACK - 1), bounds=span)
    return M.last_windows(tail, bounds).withColumn("history_rows", span.days().cast("long"))


def requested_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily forecasts of the stored model for the product, city and days that each forecast request asks for."""
    inputs = Inputs(spark, base_dir)
    model, bounds = _sequence_model(spark, base_dir)
    lo, r = (bounds.select(f"label__{c}").scalar() for c in ("lo", "range"))
    reqs = inputs.chat_requests.join(RQ.tag_intents(inputs.chat_requests).where("intent = 'lstm_predict'"), "request_id", "left_semi")
    parsed = (
        RQ.extract_request_fields(reqs)
        .join(RQ.link_products(reqs, inputs.catalog).select("request_id", "product_id"), "request_id")
        .join(RQ.link_cities(reqs, inputs.daily).select("request_id", F.col("city").alias("city_name")), "request_id")
    )
    return ANS.requested_forecasts(parsed, _last_windows(inputs, bounds), model, lo, r, P.Bounds.of(inputs.daily).hi)


def train_product_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, store and score a small model of each product over its own selling period."""
    panel = _stored_panel(spark, Inputs(spark, base_dir), base_dir)
    change = TableStore.of(spark, base_dir, "product_models").change()
    periods = change.draft(PM.selling_periods(panel))
    windows = change.draft(PM.product_windows(panel, periods))
    models = change.replace("models", PM.fit_products(windows))
    change.commit()
    return PM.score_products(periods, windows, models)


# ------------------------------------------------------- further reports


def city_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of the same city (case, spaces) with their sales, for cleanup."""
    return R.city_name_variants(Inputs(spark, base_dir).daily)


def supplier_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urgent orders per supplier: products, units and order value."""
    inputs = Inputs(spark, base_dir)
    orders = _orders(inputs, K.reorder_quantities(inputs.snapshot))
    return O.supplier_exposure(orders, inputs.suppliers)


def forecast_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series per forecast method and each method's backtest errors."""
    pairs = FC.backtest_pairs(Inputs(spark, base_dir).daily, holdout=7)
    return FC.method_mix(pairs)



# --------------------------------------------------------------- planning


def projected_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each series runs out at forecast demand, and the units the week lacks."""
    inputs = Inputs(spark, base_dir)
    return PL.projected_stockouts(inputs.snapshot, _demand_forecast(inputs))


def outstanding_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per urgent product, what is on order and what is still to be ordered."""
    inputs = Inputs(spark, base_dir)
    as_of = _dt.datetime.combine(AS_OF, _dt.time())
    return PL.outstanding_orders(K.reorder_quantities(inputs.snapshot), inputs.actions, as_of)


def stock_cover_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of stock per series over the last 30 days."""
    inputs = Inputs(spark, base_dir)
    return PL.stock_cover_trend(inputs.daily, ST.prepare_counts(inputs.stock_levels), days=30)


def stock_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock count against the count before it and the sales between them."""
    inputs = Inputs(spark, base_dir)
    return PL.stock_reconciliation(inputs.daily, ST.prepare_counts(inputs.stock_levels))


def merge_split_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest day of every series with misspelt products and cities put together."""
    inputs = Inputs(spark, base_dir)
    return RP.merge_split_series(inputs.clean_units, inputs.daily, ST.prepare_counts(inputs.stock_levels), K.urgent_stock(inputs.snapshot))


def restock_runs(spark: SparkSession, base_dir: str, first: _dt.date = _dt.date(2025, 2, 1), last: _dt.date = AS_OF) -> DataFrame:
    """The orders of a restock run on the first day of every month from ``first`` to ``last``, on tables kept from run to run."""
    inputs = Inputs(spark, base_dir)
    store = TableStore(spark, job_dir(spark, "restock_runs", base_dir))
    day = first
    while day <= last:
        restock_run(store, day, inputs.sales_log, inputs.stock_levels, inputs.raw("product_catalog"))
        day = (day + _dt.timedelta(31)).replace(day=1)
    return stored_orders(store)


def stock_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spare stock to move from well-stocked cities to those with an urgent shortage."""
    return SU.stock_transfers(Inputs(spark, base_dir).snapshot)


def shortage_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """How to end each product's shortages: move stock, wait for open orders, order the rest."""
    inputs = Inputs(spark, base_dir)
    return SU.shortage_plan(inputs.snapshot, inputs.actions, inputs.catalog, _dt.datetime.combine(AS_OF, _dt.time()))


def _deliveries(inputs: Inputs) -> DataFrame:
    return SU.delivery_times(inputs.raw("supplier_orders"), inputs.raw("store_counts"), inputs.suppliers)


def supplier_delivery_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from orders to the stock counts that show their arrival, per supplier."""
    return _deliveries(Inputs(spark, base_dir))


def order_deadlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last day to order each product for each city."""
    inputs = Inputs(spark, base_dir)
    return SU.order_deadlines(inputs.snapshot, inputs.catalog, _deliveries(inputs))


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly units by category and sub-category with subtotals."""
    inputs = Inputs(spark, base_dir)
    return PL.category_sales(inputs.daily, inputs.catalog)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "KEYS", "P", "PL", "R", "K", "Inputs", "job_dir", "C", "S", "ST",
    "summarize_actions", "annotations", "input_fingerprint", "inspect", "job_tag", "A", "O", "RP", "restock_run", "stored_orders", "PM", "SU", "LinearRegressionModel", "TableStore", "read_outbox", "write_outbox", "AS_OF", "RUN_ID", "FC", "RQ", "ANS", "M", "MS"}]
