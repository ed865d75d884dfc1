"""The restock cycle: take in what arrived since the last run, then raise orders from all that is stored.

A run reads only the new part of the raw tables. Its sales are added to the
stored daily totals, its counts to the current stock, and the product master
replaces the stored one; stored tables and orders change together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import orders as O
from shelfwise.operators import panel as P
from shelfwise.operators import stock as K
from shelfwise.sources import catalog as C
from shelfwise.sources import sales as S
from shelfwise.sources import stock as ST
from shelfwise.sources.table_store import TableStore


def run_id(as_of: dt.date) -> str:
    return f"run-{as_of:%Y%m%d}"


def restock_run(store: TableStore, as_of: dt.date, sales_log: DataFrame, stock_levels: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Make the run of ``as_of`` (00:00 UTC) and return its orders: ``run_id``, ``product_id``, ``qty`` and ``grand_total``.

    It takes in the rows loaded or counted since the run before and before
    ``as_of``. Runs go forward in time; repeating the latest one takes in
    nothing and writes the same orders again.
    """
    made = store.read("runs")
    last = made.agg(F.max("as_of")).first()[0] if made is not None else None
    if last is not None and as_of < last:
        raise ValueError(f"the run of {last} was made already; {as_of} is before it")
    at = lambda day: F.timestamp_seconds(F.lit(int(dt.datetime.combine(day, dt.time(), dt.UTC).timestamp())))
    arrived = lambda column: (F.col(column) < at(as_of)) & (F.col(column) >= at(last) if last is not None else F.lit(True))

    change = store.change()
    daily = change.append("daily", P.daily_sales(S.clean_units(sales_log.where(arrived("loaded_at")))))
    if (before := store.read("daily")) is not None:
        daily = P.daily_sales(before.unionByName(daily))
    stock = change.replace("stock", ST.merge_counts(store.read("stock"), stock_levels.where(arrived("counted_at"))))
    catalog = change.replace("catalog", C.ingest_catalog(product_catalog))
    priced = O.price_orders(K.reorder_quantities(P.latest_snapshot(daily, stock)), catalog)
    orders = change.replace(run_id(as_of), priced.select(F.lit(run_id(as_of)).alias("run_id"), "product_id", "qty", "grand_total"))
    if as_of != last:
        change.append("runs", store.spark.createDataFrame([(as_of,)], "as_of date"))
    change.commit()
    return orders


def stored_orders(store: TableStore) -> DataFrame:
    """The orders of all runs so far."""
    return store.read(*(t for t in store.tables() if t.startswith("run-")))
