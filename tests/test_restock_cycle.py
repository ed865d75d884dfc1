"""Monthly runs on stored tables against one job over all rows that had arrived."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import orders, panel, stock as urgency
from shelfwise.plans.restock_cycle import restock_run, stored_orders
from shelfwise.sources import catalog, sales, stock
from shelfwise.sources.table_store import TableStore


def test_runs_equal_one_job_over_all_that_arrived(spark, small_dir, tmp_path):
    log, counts, master = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("sales_log", "stock_levels", "product_catalog"))
    days = [dt.date(2025, 3, 1), dt.date(2025, 9, 1), dt.date(2026, 2, 1)]
    want = set()
    for day in days:
        # A store of its own each time, as a new session would open it.
        restock_run(TableStore(spark, f"{tmp_path}/store"), day, log, counts, master)
        arrived = log.where(f"loaded_at < timestamp '{day} 00:00:00'"), counts.where(f"counted_at < timestamp '{day} 00:00:00'")
        snapshot = panel.latest_snapshot(panel.daily_sales(sales.clean_units(arrived[0])), stock.current_stock(arrived[1]))
        priced = orders.price_orders(urgency.reorder_quantities(snapshot), catalog.ingest_catalog(master))
        want |= {(f"run-{day:%Y%m%d}", r.product_id, r.qty, r.grand_total) for r in priced.collect()}
    store = TableStore(spark, f"{tmp_path}/store")
    rows = lambda: sorted(tuple(r) for r in stored_orders(store).collect())
    assert rows() == sorted(want) and len({r[0] for r in rows()}) == 3
    restock_run(store, days[-1], log, counts, master)
    assert rows() == sorted(want)
    with pytest.raises(ValueError, match="before it"):
        restock_run(store, days[0], log, counts, master)
