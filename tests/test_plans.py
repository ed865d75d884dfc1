"""Physical plan checks: no Python in the panel, bounded shuffles, pruned scans."""

from __future__ import annotations

from shelfwise.operators import panel as P
from shelfwise.plans.inputs import Inputs
from shelfwise.sources import sales as S
from shelfwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_has_no_python_and_bounded_exchanges(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    plan = _plan(inputs.panel)
    assert "Python" not in plan and "BatchEvalPython" not in plan
    main = plan.split("Subquery")[0]
    # the series maps over the daily totals, plus the current-stock side
    assert main.count("Exchange hashpartitioning") <= 3


def test_daily_totals_shuffle_twice_and_prune_columns(spark, small_dir):
    raw = read_table(spark, small_dir, "sales_log")
    plan = _plan(P.daily_sales(S.clean_units(raw)))
    assert "Python" not in plan
    # record deduplication and the daily totals; both combine map-side first
    assert plan.count("Exchange hashpartitioning") == 2
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "product_name" not in schema and "loaded_at" not in schema
