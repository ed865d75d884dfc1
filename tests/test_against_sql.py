"""Jobs compared with independent DuckDB statements over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import expected_sql as E
from shelfwise.plans import jobs
from tests.oracle import assert_same

CASES = [
    ("ingest_sales", E.INGESTED_SALES_SQL),
    ("sales_rejects", E.REJECTED_SALES_SQL),
    ("daily_sales", E.DAILY_SALES_SQL),
    ("fill_calendar", E.FILLED_CALENDAR_SQL),
    ("rolling_demand", E.ROLLING_DEMAND_SQL),
    ("demand_panel", E.DEMAND_PANEL_SQL),
    ("latest_snapshot", E.LATEST_SNAPSHOT_SQL),
    ("urgent_stock", E.URGENT_STOCK_SQL),
    ("urgent_products", E.URGENT_PRODUCTS_SQL),
    ("city_kpis", E.CITY_KPIS_SQL),
    ("lead_city", E.LEAD_CITY_SQL),
    ("restock_lines", E.RESTOCK_LINES_SQL),
    ("late_arrivals", E.LATE_ARRIVALS_SQL),
    ("stock_status", E.STOCK_STATUS_SQL),
    ("city_metrics", E.CITY_METRICS_SQL),
    ("overall_kpis", E.OVERALL_KPIS_SQL),
    ("product_kpis", E.PRODUCT_KPIS_SQL),
    ("priority_distribution", E.PRIORITY_DISTRIBUTION_SQL),
    ("reorder_quantities", E.REORDER_QUANTITIES_SQL),
    ("most_urgent_products", E.MOST_URGENT_PRODUCTS_SQL),
    ("compare_cities", E.COMPARE_CITIES_SQL),
    ("high_demand_products", E.HIGH_DEMAND_PRODUCTS_SQL),
    ("top_products", E.TOP_PRODUCTS_SQL),
    ("top_products_by_city", E.TOP_PRODUCTS_BY_CITY_SQL),
    ("top_cities_by_product", E.TOP_CITIES_BY_PRODUCT_SQL),
    ("snapshot_preview", E.SNAPSHOT_PREVIEW_SQL),
    ("unsold_products", E.UNSOLD_PRODUCTS_SQL),
    ("cities_per_product", E.CITIES_PER_PRODUCT_SQL),
    ("series_profile", E.SERIES_PROFILE_SQL),
    ("eligible_series", E.ELIGIBLE_SERIES_SQL),
    ("recent_history", E.RECENT_HISTORY_SQL),
    ("series_slice", E.SERIES_SLICE_SQL),
    ("holdout_split", E.HOLDOUT_SPLIT_SQL),
    ("sample_panel_rows", E.SAMPLE_PANEL_ROWS_SQL),
    ("ingest_stock_levels", E.INGESTED_STOCK_SQL),
    ("ingest_catalog", E.INGESTED_CATALOG_SQL),
    ("clean_product_names", E.CLEAN_PRODUCT_NAMES_SQL),
    ("duplicate_listings", E.DUPLICATE_LISTINGS_SQL),
    ("build_catalog", E.BUILD_CATALOG_SQL),
    ("uncataloged_products", E.UNCATALOGED_PRODUCTS_SQL),
    ("attach_product", E.ATTACH_PRODUCT_SQL),
    ("product_breakdown", E.PRODUCT_BREAKDOWN_SQL),
    ("read_action_log", E.READ_ACTION_LOG_SQL),
    ("action_log_summary", E.ACTION_LOG_SUMMARY_SQL),
    ("allocate_by_demand", E.ALLOCATE_BY_DEMAND_SQL),
    ("allocate_equally", E.ALLOCATE_EQUALLY_SQL),
    ("allocation_plan", E.ALLOCATION_PLAN_SQL),
    ("allocation_detail", E.ALLOCATION_DETAIL_SQL),
    ("allocation_summary", E.ALLOCATION_SUMMARY_SQL),
    ("top_allocations", E.TOP_ALLOCATIONS_SQL),
    ("price_orders", E.PRICE_ORDERS_SQL),
    ("tag_intents", E.TAG_INTENTS_SQL),
    ("link_cities", E.LINK_CITIES_SQL),
    ("forecast_calendar", E.FORECAST_CALENDAR_SQL),
    ("mean_forecast", E.MEAN_FORECAST_SQL),
    ("seasonal_forecast", E.SEASONAL_FORECAST_SQL),
    ("shape_forecast", E.SHAPED_FORECAST_SQL),
    ("demand_forecast", E.DEMAND_FORECAST_SQL),
    ("forecast_bands", E.FORECAST_BANDS_SQL),
    ("forecast_summary", E.FORECAST_SUMMARY_SQL),
    ("forecast_backtest", E.FORECAST_BACKTEST_SQL),
    ("forecast_errors", E.FORECAST_ERRORS_SQL),
    ("product_forecast", E.PRODUCT_FORECAST_SQL),
    ("extract_request_fields", E.EXTRACT_REQUEST_FIELDS_SQL),
    ("training_frame", E.TRAINING_FRAME_SQL),
    ("reorder_payloads", E.RESTOCK_PAYLOADS_SQL),
    ("augment_sparse", E.AUGMENTED_SPARSE_SQL),
    ("minmax_scale", E.MINMAX_SCALED_SQL),
    ("sequence_windows", E.SEQUENCE_WINDOWS_SQL),
    ("portfolio_forecast", E.PORTFOLIO_FORECAST_SQL),
    ("manual_purchase_orders", E.MANUAL_ORDERS_SQL),
    ("purchase_orders", E.PURCHASE_ORDERS_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, mid_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, mid_dir), mid_dir, sql)


ODD_CASES = [c for c in CASES if c[0] in {
    "ingest_sales", "sales_rejects", "demand_panel", "latest_snapshot", "ingest_stock_levels",
    "ingest_catalog", "build_catalog", "allocation_plan", "price_orders", "read_action_log",
    "link_cities", "compare_cities", "demand_forecast", "extract_request_fields",
}]


@pytest.mark.parametrize("name, sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)
