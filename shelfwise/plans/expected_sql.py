"""Independent DuckDB statements of what the deterministic jobs return.

Each constant states what a job returns over the raw tables registered as
views under their own names. The tests run them on DuckDB and compare with
the Spark jobs; they are a second statement of the rules, not how the jobs
run.
"""

# Distinct records of sales_log with the reason each is rejected (null when clean).
_CLASSIFIED_SALES = r"""
recs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY source_file) AS rn
    FROM sales_log) WHERE rn = 1
),
cls AS (
  SELECT *,
    CASE
      WHEN date IS NULL OR trim(date) = '' OR product_id IS NULL OR trim(product_id) = ''
        OR city_name IS NULL OR trim(city_name) = '' OR units_sold IS NULL
        OR trim(units_sold) = '' OR lower(trim(units_sold)) = 'nan' THEN 'missing_field'
      WHEN NOT regexp_full_match(trim(date),
             '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
        OR try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
    END AS reason
  FROM recs
),
clean AS (
  SELECT source_file, line_no,
    CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) AS date,
    product_id, city_name,
    CASE WHEN regexp_full_match(trim(units_sold), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(trim(units_sold) AS DOUBLE) ELSE 0.0 END AS units_sold,
    product_name, category, sub_category, loaded_at
  FROM cls WHERE reason IS NULL
)
"""

_DAILY = """
daily AS (
  SELECT product_id, city_name, date, sum(units_sold) AS units_sold
  FROM clean GROUP BY 1, 2, 3
),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM daily),
filled AS (
  SELECT s.product_id, s.city_name, CAST(g.d AS DATE) AS date,
         coalesce(dl.units_sold, 0.0) AS units_sold, dl.units_sold IS NULL AS filled
  FROM (SELECT DISTINCT product_id, city_name FROM daily) s
  CROSS JOIN bounds
  CROSS JOIN generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
  LEFT JOIN daily dl
    ON dl.product_id = s.product_id AND dl.city_name = s.city_name AND dl.date = CAST(g.d AS DATE)
),
rolling AS (
  SELECT *,
    avg(units_sold) OVER (PARTITION BY product_id, city_name ORDER BY date
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3,
    avg(units_sold) OVER (PARTITION BY product_id, city_name ORDER BY date
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7,
    avg(units_sold) OVER (PARTITION BY product_id, city_name ORDER BY date
                          ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_14
  FROM filled
),
stock AS (
  SELECT product_id, city_name, coalesce(arg_max_null(stock_quantity, counted_at), 0.0) AS stock_quantity
  FROM stock_levels GROUP BY 1, 2
),
panel AS (
  SELECT r.product_id, r.city_name, r.date, r.units_sold, r.avg_3, r.avg_7, r.avg_14,
         coalesce(s.stock_quantity, 0.0) AS stock_quantity,
         coalesce(s.stock_quantity, 0.0)
           / CASE WHEN r.avg_7 = 0 THEN 0.000001 ELSE r.avg_7 END AS days_of_stock
  FROM rolling r LEFT JOIN stock s
    ON s.product_id = r.product_id AND s.city_name = r.city_name
),
snapshot AS (SELECT * FROM panel WHERE date = (SELECT hi FROM bounds))
"""

_PREFIX = "WITH " + _CLASSIFIED_SALES.strip() + ",\n" + _DAILY.strip() + "\n"

INGESTED_SALES_SQL = (
    "WITH " + _CLASSIFIED_SALES.strip() + "\n"
    "SELECT source_file, line_no, date, product_id, city_name, units_sold, product_name, "
    "category, sub_category FROM clean"
)

REJECTED_SALES_SQL = (
    "WITH " + _CLASSIFIED_SALES.strip() + "\n"
    "SELECT source_file, line_no, reason, date AS raw_date, units_sold AS raw_units, "
    "product_id, city_name FROM cls WHERE reason IS NOT NULL"
)

DAILY_SALES_SQL = _PREFIX + "SELECT product_id, city_name, date, units_sold FROM daily"

FILLED_CALENDAR_SQL = _PREFIX + "SELECT product_id, city_name, date, units_sold, filled FROM filled"

ROLLING_DEMAND_SQL = (
    _PREFIX + "SELECT product_id, city_name, date, units_sold, avg_3, avg_7, avg_14 FROM rolling"
)

DEMAND_PANEL_SQL = _PREFIX + "SELECT * FROM panel"

LATEST_SNAPSHOT_SQL = _PREFIX + "SELECT * FROM snapshot"

URGENT_STOCK_SQL = _PREFIX + "SELECT * FROM snapshot WHERE stock_quantity < 0.2 * avg_3"

URGENT_PRODUCTS_SQL = _PREFIX + """
SELECT product_id, count(*) AS urgent_cities, sum(avg_7) * 7 AS need,
  CASE WHEN round(sum(avg_7) * 7, 6) > 1000 THEN 'CRITICAL'
       WHEN round(sum(avg_7) * 7, 6) > 500 THEN 'HIGH' ELSE 'MEDIUM' END AS priority
FROM snapshot WHERE stock_quantity < 0.2 * avg_3 GROUP BY product_id
"""

CITY_KPIS_SQL = _PREFIX + """
SELECT city_name, sum(units_sold) AS latest_units, sum(stock_quantity) AS total_stock,
  count(DISTINCT product_id) AS products, avg(avg_7) AS mean_avg_7
FROM snapshot GROUP BY city_name
"""

LEAD_CITY_SQL = _PREFIX + """
SELECT product_id, arg_min(city_name, (-total, city_name)) AS city_name, max(total) AS total_units
FROM (SELECT product_id, city_name, sum(units_sold) AS total FROM daily GROUP BY 1, 2)
GROUP BY product_id
"""

RESTOCK_LINES_SQL = _PREFIX + """
SELECT product_id, city_name, stock_quantity, avg_3, avg_7,
  CAST(trunc(round(avg_7 * 7, 6)) AS BIGINT) AS qty, 'HIGH' AS priority,
  sum(CAST(trunc(round(avg_7 * 7, 6)) AS BIGINT)) OVER (PARTITION BY product_id) AS product_total
FROM snapshot WHERE stock_quantity < 0.2 * avg_3
"""

LATE_ARRIVALS_SQL = "WITH " + _CLASSIFIED_SALES.strip() + """
SELECT load_day, count(*) AS lines, count(*) FILTER (WHERE lag >= 2) AS late_lines,
  CAST(max(lag) AS INTEGER) AS max_lag_days, min(date) AS earliest_sale_date
FROM (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, date,
             datediff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag FROM clean)
GROUP BY load_day
"""

STOCK_STATUS_SQL = _PREFIX + """
SELECT product_id, city_name, stock_quantity,
  CASE WHEN stock_quantity < 10 THEN 'URGENT' WHEN stock_quantity < 50 THEN 'LOW' ELSE 'OK' END AS status
FROM snapshot
"""

CITY_METRICS_SQL = _PREFIX + """
SELECT product_id, city_name, CAST(trunc(round(stock_quantity, 6)) AS BIGINT) AS stock,
  round_even(avg_3, 1) AS avg_3, round_even(avg_7, 1) AS avg_7, round_even(avg_14, 1) AS avg_14,
  round_even(days_of_stock, 1) AS days_of_stock,
  CASE WHEN stock_quantity < 0.2 * avg_3 THEN 'URGENT' ELSE 'OK' END AS status
FROM snapshot
"""

OVERALL_KPIS_SQL = _PREFIX + """
SELECT sum(units_sold) AS latest_units, sum(stock_quantity) AS total_stock,
  count(DISTINCT product_id) AS products, count(DISTINCT city_name) AS cities
FROM snapshot
"""

PRODUCT_KPIS_SQL = _PREFIX + """
SELECT product_id, sum(units_sold) AS latest_units, sum(stock_quantity) AS total_stock,
  count(*) AS cities, avg(avg_7) AS mean_avg_7
FROM snapshot GROUP BY product_id
"""

_URGENT_PRODUCTS = """,
urgent_products AS (
  SELECT product_id, count(*) AS urgent_cities, sum(avg_7) * 7 AS need,
    CASE WHEN round(sum(avg_7) * 7, 6) > 1000 THEN 'CRITICAL'
         WHEN round(sum(avg_7) * 7, 6) > 500 THEN 'HIGH' ELSE 'MEDIUM' END AS priority
  FROM snapshot WHERE stock_quantity < 0.2 * avg_3 GROUP BY product_id
)
"""

PRIORITY_DISTRIBUTION_SQL = _PREFIX + _URGENT_PRODUCTS + """
SELECT t.priority, count(u.product_id) AS products
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM')) t(priority)
LEFT JOIN urgent_products u ON u.priority = t.priority GROUP BY t.priority
"""

REORDER_QUANTITIES_SQL = _PREFIX + """
SELECT * FROM (
  SELECT product_id, count(*) AS urgent_cities,
    CAST(trunc(round(sum(avg_7) * 7, 6)) AS BIGINT) AS qty
  FROM snapshot WHERE stock_quantity < 0.2 * avg_3 GROUP BY product_id) WHERE qty > 0
"""

MOST_URGENT_PRODUCTS_SQL = _PREFIX + _URGENT_PRODUCTS + """
SELECT CAST(rank AS INTEGER) AS rank, product_id, urgent_cities, need, priority, more FROM (
  SELECT row_number() OVER (ORDER BY need DESC, product_id) AS rank, *,
         greatest(count(*) OVER () - 5, 0) AS more
  FROM urgent_products) WHERE rank <= 5
"""

COMPARE_CITIES_SQL = _PREFIX + """,
totals AS (SELECT city_name, CAST(trunc(round(sum(units_sold), 6)) AS BIGINT) AS total
           FROM snapshot GROUP BY city_name)
SELECT a.city_name AS city_1, b.city_name AS city_2, a.total AS sales_1, b.total AS sales_2,
  CASE WHEN a.total > b.total THEN a.city_name WHEN b.total > a.total THEN b.city_name ELSE 'Tie' END AS winner,
  abs(a.total - b.total) AS difference,
  CASE WHEN greatest(a.total, b.total) > 0
       THEN abs(a.total - b.total) * 100.0 / greatest(a.total, b.total) ELSE 0.0 END AS pct
FROM totals a JOIN totals b ON a.city_name < b.city_name
"""

HIGH_DEMAND_PRODUCTS_SQL = _PREFIX + """
SELECT CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT row_number() OVER (ORDER BY units DESC, product_id) AS rank, product_id, units FROM (
    SELECT product_id, sum(units_sold) AS units FROM filled
    WHERE date >= (SELECT hi FROM bounds) - INTERVAL 6 DAY GROUP BY product_id)) WHERE rank <= 5
"""

TOP_PRODUCTS_SQL = _PREFIX + """
SELECT CAST(rank AS INTEGER) AS rank, product_id, latest_units FROM (
  SELECT row_number() OVER (ORDER BY latest_units DESC, product_id) AS rank, product_id, latest_units
  FROM (SELECT product_id, sum(units_sold) AS latest_units FROM snapshot GROUP BY product_id))
WHERE rank <= 5
"""

TOP_PRODUCTS_BY_CITY_SQL = _PREFIX + """
SELECT city_name, CAST(rank AS INTEGER) AS rank, product_id, units_sold, stock_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY units_sold DESC, product_id) AS rank
  FROM snapshot) WHERE rank <= 5
"""

TOP_CITIES_BY_PRODUCT_SQL = _PREFIX + """
SELECT product_id, CAST(rank AS INTEGER) AS rank, city_name, units_sold, stock_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY units_sold DESC, city_name) AS rank
  FROM snapshot) WHERE rank <= 5
"""

SNAPSHOT_PREVIEW_SQL = _PREFIX + "SELECT * FROM snapshot ORDER BY product_id, city_name LIMIT 20"

UNSOLD_PRODUCTS_SQL = _PREFIX + """
SELECT product_id, count(*) AS cities, sum(stock_quantity) AS total_stock FROM stock
WHERE product_id NOT IN (SELECT DISTINCT product_id FROM daily) GROUP BY product_id
"""

CITIES_PER_PRODUCT_SQL = _PREFIX + """
SELECT product_id, list_sort(list_distinct(list(city_name))) AS cities,
  CAST(count(DISTINCT city_name) AS INTEGER) AS n_cities
FROM daily GROUP BY product_id
"""

SERIES_PROFILE_SQL = _PREFIX + """
SELECT product_id, city_name, count(*) AS days, count(*) FILTER (WHERE units_sold > 0) AS selling_days,
  avg(units_sold) AS mean_units, avg(units_sold) FILTER (WHERE units_sold > 0) AS mean_selling,
  CASE WHEN count(*) >= 2 THEN stddev_samp(units_sold) END AS std_units, max(date) AS last_date,
  (count(*) FILTER (WHERE units_sold > 0) > 0
   AND count(*) FILTER (WHERE units_sold > 0) < count(*) * 0.10) AS sparse
FROM filled GROUP BY product_id, city_name
"""

ELIGIBLE_SERIES_SQL = _PREFIX + """
SELECT product_id, city_name, count(*) AS rows, count(*) >= 7 AS report_ok,
  count(*) >= 14 AS sequence_ok, count(*) >= 15 AS train_ok
FROM panel GROUP BY product_id, city_name
"""

RECENT_HISTORY_SQL = _PREFIX + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, city_name ORDER BY date DESC) AS rn FROM panel)
WHERE rn <= 30
"""

SERIES_SLICE_SQL = _PREFIX + """
SELECT * FROM panel WHERE product_id = '1000007' AND city_name = 'Caddon'
  AND date >= DATE '2025-06-01' AND date <= DATE '2025-08-31'
"""

HOLDOUT_SPLIT_SQL = _PREFIX + """
SELECT date, CASE WHEN r <= v THEN 'train' WHEN r <= t THEN 'valid' ELSE 'test' END AS split FROM (
  SELECT date, r, t, floor(0.8 * t + 1e-9) AS v FROM (
    SELECT date, row_number() OVER (ORDER BY date) AS r, floor(0.8 * count(*) OVER () + 1e-9) AS t
    FROM (SELECT DISTINCT date FROM filled)))
"""

SAMPLE_PANEL_ROWS_SQL = _PREFIX + """
SELECT * EXCLUDE (h) FROM (
  SELECT *, md5('42|' || product_id || '|' || city_name || '|' || strftime(date, '%Y-%m-%d')) AS h FROM panel)
ORDER BY h, product_id, city_name, date LIMIT 10000
"""

_CATALOG = """,
catalog AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, product_name, category, sub_category, mrp, hsn_code, supplier_id,
      row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
        category NULLS LAST, sub_category NULLS LAST, mrp NULLS LAST, hsn_code NULLS LAST,
        supplier_id NULLS LAST) AS rn
    FROM product_catalog
    WHERE NOT (contains(product_id, '-') AND length(product_id) > 6
               AND regexp_matches(product_id, '[0-9]')))
  WHERE rn = 1
)
"""

INGESTED_STOCK_SQL = """
SELECT product_id, city_name, coalesce(stock_quantity, 0.0) AS stock_quantity, counted_at,
  product_name, category, sub_category FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, city_name ORDER BY counted_at DESC) AS rn
  FROM stock_levels) WHERE rn = 1
"""

INGESTED_CATALOG_SQL = "WITH x AS (SELECT 1)" + _CATALOG + "SELECT * FROM catalog"

CLEAN_PRODUCT_NAMES_SQL = "WITH x AS (SELECT 1)" + _CATALOG + """
SELECT product_id, product_name, trim(CASE
    WHEN cut IS NULL THEN lower(product_name) ELSE substr(lower(product_name), 1, cut - 1) END) AS clean_name
FROM (SELECT *, least(nullif(instr(lower(product_name), ' 1 unit - rs'), 0),
                      nullif(instr(lower(product_name), ' 1.0 unit - rs'), 0)) AS cut FROM catalog)
"""

DUPLICATE_LISTINGS_SQL = """
SELECT product_id, count(*) AS listings,
  coalesce(list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))), []) AS names,
  min(mrp) AS mrp_min, max(mrp) AS mrp_max
FROM product_catalog
WHERE NOT (contains(product_id, '-') AND length(product_id) > 6 AND regexp_matches(product_id, '[0-9]'))
GROUP BY product_id HAVING count(*) > 1
"""

BUILD_CATALOG_SQL = "WITH " + _CLASSIFIED_SALES.strip() + """,
src AS (
  SELECT product_id, product_name, category, sub_category, 0 AS s FROM clean
  UNION ALL
  SELECT product_id, product_name, category, sub_category, 1 AS s FROM stock_levels
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
    CASE WHEN product_name IS NULL THEN 2 ELSE s END, product_name NULLS LAST,
    category NULLS LAST, sub_category NULLS LAST) AS rn
  FROM src
  WHERE NOT (contains(product_id, '-') AND length(product_id) > 6 AND regexp_matches(product_id, '[0-9]'))
)
SELECT product_id,
  CASE WHEN product_name IS NULL THEN 'Unknown' ELSE product_name END AS product_name,
  CASE WHEN product_name IS NULL THEN 'Unknown' ELSE category END AS category,
  CASE WHEN product_name IS NULL THEN 'Unknown' ELSE sub_category END AS sub_category,
  CASE WHEN product_name IS NULL THEN 'none' WHEN s = 0 THEN 'sales' ELSE 'stock' END AS source
FROM ranked WHERE rn = 1
"""

UNCATALOGED_PRODUCTS_SQL = _PREFIX + _CATALOG + """
SELECT product_id, count(*) AS lines, sum(units_sold) AS units, min(date) AS first_date,
  max(date) AS last_date
FROM clean WHERE product_id NOT IN (SELECT product_id FROM catalog) GROUP BY product_id
"""

_ATTACHED = """,
attached AS (
  SELECT s.product_id, s.city_name,
    coalesce(c.product_name, 'Product ' || s.product_id) AS product_name,
    coalesce(c.category, 'Unknown') AS category, coalesce(c.sub_category, 'Unknown') AS sub_category,
    c.product_id IS NOT NULL AS known, s.units_sold, s.stock_quantity, s.avg_7
  FROM snapshot s LEFT JOIN catalog c ON c.product_id = s.product_id
)
"""

ATTACH_PRODUCT_SQL = _PREFIX + _CATALOG + _ATTACHED + "SELECT * FROM attached"

PRODUCT_BREAKDOWN_SQL = _PREFIX + _CATALOG + _ATTACHED + """
SELECT city_name, product_id, substr(product_name, 1, 50) AS product_name,
  CAST(trunc(round(units_sold, 6)) AS BIGINT) AS sales,
  CAST(trunc(round(stock_quantity, 6)) AS BIGINT) AS stock, round_even(avg_7, 1) AS avg_7,
  CASE WHEN stock_quantity < 10 THEN 'URGENT' WHEN stock_quantity < 50 THEN 'LOW' ELSE 'OK' END AS status
FROM attached
"""

_ACTIONS = """
actions AS (
  SELECT record_id, logged_at, ok AS valid,
    CASE WHEN ok THEN json_extract_string(payload, '$.action') END AS action,
    CASE WHEN ok THEN json_extract_string(payload, '$.product_id') END AS product_id,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(payload, '$.qty') AS BIGINT) END AS qty,
    CASE WHEN ok THEN json_extract_string(payload, '$.priority') END AS priority,
    CASE WHEN ok THEN json_extract_string(payload, '$.reason') END AS reason,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(payload, '$.suggested_eta_days') AS INTEGER) END AS eta_days,
    CASE WHEN ok THEN json_extract_string(payload, '$.requested_by') END AS requested_by,
    CASE WHEN ok THEN json_extract_string(payload, '$.city_name') END AS city_name
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
        FROM action_records)
)
"""

READ_ACTION_LOG_SQL = "WITH " + _ACTIONS + "SELECT * FROM actions"

ACTION_LOG_SUMMARY_SQL = "WITH " + _ACTIONS + """
SELECT product_id, action, count(*) AS records, sum(qty) AS total_qty, max(logged_at) AS last_logged_at
FROM actions WHERE valid GROUP BY product_id, action
"""

_ALLOCATION = """,
req AS (SELECT request_id, product_id, total_qty FROM allocation_requests),
dj AS (
  SELECT r.request_id, r.product_id, r.total_qty, s.city_name, s.stock_quantity, s.avg_7, s.avg_3,
    greatest(s.avg_7, 0.0) AS d,
    count(*) OVER (PARTITION BY r.request_id) AS n,
    sum(greatest(s.avg_7, 0.0)) OVER (PARTITION BY r.request_id) AS sd
  FROM req r JOIN snapshot s ON s.product_id = r.product_id WHERE r.total_qty > 0
),
d0 AS (SELECT *, CAST(trunc(round(
    (CASE WHEN sd = 0 THEN 1.0::DOUBLE / n ELSE d / sd END) * total_qty, 6)) AS BIGINT) AS a0 FROM dj),
d1 AS (SELECT *, CASE WHEN total_qty >= n THEN greatest(a0, 1) ELSE a0 END AS a1 FROM d0),
d2 AS (SELECT *, sum(a1) OVER (PARTITION BY request_id) AS t FROM d1),
by_demand AS (
  SELECT request_id, product_id, total_qty, city_name, stock_quantity, avg_7, avg_3,
    CASE WHEN t > total_qty THEN CAST(trunc(round(CAST(a1 AS DOUBLE) * total_qty / t, 6)) AS BIGINT)
         ELSE a1 END AS recommended_allocation
  FROM d2
),
ej AS (
  SELECT r.request_id, r.product_id, r.total_qty, s.city_name, s.stock_quantity,
    row_number() OVER (PARTITION BY r.request_id ORDER BY s.city_name) AS rk,
    count(*) OVER (PARTITION BY r.request_id) AS n
  FROM req r JOIN stock s ON s.product_id = r.product_id
  WHERE r.total_qty > 0 AND r.product_id NOT IN (SELECT product_id FROM snapshot)
),
equally AS (
  SELECT request_id, product_id, total_qty, city_name, stock_quantity, 0.0 AS avg_7, 0.0 AS avg_3,
    total_qty // n + CASE WHEN rk <= total_qty % n THEN 1 ELSE 0 END AS recommended_allocation
  FROM ej
),
plan AS (
  SELECT request_id, product_id, total_qty, NULL::VARCHAR AS method,
    CASE WHEN product_id IS NULL OR trim(product_id) = '' THEN 'missing_product'
         WHEN total_qty IS NULL OR total_qty <= 0 THEN 'missing_quantity'
         ELSE 'unknown_product' END AS error,
    NULL::VARCHAR AS city_name, NULL::DOUBLE AS stock_quantity, NULL::DOUBLE AS avg_7,
    NULL::DOUBLE AS avg_3, NULL::BIGINT AS recommended_allocation
  FROM req
  WHERE product_id IS NULL OR trim(product_id) = '' OR total_qty IS NULL OR total_qty <= 0
     OR (product_id NOT IN (SELECT product_id FROM snapshot)
         AND product_id NOT IN (SELECT product_id FROM stock))
  UNION ALL
  SELECT request_id, product_id, total_qty, 'demand', NULL, city_name, stock_quantity, avg_7, avg_3,
    recommended_allocation FROM by_demand
  UNION ALL
  SELECT request_id, product_id, total_qty, 'equal', NULL, city_name, stock_quantity, avg_7, avg_3,
    recommended_allocation FROM equally
)
"""

ALLOCATE_BY_DEMAND_SQL = _PREFIX + _ALLOCATION + "SELECT * FROM by_demand"

ALLOCATE_EQUALLY_SQL = _PREFIX + _ALLOCATION + "SELECT * FROM equally"

ALLOCATION_PLAN_SQL = _PREFIX + _ALLOCATION + "SELECT * FROM plan"

ALLOCATION_DETAIL_SQL = _PREFIX + _ALLOCATION + """
SELECT request_id, city_name, CAST(trunc(round(stock_quantity, 6)) AS BIGINT) AS current_stock,
  recommended_allocation,
  CAST(trunc(round(stock_quantity, 6)) AS BIGINT) + recommended_allocation AS new_stock,
  CASE WHEN sum(recommended_allocation) OVER (PARTITION BY request_id) <> 0
       THEN recommended_allocation * 100.0 / sum(recommended_allocation) OVER (PARTITION BY request_id)
  END AS share_pct,
  CASE WHEN stock_quantity < 10 THEN 'URGENT' WHEN stock_quantity < 50 THEN 'LOW' ELSE 'OK' END AS status
FROM plan WHERE city_name IS NOT NULL
"""

ALLOCATION_SUMMARY_SQL = _PREFIX + _ALLOCATION + """
SELECT request_id, product_id, total_qty, method, count(*) AS cities,
  sum(recommended_allocation) AS allocated, total_qty - sum(recommended_allocation) AS balance,
  total_qty // count(*) AS per_city,
  count(*) FILTER (WHERE stock_quantity < 0.2 * avg_3) AS urgent_cities,
  min(city_name) FILTER (WHERE stock_quantity < 0.2 * avg_3) AS first_urgent_city
FROM plan WHERE city_name IS NOT NULL GROUP BY request_id, product_id, total_qty, method
"""

TOP_ALLOCATIONS_SQL = _PREFIX + _ALLOCATION + """
SELECT request_id, CAST(rank AS INTEGER) AS rank, city_name, recommended_allocation FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY recommended_allocation DESC, city_name) AS rank
  FROM plan WHERE city_name IS NOT NULL) WHERE rank <= 3
"""

PRICE_ORDERS_SQL = _PREFIX + _CATALOG + """,
q AS (
  SELECT * FROM (
    SELECT product_id, CAST(trunc(round(sum(avg_7) * 7, 6)) AS BIGINT) AS qty
    FROM snapshot WHERE stock_quantity < 0.2 * avg_3 GROUP BY product_id) WHERE qty > 0
),
p AS (
  SELECT q.product_id, q.qty, CAST(coalesce(c.mrp, 100.00) AS DECIMAL(18, 2)) AS rate
  FROM q LEFT JOIN catalog c ON c.product_id = q.product_id
),
a AS (SELECT *, CAST(qty * rate AS DECIMAL(18, 2)) AS amount FROM p),
t AS (SELECT *, CAST(round(amount * 0.18, 2) AS DECIMAL(18, 2)) AS tax FROM a),
u AS (SELECT *, CAST(amount + tax AS DECIMAL(18, 2)) AS total FROM t),
v AS (SELECT *, CAST(round(total * 0.01, 2) AS DECIMAL(18, 2)) AS discount FROM u)
SELECT product_id, qty, rate, amount, tax, total, discount,
  CAST(total - discount AS DECIMAL(18, 2)) AS grand_total FROM v
"""

TAG_INTENTS_SQL = """
SELECT request_id,
  CASE
    WHEN contains(t, 'train') AND contains(t, 'lstm') THEN 'lstm_train'
    WHEN contains(t, 'predict') AND contains(t, 'lstm') THEN 'lstm_predict'
    WHEN contains(t, 'compare') AND contains(t, 'sales') THEN 'compare_cities'
    WHEN contains(t, 'compare') OR contains(t, 'comparison') OR contains(t, 'vs')
      OR contains(t, 'versus') OR contains(t, 'between') THEN 'compare_cities'
    WHEN contains(t, 'forecast') OR contains(t, 'predict') OR contains(t, 'future')
      OR contains(t, 'demand') THEN 'lstm_predict'
    WHEN contains(t, 'allocate') OR contains(t, 'distribute') OR contains(t, 'allocation') THEN 'allocation'
    WHEN contains(t, 'send') OR contains(t, 'email') OR contains(t, 'notify') THEN 'email'
    WHEN contains(t, 'urgent') OR contains(t, 'low stock') OR contains(t, 'reorder')
      OR contains(t, 'purchase order') OR contains(t, 'po') THEN 'urgent_stock'
    WHEN contains(t, 'sales') OR contains(t, 'performance') OR contains(t, 'analysis')
      OR contains(t, 'show me') THEN 'analysis'
    ELSE 'unknown' END AS intent,
  CASE
    WHEN contains(t, 'train') AND contains(t, 'lstm') THEN NULL
    WHEN contains(t, 'predict') AND contains(t, 'lstm') THEN NULL
    WHEN contains(t, 'compare') AND contains(t, 'sales') THEN NULL
    WHEN contains(t, 'compare') OR contains(t, 'comparison') OR contains(t, 'vs')
      OR contains(t, 'versus') OR contains(t, 'between') THEN NULL
    WHEN contains(t, 'forecast') OR contains(t, 'predict') OR contains(t, 'future')
      OR contains(t, 'demand') THEN NULL
    WHEN contains(t, 'allocate') OR contains(t, 'distribute') OR contains(t, 'allocation') THEN 'allocation'
    WHEN contains(t, 'send') OR contains(t, 'email') OR contains(t, 'notify') THEN 'send_email'
    WHEN contains(t, 'urgent') OR contains(t, 'low stock') OR contains(t, 'reorder')
      OR contains(t, 'purchase order') OR contains(t, 'po') THEN 'urgent_po'
    WHEN contains(t, 'sales') OR contains(t, 'performance') OR contains(t, 'analysis')
      OR contains(t, 'show me') THEN 'analysis'
  END AS action
FROM (SELECT request_id, lower(text) AS t FROM chat_requests)
"""

LINK_CITIES_SQL = _PREFIX + """,
cities AS (SELECT DISTINCT city_name FROM snapshot),
hits AS (
  SELECT r.request_id, list_sort(list(c.city_name) FILTER (WHERE c.city_name IS NOT NULL)) AS cities
  FROM chat_requests r LEFT JOIN cities c ON contains(lower(r.text), lower(c.city_name))
  GROUP BY r.request_id
)
SELECT request_id, coalesce(cities, []) AS cities, cities[1] AS city,
  CASE WHEN len(cities) >= 2 THEN cities[1] END AS city_1,
  CASE WHEN len(cities) >= 2 THEN cities[2] END AS city_2
FROM hits
"""

FORECAST_CALENDAR_SQL = _PREFIX + """
SELECT product_id, city_name, CAST(i AS INTEGER) AS step,
  CAST((SELECT hi FROM bounds) + INTERVAL (i + 1) DAY AS DATE) AS ds
FROM (SELECT DISTINCT product_id, city_name FROM daily) CROSS JOIN range(0, 7) r(i)
"""

MEAN_FORECAST_SQL = _PREFIX + """,
h AS (
  SELECT product_id, city_name, count(*) AS n, avg(units_sold) AS m, max(date) AS last
  FROM filled WHERE date > (SELECT hi FROM bounds) - INTERVAL 10 DAY GROUP BY 1, 2
),
s AS (
  SELECT h.*, i,
    CASE WHEN i % 7 IN (5, 6) THEN 0.6 ELSE 1.0 END AS w,
    CASE WHEN i % 7 IN (2, 3, 4) THEN CASE WHEN n < 3 THEN 1.3 ELSE 1.2 END ELSE 1.0 END AS k,
    1.0 + CASE WHEN n < 3 THEN 0.01 ELSE 0.005 END * i AS tr,
    CASE WHEN n < 3 THEN 0.6 ELSE 0.5 END AS lo_f, CASE WHEN n < 3 THEN 1.4 ELSE 1.5 END AS hi_f
  FROM h CROSS JOIN range(0, 7) r(i)
),
y AS (SELECT *, round_even(greatest(0.5, m * w::DOUBLE * k::DOUBLE * tr::DOUBLE), 0) AS yhat FROM s)
SELECT product_id, city_name, CAST(i AS INTEGER) AS step, CAST(last + INTERVAL (i + 1) DAY AS DATE) AS ds,
  yhat, round_even(yhat * lo_f::DOUBLE, 0) AS yhat_lower, round_even(yhat * hi_f::DOUBLE, 0) AS yhat_upper
FROM y
"""

# Seasonal fit of y = a[weekday] + b t per series over a history of filled rows,
# written as a second, independent statement of the least-squares algebra.
_SEASONAL = """,
fit_rows AS (
  SELECT product_id, city_name, date, greatest(units_sold, 0.1) AS y, isodow(date) - 1 AS wd,
    CAST(datediff('day', min(date) OVER (PARTITION BY product_id, city_name), date) AS DOUBLE) AS t
  FROM history
),
centred AS (
  SELECT *, avg(t) OVER (PARTITION BY product_id, city_name, wd) AS tbar,
    avg(y) OVER (PARTITION BY product_id, city_name, wd) AS ybar
  FROM fit_rows
),
slope AS (
  SELECT product_id, city_name, count(*) AS n, min(date) AS first, max(date) AS last,
    CASE WHEN sum((t - tbar) * (t - tbar)) > 0
         THEN sum((t - tbar) * (y - ybar)) / sum((t - tbar) * (t - tbar)) END AS b
  FROM centred GROUP BY 1, 2
),
levels AS (
  SELECT c.product_id, c.city_name, c.wd, any_value(c.ybar) - any_value(s.b) * any_value(c.tbar) AS a
  FROM centred c JOIN slope s USING (product_id, city_name) GROUP BY 1, 2, 3
),
spread AS (
  SELECT c.product_id, c.city_name, sum((c.y - l.a - s.b * c.t) * (c.y - l.a - s.b * c.t)) AS sse,
    avg(DISTINCT l.a) AS a_mean
  FROM centred c JOIN levels l USING (product_id, city_name, wd) JOIN slope s USING (product_id, city_name)
  GROUP BY 1, 2
),
level_mean AS (SELECT product_id, city_name, avg(a) AS a_mean FROM levels GROUP BY 1, 2),
steps AS (
  SELECT s.*, p.sse, m.a_mean, i, CAST(s.last + INTERVAL (i + 1) DAY AS DATE) AS ds
  FROM slope s JOIN spread p USING (product_id, city_name) JOIN level_mean m USING (product_id, city_name)
  CROSS JOIN range(0, 7) r(i)
  WHERE s.n >= 15 AND s.b IS NOT NULL
),
fitted AS (
  SELECT st.product_id, st.city_name, CAST(st.i AS INTEGER) AS step, st.ds,
    coalesce(l.a, st.a_mean) + st.b * datediff('day', st.first, st.ds) AS yhat,
    1.2816 * sqrt(st.sse / (st.n - 8)) AS half
  FROM steps st LEFT JOIN levels l
    ON l.product_id = st.product_id AND l.city_name = st.city_name AND l.wd = isodow(st.ds) - 1
),
seasonal AS (
  SELECT product_id, city_name, step, ds, yhat, yhat - half AS yhat_lower, yhat + half AS yhat_upper
  FROM fitted
),
shaped AS (
  SELECT product_id, city_name, step, ds,
    greatest(0.0, round_even(yhat * CASE WHEN step % 7 IN (5, 6) THEN 0.7
                                         WHEN step % 7 IN (2, 3, 4) THEN 1.2 ELSE 1.0 END, 0)) AS yhat,
    greatest(0.0, round_even(yhat_lower, 0)) AS yhat_lower,
    greatest(0.0, round_even(yhat_upper, 0)) AS yhat_upper
  FROM seasonal
)
"""

_FULL_HISTORY = ",\nhistory AS (SELECT product_id, city_name, date, units_sold FROM filled)"

SEASONAL_FORECAST_SQL = _PREFIX + _FULL_HISTORY + _SEASONAL + "SELECT * FROM seasonal"

SHAPED_FORECAST_SQL = _PREFIX + _FULL_HISTORY + _SEASONAL + "SELECT * FROM shaped"

DEMAND_FORECAST_SQL = _PREFIX + _FULL_HISTORY + _SEASONAL + """
SELECT product_id, city_name, step, ds, 'seasonal' AS method, yhat, yhat_lower, yhat_upper FROM shaped
"""

FORECAST_BANDS_SQL = _PREFIX + _FULL_HISTORY + _SEASONAL + """
SELECT product_id, city_name, step, ds, yhat, yhat * 0.8 AS band_low, yhat * 1.2 AS band_high FROM shaped
"""

FORECAST_SUMMARY_SQL = _PREFIX + _FULL_HISTORY + _SEASONAL + """
SELECT product_id, city_name, avg(yhat) AS mean_yhat, max(yhat) AS peak_yhat, min(yhat) AS min_yhat,
  sum(yhat) AS total_yhat, arg_min(ds, (-yhat, ds)) AS peak_date
FROM shaped GROUP BY 1, 2
"""

_BACKTEST = _PREFIX + """,
history AS (SELECT product_id, city_name, date, units_sold FROM filled
            WHERE date <= (SELECT hi FROM bounds) - INTERVAL 7 DAY)""" + _SEASONAL + """,
pairs AS (
  SELECT s.product_id, s.city_name, f.units_sold AS y, s.yhat AS p
  FROM shaped s JOIN filled f ON f.product_id = s.product_id AND f.city_name = s.city_name AND f.date = s.ds
)
"""

FORECAST_BACKTEST_SQL = _BACKTEST + """
SELECT product_id, city_name, count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  100.0 * avg(abs((y - p) / y)) FILTER (WHERE y <> 0) AS mape,
  100.0 * avg(2.0 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) AS smape
FROM pairs GROUP BY 1, 2
"""

FORECAST_ERRORS_SQL = _BACKTEST + """
SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  100.0 * avg(abs((y - p) / y)) FILTER (WHERE y <> 0) AS mape,
  100.0 * avg(2.0 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) AS smape
FROM pairs
"""

PRODUCT_FORECAST_SQL = _PREFIX + """,
firsts AS (
  SELECT product_id, city_name FROM (
    SELECT product_id, city_name, row_number() OVER (PARTITION BY product_id ORDER BY city_name) AS r
    FROM (SELECT DISTINCT product_id, city_name FROM daily)) WHERE r <= 5
),
history AS (SELECT f.product_id, f.city_name, f.date, f.units_sold FROM filled f
            JOIN firsts USING (product_id, city_name))""" + _SEASONAL + """
SELECT product_id, city_name, sum(yhat) AS total, sum(yhat) / 7.0 AS daily_avg
FROM shaped GROUP BY 1, 2
"""

EXTRACT_REQUEST_FIELDS_SQL = """
SELECT request_id,
  TRY_CAST(CASE WHEN regexp_matches(t, '([0-9]+)\\s*units?')
                THEN regexp_extract(t, '([0-9]+)\\s*units?', 1) END AS BIGINT) AS quantity,
  CASE WHEN regexp_matches(t, '([0-9]+)\\s*days?')
       THEN TRY_CAST(regexp_extract(t, '([0-9]+)\\s*days?', 1) AS INTEGER) ELSE 7 END AS periods,
  CAST(CASE WHEN train2 THEN try_strptime(isos[1], '%Y-%m-%d')
            WHEN iso THEN try_strptime(regexp_extract(t, iso_re, 1), '%Y-%m-%d')
            ELSE try_strptime(regexp_extract(t, slash_re, 1), '%m/%d/%Y') END AS DATE) AS start_date,
  CAST(CASE WHEN train2 THEN try_strptime(isos[2], '%Y-%m-%d')
            WHEN iso THEN try_strptime(regexp_extract(t, iso_re, 2), '%Y-%m-%d')
            ELSE try_strptime(regexp_extract(t, slash_re, 2), '%m/%d/%Y') END AS DATE) AS end_date
FROM (
  SELECT *, regexp_matches(t, iso_re) AS iso,
    contains(t, 'train') AND contains(t, 'lstm') AND len(isos) >= 2 AS train2
  FROM (
    SELECT request_id, lower(text) AS t,
      '([0-9]{4}-[0-9]{2}-[0-9]{2})\\s*to\\s*([0-9]{4}-[0-9]{2}-[0-9]{2})' AS iso_re,
      '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\\s*to\\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})' AS slash_re,
      regexp_extract_all(lower(text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS isos
    FROM chat_requests))
"""

TRAINING_FRAME_SQL = _PREFIX + """
SELECT * EXCLUDE (prev) FROM (
  SELECT product_id, city_name, date, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
    lag(avg_3) OVER w AS avg_3, lag(avg_7) OVER w AS avg_7, lag(avg_14) OVER w AS avg_14,
    lag(stock_quantity) OVER w AS stock_quantity, lag(days_of_stock) OVER w AS days_of_stock,
    units_sold AS label, lag(date) OVER w AS prev
  FROM panel WINDOW w AS (PARTITION BY product_id, city_name ORDER BY date))
WHERE prev IS NOT NULL
"""

RESTOCK_PAYLOADS_SQL = _PREFIX + """
SELECT *, CAST(json_object('action', action, 'product_id', product_id, 'qty', qty, 'priority', priority,
  'reason', reason, 'suggested_eta_days', suggested_eta_days, 'requested_by', requested_by) AS VARCHAR)
  AS payload
FROM (
  SELECT product_id, city_name, 'raise_po' AS action, qty, 'urgent' AS priority,
    'stock_quantity ' || CAST(trunc(round(stock_quantity, 6)) AS BIGINT) || ' < 20% of 3-day avg ('
      || printf('%.1f', round_even(avg_3, 1)) || ')' AS reason,
    7 AS suggested_eta_days, 'warehouse_agent_v1' AS requested_by
  FROM (SELECT *, CAST(trunc(round(avg_7 * 7, 6)) AS BIGINT) AS qty FROM snapshot
        WHERE stock_quantity < 0.2 * avg_3))
"""

AUGMENTED_SPARSE_SQL = _PREFIX + """,
prof AS (
  SELECT product_id, city_name, count(*) AS days, count(*) FILTER (WHERE units_sold > 0) AS selling,
    avg(units_sold) FILTER (WHERE units_sold > 0) AS m
  FROM filled GROUP BY 1, 2
),
hashed AS (
  SELECT f.*, p.m, p.selling > 0 AND p.selling < p.days * 0.10 AS sparse,
    md5('42|' || f.product_id || '|' || f.city_name || '|' || strftime(f.date, '%Y-%m-%d')) AS h
  FROM filled f JOIN prof p USING (product_id, city_name)
),
ranked AS (
  SELECT *, CASE WHEN units_sold = 0 THEN row_number() OVER (
      PARTITION BY product_id, city_name, units_sold = 0 ORDER BY h, date) END AS zr,
    CAST(('0x' || substr(h, 1, 8))::BIGINT AS DOUBLE) / 4294967296.0 AS v,
    CASE WHEN isodow(date) IN (6, 7) THEN 0.6 WHEN isodow(date) IN (3, 4, 5) THEN 1.2 ELSE 1.0 END AS f
  FROM hashed
)
SELECT product_id, city_name, date,
  CASE WHEN sparse AND units_sold = 0 AND zr <= 5
       THEN greatest(0.0, round_even(m * f::DOUBLE * (0.7 + 0.6 * v), 0)) ELSE units_sold END AS units_sold,
  coalesce(sparse AND units_sold = 0 AND zr <= 5, false) AS imputed
FROM ranked
"""

_FEATURE_BOUNDS = """,
fb AS (
  SELECT min(avg_3) AS lo3, max(avg_3) - min(avg_3) AS r3, min(avg_7) AS lo7, max(avg_7) - min(avg_7) AS r7,
    min(avg_14) AS lo14, max(avg_14) - min(avg_14) AS r14,
    min(stock_quantity) AS los, max(stock_quantity) - min(stock_quantity) AS rs,
    min(days_of_stock) AS lod, max(days_of_stock) - min(days_of_stock) AS rd,
    min(label) AS lol, max(label) - min(label) AS rl
  FROM src
),
scaled AS (
  SELECT s.product_id, s.city_name, s.date,
    (s.avg_3 - lo3) / CASE WHEN r3 = 0 THEN 1.0 ELSE r3 END AS avg_3,
    (s.avg_7 - lo7) / CASE WHEN r7 = 0 THEN 1.0 ELSE r7 END AS avg_7,
    (s.avg_14 - lo14) / CASE WHEN r14 = 0 THEN 1.0 ELSE r14 END AS avg_14,
    (s.stock_quantity - los) / CASE WHEN rs = 0 THEN 1.0 ELSE rs END AS stock_quantity,
    (s.days_of_stock - lod) / CASE WHEN rd = 0 THEN 1.0 ELSE rd END AS days_of_stock,
    (s.label - lol) / CASE WHEN rl = 0 THEN 1.0 ELSE rl END AS label
  FROM src s CROSS JOIN fb
)
"""

MINMAX_SCALED_SQL = _PREFIX + """,
src AS (
  SELECT * EXCLUDE (prev) FROM (
    SELECT product_id, city_name, date,
      lag(avg_3) OVER w AS avg_3, lag(avg_7) OVER w AS avg_7, lag(avg_14) OVER w AS avg_14,
      lag(stock_quantity) OVER w AS stock_quantity, lag(days_of_stock) OVER w AS days_of_stock,
      units_sold AS label, lag(date) OVER w AS prev
    FROM panel WINDOW w AS (PARTITION BY product_id, city_name ORDER BY date))
  WHERE prev IS NOT NULL
)""" + _FEATURE_BOUNDS + "SELECT * FROM scaled"

SEQUENCE_WINDOWS_SQL = _PREFIX + """,
src AS (SELECT product_id, city_name, date, avg_3, avg_7, avg_14, stock_quantity, days_of_stock,
               units_sold AS label FROM panel)""" + _FEATURE_BOUNDS + """
SELECT product_id, city_name, date, steps, label FROM (
  SELECT product_id, city_name, date, label,
    list([avg_3, avg_7, avg_14, stock_quantity, days_of_stock]) OVER (
      PARTITION BY product_id, city_name ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS steps
  FROM scaled)
WHERE len(steps) = 14
"""

PORTFOLIO_FORECAST_SQL = _PREFIX + """,
top10 AS (
  SELECT product_id FROM (
    SELECT product_id, row_number() OVER (ORDER BY sum(units_sold) DESC, product_id) AS r
    FROM snapshot GROUP BY product_id) WHERE r <= 10
),
leads AS (
  SELECT product_id, arg_min(city_name, (-total, city_name)) AS city_name
  FROM (SELECT product_id, city_name, sum(units_sold) AS total FROM daily GROUP BY 1, 2)
  GROUP BY product_id
),
picked AS (SELECT l.product_id, l.city_name FROM leads l JOIN top10 USING (product_id)),
history AS (SELECT f.product_id, f.city_name, f.date, f.units_sold FROM filled f
            JOIN picked USING (product_id, city_name))""" + _SEASONAL + """,
totals AS (SELECT product_id, city_name, sum(yhat) AS forecast FROM shaped GROUP BY 1, 2)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY forecast DESC, product_id) AS INTEGER) AS rank,
    product_id, city_name, forecast, forecast / 7.0 AS daily_avg, sum(forecast) OVER () AS all_total
  FROM totals) WHERE rank <= 5
"""

MANUAL_ORDERS_SQL = _PREFIX + _CATALOG + """,
q AS (
  SELECT * FROM (
    SELECT product_id, sum(CAST(trunc(round(avg_7 * 7, 6)) AS BIGINT)) AS qty
    FROM snapshot WHERE stock_quantity < 0.2 * avg_3 GROUP BY product_id) WHERE qty > 0
),
p AS (
  SELECT q.product_id, q.qty, CAST(coalesce(c.mrp, 100.00) AS DECIMAL(18, 2)) AS rate
  FROM q LEFT JOIN catalog c ON c.product_id = q.product_id
),
a AS (SELECT *, CAST(qty * rate AS DECIMAL(18, 2)) AS amount FROM p),
u AS (SELECT *, CAST(amount + CAST(round(amount * 0.18, 2) AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) AS total FROM a),
v AS (SELECT *, CAST(round(total * 0.01, 2) AS DECIMAL(18, 2)) AS discount FROM u)
SELECT 'PO-20260201-' || product_id AS po_number, product_id, qty, rate, total AS total_amount, discount,
  CAST(total - discount AS DECIMAL(18, 2)) AS grand_total FROM v
"""

PURCHASE_ORDERS_SQL = _PREFIX + _CATALOG + """,
q AS (
  SELECT * FROM (
    SELECT product_id, CAST(trunc(round(sum(avg_7) * 7, 6)) AS BIGINT) AS qty
    FROM snapshot WHERE stock_quantity < 0.2 * avg_3 GROUP BY product_id) WHERE qty > 0
),
p AS (
  SELECT q.product_id, q.qty, CAST(coalesce(c.mrp, 100.00) AS DECIMAL(18, 2)) AS rate,
    c.product_name, c.hsn_code, c.supplier_id
  FROM q LEFT JOIN catalog c ON c.product_id = q.product_id
),
a AS (SELECT *, CAST(qty * rate AS DECIMAL(18, 2)) AS amount FROM p),
u AS (SELECT *, CAST(amount + CAST(round(amount * 0.18, 2) AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) AS total FROM a),
v AS (SELECT *, CAST(round(total * 0.01, 2) AS DECIMAL(18, 2)) AS discount FROM u)
SELECT 'PO-20260201-' || v.product_id AS po_number, v.product_id, '01-02-2026' AS po_date,
  DATE '2026-02-08' AS expiry_date, 'HIGH' AS priority,
  CASE WHEN s.supplier_id IS NOT NULL THEN {'supplier_id': s.supplier_id, 'supplier_name': s.supplier_name,
    'address': s.address, 'tax_code': s.tax_code, 'contact_email': s.contact_email} END AS supplier,
  [{'product_code': v.product_id, 'product_name': coalesce(v.product_name, 'Product ' || v.product_id),
    'hsn_code': coalesce(v.hsn_code, '34019011'), 'quantity': v.qty, 'units': 'units', 'rate': v.rate,
    'tax': 18, 'amount': v.total}] AS items,
  v.total AS total_amount, v.discount, CAST(v.total - v.discount AS DECIMAL(18, 2)) AS grand_total
FROM v LEFT JOIN supplier_terms s ON s.supplier_id = v.supplier_id
"""
