"""Expected-result SQL for the batch jobs, written for DuckDB over the raw datasets.

Each constant states in plain SQL what one job returns, with the datasets
registered as views under their own names (retail_sales, customer_records,
product_catalog, sales_csv_lines). Tests run both and compare. The SQL is built
from shared common table expressions so that every query stands alone.
"""

from __future__ import annotations

# Sales time text to a naive UTC timestamp: the accepted forms are a date,
# optionally followed by a space or 'T', a clock time, a fraction and a zone.
_TS_OK = (
    r"regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?$')"
)
_TS_ZONED = (
    "CASE WHEN length(timestamp) = 10 THEN timestamp || ' 00:00:00+00:00' "
    r"WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp "
    "ELSE timestamp || '+00:00' END"
)
PARSED_TIME = (
    f"CASE WHEN {_TS_OK} THEN timezone('UTC', TRY_CAST({_TS_ZONED} AS TIMESTAMPTZ)) END"
)

# Exact line amount for cent rounding: price at six decimals times quantity.
EXACT_AMOUNT = "(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(24,6)))"

_VALID = (
    "transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL "
    "AND store_id IS NOT NULL AND quantity > 0 AND price >= 0 AND isfinite(price) "
    "AND event_timestamp IS NOT NULL"
)

CTE_PARSED = f"""parsed AS (
  SELECT transaction_id, customer_id, product_id, store_id, quantity, price, timestamp,
         {PARSED_TIME} AS event_timestamp,
         quantity * price AS revenue
  FROM retail_sales)"""

CTE_CLEAN = CTE_PARSED + f""",
clean AS (SELECT * FROM parsed WHERE {_VALID})"""

CTE_DIMS = """cust AS (SELECT DISTINCT customer_id, name, city, segment FROM customer_records
          WHERE customer_id IS NOT NULL),
prod AS (SELECT DISTINCT product_id, category, brand FROM product_catalog
          WHERE product_id IS NOT NULL)"""

CTE_ENRICHED = CTE_CLEAN + ",\n" + CTE_DIMS + """,
enriched AS (
  SELECT s.transaction_id, s.customer_id, s.product_id, s.store_id, c.name, c.city, c.segment,
         p.category, p.brand, s.quantity, s.price, s.revenue, s.event_timestamp
  FROM clean s JOIN cust c ON s.customer_id = c.customer_id
               JOIN prod p ON s.product_id = p.product_id)"""

CTE_FACT = CTE_ENRICHED + """,
fact AS (
  SELECT transaction_id, customer_id, product_id, store_id, quantity, price, revenue,
         event_timestamp, CAST(event_timestamp AS DATE) AS event_date
  FROM enriched)"""

CTE_CALENDAR = CTE_FACT + """,
bounds AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM fact),
calendar AS (
  SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(quarter(d) AS INTEGER) AS quarter, strftime(d, '%Y-%m') AS year_month
  FROM bounds, generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31),
                               INTERVAL 1 DAY) AS g(d)
  WHERE lo IS NOT NULL)"""


def _q(ctes: str, body: str) -> str:
    """A query over the given CTEs; a body starting with ',' adds more CTEs first."""
    return "WITH " + ctes + ("" if body.startswith(",") else "\n") + body


CLEAN_SALES_SQL = _q(CTE_CLEAN, "SELECT * FROM clean")

EVENT_TIMESTAMP_SQL = _q(
    CTE_PARSED,
    "SELECT transaction_id, customer_id, product_id, store_id, quantity, price, timestamp, "
    "event_timestamp FROM parsed",
)

LINE_REVENUE_SQL = (
    "SELECT transaction_id, customer_id, product_id, store_id, quantity, price, timestamp, "
    "quantity * price AS revenue FROM retail_sales"
)

REJECTED_SALES_SQL = _q(CTE_PARSED, """SELECT transaction_id, customer_id, product_id, store_id,
  quantity, price, timestamp,
  CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL
            OR store_id IS NULL THEN 'missing_id'
       WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
       WHEN price IS NULL OR price < 0 OR NOT isfinite(price) THEN 'bad_price'
       ELSE 'bad_timestamp' END AS reason
FROM parsed
WHERE NOT coalesce(transaction_id IS NOT NULL AND customer_id IS NOT NULL
      AND product_id IS NOT NULL AND store_id IS NOT NULL AND quantity > 0 AND price >= 0
      AND isfinite(price) AND event_timestamp IS NOT NULL, false)""")

JOIN_CUSTOMER_SQL = _q(CTE_CLEAN + ",\n" + CTE_DIMS, """SELECT s.transaction_id, s.customer_id,
  s.product_id, s.store_id, s.quantity, s.price, s.timestamp, s.event_timestamp, s.revenue,
  c.name, c.city, c.segment
FROM clean s JOIN cust c ON s.customer_id = c.customer_id""")

JOIN_PRODUCT_SQL = _q(CTE_CLEAN + ",\n" + CTE_DIMS, """SELECT s.transaction_id, s.customer_id,
  s.product_id, s.store_id, s.quantity, s.price, s.timestamp, s.event_timestamp, s.revenue,
  p.category, p.brand
FROM clean s JOIN prod p ON s.product_id = p.product_id""")

ENRICHED_SALES_SQL = _q(CTE_ENRICHED, "SELECT * FROM enriched")

ORPHAN_SALES_SQL = _q(CTE_CLEAN, """SELECT s.*,
  CASE WHEN c.k IS NULL AND p.k IS NULL THEN 'both'
       WHEN c.k IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM clean s
LEFT JOIN (SELECT DISTINCT customer_id AS k FROM customer_records) c ON s.customer_id = c.k
LEFT JOIN (SELECT DISTINCT product_id AS k FROM product_catalog) p ON s.product_id = p.k
WHERE c.k IS NULL OR p.k IS NULL""")

FACT_SALES_SQL = _q(CTE_FACT, "SELECT * FROM fact")

DIM_CUSTOMER_SQL = (
    "SELECT DISTINCT customer_id, name, city, segment FROM customer_records "
    "WHERE customer_id IS NOT NULL"
)

DIM_PRODUCT_SQL = (
    "SELECT DISTINCT product_id, category, brand FROM product_catalog WHERE product_id IS NOT NULL"
)

DIM_DATE_SQL = _q(CTE_CALENDAR, "SELECT * FROM calendar")

JOIN_DATE_SQL = _q(CTE_CALENDAR, """SELECT f.*, c.year, c.month, c.month_name, c.quarter,
  c.year_month FROM fact f JOIN calendar c ON f.event_date = c.date""")

STAR_SLICE_SQL = _q(CTE_FACT, """SELECT * FROM fact f
WHERE year(f.event_date) = 2024
  AND f.customer_id IN (SELECT customer_id FROM customer_records WHERE segment = 'Loyalty')
  AND f.product_id IN (SELECT product_id FROM product_catalog WHERE category = 'Audio')""")

REPEATED_DIMENSION_ROWS_SQL = """SELECT 'customer' AS dimension, customer_id AS key,
  count(*) AS row_count, count(DISTINCT (customer_id, name, city, segment)) AS distinct_rows
FROM customer_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_id, count(*), count(DISTINCT (product_id, category, brand))
FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1"""

REVENUE_BY_CITY_SQL = _q(
    CTE_ENRICHED, "SELECT city, sum(revenue) AS total_revenue FROM enriched GROUP BY city"
)

CITY_RANKING_SQL = _q(CTE_ENRICHED, f"""SELECT CAST(row_number() OVER (
    ORDER BY round(sum({EXACT_AMOUNT}), 2) DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
  city, sum(revenue) AS total_revenue
FROM enriched GROUP BY city ORDER BY rank""")

PRODUCT_SALES_SQL = _q(CTE_ENRICHED, f"""SELECT product_id, category, brand,
  CAST(round(sum({EXACT_AMOUNT}), 2) AS DOUBLE) AS total_revenue
FROM enriched GROUP BY product_id, category, brand""")

TOP_PRODUCTS_SQL = _q(CTE_ENRICHED, f"""SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC,
    product_id ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST) AS INTEGER) AS rank,
  product_id, category, brand, total_revenue
FROM (SELECT product_id, category, brand,
        CAST(round(sum({EXACT_AMOUNT}), 2) AS DOUBLE) AS total_revenue
      FROM enriched GROUP BY product_id, category, brand)
ORDER BY rank LIMIT 5""")

MONTHLY_TREND_SQL = _q(CTE_ENRICHED, """SELECT strftime(event_timestamp, '%Y-%m') AS sales_month,
  sum(revenue) AS monthly_revenue FROM enriched GROUP BY 1 ORDER BY 1""")

HIGH_VALUE_SALES_SQL = _q(CTE_ENRICHED, "SELECT * FROM enriched WHERE revenue >= 50000")

TRANSACTION_TOTALS_SQL = _q(CTE_ENRICHED, """SELECT transaction_id, count(*) AS line_count,
  CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue
FROM enriched GROUP BY transaction_id""")

CUSTOMER_SPEND_SUMMARY_SQL = _q(CTE_ENRICHED, """SELECT customer_id,
  count(DISTINCT transaction_id) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
  sum(revenue) AS total_sales, min(event_timestamp) AS first_purchase,
  max(event_timestamp) AS last_purchase
FROM enriched GROUP BY customer_id""")

STORE_MONTHLY_SALES_SQL = _q(CTE_ENRICHED, """SELECT store_id,
  strftime(event_timestamp, '%Y-%m') AS year_month, sum(revenue) AS total_sales,
  count(DISTINCT transaction_id) AS transactions
FROM enriched GROUP BY 1, 2""")

SEGMENT_MONTHLY_SALES_SQL = _q(CTE_ENRICHED, """SELECT segment,
  strftime(event_timestamp, '%Y-%m') AS year_month, sum(revenue) AS total_sales
FROM enriched GROUP BY 1, 2""")

QUARTERLY_SALES_SQL = _q(CTE_CALENDAR, """SELECT c.year, c.quarter, sum(f.revenue) AS total_sales,
  count(DISTINCT f.transaction_id) AS transactions
FROM fact f JOIN calendar c ON f.event_date = c.date GROUP BY 1, 2""")

DAILY_SALES_SQL = _q(CTE_FACT, """, days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(event_date) lo, max(event_date) hi FROM fact),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d) WHERE lo IS NOT NULL)
SELECT d.date, coalesce(sum(f.revenue), 0.0) AS total_sales,
  count(DISTINCT f.transaction_id) AS transactions
FROM days d LEFT JOIN fact f ON f.event_date = d.date GROUP BY d.date ORDER BY d.date""")

TOP_PRODUCTS_BY_CITY_SQL = _q(CTE_ENRICHED, f""", per AS (
  SELECT city, product_id, round(sum({EXACT_AMOUNT}), 2) AS cents FROM enriched GROUP BY 1, 2)
SELECT city, rank, product_id, CAST(cents AS DOUBLE) AS total_revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY cents DESC,
    product_id ASC NULLS LAST) AS INTEGER) AS rank FROM per)
WHERE rank <= 3""")

BRAND_SHARE_IN_CATEGORY_SQL = _q(CTE_ENRICHED, """SELECT category, brand, total_sales,
  total_sales / nullif(sum(total_sales) OVER (PARTITION BY category), 0) AS share
FROM (SELECT category, brand, sum(revenue) AS total_sales FROM enriched GROUP BY 1, 2)""")

HIGH_VALUE_SHARE_BY_SEGMENT_SQL = _q(CTE_ENRICHED, """SELECT segment, total_sales,
  high_value_sales, high_value_lines, high_value_sales / nullif(total_sales, 0) AS share
FROM (SELECT segment, sum(revenue) AS total_sales,
        coalesce(sum(revenue) FILTER (WHERE revenue >= 50000), 0.0) AS high_value_sales,
        count(*) FILTER (WHERE revenue >= 50000) AS high_value_lines
      FROM enriched GROUP BY segment)""")

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = _q(CTE_CLEAN, """, items AS (
  SELECT DISTINCT transaction_id, product_id FROM clean)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2""")

TOTAL_SALES_SQL = _q(CTE_ENRICHED, "SELECT sum(price * quantity) AS total_sales FROM enriched")

AVERAGE_ORDER_VALUE_SQL = _q(CTE_ENRICHED, """SELECT sum(revenue) AS total_sales,
  count(DISTINCT transaction_id) AS transactions,
  sum(revenue) / nullif(count(DISTINCT transaction_id), 0) AS average_order_value
FROM enriched""")

_CUBE_FIELDS = ["city", "segment", "category", "brand", "year_month"]
SALES_MEASURES_CUBE_SQL = _q(CTE_ENRICHED, f"""SELECT
  concat_ws(',', {", ".join(f"CASE WHEN grouping({f}) = 0 THEN '{f}' END" for f in _CUBE_FIELDS)}) AS grouped_by,
  {", ".join(_CUBE_FIELDS)}, sum(revenue) AS total_sales, count(DISTINCT transaction_id) AS transactions,
  sum(revenue) / count(DISTINCT transaction_id) AS average_order_value
FROM (SELECT *, strftime(event_timestamp, '%Y-%m') AS year_month FROM enriched)
GROUP BY CUBE ({", ".join(_CUBE_FIELDS)}) HAVING count(*) > 0""")

AVERAGE_ORDER_VALUE_BY_CITY_SQL = _q(CTE_ENRICHED, """SELECT city, sum(revenue) AS total_sales,
  count(DISTINCT transaction_id) AS transactions,
  sum(revenue) / nullif(count(DISTINCT transaction_id), 0) AS average_order_value
FROM enriched GROUP BY city""")

_MONTHLY_WITH_PREVIOUS = """, monthly AS (
  SELECT {keys}date_trunc('month', event_timestamp) AS m, sum(revenue) AS total_sales
  FROM enriched GROUP BY ALL),
months AS (
  SELECT {keys}m FROM monthly UNION SELECT {keys}m + INTERVAL 1 MONTH FROM monthly)
SELECT {out_keys}strftime(k.m, '%Y-%m') AS year_month, cur.total_sales,
  prev.total_sales AS previous_month_sales{growth}
FROM months k
LEFT JOIN monthly cur ON cur.m = k.m{cur_on}
LEFT JOIN monthly prev ON prev.m + INTERVAL 1 MONTH = k.m{prev_on}"""

_GROWTH = (",\n  (coalesce(cur.total_sales, 0) - prev.total_sales) / "
           "nullif(prev.total_sales, 0) AS sales_growth")


def _monthly(growth: bool, by_category: bool) -> str:
    keys = "category, " if by_category else ""
    body = _MONTHLY_WITH_PREVIOUS.format(
        keys=keys,
        out_keys="k.category, " if by_category else "",
        growth=_GROWTH if growth else "",
        cur_on=" AND cur.category IS NOT DISTINCT FROM k.category" if by_category else "",
        prev_on=" AND prev.category IS NOT DISTINCT FROM k.category" if by_category else "",
    )
    return _q(CTE_ENRICHED, body)


PREVIOUS_MONTH_SALES_SQL = _monthly(growth=False, by_category=False)
SALES_GROWTH_SQL = _monthly(growth=True, by_category=False)
CATEGORY_SALES_GROWTH_SQL = _monthly(growth=True, by_category=True)

_TOP_CATEGORY = f""", per AS (
  SELECT {{keys}}category, sum(revenue) AS total, round(sum({EXACT_AMOUNT}), 2) AS cents
  FROM enriched WHERE category IS NOT NULL GROUP BY ALL),
best AS (SELECT {{keys}}max(cents) AS cents FROM per GROUP BY ALL)
SELECT {{out_keys}}string_agg(p.category, ', ' ORDER BY p.category) AS top_category,
  arg_min(p.total, p.category) AS category_sales
FROM {{from_clause}} GROUP BY ALL"""


def _top_category(by_city: bool) -> str:
    if by_city:
        body = _TOP_CATEGORY.format(
            keys="city, ", out_keys="p.city, ",
            from_clause="per p JOIN best b ON p.city IS NOT DISTINCT FROM b.city AND p.cents = b.cents",
        )
    else:
        body = _TOP_CATEGORY.format(
            keys="", out_keys="",
            from_clause="best b LEFT JOIN per p ON p.cents = b.cents",
        )
    return _q(CTE_ENRICHED, body)


TOP_CATEGORY_SQL = _top_category(by_city=False)
TOP_CATEGORY_BY_CITY_SQL = _top_category(by_city=True)

MONTHLY_SALES_FORECAST_SQL = _q(CTE_ENRICHED, """, monthly AS (
  SELECT date_trunc('month', event_timestamp) AS m, sum(revenue) AS y FROM enriched GROUP BY 1),
pts AS (SELECT m, CAST(year(m) * 12 + month(m) - 1 AS DOUBLE) AS x, y FROM monthly),
fit AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b, max(x) AS last_x,
          max(m) AS last_m, count(*) AS n FROM pts)
SELECT strftime(last_m + k * INTERVAL 1 MONTH, '%Y-%m') AS year_month,
  a + b * (last_x + k) AS forecast_sales
FROM fit, range(1, 4) AS r(k) WHERE n >= 2""")

_HOURLY = """, hourly AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_start, sum(revenue) AS revenue
  FROM enriched GROUP BY 1)"""

HOURLY_SALES_DROP_SQL = _q(CTE_ENRICHED, (_HOURLY + """
SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, revenue FROM hourly
WHERE revenue < 10000 ORDER BY hour_start"""))

HOURLY_SALES_DROP_FILLED_SQL = _q(CTE_ENRICHED, (_HOURLY + """,
spine AS (SELECT h AS hour_start FROM (SELECT min(hour_start) lo, max(hour_start) hi FROM hourly),
          generate_series(lo, hi, INTERVAL 1 HOUR) AS g(h) WHERE lo IS NOT NULL)
SELECT s.hour_start, s.hour_start + INTERVAL 1 HOUR AS hour_end,
  coalesce(h.revenue, 0.0) AS revenue
FROM spine s LEFT JOIN hourly h USING (hour_start)
WHERE coalesce(h.revenue, 0.0) < 10000 ORDER BY 1"""))


# Raw CSV lines. Fields are split at commas, a quoted field running to its
# closing quote; quotes are then removed and empty fields become NULL.
_UNQUOTE = (
    "list_transform(regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda x: nullif(CASE WHEN regexp_matches(x, '^\"(?:[^\"]|\"\")*\"$') "
    "THEN replace(x[2:-2], '\"\"', '\"') ELSE x END, ''))"
)
_WHOLE = r"CASE WHEN regexp_matches(f[{i}], '^ *[+-]?\d+ *$') THEN TRY_CAST(trim(f[{i}]) AS {t}) END"
_DECIMAL = (
    r"CASE WHEN regexp_matches(f[{i}], '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') "
    r"THEN TRY_CAST(trim(f[{i}]) AS DOUBLE) END"
)

CTE_LINE_FIELDS = f"""fields AS (
  SELECT file_name, line_number, line, {_UNQUOTE} AS f FROM sales_csv_lines),
checked AS (
  SELECT *, {_WHOLE.format(i=5, t='BIGINT')} AS q, {_DECIMAL.format(i=6)} AS p FROM fields),
reasoned AS (
  SELECT *, CASE WHEN coalesce(f[1] = 'transaction_id', false) THEN 'header'
                 WHEN len(f) <> 7 THEN 'field_count'
                 WHEN f[3] IS NULL THEN 'missing_product'
                 WHEN NOT coalesce(q > 0, false) THEN 'bad_quantity'
                 WHEN NOT coalesce(p >= 0 AND isfinite(p), false) THEN 'bad_price' END AS reason
  FROM checked)"""

PARSE_SALES_LINES_SQL = "WITH " + CTE_LINE_FIELDS + """
SELECT file_name, line_number, f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_id,
  f[4] AS store_id, q AS quantity, p AS price, f[7] AS timestamp, q * p AS revenue
FROM reasoned WHERE reason IS NULL"""

REJECTED_LINES_SQL = "WITH " + CTE_LINE_FIELDS + """
SELECT file_name, line_number, line, reason FROM reasoned WHERE reason IS NOT NULL"""

REVENUE_BY_PRODUCT_SQL = "WITH " + CTE_LINE_FIELDS + """
SELECT f[3] AS product_id, sum(q * p) AS total_revenue
FROM reasoned WHERE reason IS NULL GROUP BY 1 ORDER BY 1"""

SILVER_SALES_SQL = "WITH " + CTE_LINE_FIELDS + f""",
typed AS (
  SELECT f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_id, f[4] AS store_id,
    {_WHOLE.format(i=5, t='INTEGER')} AS quantity, {_DECIMAL.format(i=6)} AS price,
    f[7] AS timestamp
  FROM fields WHERE NOT coalesce(f[1] = 'transaction_id', false)),
parsed AS (SELECT *, {PARSED_TIME} AS event_timestamp, quantity * price AS revenue FROM typed)
SELECT * FROM parsed WHERE {_VALID}"""


# Published and dashboard datasets.
PUBLISH_REPORTS_SQL = ENRICHED_SALES_SQL

DASHBOARD_CITY_SQL = _q(
    CTE_ENRICHED, "SELECT city, sum(revenue) AS total_sales FROM enriched GROUP BY city"
)

DASHBOARD_TREND_SQL = (
    "SELECT year_month, total_sales, sales_growth FROM (" + SALES_GROWTH_SQL + ") ORDER BY 1"
)

DASHBOARD_PRODUCTS_SQL = _q(CTE_ENRICHED, """SELECT brand, category, sum(revenue) AS total_sales
FROM enriched GROUP BY brand, category""")

DASHBOARD_SEGMENTS_SQL = _q(
    CTE_ENRICHED, "SELECT segment, sum(revenue) AS total_sales FROM enriched GROUP BY segment"
)

DASHBOARD_KPIS_SQL = (
    "SELECT a.total_sales, a.average_order_value, t.top_category FROM ("
    + AVERAGE_ORDER_VALUE_SQL + ") a, (" + TOP_CATEGORY_SQL + ") t"
)

DASHBOARD_REFRESH_SQL = DASHBOARD_KPIS_SQL

BRONZE_INGEST_SQL = "SELECT file_name, line_number, line FROM sales_csv_lines"

SILVER_TABLES_SQL = SILVER_SALES_SQL

GOLD_TABLES_SQL = "WITH silver AS (" + SILVER_SALES_SQL + "),\n" + CTE_DIMS + """
SELECT s.transaction_id, s.customer_id, s.product_id, s.store_id, s.quantity, s.price, s.revenue,
  s.event_timestamp, CAST(s.event_timestamp AS DATE) AS event_date
FROM silver s JOIN cust c ON s.customer_id = c.customer_id
              JOIN prod p ON s.product_id = p.product_id"""

REFRESH_LAYERS_SQL = GOLD_TABLES_SQL

MONTHLY_COHORT_RETENTION_SQL = _q(CTE_ENRICHED, """, active AS (
  SELECT DISTINCT customer_id, date_trunc('month', event_timestamp) AS m FROM enriched),
first AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM first GROUP BY 1)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, strftime(a.m, '%Y-%m') AS year_month,
  CAST(datediff('month', f.cohort, a.m) AS INTEGER) AS months_since,
  count(*) AS active_customers, s.cohort_customers,
  count(*) / s.cohort_customers AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.m, s.cohort_customers""")

PRODUCT_PRICE_HISTORY_SQL = _q(CTE_CLEAN, """SELECT product_id, price,
  min(event_timestamp) AS first_sold, max(event_timestamp) AS last_sold, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue
FROM clean WHERE customer_id IN (SELECT customer_id FROM customer_records)
  AND product_id IN (SELECT product_id FROM product_catalog) GROUP BY product_id, price""")

REFUND_LINES_BY_PRODUCT_SQL = """SELECT product_id, count(*) AS return_lines,
  CAST(sum(-CAST(quantity AS BIGINT)) AS BIGINT) AS returned_units,
  coalesce(sum(-quantity * price) FILTER (WHERE price >= 0 AND isfinite(price)), 0.0) AS refund_amount
FROM retail_sales WHERE quantity < 0 GROUP BY product_id"""

SALES_SQL_REPORT_SQL = "SELECT product_id, category, brand, total_revenue FROM (" + TOP_PRODUCTS_SQL + ")"

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

STANDARDIZE_DIMENSIONS_SQL = f"""WITH cells AS (
  SELECT 'city' AS column_name, city AS stored_value FROM customer_records
  UNION ALL SELECT 'segment', segment FROM customer_records
  UNION ALL SELECT 'category', category FROM product_catalog
  UNION ALL SELECT 'brand', brand FROM product_catalog),
spelled AS (
  SELECT *, regexp_replace(stored_value, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS spelling
  FROM cells WHERE stored_value IS NOT NULL),
ranked AS (
  SELECT column_name, lower(spelling) AS name, spelling, row_number() OVER (
    PARTITION BY column_name, lower(spelling) ORDER BY count(*) DESC, spelling) AS place
  FROM spelled GROUP BY column_name, spelling)
SELECT s.column_name, s.stored_value, r.spelling AS standard_value, count(*) AS row_count
FROM spelled s JOIN ranked r
  ON r.column_name = s.column_name AND r.name = lower(s.spelling) AND r.place = 1
GROUP BY ALL"""
