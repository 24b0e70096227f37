"""Expected-result SQL for the feed jobs, written for DuckDB over the event_feed dataset.

Each constant states the final result of one streaming job after the whole
feed has been taken in, in plain SQL. Tests run both and compare.
"""

from __future__ import annotations

from tillroll.plans.expected_sql import CTE_FACT, PARSED_TIME

_TEXT = "CASE WHEN json_type(j, '$.{f}') = 'NULL' THEN NULL ELSE j->>'{f}' END"

CTE_DECODED = """raw AS (
  SELECT arrival_seq, arrived_at, file_name, value,
         CASE WHEN json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS j
  FROM event_feed),
decoded AS (
  SELECT arrival_seq, timezone('UTC', arrived_at) AS arrived_at, file_name,
    {tid} AS transaction_id, {cid} AS customer_id, {pid} AS product_id, {sid} AS store_id,
    CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(j->>'price' AS DOUBLE) END AS price,
    {ts} AS timestamp
  FROM raw)""".format(
    tid=_TEXT.format(f="transaction_id"),
    cid=_TEXT.format(f="customer_id"),
    pid=_TEXT.format(f="product_id"),
    sid=_TEXT.format(f="store_id"),
    ts=_TEXT.format(f="timestamp"),
)

CTE_TIMED = CTE_DECODED + f""",
timed AS (SELECT *, {PARSED_TIME} AS event_time FROM decoded)"""

CTE_KEPT = CTE_TIMED + """,
kept AS (
  SELECT transaction_id, customer_id, product_id, store_id, quantity, price, timestamp,
         event_time AS event_timestamp, quantity * price AS revenue
  FROM timed
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND store_id IS NOT NULL AND quantity > 0 AND price >= 0 AND isfinite(price)
    AND event_time IS NOT NULL)"""

CTE_WINDOWS = CTE_TIMED + """,
windows AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
         time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
         product_id, CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3)"""


def _q(ctes: str, body: str) -> str:
    return "WITH " + ctes + "\n" + body


STREAM_JSON_DECODE_SQL = _q(CTE_DECODED, """SELECT arrival_seq, transaction_id, customer_id,
  product_id, store_id, quantity, price, timestamp FROM decoded""")

STREAM_WINDOW_UNITS_SQL = _q(CTE_WINDOWS, "SELECT * FROM windows")

DEMAND_SPIKE_STREAM_SQL = _q(CTE_WINDOWS, "SELECT * FROM windows WHERE units_sold >= 5")

STREAM_CLOSED_WINDOWS_SQL = _q(CTE_WINDOWS, """SELECT * FROM windows
WHERE window_end <= (SELECT max(event_time) FROM timed) - INTERVAL 1 MINUTE""")

STREAM_INGEST_SQL = _q(CTE_KEPT, "SELECT * FROM kept")

STREAM_HOURLY_SALES_DROP_SQL = _q(CTE_KEPT, """SELECT hour_start, hour_end, revenue FROM (
  SELECT date_trunc('hour', event_timestamp) AS hour_start,
         date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS hour_end,
         sum(revenue) AS revenue
  FROM kept GROUP BY 1, 2)
WHERE hour_end <= (SELECT max(event_timestamp) FROM kept) - INTERVAL 1 MINUTE
  AND revenue < 10000""")

STREAM_EVENT_DEDUP_SQL = _q(CTE_DECODED, """SELECT
  arg_min(arrival_seq, (arrived_at, arrival_seq)) AS arrival_seq, transaction_id,
  arg_min(customer_id, (arrived_at, arrival_seq)) AS customer_id,
  arg_min(product_id, (arrived_at, arrival_seq)) AS product_id,
  arg_min(store_id, (arrived_at, arrival_seq)) AS store_id,
  arg_min(quantity, (arrived_at, arrival_seq)) AS quantity,
  arg_min(price, (arrived_at, arrival_seq)) AS price,
  arg_min(timestamp, (arrived_at, arrival_seq)) AS timestamp
FROM decoded WHERE transaction_id IS NOT NULL GROUP BY transaction_id""")

MALFORMED_EVENTS_SQL = """SELECT arrival_seq, timezone('UTC', arrived_at) AS arrived_at, file_name, value
FROM event_feed
WHERE NOT coalesce(json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false)"""

STREAM_TOP_PRODUCTS_PER_HOUR_SQL = _q(CTE_KEPT, """SELECT hour_start, rank, product_id, units_sold FROM (
  SELECT hour_start, product_id, units_sold,
    CAST(row_number() OVER (PARTITION BY hour_start ORDER BY units_sold DESC,
      product_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT date_trunc('hour', event_timestamp) AS hour_start, product_id,
          CAST(sum(quantity) AS BIGINT) AS units_sold FROM kept GROUP BY 1, 2))
WHERE rank <= 3""")

GOLD_SALES_WITH_LIVE_SQL = _q(CTE_FACT + ",\n" + CTE_TIMED, """, arrivals AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, arrival_seq) AS place
  FROM timed
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND store_id IS NOT NULL AND quantity > 0 AND price >= 0 AND isfinite(price)
    AND event_time IS NOT NULL)
SELECT *, 'export' AS source FROM fact
UNION ALL
SELECT a.transaction_id, a.customer_id, a.product_id, a.store_id, a.quantity, a.price,
  a.quantity * a.price, a.event_time, CAST(a.event_time AS DATE), 'live'
FROM arrivals a JOIN cust USING (customer_id) JOIN prod USING (product_id)
WHERE a.place = 1 AND a.transaction_id NOT IN (SELECT transaction_id FROM clean)""")
