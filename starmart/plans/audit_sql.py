"""What the audits return, stated in DuckDB SQL over the extracts."""

from __future__ import annotations

from starmart.plans.reference_sql import _pct, _with

PRODUCT_PAIR_AFFINITY_SQL = _with("""
b AS (SELECT DISTINCT order_id, product_key FROM fact),
n AS (SELECT product_key, count(*) AS orders FROM b GROUP BY ALL),
p AS (SELECT x.product_key AS product_key_a, y.product_key AS product_key_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key GROUP BY ALL HAVING count(*) >= 20)
SELECT product_key_a, product_key_b, pair_orders, na.orders AS orders_a, nb.orders AS orders_b,
       pair_orders / na.orders AS confidence_a_b, pair_orders / nb.orders AS confidence_b_a,
       pair_orders * (SELECT count(DISTINCT order_id) FROM b) / (na.orders * nb.orders) AS lift
FROM p JOIN n na ON na.product_key = product_key_a JOIN n nb ON nb.product_key = product_key_b
""")

SUSPECTED_DUPLICATE_ORDERS_SQL = _with("""
o AS (SELECT order_id, customer_key, CAST(any_value(_order_day) AS DATE) AS order_date, count(*) AS line_count,
             CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_total,
             list_sort(list((product_key, quantity, unit_price, discount))) AS lines
      FROM fact GROUP BY order_id, customer_key)
SELECT a.order_id, a.customer_key, a.order_date,
       arg_max(e.order_id, (e.order_date, e.order_id)) AS earlier_order_id,
       CAST(date_diff('day', max(e.order_date), a.order_date) AS INTEGER) AS days_apart, a.line_count, a.net_total
FROM o a JOIN o e ON a.customer_key = e.customer_key AND a.lines = e.lines
  AND (e.order_date, e.order_id) < (a.order_date, a.order_id) AND date_diff('day', e.order_date, a.order_date) <= 3
GROUP BY a.order_id, a.customer_key, a.order_date, a.line_count, a.net_total
""")

STOCK_RECONCILIATION_SQL = _with("""
c AS (SELECT DISTINCT product_id, counted_at, units_in_stock FROM stock_counts WHERE units_in_stock IS NOT NULL),
s AS (SELECT *, lag(counted_at) OVER w AS previous_counted_at, lag(units_in_stock) OVER w AS stock_before
      FROM c WINDOW w AS (PARTITION BY product_id ORDER BY counted_at)),
l AS (SELECT DISTINCT line_id, order_id, product_id, quantity FROM order_details),
h AS (SELECT id, arg_max((shipped_date,), entered_at)[1] AS shipped FROM order_headers GROUP BY id),
u AS (SELECT product_id, shipped, quantity FROM l JOIN h ON id = order_id WHERE shipped IS NOT NULL)
SELECT s.product_id, counted_at, previous_counted_at, stock_before, units_in_stock AS stock_after,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_shipped,
       CAST(units_in_stock - stock_before + coalesce(sum(quantity), 0) AS BIGINT) AS net_received
FROM s LEFT JOIN u ON u.product_id = s.product_id AND shipped > previous_counted_at AND shipped <= counted_at
WHERE previous_counted_at IS NOT NULL GROUP BY s.product_id, counted_at, previous_counted_at, stock_before, units_in_stock
""")

SALES_COMPLETENESS_SQL = _with(f"""
e AS (SELECT id, date_trunc('month', min(entered_at)) AS entered FROM order_headers GROUP BY id),
o AS (SELECT order_id, CAST(date_trunc('month', any_value(_order_day)) AS DATE) AS order_month, sum(net_amount) AS net
      FROM fact GROUP BY order_id),
g AS (SELECT order_month, CAST(date_diff('month', order_month, entered) AS INTEGER) AS months_late, count(*) AS orders,
             CAST(sum(net) AS DECIMAL(22,2)) AS net_sales
      FROM o JOIN e ON id = order_id GROUP BY ALL),
k AS (SELECT *, CAST(sum(net_sales) OVER (PARTITION BY order_month ORDER BY months_late) AS DECIMAL(22,2)) AS known_net_sales,
             sum(net_sales) OVER (PARTITION BY order_month) AS total FROM g)
SELECT order_month, months_late, orders, net_sales, known_net_sales, {_pct('known_net_sales', 'total')} AS known_pct FROM k
""")
