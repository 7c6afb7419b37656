"""What stock and purchasing decisions and standard labels are, stated in DuckDB SQL over the extracts."""

from __future__ import annotations

from starmart.plans.reference_sql import _with

SUPPLIER_OUTAGE_RISK_SQL = _with("""
i AS (SELECT id, trim(unnest(string_split(replace(supplier_ids, ';', ','), ','))) AS item FROM products),
o AS (SELECT DISTINCT p.product_key, s.supplier_key
      FROM i JOIN dim_product p ON p.product_id = i.id AND p.discontinued = 0
      JOIN dim_supplier s ON s.supplier_id = CASE WHEN regexp_full_match(item, '[0-9]+') THEN TRY_CAST(item AS HUGEINT) END),
n AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS offers FROM o),
f AS (SELECT product_key, sum(net_amount) AS net FROM fact GROUP BY ALL)
SELECT s.supplier_id, s.company_name AS supplier, count(*) AS products, count(*) FILTER (offers = 1) AS sole_products,
       CAST(coalesce(sum(net) FILTER (offers = 1), 0) AS DECIMAL(22,2)) AS sole_net_sales
FROM n JOIN dim_supplier s ON s.supplier_key = n.supplier_key LEFT JOIN f ON f.product_key = n.product_key
GROUP BY s.supplier_id, s.company_name
""")

_STOCK = """
k AS (SELECT product_id, arg_max((units_in_stock,), counted_at)[1] AS stock,
             arg_max((units_on_order,), counted_at)[1] AS ordered FROM stock_counts GROUP BY product_id)"""

PURCHASE_PROPOSAL_SQL = _with(_STOCK + """,
r AS (SELECT product_key, sum(quantity) AS units FROM fact
      WHERE _order_day > (SELECT max(full_date) FROM dim_date) - INTERVAL 90 DAY GROUP BY ALL),
q AS (SELECT p.*, k.stock, CAST(coalesce(r.units, 0) AS BIGINT) AS recent_units,
             CAST(coalesce(reorder_level, 0) + ceil(CAST(coalesce(r.units, 0) AS BIGINT) / 3) - stock - coalesce(ordered, 0)
                  AS BIGINT) AS order_units
      FROM dim_product p JOIN k ON k.product_id = p.product_id LEFT JOIN r ON r.product_key = p.product_key
      WHERE discontinued = 0 AND stock IS NOT NULL)
SELECT product_id, product_name, supplier_id, company_name AS supplier, stock AS units_in_stock, recent_units, order_units
FROM q JOIN dim_supplier s ON s.supplier_key = q.supplier_key WHERE order_units > 0
""")

ALLOCATE_STOCK_SQL = _with(_STOCK + """,
w AS (SELECT o.id AS order_id, o.order_date, quantity, greatest(coalesce(k.stock, 0), 0) AS stock,
             sum(quantity) OVER (PARTITION BY l.product_id ORDER BY o.order_date, o.id, l.line_id) - quantity AS taken
      FROM src_lines l JOIN cur_orders o ON o.id = l.order_id LEFT JOIN k ON k.product_id = l.product_id
      WHERE quantity > 0 AND o.shipped_date IS NULL AND o.order_date IS NOT NULL),
a AS (SELECT *, greatest(0, least(quantity, stock - taken)) AS got FROM w)
SELECT order_id, order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units_ordered,
       CAST(sum(got) AS BIGINT) AS units_allocated, count(*) FILTER (got = quantity) AS lines_covered,
       bool_and(got = quantity) AS can_ship
FROM a GROUP BY order_id, order_date
""")

STANDARD_LABELS_SQL = _with(r"""
l AS (SELECT 'category' AS kind, category_name AS label FROM dim_product
      UNION ALL SELECT 'country', country FROM dim_supplier UNION ALL SELECT 'country', country FROM dim_customer),
c AS (SELECT kind, label, count(*) AS row_count,
             trim(regexp_replace(strip_accents(replace(lower(label), '&amp;', '&')), '[\s\x{A0}]+', ' ', 'g')) AS plain
      FROM l WHERE label IS NOT NULL GROUP BY kind, label)
SELECT kind, label, first_value(label) OVER (PARTITION BY kind, plain ORDER BY row_count DESC, label) AS standard_label, row_count
FROM c
""")
