"""Reference SQL for DuckDB, stating what the star loads and reports return.

Each constant is one self-contained query over the raw extracts registered as
views under their table names. It rebuilds the star with plain SQL (window
``row_number`` keys, joins, a generated day series) and then computes one
result. Tests run these against the same files and compare with the Spark
jobs. Ratios are rounded half away from zero with integer arithmetic, because
DuckDB's decimal division returns a double.
"""

from __future__ import annotations


def _round_div(n: str, d: str) -> str:
    """round(n / d) half away from zero, for integer expressions n and d."""
    n, d = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def _pct(n: str, d: str) -> str:
    """n / d × 100 rounded to 2 places as a double; n and d have 2 decimals."""
    num = f"CAST(({n}) * 100 AS HUGEINT) * 10000"
    den = f"CAST(({d}) * 100 AS HUGEINT)"
    return f"(CAST({_round_div(num, den)} AS DOUBLE) / 100.0)"


def _money_div(n: str, d: str) -> str:
    """n / d rounded to cents as decimal(22,2); n has 2 decimals, d is an integer."""
    return (f"CAST(CAST({_round_div(f'CAST(({n}) * 100 AS HUGEINT)', d)} AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(22,2))")


def _avg1(n: str, d: str) -> str:
    """n / d rounded to 1 place, as a double; n and d are integers."""
    return f"(CAST({_round_div(f'({n}) * 10', d)} AS DOUBLE) / 10.0)"


LOAD_TS = "TIMESTAMP '2025-01-01 00:00:00'"

# The star built from the raw extracts, as common table expressions.
STAR_CTES = f"""
order_versions AS (
  SELECT DISTINCT id, customer_id, employee_id, shipper_id, order_date, required_date,
         shipped_date, shipping_fee, payment_type, status, entered_at
  FROM order_headers),
cur_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS versions,
           row_number() OVER (PARTITION BY id ORDER BY entered_at DESC) AS rn
    FROM order_versions) WHERE rn = 1),
sup_m AS (
  SELECT id AS supplier_id, company AS company_name,
         first_name || ' ' || last_name AS contact_name, job_title AS contact_title,
         country_region AS country, state_province AS region, city,
         business_phone AS phone, fax_number AS fax, web_page AS home_page
  FROM suppliers),
dim_supplier AS (
  SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_key, *,
         {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
  FROM sup_m
  WHERE company_name IS NOT NULL AND length(company_name) <= 100
    AND coalesce(length(contact_name), 0) <= 100 AND coalesce(length(contact_title), 0) <= 50
    AND coalesce(length(country), 0) <= 50 AND coalesce(length(region), 0) <= 50
    AND coalesce(length(city), 0) <= 50 AND coalesce(length(phone), 0) <= 30
    AND coalesce(length(fax), 0) <= 30 AND coalesce(length(home_page), 0) <= 255),
prod_m AS (
  SELECT p.id AS product_id, p.product_name, p.category AS category_name,
         p.quantity_per_unit, p.list_price AS unit_price, p.reorder_level, p.discontinued,
         s.supplier_key
  FROM products p
  LEFT JOIN dim_supplier s
    ON split_part(replace(p.supplier_ids, ';', ','), ',', 1) = CAST(s.supplier_id AS VARCHAR)),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name,
         CAST(NULL AS BIGINT) AS category_id, category_name,
         CAST(NULL AS VARCHAR) AS category_description, quantity_per_unit, unit_price,
         CAST(NULL AS INTEGER) AS units_in_stock, CAST(NULL AS INTEGER) AS units_on_order,
         reorder_level, discontinued, supplier_key,
         {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
  FROM prod_m
  WHERE supplier_key IS NOT NULL AND product_name IS NOT NULL AND length(product_name) <= 100
    AND coalesce(length(category_name), 0) <= 50
    AND coalesce(length(quantity_per_unit), 0) <= 50),
cust_m AS (
  SELECT DISTINCT id, CAST(id AS VARCHAR) AS customer_id, company AS company_name,
         first_name || ' ' || last_name AS contact_name, job_title AS contact_title,
         country_region AS country, state_province AS region, city,
         zip_postal_code AS postal_code, business_phone AS phone, fax_number AS fax
  FROM customers),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY id) AS customer_key, * EXCLUDE (id),
         {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
  FROM cust_m
  WHERE company_name IS NOT NULL AND length(company_name) <= 100
    AND coalesce(length(contact_name), 0) <= 100 AND coalesce(length(contact_title), 0) <= 50
    AND coalesce(length(country), 0) <= 50 AND coalesce(length(region), 0) <= 50
    AND coalesce(length(city), 0) <= 50 AND coalesce(length(postal_code), 0) <= 20
    AND coalesce(length(phone), 0) <= 30 AND coalesce(length(fax), 0) <= 30),
emp_m AS (
  SELECT id AS employee_id, first_name || ' ' || last_name AS full_name, job_title AS title,
         CAST(NULL AS VARCHAR) AS title_of_courtesy, CAST(NULL AS DATE) AS hire_date, city,
         country_region AS country, CAST(NULL AS BIGINT) AS reports_to_id
  FROM employees),
dim_employee AS (
  SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, *,
         {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
  FROM emp_m
  WHERE full_name IS NOT NULL AND length(full_name) <= 100
    AND coalesce(length(title), 0) <= 50 AND coalesce(length(city), 0) <= 50
    AND coalesce(length(country), 0) <= 50),
dim_shipper AS (
  SELECT row_number() OVER (ORDER BY id) AS shipper_key, id AS shipper_id,
         company AS company_name, business_phone AS phone,
         {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
  FROM shippers
  WHERE company IS NOT NULL AND length(company) <= 50
    AND coalesce(length(business_phone), 0) <= 30),
cal_bounds AS (
  SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(shipped_date AS DATE)) AS hi
  FROM cur_orders),
cal_days AS (
  SELECT CAST(unnest(generate_series(lo, CASE WHEN hi > lo THEN hi ELSE lo END,
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM cal_bounds WHERE lo IS NOT NULL),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month_num, monthname(d) AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
         CAST(NULL AS INTEGER) AS fiscal_year, CAST(NULL AS INTEGER) AS fiscal_quarter
  FROM cal_days),
src_lines AS (
  SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price, discount
  FROM order_details),
line_checks AS (
  SELECT l.*, o.id AS found_order, o.customer_id, o.employee_id, o.shipper_id, o.order_date,
         o.required_date, o.shipped_date, o.shipping_fee, p.product_key, p.supplier_key,
         c.customer_key, e.employee_key, sh.shipper_key, dd.date_key AS cal_key
  FROM src_lines l
  LEFT JOIN cur_orders o ON l.order_id = o.id
  LEFT JOIN dim_product p ON l.product_id = p.product_id
  LEFT JOIN dim_customer c ON CAST(o.customer_id AS VARCHAR) = c.customer_id
  LEFT JOIN dim_employee e ON o.employee_id = e.employee_id
  LEFT JOIN dim_shipper sh ON o.shipper_id = sh.shipper_id
  LEFT JOIN dim_date dd ON CAST(o.order_date AS DATE) = dd.full_date),
loaded_lines AS (
  SELECT *, CAST(discount AS DECIMAL(5,4)) AS disc4 FROM line_checks
  WHERE found_order IS NOT NULL AND cal_key IS NOT NULL AND customer_key IS NOT NULL
    AND employee_key IS NOT NULL AND product_key IS NOT NULL AND unit_price IS NOT NULL
    AND discount IS NOT NULL AND quantity BETWEEN -32768 AND 32767),
fact AS (
  SELECT row_number() OVER (ORDER BY line_id) AS order_line_key, order_id, product_key,
         customer_key, employee_key, supplier_key, shipper_key,
         CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         CAST(strftime(required_date, '%Y%m%d') AS INTEGER) AS required_date_key,
         CAST(strftime(shipped_date, '%Y%m%d') AS INTEGER) AS shipped_date_key,
         order_id AS order_id_dd, unit_price, CAST(quantity AS SMALLINT) AS quantity,
         disc4 AS discount,
         CAST(CAST(unit_price AS DECIMAL(18,2)) * quantity AS DECIMAL(12,2)) AS gross_amount,
         CAST(round(CAST(unit_price AS DECIMAL(18,2)) * quantity * (1 - disc4), 2)
              AS DECIMAL(12,2)) AS net_amount,
         shipping_fee AS freight,
         CAST(order_date AS DATE) AS _order_day,
         CAST(required_date AS DATE) AS _required_day,
         CAST(shipped_date AS DATE) AS _shipped_day
  FROM loaded_lines)
"""


def _with(body: str) -> str:
    return f"WITH {STAR_CTES},\n{body}"


ORDER_HEADER_LATEST_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_headers)
SELECT id, customer_id, employee_id, shipper_id, order_date, required_date, shipped_date,
       shipping_fee, payment_type, status, entered_at, versions
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions,
             row_number() OVER (PARTITION BY id ORDER BY entered_at DESC) AS rn FROM v)
WHERE rn = 1
"""

LATEST_STOCK_LEVELS_SQL = """
WITH v AS (SELECT DISTINCT product_id, counted_at, units_in_stock, units_on_order
           FROM stock_counts)
SELECT product_id, counted_at, units_in_stock, units_on_order, counts
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS counts,
             row_number() OVER (PARTITION BY product_id ORDER BY counted_at DESC) AS rn
      FROM v)
WHERE rn = 1
"""

LOAD_DIM_SUPPLIER_SQL = _with("r AS (SELECT 1) SELECT * FROM dim_supplier")
LOAD_DIM_PRODUCT_SQL = _with("r AS (SELECT 1) SELECT * FROM dim_product")
LOAD_DIM_CUSTOMER_SQL = _with("r AS (SELECT 1) SELECT * FROM dim_customer")
LOAD_DIM_EMPLOYEE_SQL = _with("r AS (SELECT 1) SELECT * FROM dim_employee")
LOAD_DIM_SHIPPER_SQL = _with("r AS (SELECT 1) SELECT * FROM dim_shipper")
LOAD_DIM_DATE_SQL = _with("r AS (SELECT 1) SELECT * FROM dim_date")
LOAD_FACT_ORDER_LINES_SQL = _with(
    "r AS (SELECT 1) SELECT * EXCLUDE (_order_day, _required_day, _shipped_day) FROM fact")

SUPPLIER_SPEND_SQL = _with(f"""
agg AS (SELECT supplier_key, sum(net_amount) AS spend, count(DISTINCT order_id) AS order_count,
               count(*) AS line_item_count FROM fact GROUP BY supplier_key),
w AS (SELECT a.*, s.company_name, s.country, sum(spend) OVER () AS total,
             sum(spend) OVER (ORDER BY spend DESC, supplier_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM agg a JOIN dim_supplier s USING (supplier_key))
SELECT company_name AS supplier, country AS supplier_country,
       CAST(spend AS DECIMAL(22,2)) AS total_net_spend,
       {_pct('spend', 'total')} AS pct_of_total_spend,
       {_pct('run', 'total')} AS cumulative_pct, order_count, line_item_count
FROM w ORDER BY spend DESC, supplier_key
""")

CATEGORY_QOQ_SQL = _with(f"""
agg AS (SELECT p.category_name, CAST(year(f._order_day) AS INTEGER) AS year,
               CAST(quarter(f._order_day) AS INTEGER) AS quarter,
               sum(f.net_amount) AS net_spend, sum(f.quantity) AS units_ordered
        FROM fact f JOIN dim_product p USING (product_key) GROUP BY ALL),
w AS (SELECT *, lag(net_spend) OVER (PARTITION BY category_name ORDER BY year, quarter) AS prior
      FROM agg)
SELECT category_name, year, quarter, CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR)
       AS period, CAST(net_spend AS DECIMAL(22,2)) AS net_spend,
       CAST(units_ordered AS BIGINT) AS units_ordered,
       CAST(prior AS DECIMAL(22,2)) AS prior_quarter_spend,
       {_pct('net_spend - prior', 'prior')} AS qoq_growth_pct
FROM w ORDER BY category_name NULLS FIRST, year, quarter
""")

SUPPLIER_SHIP_DAYS_SQL = _with(f"""
d AS (SELECT f.supplier_key, datediff('day', f._order_day, f._shipped_day) AS days
      FROM fact f WHERE f.shipped_date_key IN (SELECT date_key FROM dim_date)),
agg AS (SELECT supplier_key, count(*) AS n, sum(days) AS s, min(days) AS mn, max(days) AS mx
        FROM d GROUP BY supplier_key)
SELECT s.company_name AS supplier, n AS total_lines, {_avg1('a.s', 'a.n')} AS avg_days_to_ship,
       CAST(mn AS INTEGER) AS min_days_to_ship, CAST(mx AS INTEGER) AS max_days_to_ship
FROM agg a JOIN dim_supplier s USING (supplier_key)
ORDER BY avg_days_to_ship DESC, supplier_key
""")

PRODUCT_REORDER_REVIEW_SQL = _with("""
v AS (SELECT product_key, count(*) AS n, sum(quantity) AS q FROM fact GROUP BY product_key)
SELECT s.company_name AS supplier, p.product_name, p.category_name, p.reorder_level,
       CAST(coalesce(v.n, 0) AS BIGINT) AS times_ordered,
       CAST(v.q AS BIGINT) AS total_units_ordered
FROM dim_product p JOIN dim_supplier s USING (supplier_key)
LEFT JOIN v USING (product_key)
WHERE p.discontinued = 0
ORDER BY total_units_ordered DESC NULLS LAST, p.product_key
""")

TOP_PRODUCTS_SQL = _with(f"""
agg AS (SELECT product_key, count(*) AS n, sum(quantity) AS q, sum(net_amount) AS net,
               sum(unit_price) AS ps FROM fact GROUP BY product_key)
SELECT p.product_name, p.category_name, s.company_name AS supplier, n AS times_ordered,
       CAST(q AS BIGINT) AS total_units, CAST(net AS DECIMAL(22,2)) AS total_revenue,
       CAST({_money_div('ps', 'n')} AS DECIMAL(14,2)) AS avg_unit_price
FROM agg JOIN dim_product p USING (product_key) JOIN dim_supplier s USING (supplier_key)
ORDER BY net DESC, product_key LIMIT 10
""")


def _customer_segments_sql(min_spend: str, min_orders: int) -> str:
    return _with(f"""
agg AS (SELECT customer_key, count(DISTINCT order_id) AS oc, sum(net_amount) AS spend,
               max(_order_day) AS last_day FROM fact GROUP BY customer_key)
SELECT c.company_name AS customer, c.country, oc AS order_count,
       CAST(spend AS DECIMAL(22,2)) AS lifetime_spend,
       {_money_div('spend', 'oc')} AS avg_order_value, last_day AS last_order_date,
       CAST(datediff('day', last_day, (SELECT max(full_date) FROM dim_date)) AS INTEGER)
         AS days_since_last_order,
       (CASE WHEN spend >= {min_spend} THEN 'High Value' ELSE 'Low Value' END) || ' – ' ||
       (CASE WHEN oc >= {min_orders} THEN 'Active' ELSE 'Infrequent' END) AS customer_segment
FROM agg JOIN dim_customer c USING (customer_key)
ORDER BY spend DESC, customer_key
""")


CUSTOMER_SEGMENTS_SQL = _customer_segments_sql("10000", 10)

EMPLOYEE_YOY_SQL = _with(f"""
agg AS (SELECT employee_key, CAST(year(_order_day) AS INTEGER) AS year,
               sum(net_amount) AS sales, count(DISTINCT order_id) AS orders
        FROM fact GROUP BY ALL),
w AS (SELECT *, lag(sales) OVER (PARTITION BY employee_key ORDER BY year) AS prior FROM agg)
SELECT e.full_name AS employee, e.title, year, CAST(sales AS DECIMAL(22,2)) AS annual_net_sales,
       orders AS orders_handled, {_money_div('sales', 'orders')} AS avg_order_value,
       CAST(prior AS DECIMAL(22,2)) AS prior_year_sales,
       {_pct('sales - prior', 'prior')} AS yoy_growth_pct
FROM w JOIN dim_employee e USING (employee_key)
ORDER BY employee NULLS FIRST, year, employee_key
""")

LATE_SHIPMENT_RATE_SQL = _with(f"""
agg AS (SELECT supplier_key, count(*) AS shipped,
               count(*) FILTER (WHERE _shipped_day > coalesce(_required_day,
                                       CAST(_order_day + INTERVAL 7 DAY AS DATE))) AS late
        FROM fact WHERE shipped_date_key IS NOT NULL GROUP BY supplier_key)
SELECT s.company_name AS supplier, shipped AS shipped_lines, late AS late_lines,
       {_pct('late', 'shipped')} AS late_pct
FROM agg JOIN dim_supplier s USING (supplier_key)
ORDER BY late_pct DESC, supplier_key
""")

DISCOUNT_LEAKAGE_SQL = _with(f"""
agg AS (SELECT product_key, sum(gross_amount) AS g, sum(net_amount) AS n
        FROM fact GROUP BY product_key)
SELECT p.product_name, p.category_name, CAST(g AS DECIMAL(22,2)) AS gross_revenue,
       CAST(n AS DECIMAL(22,2)) AS net_revenue, CAST(g - n AS DECIMAL(22,2)) AS leakage,
       {_pct('g - n', 'g')} AS leakage_pct
FROM agg JOIN dim_product p USING (product_key)
ORDER BY leakage DESC, product_key
""")

REORDER_RISK_SQL = _with("""
sv AS (SELECT DISTINCT product_id, counted_at, units_in_stock, units_on_order FROM stock_counts),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                                   ORDER BY counted_at DESC) AS rn FROM sv)
       WHERE rn = 1)
SELECT s.company_name AS supplier, p.product_name, p.category_name, st.units_in_stock,
       st.units_on_order, p.reorder_level, p.reorder_level - st.units_in_stock AS shortfall
FROM dim_product p JOIN st USING (product_id) JOIN dim_supplier s USING (supplier_key)
WHERE p.discontinued = 0 AND st.units_in_stock <= p.reorder_level
ORDER BY supplier NULLS FIRST, shortfall DESC, p.product_key
""")

MONTHLY_NET_SALES_SQL = _with("""
o AS (SELECT order_id, any_value(_order_day) AS d, count(*) AS lines, sum(quantity) AS units,
             sum(gross_amount) AS g, sum(net_amount) AS n, any_value(freight) AS fr
      FROM fact GROUP BY order_id)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(lines) AS BIGINT) AS lines, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(g) AS DECIMAL(22,2)) AS gross_sales, CAST(sum(n) AS DECIMAL(22,2)) AS net_sales,
       CAST(sum(fr) AS DECIMAL(20,2)) AS freight
FROM o GROUP BY ALL
""")

ORDER_TOTALS_SQL = _with("""
o AS (SELECT order_id, any_value(customer_key) AS customer_key,
             any_value(employee_key) AS employee_key, any_value(shipper_key) AS shipper_key,
             any_value(_order_day) AS order_date, count(*) AS lines,
             CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(gross_amount) AS DECIMAL(22,2)) AS gross,
             CAST(sum(net_amount) AS DECIMAL(22,2)) AS net, any_value(freight) AS freight
      FROM fact GROUP BY order_id)
SELECT *, CAST(net + freight AS DECIMAL(23,2)) AS total_due FROM o
""")

SHIPPER_PERFORMANCE_SQL = _with(f"""
o AS (SELECT order_id, any_value(shipper_key) AS shipper_key, any_value(_order_day) AS od,
             any_value(_required_day) AS rd, any_value(_shipped_day) AS sd,
             sum(net_amount) AS n, any_value(freight) AS fr
      FROM fact GROUP BY order_id),
agg AS (SELECT shipper_key, count(*) AS orders, sum(n) AS n, sum(fr) AS fr,
               count(sd) AS shipped, sum(datediff('day', od, sd)) AS days,
               count(*) FILTER (WHERE sd > coalesce(rd, CAST(od + INTERVAL 7 DAY AS DATE)))
                 AS late
        FROM o GROUP BY shipper_key)
SELECT s.shipper_id, s.company_name AS shipper, orders, CAST(n AS DECIMAL(22,2)) AS net_sales,
       CAST(fr AS DECIMAL(20,2)) AS freight_total, shipped AS shipped_orders,
       {_avg1('days', 'shipped')} AS avg_days_to_ship, late AS late_orders
FROM agg LEFT JOIN dim_shipper s USING (shipper_key)
""")

CUSTOMER_COUNTRY_SPEND_SQL = _with(f"""
agg AS (SELECT c.country, count(DISTINCT f.customer_key) AS customers,
               count(DISTINCT f.order_id) AS orders, sum(f.net_amount) AS n
        FROM fact f JOIN dim_customer c USING (customer_key) GROUP BY c.country)
SELECT country, customers, orders, CAST(n AS DECIMAL(22,2)) AS net_spend,
       {_pct('n', 'sum(n) OVER ()')} AS pct_of_total
FROM agg
""")

SUPPLIER_COUNTRY_SPEND_SQL = _with(f"""
agg AS (SELECT s.country, CAST(year(f._order_day) AS INTEGER) AS year,
               count(DISTINCT f.supplier_key) AS suppliers, sum(f.net_amount) AS n
        FROM fact f JOIN dim_supplier s USING (supplier_key) GROUP BY ALL)
SELECT country, year, suppliers, CAST(n AS DECIMAL(22,2)) AS net_spend,
       {_pct('n', 'sum(n) OVER (PARTITION BY year)')} AS year_share_pct
FROM agg
""")

EMPLOYEE_RANK_BY_YEAR_SQL = _with(f"""
agg AS (SELECT employee_key, CAST(year(_order_day) AS INTEGER) AS year, sum(net_amount) AS n
        FROM fact GROUP BY ALL)
SELECT year, e.employee_id, e.full_name AS employee, CAST(n AS DECIMAL(22,2)) AS annual_net_sales,
       {_pct('n', 'sum(n) OVER (PARTITION BY year)')} AS share_pct,
       CAST(rank() OVER (PARTITION BY year ORDER BY n DESC) AS INTEGER) AS sales_rank
FROM agg JOIN dim_employee e USING (employee_key)
""")

DISCOUNT_BAND_DISTRIBUTION_SQL = _with(f"""
agg AS (SELECT discount, count(*) AS lines, count(DISTINCT order_id) AS orders,
               sum(gross_amount) AS g, sum(net_amount) AS n FROM fact GROUP BY discount)
SELECT discount, lines, orders, CAST(g AS DECIMAL(22,2)) AS gross,
       CAST(n AS DECIMAL(22,2)) AS net, CAST(g - n AS DECIMAL(22,2)) AS leakage,
       {_pct('g', 'sum(g) OVER ()')} AS pct_of_gross
FROM agg
""")

CATEGORY_YOY_SQL = _with(f"""
agg AS (SELECT p.category_name, CAST(year(f._order_day) AS INTEGER) AS year,
               sum(f.net_amount) AS n, sum(f.quantity) AS u
        FROM fact f JOIN dim_product p USING (product_key) GROUP BY ALL),
w AS (SELECT *, lag(n) OVER (PARTITION BY category_name ORDER BY year) AS prior FROM agg)
SELECT category_name, year, CAST(n AS DECIMAL(22,2)) AS net_spend, CAST(u AS BIGINT) AS units,
       CAST(prior AS DECIMAL(22,2)) AS prior_year_spend,
       {_pct('n - prior', 'prior')} AS yoy_growth_pct
FROM w
""")

SPEND_ROLLUP_SQL = _with("""
b AS (SELECT CAST(year(f._order_day) AS INTEGER) AS year,
             CAST(quarter(f._order_day) AS INTEGER) AS quarter, p.category_name,
             f.quantity, f.net_amount
      FROM fact f JOIN dim_product p USING (product_key)),
g AS (SELECT grouping(year, quarter, category_name) AS gid, year, quarter, category_name,
             count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_spend
      FROM b GROUP BY ROLLUP (year, quarter, category_name))
SELECT CASE gid WHEN 0 THEN 'category' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
       ELSE 'total' END AS level, year, quarter, category_name, lines, units, net_spend
FROM g
""")

WEEKDAY_WEEKEND_SALES_SQL = _with(f"""
agg AS (SELECT d.day_of_week, d.day_name, d.is_weekend, count(DISTINCT f.order_id) AS orders,
               count(*) AS lines, sum(f.net_amount) AS n
        FROM fact f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY ALL)
SELECT day_of_week, day_name, is_weekend, orders, lines, CAST(n AS DECIMAL(22,2)) AS net_sales,
       {_money_div('n', 'orders')} AS avg_order_value
FROM agg
""")

PRICE_VARIANCE_VS_LIST_SQL = _with("""
agg AS (SELECT f.product_key, p.product_name, p.unit_price AS list_price, count(*) AS lines,
               count(*) FILTER (WHERE f.unit_price <> p.unit_price) AS off,
               min(f.unit_price) AS mn, max(f.unit_price) AS mx, sum(f.gross_amount) AS g,
               sum(f.quantity) AS q
        FROM fact f JOIN dim_product p USING (product_key) GROUP BY ALL)
SELECT product_key, product_name, list_price, lines,
       CASE WHEN list_price IS NOT NULL THEN off END AS lines_off_list,
       mn AS min_line_price, mx AS max_line_price, CAST(g AS DECIMAL(22,2)) AS gross,
       CAST(list_price * q AS DECIMAL(22,2)) AS gross_at_list,
       CAST(g - list_price * q AS DECIMAL(23,2)) AS price_variance
FROM agg
""")

ORDER_SIZE_DISTRIBUTION_SQL = _with(f"""
o AS (SELECT order_id, any_value(_order_day) AS d, count(*) AS lines, sum(net_amount) AS n
      FROM fact GROUP BY order_id),
b AS (SELECT CAST(year(d) AS INTEGER) AS year,
             CASE WHEN n < 0 THEN '<0' WHEN n < 50 THEN '0-50' WHEN n < 100 THEN '50-100'
                  WHEN n < 250 THEN '100-250' WHEN n < 500 THEN '250-500'
                  WHEN n < 1000 THEN '500-1000' WHEN n < 5000 THEN '1000-5000'
                  ELSE '5000+' END AS band, lines, n FROM o)
SELECT year, band, count(*) AS orders, CAST(sum(n) AS DECIMAL(22,2)) AS net,
       CAST({_round_div('sum(lines) * 100', 'count(*)')} AS DOUBLE) / 100.0 AS avg_lines
FROM b GROUP BY year, band
""")

EMPLOYEE_YTD_SALES_SQL = _with("""
agg AS (SELECT employee_key, CAST(year(_order_day) AS INTEGER) AS year,
               CAST(month(_order_day) AS INTEGER) AS month, sum(net_amount) AS n,
               count(DISTINCT order_id) AS orders FROM fact GROUP BY ALL)
SELECT employee_key, e.full_name AS employee, year, month, CAST(n AS DECIMAL(22,2)) AS month_net,
       CAST(sum(n) OVER (PARTITION BY employee_key, year ORDER BY month) AS DECIMAL(22,2))
         AS ytd_net, orders
FROM agg JOIN dim_employee e USING (employee_key)
""")

STOCK_BELOW_REORDER_DAYS_SQL = f"""
WITH c AS (SELECT DISTINCT product_id, counted_at, units_in_stock FROM stock_counts
           WHERE units_in_stock IS NOT NULL),
j AS (SELECT c.*, p.reorder_level FROM c JOIN products p ON c.product_id = p.id
      WHERE p.reorder_level IS NOT NULL),
agg AS (SELECT product_id, reorder_level, count(*) AS counts,
               count(*) FILTER (WHERE units_in_stock <= reorder_level) AS breaches,
               min(counted_at) FILTER (WHERE units_in_stock <= reorder_level) AS first_breach_at,
               max(counted_at) FILTER (WHERE units_in_stock <= reorder_level) AS last_breach_at,
               count(*) FILTER (WHERE units_in_stock <= 0) AS stockouts
        FROM j GROUP BY ALL)
SELECT product_id, reorder_level, counts, breaches,
       CAST({_round_div('breaches * 10000', 'counts')} AS DOUBLE) / 100.0 AS breach_pct,
       first_breach_at, last_breach_at, stockouts
FROM agg
"""

LINE_AMOUNTS_SQL = """
WITH l AS (SELECT DISTINCT line_id, quantity, unit_price, discount FROM order_details)
SELECT line_id,
       CAST(CAST(unit_price AS DECIMAL(18,2)) * quantity AS DECIMAL(22,2)) AS gross_amount,
       CAST(round(CAST(unit_price AS DECIMAL(18,2)) * quantity
                  * (1 - CAST(discount AS DECIMAL(5,4))), 2) AS DECIMAL(22,2)) AS net_amount
FROM l
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT id AS order_id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS order_key
FROM (SELECT DISTINCT id FROM order_headers)
"""

DUPLICATE_SOURCE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in ("suppliers", "products", "customers", "employees", "shippers", "order_headers",
              "order_details", "stock_counts", "product_changes", "supplier_changes"))

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM {t} AS t GROUP BY {k} HAVING count(*) > 1"""
    for t, k in (("suppliers", "id"), ("products", "id"), ("customers", "id"),
                 ("employees", "id"), ("shippers", "id"), ("order_headers", "id"),
                 ("order_details", "line_id")))

CHECK_NOT_NULL_SQL = _with("""
c AS (SELECT DISTINCT * FROM customers), l AS (SELECT DISTINCT * FROM order_details)
SELECT 'suppliers' AS table_name, 'company' AS column_name, count(*) FILTER (WHERE company IS NULL) AS null_rows FROM suppliers
UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL SELECT 'customers', 'company', count(*) FILTER (WHERE company IS NULL) FROM c
UNION ALL SELECT 'employees', 'full_name', count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL) FROM employees
UNION ALL SELECT 'shippers', 'company', count(*) FILTER (WHERE company IS NULL) FROM shippers
UNION ALL SELECT 'order_headers', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM cur_orders
UNION ALL SELECT 'order_headers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM cur_orders
UNION ALL SELECT 'order_headers', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM cur_orders
UNION ALL SELECT 'order_details', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM l
UNION ALL SELECT 'order_details', 'discount', count(*) FILTER (WHERE discount IS NULL) FROM l
UNION ALL SELECT 'order_details', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM l
""")

CALENDAR_INSERT_MISSING_SQL = _with("""
old AS (SELECT * REPLACE (year AS fiscal_year, quarter AS fiscal_quarter) FROM dim_date
        WHERE full_date < DATE '2021-01-01')
SELECT * FROM old
UNION ALL SELECT * FROM dim_date WHERE date_key NOT IN (SELECT date_key FROM old)
""")

STAR_ROUNDTRIP_SQL = _with("""
r AS (SELECT 1)
SELECT CAST(order_date_key // 10000 AS INTEGER) AS order_year, count(*) AS line_count,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_total
FROM fact GROUP BY 1
""")

STAR_REFRESH_SQL = _with("""
r AS (SELECT 1)
SELECT 'dim_supplier' AS table_name, count(*) AS row_count FROM dim_supplier
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee
UNION ALL SELECT 'dim_shipper', count(*) FROM dim_shipper
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_order_lines', count(*) FROM fact
""")

STREAM_SUPPLIER_SPEND_TOTALS_SQL = _with("""
r AS (SELECT 1)
SELECT supplier_key, CAST(sum(net_amount) AS DECIMAL(22,2)) AS total_net_spend,
       count(DISTINCT order_id) AS order_count, count(*) AS line_item_count
FROM fact GROUP BY supplier_key
""")

STREAM_DAILY_NET_SALES_SQL = _with("""
r AS (SELECT 1)
SELECT _order_day AS order_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_sales
FROM fact GROUP BY _order_day
""")

DAILY_OPEN_ORDERS_SQL = _with("""
o AS (SELECT CAST(order_date AS DATE) AS od, CAST(shipped_date AS DATE) AS sd
      FROM cur_orders WHERE order_date IS NOT NULL)
SELECT d.full_date,
       (SELECT count(*) FROM o WHERE o.od <= d.full_date
          AND (o.sd IS NULL OR o.sd > d.full_date)) AS open_orders,
       (SELECT count(*) FROM o WHERE o.od = d.full_date) AS opened,
       (SELECT count(*) FROM o WHERE o.sd = d.full_date) AS shipped
FROM dim_date d
""")

OPEN_ORDER_BACKLOG_SQL = _with("""
la AS (SELECT line_id, order_id,
              round(CAST(unit_price AS DECIMAL(18,2)) * quantity
                    * (1 - CAST(discount AS DECIMAL(5,4))), 2) AS net
       FROM src_lines),
op AS (SELECT id, CAST(order_date AS DATE) AS od,
              datediff('day', CAST(order_date AS DATE), DATE '2025-01-01') AS age
       FROM cur_orders WHERE shipped_date IS NULL AND order_date IS NOT NULL),
b AS (SELECT *, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
                     WHEN age <= 90 THEN '31-90' ELSE '>90' END AS bucket FROM op)
SELECT bucket, count(DISTINCT b.id) AS open_orders, count(la.line_id) AS lines,
       CAST(coalesce(sum(la.net), 0) AS DECIMAL(22,2)) AS open_value,
       min(od) AS oldest_order_date
FROM b LEFT JOIN la ON la.order_id = b.id GROUP BY bucket
""")

LOAD_REJECTS_SQL = _with("""
sr AS (
  SELECT 'suppliers' AS source_table, supplier_id AS source_id, unnest([
    CASE WHEN company_name IS NULL THEN 'null:company_name' END,
    CASE WHEN length(company_name) > 100 THEN 'too_long:company_name' END,
    CASE WHEN length(contact_name) > 100 THEN 'too_long:contact_name' END,
    CASE WHEN length(contact_title) > 50 THEN 'too_long:contact_title' END,
    CASE WHEN length(country) > 50 THEN 'too_long:country' END,
    CASE WHEN length(region) > 50 THEN 'too_long:region' END,
    CASE WHEN length(city) > 50 THEN 'too_long:city' END,
    CASE WHEN length(phone) > 30 THEN 'too_long:phone' END,
    CASE WHEN length(fax) > 30 THEN 'too_long:fax' END,
    CASE WHEN length(home_page) > 255 THEN 'too_long:home_page' END]) AS reason
  FROM sup_m),
pr AS (
  SELECT 'products', product_id, unnest([
    CASE WHEN product_name IS NULL THEN 'null:product_name' END,
    CASE WHEN length(product_name) > 100 THEN 'too_long:product_name' END,
    CASE WHEN length(category_name) > 50 THEN 'too_long:category_name' END,
    CASE WHEN length(quantity_per_unit) > 50 THEN 'too_long:quantity_per_unit' END,
    CASE WHEN supplier_key IS NULL THEN 'no_supplier' END])
  FROM prod_m),
cr AS (
  SELECT 'customers', id, unnest([
    CASE WHEN company_name IS NULL THEN 'null:company_name' END,
    CASE WHEN length(company_name) > 100 THEN 'too_long:company_name' END,
    CASE WHEN length(contact_name) > 100 THEN 'too_long:contact_name' END,
    CASE WHEN length(contact_title) > 50 THEN 'too_long:contact_title' END,
    CASE WHEN length(country) > 50 THEN 'too_long:country' END,
    CASE WHEN length(region) > 50 THEN 'too_long:region' END,
    CASE WHEN length(city) > 50 THEN 'too_long:city' END,
    CASE WHEN length(postal_code) > 20 THEN 'too_long:postal_code' END,
    CASE WHEN length(phone) > 30 THEN 'too_long:phone' END,
    CASE WHEN length(fax) > 30 THEN 'too_long:fax' END])
  FROM cust_m),
er AS (
  SELECT 'employees', employee_id, unnest([
    CASE WHEN full_name IS NULL THEN 'null:full_name' END,
    CASE WHEN length(full_name) > 100 THEN 'too_long:full_name' END,
    CASE WHEN length(title) > 50 THEN 'too_long:title' END,
    CASE WHEN length(city) > 50 THEN 'too_long:city' END,
    CASE WHEN length(country) > 50 THEN 'too_long:country' END])
  FROM emp_m),
shr AS (
  SELECT 'shippers', id, unnest([
    CASE WHEN company IS NULL THEN 'null:company_name' END,
    CASE WHEN length(company) > 50 THEN 'too_long:company_name' END,
    CASE WHEN length(business_phone) > 30 THEN 'too_long:phone' END])
  FROM shippers),
lr AS (
  SELECT 'order_details', line_id, unnest([
    CASE WHEN found_order IS NULL THEN 'unknown_order' END,
    CASE WHEN found_order IS NOT NULL AND cal_key IS NULL THEN 'outside_calendar' END,
    CASE WHEN found_order IS NOT NULL AND customer_key IS NULL THEN 'unknown_customer' END,
    CASE WHEN found_order IS NOT NULL AND employee_key IS NULL THEN 'unknown_employee' END,
    CASE WHEN product_key IS NULL THEN 'unknown_product' END,
    CASE WHEN unit_price IS NULL THEN 'null:unit_price' END,
    CASE WHEN discount IS NULL THEN 'null:discount' END,
    CASE WHEN quantity NOT BETWEEN -32768 AND 32767 THEN 'out_of_range:quantity' END])
  FROM line_checks),
allr AS (SELECT * FROM sr UNION ALL SELECT * FROM pr UNION ALL SELECT * FROM cr
         UNION ALL SELECT * FROM er UNION ALL SELECT * FROM shr UNION ALL SELECT * FROM lr)
SELECT DISTINCT source_table, CAST(source_id AS BIGINT) AS source_id, reason
FROM allr WHERE reason IS NOT NULL
""")

PARETO_SUPPLIERS_SQL = _with(f"""
agg AS (SELECT supplier_key, sum(net_amount) AS spend FROM fact GROUP BY supplier_key),
w AS (SELECT a.*, s.supplier_id, s.company_name,
             row_number() OVER (ORDER BY spend DESC, supplier_key) AS rn,
             sum(spend) OVER (ORDER BY spend DESC, supplier_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(spend) OVER () AS total
      FROM agg a JOIN dim_supplier s USING (supplier_key))
SELECT CAST(rn AS INTEGER) AS rank, supplier_id, company_name AS supplier,
       CAST(spend AS DECIMAL(22,2)) AS total_net_spend, {_pct('run', 'total')} AS running_pct
FROM w WHERE total > 0 AND (run - spend) * 100 < 80 * total
""")

CUSTOMER_RFM_SCORES_SQL = _with("""
agg AS (SELECT customer_key, count(DISTINCT order_id) AS oc, sum(net_amount) AS spend,
               datediff('day', max(_order_day), (SELECT max(full_date) FROM dim_date)) AS rec
        FROM fact GROUP BY customer_key),
s AS (SELECT customer_key, count(*) OVER () AS n,
             row_number() OVER (ORDER BY rec DESC, customer_key) - 1 AS pr,
             row_number() OVER (ORDER BY oc, customer_key) - 1 AS pf,
             row_number() OVER (ORDER BY spend, customer_key) - 1 AS pm
      FROM agg),
sc AS (SELECT customer_key, CAST(1 + (5 * pr) // n AS INTEGER) AS r_score,
              CAST(1 + (5 * pf) // n AS INTEGER) AS f_score,
              CAST(1 + (5 * pm) // n AS INTEGER) AS m_score FROM s)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM sc
""")

SUPPLIER_SCORECARD_SQL = _with(f"""
agg AS (SELECT supplier_key, sum(net_amount) AS spend, sum(gross_amount) AS gross,
               count(shipped_date_key) AS shipped,
               count(*) FILTER (_shipped_day > coalesce(_required_day, _order_day + INTERVAL 7 DAY)) AS late
        FROM fact GROUP BY supplier_key),
d AS (SELECT supplier_key, count(*) AS n, sum(datediff('day', _order_day, _shipped_day)) AS days
      FROM fact WHERE shipped_date_key IN (SELECT date_key FROM dim_date) GROUP BY supplier_key),
w AS (SELECT *, sum(spend) OVER () AS total, rank() OVER (ORDER BY spend DESC) AS place FROM agg)
SELECT s.supplier_id, s.company_name AS supplier, s.country, CAST(spend AS DECIMAL(22,2)) AS total_net_spend,
       {_pct('spend', 'total')} AS pct_of_total_spend, shipped AS shipped_lines,
       {_pct('late', 'shipped')} AS late_pct, {_avg1('d.days', 'd.n')} AS avg_days_to_ship,
       CAST(gross - spend AS DECIMAL(22,2)) AS leakage, CAST(place AS INTEGER) AS spend_rank
FROM w JOIN dim_supplier s USING (supplier_key) LEFT JOIN d USING (supplier_key)
""")

CUSTOMER_ORDER_INTERVALS_SQL = _with("""
days AS (SELECT DISTINCT customer_key, _order_day AS day FROM fact),
gaps AS (SELECT *, datediff('day', lag(day) OVER (PARTITION BY customer_key ORDER BY day), day) AS gap FROM days)
SELECT customer_key, any_value(c.company_name) AS customer, count(*) AS order_dates,
       CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(list_sort(list(gap) FILTER (gap IS NOT NULL))[(count(gap) + 1) // 2] AS INTEGER) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, CAST(arg_max(gap, day) AS INTEGER) AS last_gap_days
FROM gaps JOIN dim_customer c USING (customer_key) GROUP BY customer_key HAVING count(*) >= 2
""")

CUSTOMER_COHORT_RETENTION_SQL = _with(f"""
active AS (SELECT DISTINCT customer_key, year(_order_day) * 4 + quarter(_order_day) - 1 AS q FROM fact),
since AS (SELECT customer_key, q, min(q) OVER (PARTITION BY customer_key) AS first_q FROM active),
sizes AS (SELECT first_q, count(DISTINCT customer_key) AS size FROM since GROUP BY first_q),
grid AS (SELECT first_q, size, unnest(range(0, (SELECT max(q) FROM active) - first_q + 1)) AS k FROM sizes),
counted AS (SELECT g.first_q, g.k, g.size, count(s.customer_key) AS n
            FROM grid g LEFT JOIN since s ON s.first_q = g.first_q AND s.q = g.first_q + g.k GROUP BY ALL)
SELECT CAST(first_q // 4 AS INTEGER) AS cohort_year, CAST(first_q % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(k AS INTEGER) AS quarter_offset, size AS cohort_size, n AS active_customers,
       {_pct('n', 'size')} AS retention_pct
FROM counted
""")
