"""Reference SQL (DuckDB) for the queries on customers, margins and debts, over the raw tables by name."""

from tallyspark.plans import expected_sql as X
from tallyspark.sources import specs

_SALES = f"WITH sales AS ({X.STG_SALES_TRANSACTIONS_SQL})"

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{_SALES},
holding AS (SELECT product_id, count(*) AS n FROM sales GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
  FROM sales a JOIN sales b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2),
total AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM sales)
SELECT product_a, product_b, order_count, order_count / t.n, order_count / a.n::DOUBLE, order_count / b.n::DOUBLE,
       order_count * t.n / (a.n::DOUBLE * b.n)
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b, total t"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_SALES},
lines AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, net_amount FROM sales WHERE customer_id <> ''),
cohorts AS (SELECT customer_id, min(m) AS cohort FROM lines GROUP BY 1),
grid AS (SELECT customer_id, cohort, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM lines)) + 1)) AS k
         FROM cohorts)
SELECT cohort, k::INTEGER, count(DISTINCT g.customer_id), count(DISTINCT l.customer_id),
       count(DISTINCT l.customer_id) / count(DISTINCT g.customer_id)::DOUBLE,
       coalesce(sum(l.net_amount), 0)::DECIMAL(30, 4)
FROM grid g LEFT JOIN lines l ON l.customer_id = g.customer_id AND l.m = cohort + to_months(k::INTEGER)
GROUP BY 1, 2"""

SALES_OUTSIDE_TERRITORY_SQL = f"""{_SALES},
assigned AS ({X.STG_TERRITORY_MAPPING_SQL}),
covering AS (
  SELECT s.order_id, s.product_id, bool_or(a.employee_id IS NOT DISTINCT FROM s.employee_id) AS own
  FROM sales s JOIN assigned a ON a.customer_id = s.customer_id AND a.customer_id <> ''
   AND a.effective_date <= s.order_date AND (a.expiry_date IS NULL OR a.expiry_date >= s.order_date)
  GROUP BY 1, 2)
SELECT employee_id, year(order_date)::INTEGER, count(*) FILTER (own), count(*) FILTER (NOT own),
       count(*) FILTER (own IS NULL), coalesce(sum(net_amount) FILTER (own), 0)::DECIMAL(30, 4),
       coalesce(sum(net_amount) FILTER (NOT own), 0)::DECIMAL(30, 4),
       coalesce(sum(net_amount) FILTER (own IS NULL), 0)::DECIMAL(30, 4)
FROM sales LEFT JOIN covering USING (order_id, product_id) WHERE employee_id <> '' GROUP BY 1, 2"""

RETURN_CLAIM_CHECK_SQL = f"""{_SALES},
claims AS (
  SELECT *, sum(return_quantity) OVER (PARTITION BY original_order_id, product_id) AS claimed
  FROM ({X.STG_RETURN_TRANSACTIONS_SQL}))
SELECT return_id, original_order_id, c.product_id, s.order_date, s.quantity,
       (CASE WHEN s.order_id IS NOT NULL THEN claimed END)::DECIMAL(30, 4),
       CASE WHEN original_order_id IS NULL OR original_order_id NOT IN (SELECT order_id FROM sales) THEN 'no order'
            WHEN s.order_id IS NULL THEN 'not in order' WHEN return_date < s.order_date THEN 'before sale'
            WHEN claimed > s.quantity THEN 'too many' ELSE 'ok' END
FROM claims c LEFT JOIN sales s ON s.order_id = original_order_id AND s.product_id = c.product_id"""

VOLUME_AND_NEW_CUSTOMER_TARGETS_SQL = f"""{_SALES},
first_days AS (SELECT customer_id, min(order_date) AS d FROM sales WHERE customer_id <> '' GROUP BY 1),
actual AS (
  SELECT employee_id, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
         coalesce(sum(quantity), 0) AS units, count(DISTINCT f.customer_id) AS won
  FROM sales s LEFT JOIN first_days f ON f.customer_id = s.customer_id AND f.d = s.order_date
  WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3),
plan AS (SELECT * FROM ({X.FACT_TARGETS_SQL}) WHERE is_latest)
SELECT employee_id, year, month, coalesce(units, 0)::DECIMAL(30, 4), target_quantity,
       round(100 * coalesce(units, 0)::DOUBLE / nullif(target_quantity, 0), 1)::DECIMAL(12, 1), coalesce(won, 0),
       target_new_customers, round(100 * coalesce(won, 0)::DOUBLE / nullif(target_new_customers, 0), 1)::DECIMAL(12, 1)
FROM actual FULL JOIN plan USING (employee_id, year, month)"""

PRODUCT_MARGIN_BY_MONTH_SQL = f"""
WITH lines AS (
  SELECT s.*, net_amount IS NOT NULL AND quantity IS NOT NULL AND cost_price IS NOT NULL AS costed,
         quantity::DECIMAL(18, 4) * cost_price::DECIMAL(18, 4) AS cost
  FROM {X.sales_lines('order_id', 'product_id', 'quantity', 'net_amount')} s
  LEFT JOIN ({X.silver_rows(specs.PRODUCTS, 'product_id', 'cost_price')}) p USING (product_id)),
sums AS (
  SELECT product_id, year(order_date)::INTEGER AS y, month(order_date)::INTEGER AS m,
         sum(net_amount) FILTER (costed) AS net, sum(cost) FILTER (costed) AS cost, count(*) FILTER (NOT costed) AS rest
  FROM lines GROUP BY 1, 2, 3)
SELECT product_id, y, m, net::DECIMAL(30, 4), cost::DECIMAL(30, 4), (net - cost)::DECIMAL(30, 4),
       round(100 * (net - cost)::DOUBLE / nullif(net, 0), 1)::DECIMAL(12, 1), rest FROM sums"""

RECEIVABLES_AGEING_SQL = f"""{_SALES},
owed AS (
  SELECT *, DATE '2025-12-31' - order_date AS age FROM sales
  WHERE order_date <= DATE '2025-12-31' AND coalesce(lower(trim(nfc_normalize(payment_status))), '') <> 'paid'
    AND coalesce(lower(trim(nfc_normalize(delivery_status))), '') NOT IN ('cancelled', 'returned')),
debts AS (
  SELECT customer_id, count(*) AS n, sum(net_amount) AS total, sum(net_amount) FILTER (age <= 30) AS a,
         sum(net_amount) FILTER (age > 30 AND age <= 60) AS b, sum(net_amount) FILTER (age > 60 AND age <= 90) AS c,
         sum(net_amount) FILTER (age > 90) AS d FROM owed GROUP BY 1)
SELECT s.customer_id, customer_name, credit_limit, n, coalesce(total, 0)::DECIMAL(30, 4), coalesce(a, 0)::DECIMAL(30, 4),
       coalesce(b, 0)::DECIMAL(30, 4), coalesce(c, 0)::DECIMAL(30, 4), coalesce(d, 0)::DECIMAL(30, 4),
       coalesce(total, 0) > credit_limit
FROM debts s LEFT JOIN ({X.silver_rows(specs.CUSTOMERS, 'customer_id', 'customer_name', 'credit_limit')}) k ON k.customer_id = s.customer_id"""
