"""Reference SQL (DuckDB dialect) stating what each warehouse query returns.

Each constant is a standalone query over the raw tables registered as views
under their own names.  The tests run it in DuckDB and compare with the
Spark job's result; it is a second, independent statement of the rules,
written for clarity rather than speed.
"""

from __future__ import annotations

from tallyspark.sources import specs
from tallyspark.sources.specs import DATE, DEC, INT, STRING, RawSpec

_DUCK_TYPES = {DATE: "DATE", INT: "INTEGER", DEC: "DECIMAL(20,4)"}


def _typed_select(spec: RawSpec) -> str:
    cols = []
    for name, kind in spec.columns:
        if kind == STRING:
            if name in spec.blank_is_null:
                cols.append(f"NULLIF({name}, '') AS {name}")
            else:
                cols.append(name)
        else:
            cols.append(f"CAST(NULLIF({name}, '') AS {_DUCK_TYPES[kind]}) AS {name}")
    cols += ["_source_file", "_ingested_at", "_batch_id"]
    where = " AND ".join(f"{c} IS NOT NULL AND {c} <> ''" for c in spec.required)
    return f"SELECT {', '.join(cols)} FROM {spec.table} WHERE {where}"


def silver_rows(spec: RawSpec, *columns: str) -> str:
    """A silver table, or some of its columns; those returned break ties of the load order."""
    names = [c for c in spec.names if not columns or c in columns]
    tail = [] if columns else ["_source_file"] * spec.keep_source_file + ["_ingested_at"]
    out = ", ".join(names + tail)
    typed = _typed_select(spec)
    if spec.dedup_key:
        key = ", ".join(spec.dedup_key)
        rest = "".join(f", {c} DESC NULLS LAST" for c in names if c not in spec.dedup_key)
        return (f"SELECT {out} FROM ({typed}) t QUALIFY row_number() OVER ("
                f"PARTITION BY {key} ORDER BY _ingested_at DESC NULLS LAST, "
                f"_source_file DESC NULLS LAST, _batch_id DESC NULLS LAST{rest}) = 1")
    return f"SELECT {out} FROM ({typed}) t"


def sales_lines(*columns: str) -> str:
    return (f"(SELECT *, order_date AS date_key FROM "
            f"({silver_rows(specs.SALES, 'order_date', *columns)}))")


def _orders(*columns: str) -> str:
    return f"({silver_rows(specs.DISTRIBUTOR_ORDERS, *columns)})"


def _returns(*columns: str) -> str:
    return (f"(SELECT *, return_date AS date_key FROM "
            f"({silver_rows(specs.RETURNS, 'return_date', *columns)}))")


def _targets_cte() -> str:
    typed = _typed_select(specs.TARGET_PLAN)
    return (
        "SELECT employee_id, employee_name, region, team, plan_version, version_date, "
        "effective_from, effective_to, year, month, target_revenue, target_quantity, "
        "target_new_customers, _source_file, _ingested_at, "
        "row_number() OVER (PARTITION BY employee_id, year, month ORDER BY "
        "effective_from DESC NULLS LAST, version_date DESC NULLS LAST, "
        "_ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST) = 1 AS is_latest "
        f"FROM ({typed}) t")


_CUSTOMER = ("customer_id, customer_name, customer_type, channel, province, region, address, "
             "phone, tax_code, join_date, credit_limit, status")
_PRODUCT = ("product_id, product_name, category, sub_category, unit, unit_price, cost_price, "
            "weight_gram, status, launch_date")
_DISTRIBUTOR = ("distributor_id, distributor_name, tier, channel, province, region, "
                "contact_person, phone, email, tax_code, join_date, credit_limit, status, "
                "assigned_supervisor_id")
_EMPLOYEE = ("employee_id, full_name, gender, date_of_birth, join_date, position, region, "
             "team, email, phone, status, version")

# CTE bodies by table name, each with the tables it reads.
_CTES: dict[str, tuple[str, tuple[str, ...]]] = {
    spec.silver: (silver_rows(spec), ()) for spec in specs.SILVER_ORDER
    if spec is not specs.TARGET_PLAN
}
_CTES["stg_sales_targets_versioned"] = (_targets_cte(), ())
_CTES["dim_date"] = ("""
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       rpad(strftime(d, '%B'), 9, ' ') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       rpad(strftime(d, '%A'), 9, ' ') AS day_name,
       CAST(CASE WHEN month(d) >= 9 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS fiscal_year
FROM generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)""", ())
_CTES["dim_customers"] = (
    f"SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, "
    f"{_CUSTOMER} FROM stg_customers", ("stg_customers",))
_CTES["dim_products"] = (
    f"SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, "
    f"{_PRODUCT} FROM stg_products", ("stg_products",))
_CTES["dim_distributors"] = (
    f"SELECT CAST(row_number() OVER (ORDER BY distributor_id) AS BIGINT) AS distributor_sk, "
    f"{_DISTRIBUTOR}, join_date AS effective_from, CAST(NULL AS DATE) AS effective_to, "
    f"TRUE AS is_current FROM stg_distributor_master", ("stg_distributor_master",))
_CTES["dim_employees"] = (f"""
SELECT employee_sk, {_EMPLOYEE}, effective_date AS effective_from,
       COALESCE(lead(effective_date) OVER w - 1, resign_date) AS effective_to,
       lead(effective_date) OVER w IS NULL AS is_current
FROM (SELECT *, CAST(row_number() OVER (ORDER BY employee_id, effective_date,
             version NULLS LAST, _ingested_at) AS BIGINT) AS employee_sk
      FROM stg_employees WHERE effective_date IS NOT NULL) e
WINDOW w AS (PARTITION BY employee_id ORDER BY employee_sk)""", ("stg_employees",))
_CTES["fact_targets"] = ("""
SELECT employee_id, employee_name, region, team, plan_version, effective_from, effective_to,
       year, month, target_revenue, target_quantity, target_new_customers, is_latest
FROM stg_sales_targets_versioned""", ("stg_sales_targets_versioned",))
_CTES["fact_returns"] = ("""
SELECT return_id, original_order_id, return_date AS date_key, customer_id, employee_id,
       product_id, region, province, return_quantity, unit_price, return_amount,
       return_reason, status
FROM stg_return_transactions""", ("stg_return_transactions",))


def with_tables(final: str, *needed: str) -> str:
    """Prefix ``final`` with the CTEs of ``needed`` and everything they read."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _CTES[name][1]:
            visit(dep)
        order.append(name)

    for name in needed:
        visit(name)
    if not order:
        return final
    body = ",\n".join(f"{name} AS ({_CTES[name][0]})" for name in order)
    return f"WITH {body}\n{final}"


def table_sql(name: str) -> str:
    """The whole of one warehouse table."""
    return with_tables(f"SELECT * FROM {name}", name)


STG_SALES_TRANSACTIONS_SQL = table_sql("stg_sales_transactions")
STG_CUSTOMERS_SQL = table_sql("stg_customers")
STG_PRODUCTS_SQL = table_sql("stg_products")
STG_EMPLOYEES_SQL = table_sql("stg_employees")
STG_DISTRIBUTOR_MASTER_SQL = table_sql("stg_distributor_master")
STG_DISTRIBUTOR_ORDERS_SQL = table_sql("stg_distributor_orders")
STG_SALES_TARGETS_VERSIONED_SQL = table_sql("stg_sales_targets_versioned")
STG_TERRITORY_MAPPING_SQL = table_sql("stg_territory_mapping")
STG_PROMOTION_PROGRAM_SQL = table_sql("stg_promotion_program")
STG_RETURN_TRANSACTIONS_SQL = table_sql("stg_return_transactions")
DIM_DATE_SQL = table_sql("dim_date")
DIM_EMPLOYEES_SQL = table_sql("dim_employees")
DIM_CUSTOMERS_SQL = table_sql("dim_customers")
DIM_PRODUCTS_SQL = table_sql("dim_products")
DIM_DISTRIBUTORS_SQL = table_sql("dim_distributors")
FACT_TARGETS_SQL = table_sql("fact_targets")
FACT_RETURNS_SQL = table_sql("fact_returns")


# Checks.

_NULL_KEYS = (("stg_sales_transactions", "order_id"), ("stg_customers", "customer_id"),
              ("stg_products", "product_id"), ("stg_employees", "employee_id"))
_UNIQUE_KEYS = (
    ("stg_sales_transactions", ("order_id", "product_id")),
    ("stg_customers", ("customer_id",)),
    ("stg_products", ("product_id",)),
    ("stg_employees", ("employee_id", "version")),
    ("stg_distributor_master", ("distributor_id",)),
    ("stg_distributor_orders", ("order_id",)),
    ("stg_promotion_program", ("promotion_id",)),
    ("stg_return_transactions", ("return_id",)),
    ("dim_customers", ("customer_id",)),
    ("dim_products", ("product_id",)),
    ("dim_distributors", ("distributor_id",)),
)


def _null_key_rows() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
        f"CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_count FROM {t}"
        for t, k in _NULL_KEYS)


def _duplicate_rows() -> str:
    parts = []
    for t, keys in _UNIQUE_KEYS:
        k2 = keys[1] if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT '{t}' AS table_name, {keys[0]} AS key_1, {k2} AS key_2, "
                     f"CAST(count(*) AS BIGINT) AS row_count FROM {t} "
                     f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


_FLAG_ROWS = """
SELECT 'target_latest' AS check_name, employee_id, year, month,
       CAST(count(*) FILTER (WHERE is_latest) AS BIGINT) AS flagged_count
FROM stg_sales_targets_versioned GROUP BY employee_id, year, month
HAVING count(*) FILTER (WHERE is_latest) <> 1
UNION ALL
SELECT 'employee_current', employee_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
       CAST(count(*) FILTER (WHERE is_current) AS BIGINT)
FROM dim_employees GROUP BY employee_id HAVING count(*) FILTER (WHERE is_current) <> 1"""


NULL_KEY_COUNTS_SQL = with_tables(_null_key_rows(), *(t for t, _ in _NULL_KEYS))
DUPLICATE_KEY_REPORT_SQL = with_tables(_duplicate_rows(), *(t for t, _ in _UNIQUE_KEYS))
REPEATED_KEY_REPORT_SQL = with_tables("""
SELECT 'stg_territory_mapping' AS table_name, territory_id AS key_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM stg_territory_mapping GROUP BY territory_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_employees', employee_id, CAST(count(*) AS BIGINT)
FROM dim_employees GROUP BY employee_id HAVING count(*) > 1""",
                                      "stg_territory_mapping", "dim_employees")
EXACTLY_ONE_FLAG_CHECK_SQL = with_tables(_FLAG_ROWS, "stg_sales_targets_versioned",
                                         "dim_employees")


def _profile(spec: RawSpec) -> str:
    keys = spec.profile_key
    filled = " AND ".join(f"{k} IS NOT NULL AND {k} <> ''" for k in keys)
    distinct = (f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {spec.table} "
                f"WHERE {filled}))")
    return (f"SELECT '{spec.table}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows, "
            f"CAST(count(*) FILTER (WHERE NOT ({filled})) AS BIGINT) AS blank_keys, "
            f"CAST({distinct} AS BIGINT) AS distinct_keys, "
            f"CAST(count(*) FILTER (WHERE {filled}) - {distinct} AS BIGINT) AS surplus_rows "
            f"FROM {spec.table}")


RAW_KEY_PROFILE_SQL = "\nUNION ALL\n".join(_profile(s) for s in specs.SILVER_ORDER)
TOP_TARGET_VERSION_GROUPS_SQL = with_tables("""
SELECT employee_id, year, month, CAST(count(*) AS BIGINT) AS version_count
FROM stg_sales_targets_versioned GROUP BY employee_id, year, month
ORDER BY version_count DESC, employee_id, year, month LIMIT 20""",
                                            "stg_sales_targets_versioned")


# Analytical queries.

def _label(col: str) -> str:
    """NFC, surrounding white space removed, lower case."""
    return (f"lower(regexp_replace(nfc_normalize({col}), '^[ \\t\\n\\r\\f\\v]+|"
            f"[ \\t\\n\\r\\f\\v]+$', '', 'g'))")


_YM = ("CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month")


MONTHLY_SALES_BY_REGION_CHANNEL_SQL = with_tables(f"""
SELECT {_YM}, {_label('region')} AS region, {_label('channel')} AS channel,
       CAST(sum(net_amount) AS DECIMAL(30,4)) AS net_sales,
       CAST(sum(gross_amount) AS DECIMAL(30,4)) AS gross_sales,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM {sales_lines('region', 'channel', 'order_id', 'net_amount', 'gross_amount')} s GROUP BY 1, 2, 3, 4""")

FISCAL_YEAR_SALES_SUMMARY_SQL = with_tables(f"""
SELECT CAST(CASE WHEN month(date_key) >= 9 THEN year(date_key) ELSE year(date_key) - 1 END
            AS INTEGER) AS fiscal_year,
       CAST(sum(net_amount) AS DECIMAL(30,4)) AS net_sales,
       CAST(sum(gross_amount) AS DECIMAL(30,4)) AS gross_sales,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       min(date_key) AS first_date, max(date_key) AS last_date
FROM {sales_lines('order_id', 'customer_id', 'net_amount', 'gross_amount')} s GROUP BY 1""")

NET_SALES_AFTER_RETURNS_SQL = with_tables(f"""
SELECT COALESCE(s.employee_id, r.employee_id) AS employee_id, COALESCE(s.year, r.year) AS year,
       COALESCE(s.month, r.month) AS month, CAST(s.sales AS DECIMAL(30,4)) AS sales,
       CAST(r.returns AS DECIMAL(30,4)) AS returns,
       CAST(COALESCE(s.sales, 0) - COALESCE(r.returns, 0) AS DECIMAL(31,4)) AS net_after_returns
FROM (SELECT employee_id, {_YM}, sum(net_amount) AS sales FROM {sales_lines('employee_id', 'net_amount')} x
      WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3) s
FULL OUTER JOIN (SELECT employee_id, {_YM}, sum(return_amount) AS returns FROM {_returns('employee_id', 'return_amount')}
      WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3) r
  ON s.employee_id = r.employee_id AND s.year IS NOT DISTINCT FROM r.year
 AND s.month IS NOT DISTINCT FROM r.month""")

RETURN_RATE_BY_PRODUCT_SQL = with_tables(f"""
SELECT COALESCE(s.product_id, r.product_id) AS product_id,
       CAST(s.sold AS DECIMAL(30,4)) AS sold_quantity,
       CAST(r.ret AS DECIMAL(30,4)) AS returned_quantity,
       CASE WHEN s.sold IS NULL OR r.ret IS NULL OR s.sold = 0 THEN NULL
            ELSE CAST(r.ret AS DOUBLE) / CAST(s.sold AS DOUBLE) END AS return_rate
FROM (SELECT product_id, sum(quantity) AS sold FROM {sales_lines('product_id', 'quantity')}
      WHERE product_id IS NOT NULL GROUP BY 1) s
FULL OUTER JOIN (SELECT product_id, sum(return_quantity) AS ret FROM {_returns('product_id', 'return_quantity')}
      WHERE product_id IS NOT NULL GROUP BY 1) r ON s.product_id = r.product_id""")

TOP_CUSTOMERS_BY_NET_SALES_SQL = with_tables(f"""
SELECT CAST(row_number() OVER (ORDER BY t.net_sales DESC, t.customer_id) AS INTEGER) AS rank,
       t.customer_id, c.customer_name, CAST(t.net_sales AS DECIMAL(30,4)) AS net_sales,
       t.line_count
FROM (SELECT customer_id, sum(net_amount) AS net_sales, CAST(count(*) AS BIGINT) AS line_count
      FROM {sales_lines('customer_id', 'net_amount')} WHERE customer_id IS NOT NULL GROUP BY 1
      HAVING sum(net_amount) IS NOT NULL ORDER BY net_sales DESC, customer_id LIMIT 20) t
LEFT JOIN dim_customers c ON c.customer_id = t.customer_id""",
                                             "dim_customers")

PROMOTION_WINDOW_SALES_SQL = with_tables(f"""
SELECT p.promotion_id, p.promotion_name, p.start_date, p.end_date,
       CAST(count(s.order_id) AS BIGINT) AS line_count,
       CAST(sum(s.net_amount) AS DECIMAL(30,4)) AS net_sales
FROM stg_promotion_program p
LEFT JOIN {sales_lines('order_id', 'product_id', 'net_amount')} s
  ON s.order_date BETWEEN p.start_date AND p.end_date
 AND (trim(p.applicable_products) = 'ALL'
      OR list_contains(list_transform(string_split(p.applicable_products, ','), lambda x: trim(x)),
                       s.product_id))
GROUP BY 1, 2, 3, 4""", "stg_promotion_program")

DISTRIBUTOR_MONTHLY_FILL_RATE_SQL = with_tables(f"""
SELECT distributor_id, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(fill_rate_pct) AS DOUBLE) / count(fill_rate_pct) AS avg_fill_rate_pct,
       CAST(sum(gross_amount) AS DECIMAL(30,4)) AS total_gross_amount,
       CAST(sum(delivered_amount) AS DECIMAL(30,4)) AS total_delivered_amount,
       CAST(count(*) FILTER (WHERE qty_delivered IS NULL) AS BIGINT) AS undelivered_orders
FROM {_orders('distributor_id', 'order_date', 'fill_rate_pct', 'gross_amount',
              'delivered_amount', 'qty_delivered')} GROUP BY 1, 2, 3""")

ONTIME_RATE_BY_REGION_SQL = with_tables(f"""
SELECT {_label('region')} AS region, CAST(year(order_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE ontime_delivery IN ('Y', 'true', 'True', '1')) AS BIGINT)
           AS ontime_orders,
       CAST(count(*) FILTER (WHERE ontime_delivery IN ('Y', 'true', 'True', '1')) AS DOUBLE)
           / count(*) AS ontime_rate
FROM {_orders('region', 'order_date', 'ontime_delivery')} GROUP BY 1, 2""")

TARGET_REVISION_HISTORY_SQL = with_tables("""
SELECT employee_id, year, month, CAST(count(*) AS BIGINT) AS version_count,
       max(plan_version) FILTER (WHERE is_latest) AS latest_plan_version,
       max(target_revenue) FILTER (WHERE is_latest) AS latest_target,
       max(target_revenue) FILTER (WHERE rn = 1) AS original_target,
       CAST(max(target_revenue) FILTER (WHERE is_latest)
            - max(target_revenue) FILTER (WHERE rn = 1) AS DECIMAL(21,4)) AS revision
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, year, month ORDER BY
             effective_from ASC NULLS FIRST, version_date ASC NULLS FIRST,
             _ingested_at ASC NULLS FIRST, _source_file ASC NULLS FIRST) AS rn
      FROM stg_sales_targets_versioned) t
GROUP BY 1, 2, 3 HAVING count(*) >= 2""", "stg_sales_targets_versioned")

_ACTIVE = ("effective_date <= DATE '2025-12-31' AND "
           "(expiry_date IS NULL OR expiry_date >= DATE '2025-12-31')")

CUSTOMERS_WITHOUT_TERRITORY_SQL = with_tables(f"""
SELECT c.customer_id, c.customer_name, c.province, c.region, c.channel
FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM stg_territory_mapping t
                  WHERE t.customer_id = c.customer_id AND {_ACTIVE})""",
                                              "dim_customers", "stg_territory_mapping")

LATE_ARRIVING_SALES_LINES_SQL = """
SELECT _source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE lag_days > 2) AS BIGINT) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, min(_ingested_at) AS first_ingested_at
FROM (SELECT _source_file, _ingested_at,
             CAST(_ingested_at AS DATE) - TRY_CAST(order_date AS DATE) AS lag_days
      FROM sales_transactions
      WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(order_date AS DATE) IS NOT NULL) s
GROUP BY 1"""

EMPLOYEE_REGION_CHANGES_SQL = with_tables("""
SELECT employee_id, CAST(count(*) AS BIGINT) AS version_count,
       CAST(count(DISTINCT region) AS BIGINT) AS region_count,
       max(region) FILTER (WHERE first_row) AS first_region,
       max(region) FILTER (WHERE is_current) AS current_region
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY employee_sk) = 1
             AS first_row FROM dim_employees) e
GROUP BY 1 HAVING count(DISTINCT region) >= 2""", "dim_employees")

EMPLOYEE_TERRITORY_COVERAGE_SQL = with_tables(f"""
SELECT employee_id, CAST(count(DISTINCT territory_id) AS BIGINT) AS territories,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS active_rows
FROM stg_territory_mapping WHERE employee_id IS NOT NULL AND {_ACTIVE} GROUP BY 1""",
                                              "stg_territory_mapping")

SALES_BY_WEEKDAY_SQL = with_tables(f"""
SELECT d.fiscal_year, d.day_of_week, d.day_name,
       CAST(sum(s.net_amount) AS DECIMAL(30,4)) AS net_sales,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT d.date_key) AS BIGINT) AS active_days
FROM {sales_lines('net_amount')} s JOIN dim_date d ON d.date_key = s.order_date
GROUP BY 1, 2, 3""", "dim_date")


DELIVERY_DELAY_BY_DISTRIBUTOR_SQL = with_tables(f"""
SELECT distributor_id, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS early_orders,
       CAST(count(*) FILTER (WHERE delay = 0) AS BIGINT) AS on_date_orders,
       CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS late_orders,
       CAST(sum(delay) AS DOUBLE) / count(delay) AS mean_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT distributor_id, actual_delivery_date - expected_delivery_date AS delay
      FROM {_orders('distributor_id', 'expected_delivery_date', 'actual_delivery_date')}
      WHERE expected_delivery_date IS NOT NULL AND actual_delivery_date IS NOT NULL) o
GROUP BY 1""")

RETURNS_BY_REASON_MONTH_SQL = with_tables(f"""
SELECT {_label('return_reason')} AS return_reason, status, {_YM},
       CAST(count(*) AS BIGINT) AS returns,
       CAST(sum(return_quantity) AS DECIMAL(30,4)) AS return_quantity,
       CAST(sum(return_amount) AS DECIMAL(30,4)) AS return_amount
FROM {_returns('return_reason', 'status', 'return_quantity', 'return_amount')} GROUP BY 1, 2, 3, 4""")


# Whole-warehouse refresh and the streaming results.

STREAMING_SALES_UPSERT_SQL = STG_SALES_TRANSACTIONS_SQL
STREAMING_MONTHLY_ACTUALS_SQL = """
SELECT employee_id, CAST(date_part('year', order_date) AS INTEGER), CAST(date_part('month', order_date) AS INTEGER),
       CAST(sum(net_amount) AS DECIMAL(30,4))
FROM (""" + STG_SALES_TRANSACTIONS_SQL + ") WHERE employee_id IS NOT NULL GROUP BY ALL"
EMPLOYEE_SCD2_MERGE_ROWS_SQL = with_tables(f"""
SELECT {_EMPLOYEE}, effective_date AS effective_from,
       COALESCE(lead(effective_date) OVER w - 1, resign_date) AS effective_to,
       lead(effective_date) OVER w IS NULL AS is_current
FROM (SELECT * FROM stg_employees WHERE effective_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY employee_id, version
                                 ORDER BY _ingested_at DESC, 1) = 1) e
WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, version NULLS LAST,
             _ingested_at)""", "stg_employees")

PROMOTION_COST_EFFICIENCY_SQL = with_tables(f"""
SELECT p.promotion_id, p.promotion_name, p.promotion_type, p.budget_vnd, p.actual_cost_vnd,
       CAST(count(s.order_id) AS BIGINT) AS line_count,
       CAST(sum(s.net_amount) AS DECIMAL(30,4)) AS net_sales,
       CASE WHEN p.budget_vnd = 0 THEN NULL
            ELSE CAST(p.actual_cost_vnd AS DOUBLE) / CAST(p.budget_vnd AS DOUBLE) END
           AS budget_used,
       CASE WHEN sum(s.net_amount) = 0 THEN NULL
            ELSE CAST(p.actual_cost_vnd AS DOUBLE)
                 / CAST(CAST(sum(s.net_amount) AS DECIMAL(30,4)) AS DOUBLE) END
           AS cost_per_net_sales
FROM stg_promotion_program p
LEFT JOIN {sales_lines('order_id', 'product_id', 'net_amount')} s
  ON s.order_date BETWEEN p.start_date AND p.end_date
 AND (trim(p.applicable_products) = 'ALL'
      OR list_contains(list_transform(string_split(p.applicable_products, ','),
                                      lambda x: trim(x)), s.product_id))
GROUP BY 1, 2, 3, 4, 5""", "stg_promotion_program")

DISTRIBUTOR_SELL_IN_VS_SELL_OUT_SQL = with_tables(f"""
SELECT COALESCE(i.year, o.year) AS year, COALESCE(i.month, o.month) AS month,
       COALESCE(i.region, o.region) AS region,
       COALESCE(i.product_category, o.product_category) AS product_category,
       CAST(COALESCE(i.orders, 0) AS BIGINT) AS sell_in_orders,
       CAST(i.delivered AS DECIMAL(30,4)) AS sell_in_delivered,
       CAST(COALESCE(o.lines, 0) AS BIGINT) AS sell_out_lines,
       CAST(o.net AS DECIMAL(30,4)) AS sell_out_net,
       CASE WHEN i.delivered = 0 THEN NULL
            ELSE CAST(CAST(o.net AS DECIMAL(30,4)) AS DOUBLE)
                 / CAST(CAST(i.delivered AS DECIMAL(30,4)) AS DOUBLE) END AS sell_through
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year,
             CAST(month(order_date) AS INTEGER) AS month, {_label('region')} AS region,
             {_label('product_category')} AS product_category, count(*) AS orders,
             sum(delivered_amount) AS delivered
      FROM {_orders('order_date', 'region', 'product_category', 'delivered_amount')} GROUP BY 1, 2, 3, 4) i
FULL OUTER JOIN
     (SELECT CAST(year(order_date) AS INTEGER) AS year,
             CAST(month(order_date) AS INTEGER) AS month, {_label('region')} AS region,
             {_label('product_category')} AS product_category, count(*) AS lines,
             sum(net_amount) AS net
      FROM {sales_lines('region', 'product_category', 'net_amount')} GROUP BY 1, 2, 3, 4) o
  ON i.year IS NOT DISTINCT FROM o.year AND i.month IS NOT DISTINCT FROM o.month
 AND i.region IS NOT DISTINCT FROM o.region
 AND i.product_category IS NOT DISTINCT FROM o.product_category""")
