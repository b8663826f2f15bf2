"""Reference SQL (DuckDB dialect) for the governed feeds and their layers.

Each feed's rule cascade is a chain of common table expressions: a ``CASE``
per group of row rules, a windowed count and ``ROW_NUMBER`` survivor for
duplicate rules, and ``NOT IN`` look-ups for references.  The chains are
generated from the same rule lists the loaders apply.
"""

from __future__ import annotations

from lakekit.operators import ingest
from lakekit.plans.sales_sql import half_up_ratio
from lakekit.sources.tables import SCHEMAS

EMAIL_RE = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$"


def _columns(table: str) -> list[tuple[str, str]]:
    out = []
    for part in SCHEMAS[table].split(", "):
        name, _, dtype = part.strip().partition(" ")
        out.append((name, dtype))
    return out


def _in(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _cascade(prefix: str, table: str, upper: tuple[str, ...], lower: tuple[str, ...], rules: list[tuple]) -> str:
    """CTEs ``{prefix}_0`` .. ``{prefix}_final`` tagging every row of ``table`` with ``reason``."""
    cols = _columns(table)
    names = [c for c, _ in cols]
    exprs = []
    for c, t in cols:
        if t == "string":
            e = f"TRIM({c}, ' ')"
            if c in upper:
                e = f"UPPER({e})"
            elif c in lower:
                e = f"LOWER({e})"
            exprs.append(f"{e} AS {c}")
        else:
            exprs.append(c)
    ctes = [f"{prefix}_0 AS (SELECT {', '.join(exprs)}, NULL::VARCHAR AS reason FROM {table})"]
    step = 0
    pending: list[tuple[str, str]] = []
    order = ", ".join(f"{c} NULLS LAST" for c in names)

    def flush():
        nonlocal step
        if not pending:
            return
        whens = " ".join(f"WHEN reason IS NULL AND ({cond}) THEN '{r}'" for r, cond in pending)
        ctes.append(
            f"{prefix}_{step + 1} AS (SELECT * REPLACE (CASE {whens} ELSE reason END AS reason) FROM {prefix}_{step})"
        )
        step += 1
        pending.clear()

    for rule in rules:
        kind = rule[0]
        if kind == "row":
            pending.append((rule[1], rule[2]))
            continue
        flush()
        prev, cur = f"{prefix}_{step}", f"{prefix}_{step + 1}"
        if kind == "dup":
            key = rule[2]
            ctes.append(
                f"{cur}_n AS (SELECT *, COUNT(*) FILTER (WHERE reason IS NULL) OVER (PARTITION BY {key}) AS copies "
                f"FROM {prev})"
            )
            ctes.append(
                f"{cur} AS (SELECT * EXCLUDE (copies) REPLACE (CASE WHEN reason IS NULL AND copies > 1 THEN '{rule[1]}' "
                f"ELSE reason END AS reason) FROM {cur}_n "
                f"UNION ALL SELECT * EXCLUDE (copies, rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} "
                f"ORDER BY {order}) AS rn FROM {cur}_n WHERE reason IS NULL AND copies > 1) WHERE rn = 1)"
            )
        elif kind == "ref":
            _, reason, col, parent_sql, null_passes = rule
            parent = parent_sql.format(prev=prev)
            missing = f"{col} NOT IN (SELECT k FROM ({parent}) p(k) WHERE k IS NOT NULL)"
            cond = f"{col} IS NOT NULL AND {missing}" if null_passes else f"({col} IS NULL OR {missing})"
            ctes.append(
                f"{cur} AS (SELECT * REPLACE (CASE WHEN reason IS NULL AND {cond} THEN '{reason}' ELSE reason END "
                f"AS reason) FROM {prev})"
            )
        elif kind == "amount":
            _, reason, orders_cte = rule
            ctes.append(
                f"{cur} AS (SELECT x.* REPLACE (CASE WHEN x.reason IS NULL AND x.transaction_amount <> o.total_amount "
                f"THEN '{reason}' ELSE x.reason END AS reason) FROM {prev} x LEFT JOIN "
                f"(SELECT order_id, total_amount FROM {orders_cte} WHERE reason IS NULL) o ON x.order_id = o.order_id)"
            )
        step += 1
    flush()
    ctes.append(f"{prefix}_final AS (SELECT * FROM {prefix}_{step})")
    return ",\n".join(ctes)


def _required(cols: list[str], blank: list[str]) -> tuple:
    parts = [f"{c} IS NULL" for c in cols] + [f"{c} = ''" for c in blank]
    return ("row", "REQUIRED_FIELD_MISSING", " OR ".join(parts))


def _enum(col: str, values: list[str], reason: str) -> tuple:
    return ("row", reason, f"{col} IS NULL OR {col} NOT IN ({_in(values)})")


CUSTOMERS = _cascade("cu", "shoppers", ("state", "customer_type", "status"), (), [
    _required(["customer_id", "first_name", "last_name", "registration_date"], ["customer_id", "first_name", "last_name"]),
    ("dup", "DUPLICATE_CUSTOMER_ID", "customer_id"),
])
PRODUCTS = _cascade("pr", "products", ("category", "subcategory", "product_status"), (), [
    _required(["product_id", "product_name", "category", "unit_cost", "selling_price", "product_status"],
              ["product_id", "product_name", "category"]),
    ("row", "NEGATIVE_PRICE", "unit_cost < 0 OR selling_price < 0"),
    ("row", "INVALID_TAX_RATE", "tax_rate < 0 OR tax_rate > 100"),
    _enum("product_status", ingest.PRODUCT_STATUSES, "INVALID_PRODUCT_STATUS"),
    ("dup", "DUPLICATE_PRODUCT_ID", "product_id"),
    ("row", "SELLING_PRICE_BELOW_COST", "selling_price < unit_cost"),
])
EMPLOYEES = _cascade("em", "staff", ("department", "employment_status", "employment_type"), ("email",), [
    _required(["employee_id", "first_name", "last_name", "email", "department", "job_title", "employment_status",
               "employment_type", "joining_date"], ["employee_id", "first_name", "last_name", "email"]),
    ("row", "INVALID_EMAIL_FORMAT", f"email IS NULL OR NOT regexp_matches(email, '{EMAIL_RE}')"),
    ("row", "INVALID_EMPLOYEE_ID", "employee_id IS NULL OR NOT regexp_matches(employee_id, '^EMP[0-9]{6}$')"),
    _enum("department", ingest.DEPARTMENTS, "INVALID_DEPARTMENT"),
    _enum("employment_status", ingest.EMPLOYMENT_STATUSES, "INVALID_EMPLOYMENT_STATUS"),
    _enum("employment_type", ingest.EMPLOYMENT_TYPES, "INVALID_EMPLOYMENT_TYPE"),
    ("row", "INVALID_ANNUAL_SALARY", "annual_salary < 0"),
    ("row", "FUTURE_JOINING_DATE", "joining_date > DATE '2026-06-30'"),
    ("dup", "DUPLICATE_EMPLOYEE_ID", "employee_id"),
    ("ref", "MANAGER_NOT_FOUND", "manager_id", "SELECT employee_id FROM {prev} WHERE reason IS NULL", True),
])
STORES = _cascade("st", "stores", ("store_type", "state", "region", "store_status"), (), [
    _required(["store_id", "store_name", "store_type", "city", "state", "region", "store_status"],
              ["store_id", "store_name", "city", "state", "region"]),
    _enum("store_type", ingest.STORE_TYPES, "INVALID_STORE_TYPE"),
    _enum("region", ingest.REGIONS, "INVALID_REGION"),
    _enum("store_status", ingest.STORE_STATUSES, "INVALID_STORE_STATUS"),
    ("row", "INVALID_POSTAL_CODE", "NOT regexp_matches(postal_code, '^[0-9]{6}$')"),
    ("dup", "DUPLICATE_STORE_ID", "store_id"),
    ("ref", "MANAGER_NOT_FOUND", "manager_id", "SELECT employee_id FROM em_final WHERE reason IS NULL", True),
    ("row", "FUTURE_OPENING_DATE", "opening_date > DATE '2026-06-30'"),
])
ORDERS = _cascade("od", "shop_orders", ("order_status", "payment_method"), (), [
    _required(["order_id", "customer_id", "store_id", "order_date", "total_amount"],
              ["order_id", "customer_id", "store_id"]),
    ("row", "NEGATIVE_ORDER_AMOUNT", "total_amount < 0"),
    _enum("order_status", ingest.ORDER_STATUSES, "INVALID_ORDER_STATUS"),
    _enum("payment_method", ingest.PAYMENT_METHODS, "INVALID_PAYMENT_METHOD"),
    ("dup", "DUPLICATE_ORDER_ID", "order_id"),
    ("ref", "CUSTOMER_NOT_FOUND", "customer_id", "SELECT customer_id FROM cu_final WHERE reason IS NULL", False),
    ("ref", "STORE_NOT_FOUND", "store_id", "SELECT store_id FROM st_final WHERE reason IS NULL", False),
])
PAYMENTS = _cascade("pa", "payments", ("payment_method", "payment_status", "currency", "payment_provider"), (), [
    _required(["payment_id", "order_id", "customer_id", "payment_method", "payment_status", "transaction_amount",
               "currency", "transaction_timestamp"], ["payment_id", "order_id", "customer_id"]),
    ("row", "INVALID_PAYMENT_ID", "payment_id IS NULL OR NOT regexp_matches(payment_id, '^PAY[0-9]{8}$')"),
    _enum("payment_method", ingest.PAYMENT_METHODS, "INVALID_PAYMENT_METHOD"),
    _enum("payment_status", ingest.PAYMENT_STATUSES, "INVALID_PAYMENT_STATUS"),
    ("row", "NEGATIVE_PAYMENT_AMOUNT", "transaction_amount < 0"),
    _enum("currency", ingest.CURRENCIES, "INVALID_CURRENCY"),
    ("row", "INVALID_CARD_LAST4", "NOT regexp_matches(card_last4, '^[0-9]{4}$')"),
    ("dup", "DUPLICATE_PAYMENT_ID", "payment_id"),
    ("ref", "ORDER_NOT_FOUND", "order_id", "SELECT order_id FROM od_final WHERE reason IS NULL", False),
    ("ref", "CUSTOMER_NOT_FOUND", "customer_id", "SELECT customer_id FROM cu_final WHERE reason IS NULL", False),
    ("amount", "PAYMENT_ORDER_AMOUNT_MISMATCH", "od_final"),
])

_ALL = ",\n".join([CUSTOMERS, PRODUCTS, EMPLOYEES, STORES, ORDERS, PAYMENTS])


def _select(cols: str, cte: str) -> str:
    return f"WITH {_ALL}\nSELECT {cols}, reason AS quarantine_reason FROM {cte}"


CUSTOMER_INGEST_SQL = _select(
    "customer_id, first_name, last_name, email, phone, customer_type, status, state, country, registration_date, "
    "created_at", "cu_final")
PRODUCT_INGEST_SQL = _select(
    "product_id, product_name, category, subcategory, unit_cost, selling_price, tax_rate, product_status", "pr_final")
EMPLOYEE_INGEST_SQL = _select(
    "employee_id, first_name, last_name, email, department, job_title, manager_id, employment_status, "
    "employment_type, annual_salary, joining_date", "em_final")
STORE_INGEST_SQL = _select(
    "store_id, store_name, store_type, city, state, postal_code, region, manager_id, opening_date, store_status",
    "st_final")
ORDER_INGEST_SQL = _select(
    "order_id, customer_id, store_id, product_id, order_date, total_amount, payment_method, order_status", "od_final")
PAYMENT_INGEST_SQL = _select(
    "payment_id, order_id, customer_id, payment_method, payment_status, transaction_amount, currency, "
    "transaction_timestamp, card_last4", "pa_final")


def _audit(name: str, cte: str, raw: str) -> str:
    return f"""
SELECT '{name}' AS pipeline_name, r AS reason,
       (SELECT COUNT(*) FROM {raw}) AS source_count,
       (SELECT COUNT(*) FROM {cte} WHERE reason IS NULL) AS target_count,
       COUNT(*) AS invalid_count,
       CASE WHEN r LIKE 'DUPLICATE\\_%' ESCAPE '\\' THEN COUNT(*) ELSE 0 END AS duplicate_count
FROM (SELECT reason AS r FROM {cte} WHERE reason IS NOT NULL) GROUP BY r
UNION ALL
SELECT '{name}', 'ALL', (SELECT COUNT(*) FROM {raw}), (SELECT COUNT(*) FROM {cte} WHERE reason IS NULL),
       (SELECT COUNT(*) FROM {cte} WHERE reason IS NOT NULL),
       (SELECT COUNT(*) FROM {cte} WHERE reason LIKE 'DUPLICATE\\_%' ESCAPE '\\')
"""


INGESTION_AUDIT_SQL = f"WITH {_ALL}\n" + "UNION ALL".join(
    _audit(n, c, r) for n, c, r in [
        ("customer_ingestion", "cu_final", "shoppers"), ("product_ingestion", "pr_final", "products"),
        ("employee_ingestion", "em_final", "staff"), ("store_ingestion", "st_final", "stores"),
        ("order_ingestion", "od_final", "shop_orders"), ("payment_ingestion", "pa_final", "payments"),
    ]
)

ORDER_ROW_ORDER = ", ".join(f"{c} NULLS LAST" for c, _ in _columns("shop_orders"))
PAYMENT_ROW_ORDER = ", ".join(f"{c} NULLS LAST" for c, _ in _columns("payments"))

PAYMENT_ORDER_MISMATCH_SQL = f"""
WITH o AS (SELECT * FROM (SELECT TRIM(order_id, ' ') AS k, total_amount,
                                 ROW_NUMBER() OVER (PARTITION BY TRIM(order_id, ' ') ORDER BY {ORDER_ROW_ORDER}) AS rn
                          FROM shop_orders) WHERE rn = 1)
SELECT p.payment_id, p.order_id, p.transaction_amount, o.total_amount,
       CAST(p.transaction_amount - o.total_amount AS DECIMAL(18,2)) AS difference
FROM payments p JOIN o ON TRIM(p.order_id, ' ') = o.k
WHERE p.transaction_amount IS NOT NULL AND o.total_amount IS NOT NULL AND p.transaction_amount <> o.total_amount
"""

PRIMARY_KEY_CHECK_SQL = """
SELECT DISTINCT *, CASE WHEN order_id IS NULL THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS issue
FROM shop_orders
WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1)
"""

_TITLE = "array_to_string(list_transform(string_split(LOWER(TRIM({c})), ' '), lambda w: UPPER(w[1]) || w[2:]), ' ')"

CUSTOMER_SILVER_CTE = f"""
{CUSTOMERS},
cs AS (
  SELECT customer_id, {_TITLE.format(c='first_name')} AS first_name, {_TITLE.format(c='last_name')} AS last_name,
         NULLIF(LOWER(TRIM(email)), '') AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         UPPER(TRIM(country)) AS country, customer_type, status, registration_date, date_of_birth,
         TIMESTAMPTZ '2026-07-01 01:00:00+00' AS updated_at
  FROM cu_final WHERE reason IS NULL
)
"""

TRANSACTION_SILVER_CTE = f"""
ts AS (
  SELECT transaction_id, customer_id, transaction_date, amount, country, updated_at FROM (
    SELECT TRIM(payment_id, ' ') AS transaction_id, TRIM(customer_id, ' ') AS customer_id,
           CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
           transaction_amount AS amount, UPPER(TRIM(country)) AS country,
           TIMESTAMPTZ '2026-07-01 01:00:00+00' AS updated_at,
           ROW_NUMBER() OVER (PARTITION BY TRIM(payment_id, ' ')
                              ORDER BY transaction_timestamp DESC NULLS LAST, {PAYMENT_ROW_ORDER}) AS rn
    FROM payments) WHERE rn = 1 AND amount >= 0
)
"""

CUSTOMER_SILVER_SQL = f"WITH {CUSTOMER_SILVER_CTE} SELECT * FROM cs"
TRANSACTION_SILVER_SQL = f"WITH {TRANSACTION_SILVER_CTE} SELECT * FROM ts"

CUSTOMER_360_SQL = f"""
WITH {CUSTOMER_SILVER_CTE}, {TRANSACTION_SILVER_CTE},
sp AS (SELECT customer_id, COUNT(*) AS n, SUM(amount) AS total, COUNT(amount) AS an,
              MAX(transaction_date) AS last_date FROM ts GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country,
       COALESCE(sp.n, 0)::BIGINT AS total_transactions,
       CAST(COALESCE(sp.total, 0) AS DECIMAL(18,2)) AS total_spend,
       CASE WHEN sp.an > 0 THEN CAST({half_up_ratio('sp.total', 'sp.an', 2, 6)} AS DECIMAL(22,6)) END
         AS average_transaction_value,
       sp.last_date AS last_transaction_date,
       CASE WHEN COALESCE(sp.total, 0) >= 100000 THEN 'PLATINUM' WHEN COALESCE(sp.total, 0) >= 50000 THEN 'GOLD'
            WHEN COALESCE(sp.total, 0) >= 10000 THEN 'SILVER' ELSE 'STANDARD' END AS customer_tier
FROM cs c LEFT JOIN sp ON c.customer_id = sp.customer_id
"""

TRANSACTION_GOLD_SQL = f"""
WITH {TRANSACTION_SILVER_CTE}
SELECT transaction_id, customer_id, transaction_date, amount, country,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter,
       CASE WHEN amount > 0 THEN 'COMPLETED' ELSE 'INVALID' END AS transaction_status
FROM ts
"""

_EMAIL_MASK = (
    "CASE WHEN {c} IS NULL THEN NULL WHEN regexp_matches({c}, '^.[^@]*@') "
    "THEN regexp_replace({c}, '^(.)[^@]*(@.*)$', '\\1********\\2') ELSE '********' END"
)

CUSTOMER_SECURE_VIEW_SQL = f"""
WITH {CUSTOMER_SILVER_CTE}
SELECT customer_id, first_name, last_name, {_EMAIL_MASK.format(c='email')} AS email,
       CASE WHEN phone IS NULL THEN NULL WHEN length(phone) <= 4 THEN '******'
            ELSE substr(phone, 1, 2) || '******' || right(phone, 2) END AS phone,
       make_date(year(date_of_birth), 1, 1) AS date_of_birth, country
FROM cs
"""

EMPLOYEE_SECURE_VIEW_SQL = f"""
WITH {_ALL}
SELECT CASE WHEN employee_id IS NULL THEN NULL ELSE 'CUST****' END AS employee_reference,
       {_EMAIL_MASK.format(c='email')} AS email, department, job_title,
       CAST(ROUND(annual_salary, -4) AS DECIMAL(18,2)) AS annual_salary, manager_id, joining_date, employment_status
FROM em_final WHERE reason IS NULL AND department = 'OPERATIONS'
"""

PAYMENT_SECURE_VIEW_SQL = f"""
WITH {_ALL}
SELECT payment_id, order_id, CASE WHEN customer_id IS NULL THEN NULL ELSE 'CUST****' END AS customer_id,
       payment_method, payment_status, transaction_amount, currency,
       CASE WHEN card_last4 IS NULL THEN NULL ELSE '****' END AS card_last4, country
FROM pa_final WHERE reason IS NULL AND country = 'INDIA'
"""

ORDER_REGION_VIEW_SQL = f"""
WITH {_ALL}
SELECT order_id, customer_id, store_id, order_date, total_amount, order_status, region
FROM od_final WHERE reason IS NULL AND region = 'WEST'
"""

GOVERNED_FEEDS_LOAD_SQL = f"WITH {_ALL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed_name, {feed.rstrip('s')}_id AS record_id, reason AS quarantine_reason FROM {cte} WHERE reason IS NOT NULL"
    for feed, cte in (("customers", "cu_final"), ("products", "pr_final"), ("employees", "em_final"), ("stores", "st_final"),
                      ("orders", "od_final"), ("payments", "pa_final"))
)
