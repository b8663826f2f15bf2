"""Reference SQL (DuckDB dialect) for the sales jobs, used to test them.

Each constant states what one job returns over the raw tables registered as
views under their own names.  Prices are taken as their shortest decimal
text before any arithmetic, as the jobs do.
"""

def half_up_ratio(num: str, den: str, num_scale: int = 0, out_scale: int = 2) -> str:
    """SQL for ``num / den`` rounded half-up to ``out_scale`` places, exactly.

    DuckDB divides decimals in floating point, so the quotient is formed in
    integer arithmetic on a value scaled by ``10**num_scale``.
    """
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"(CAST(({den}) AS HUGEINT) * {10 ** num_scale})"
    unit = 10 ** out_scale
    step = "0." + "0" * (out_scale - 1) + "1" if out_scale else "1"
    return (
        f"((CASE WHEN {n} >= 0 THEN (2 * {n} * {unit} + {d}) // (2 * {d}) "
        f"ELSE -((2 * (-{n}) * {unit} + {d}) // (2 * {d})) END)::DECIMAL(36,0) * {step})"
    )


# Silver sales lines as a common table expression named ``silver``.
SILVER_SALES_CTE = """
silver AS (
  SELECT sale_id, store_id, customer_id, product_id, sale_date, quantity, price,
         CAST(ROUND(CAST(quantity AS DECIMAL(38,10)) * CAST(CAST(price AS VARCHAR) AS DECIMAL(28,10)), 2)
              AS DECIMAL(18,2)) AS sales_amount,
         source_file, ingested_at,
         TIMESTAMPTZ '2026-07-01 01:00:00+00' AS processing_timestamp,
         'ACTIVE' AS record_status
  FROM (
    SELECT sale_id,
           UPPER(TRIM(store_id, ' ')) AS store_id,
           UPPER(TRIM(COALESCE(customer_id, 'UNKNOWN'), ' ')) AS customer_id,
           UPPER(TRIM(COALESCE(product_id, 'UNKNOWN'), ' ')) AS product_id,
           sale_date, COALESCE(quantity, 0) AS quantity, COALESCE(price, 0.0) AS price,
           source_file, ingested_at
    FROM (
      SELECT *, ROW_NUMBER() OVER (
               PARTITION BY sale_id
               ORDER BY ingested_at DESC NULLS LAST, source_file NULLS LAST, quantity NULLS LAST,
                        price NULLS LAST, store_id NULLS LAST, customer_id NULLS LAST,
                        product_id NULLS LAST, sale_date NULLS LAST) AS rn
      FROM store_sales WHERE rescued_data IS NULL
    ) WHERE rn = 1
  ) WHERE quantity > 0 AND price > 0 AND sale_date <= DATE '2026-06-30'
)
"""

SILVER_SALES_SQL = f"WITH {SILVER_SALES_CTE} SELECT * FROM silver"

DAILY_SALES_SUMMARY_SQL = f"""
WITH {SILVER_SALES_CTE}
SELECT sale_date,
       COUNT(DISTINCT sale_id) AS total_orders,
       SUM(quantity)::BIGINT AS total_quantity,
       CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS total_revenue,
       CAST({half_up_ratio("SUM(sales_amount)", "COUNT(*)", 2)} AS DECIMAL(18,2)) AS average_order_value,
       CAST({half_up_ratio("SUM(CAST(CAST(price AS VARCHAR) AS DECIMAL(28,10)))", "COUNT(price)", 10)}
            AS DECIMAL(18,2)) AS average_selling_price,
       COUNT(DISTINCT customer_id) AS unique_customers,
       COUNT(DISTINCT product_id) AS unique_products,
       CAST({half_up_ratio("SUM(quantity)", "COUNT(DISTINCT sale_id)")} AS DECIMAL(18,2))
            AS average_items_per_order
FROM silver GROUP BY sale_date
"""

MONTHLY_REVENUE_SQL = f"""
WITH {SILVER_SALES_CTE}
SELECT DATE_TRUNC('month', sale_date)::DATE AS month,
       CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(DISTINCT sale_id) AS total_orders, SUM(quantity)::BIGINT AS total_quantity
FROM silver GROUP BY 1
"""

CATEGORY_REVENUE_SQL = f"""
WITH {SILVER_SALES_CTE},
master AS (
  SELECT product_key AS product_id, UPPER(TRIM(category, ' ')) AS category FROM (
    SELECT *, UPPER(TRIM(product_id, ' ')) AS product_key,
           ROW_NUMBER() OVER (PARTITION BY UPPER(TRIM(product_id, ' '))
             ORDER BY product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST,
                      subcategory NULLS LAST, brand NULLS LAST, supplier_id NULLS LAST,
                      unit_cost NULLS LAST, selling_price NULLS LAST, tax_rate NULLS LAST,
                      product_status NULLS LAST, launch_date NULLS LAST) AS rn
    FROM products) WHERE rn = 1 AND product_key IS NOT NULL
)
SELECT CASE WHEN m.category IS NULL OR m.category = '' THEN 'UNKNOWN' ELSE m.category END AS category,
       CAST(SUM(s.sales_amount) AS DECIMAL(18,2)) AS total_revenue,
       SUM(s.quantity)::BIGINT AS total_quantity, COUNT(*) AS total_orders
FROM silver s LEFT JOIN master m ON s.product_id = m.product_id
GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
WITH {SILVER_SALES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, total_revenue, total_quantity
FROM (SELECT product_id, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS total_revenue,
             SUM(quantity)::BIGINT AS total_quantity FROM silver GROUP BY product_id)
ORDER BY total_revenue DESC, product_id LIMIT 10
"""

TOP_STORES_SQL = f"""
WITH {SILVER_SALES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, store_id) AS INTEGER) AS rank,
       store_id, total_revenue, total_orders
FROM (SELECT store_id, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS total_revenue,
             COUNT(*) AS total_orders FROM silver WHERE store_id IS NOT NULL GROUP BY store_id)
ORDER BY total_revenue DESC, store_id LIMIT 10
"""

SALES_TREND_SQL = f"""
WITH {SILVER_SALES_CTE},
daily AS (SELECT sale_date, SUM(sales_amount) AS daily_revenue FROM silver GROUP BY sale_date)
SELECT d.sale_date, CAST(d.daily_revenue AS DECIMAL(18,2)) AS daily_revenue,
       CAST(d.daily_revenue - LAG(d.daily_revenue) OVER (ORDER BY d.sale_date) AS DECIMAL(18,2)) AS revenue_change,
       (SELECT CAST({half_up_ratio("SUM(e.daily_revenue)", "COUNT(*)", 2)} AS DECIMAL(18,2))
          FROM daily e WHERE e.sale_date BETWEEN d.sale_date - 6 AND d.sale_date) AS moving_avg_7d
FROM daily d
"""

CUSTOMER_GROWTH_SQL = f"""
WITH {SILVER_SALES_CTE},
firsts AS (SELECT customer_id, MIN(sale_date) AS first_purchase FROM silver
           WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id),
monthly AS (SELECT DATE_TRUNC('month', first_purchase)::DATE AS month, COUNT(*) AS new_customers
            FROM firsts GROUP BY 1)
SELECT month, new_customers,
       SUM(new_customers) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS cumulative_customers
FROM monthly
"""

NULL_CHECK_SQL = f"""
WITH t AS (SELECT COUNT(*) AS n,
  COUNT(*) FILTER (WHERE sale_id IS NULL) AS c1, COUNT(*) FILTER (WHERE store_id IS NULL) AS c2,
  COUNT(*) FILTER (WHERE customer_id IS NULL) AS c3, COUNT(*) FILTER (WHERE product_id IS NULL) AS c4,
  COUNT(*) FILTER (WHERE sale_date IS NULL) AS c5, COUNT(*) FILTER (WHERE quantity IS NULL) AS c6,
  COUNT(*) FILTER (WHERE price IS NULL) AS c7, COUNT(*) FILTER (WHERE source_file IS NULL) AS c8,
  COUNT(*) FILTER (WHERE ingested_at IS NULL) AS c9, COUNT(*) FILTER (WHERE rescued_data IS NULL) AS c10
  FROM store_sales),
l AS (
  SELECT 'sale_id' AS column_name, c1 AS null_count, 0 AS threshold, n FROM t
  UNION ALL SELECT 'store_id', c2, 0, n FROM t
  UNION ALL SELECT 'customer_id', c3, 0, n FROM t
  UNION ALL SELECT 'product_id', c4, 0, n FROM t
  UNION ALL SELECT 'sale_date', c5, 0, n FROM t
  UNION ALL SELECT 'quantity', c6, 0, n FROM t
  UNION ALL SELECT 'price', c7, 0, n FROM t
  UNION ALL SELECT 'source_file', c8, 100, n FROM t
  UNION ALL SELECT 'ingested_at', c9, 100, n FROM t
  UNION ALL SELECT 'rescued_data', c10, 100, n FROM t)
SELECT column_name, null_count,
       CAST(CASE WHEN n = 0 THEN 0 ELSE {half_up_ratio("null_count * 100", "n")} END AS DECIMAL(5,2)) AS null_percentage,
       CAST(threshold AS DECIMAL(5,2)) AS threshold,
       CASE WHEN n > 0 AND null_count * 100 > threshold * n THEN 'FAILED' ELSE 'PASSED' END AS status
FROM l
"""

DUPLICATE_CHECK_SQL = f"""
WITH c AS (SELECT sale_id, COUNT(*) AS k FROM store_sales GROUP BY sale_id),
s AS (SELECT COALESCE(SUM(k), 0)::BIGINT AS total_rows,
             COUNT(*) FILTER (WHERE k > 1) AS duplicate_keys,
             COALESCE(SUM(k) FILTER (WHERE k > 1), 0)::BIGINT AS duplicate_rows FROM c)
SELECT total_rows, duplicate_keys, duplicate_rows,
       CAST(CASE WHEN total_rows = 0 THEN 0 ELSE {half_up_ratio("duplicate_keys * 100", "total_rows")} END
            AS DECIMAL(5,2)) AS duplicate_percentage,
       CASE WHEN total_rows > 0 AND duplicate_keys > 0 THEN 'FAILED' ELSE 'PASSED' END AS status
FROM s
"""

BUSINESS_RULE_CHECK_SQL = f"""
WITH {SILVER_SALES_CTE},
c AS (SELECT
  COUNT(*) FILTER (WHERE quantity < 1) AS quantity_violations,
  COUNT(*) FILTER (WHERE price < 0.01 OR price > 100000) AS price_violations,
  COUNT(*) FILTER (WHERE sales_amount <> CAST(ROUND(CAST(quantity AS DECIMAL(38,10))
        * CAST(CAST(price AS VARCHAR) AS DECIMAL(28,10)), 2) AS DECIMAL(18,2))) AS amount_violations,
  COUNT(*) FILTER (WHERE sale_date > DATE '2026-06-30') AS future_date_violations
  FROM silver)
SELECT *, quantity_violations + price_violations + amount_violations + future_date_violations AS total_violations,
       CASE WHEN quantity_violations + price_violations + amount_violations + future_date_violations > 0
            THEN 'FAILED' ELSE 'PASSED' END AS status
FROM c
"""

LAYER_COUNT_RECONCILIATION_SQL = f"""
WITH {SILVER_SALES_CTE},
counts AS (SELECT (SELECT COUNT(*) FROM store_sales WHERE rescued_data IS NULL) AS bronze,
                  (SELECT COUNT(*) FROM silver) AS silver_n,
                  (SELECT COUNT(DISTINCT sale_id) FROM silver) AS gold_orders),
pairs AS (SELECT 'BRONZE_TO_SILVER' AS comparison, bronze AS source_count, silver_n AS target_count FROM counts
          UNION ALL SELECT 'SILVER_TO_GOLD', silver_n, gold_orders FROM counts)
SELECT comparison, source_count::BIGINT AS source_count, target_count::BIGINT AS target_count,
       (source_count - target_count)::BIGINT AS loss,
       CAST(CASE WHEN source_count = 0 THEN 0
                 ELSE {half_up_ratio("ABS(source_count - target_count) * 100", "source_count")} END
            AS DECIMAL(7,2)) AS loss_percentage,
       CASE WHEN source_count <> target_count THEN 'FAILED' ELSE 'PASSED' END AS status
FROM pairs
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {SILVER_SALES_CTE},
s AS (SELECT CAST(COALESCE(SUM(sales_amount), 0) AS DECIMAL(18,2)) AS source_revenue,
             CAST(COALESCE(SUM(sales_amount), 0) AS DECIMAL(18,2)) AS target_revenue FROM silver)
SELECT source_revenue, target_revenue, CAST(source_revenue - target_revenue AS DECIMAL(18,2)) AS difference,
       CASE WHEN source_revenue = target_revenue THEN 'PASSED' ELSE 'FAILED' END AS status
FROM s
"""

LANDING_FILE_CHECK_SQL = """
WITH m AS (SELECT DISTINCT source_file, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS delivery_date
           FROM store_sales),
f AS (SELECT source_file, MIN(delivery_date) AS first_day FROM m GROUP BY source_file),
e AS (SELECT COUNT(DISTINCT store_id) AS expected_files FROM stores)
SELECT m.delivery_date, COUNT(*) AS file_count, MAX(e.expected_files) AS expected_files,
       COUNT(*) FILTER (WHERE f.first_day < m.delivery_date) AS repeated_names,
       COUNT(*) FILTER (WHERE NOT suffix(m.source_file, '.csv')) AS bad_extension,
       COUNT(*) FILTER (WHERE NOT regexp_full_match(m.source_file, 'sales_[0-9]{3}_[0-9]{8}\\.csv')) AS bad_name,
       COUNT(*) FILTER (WHERE regexp_full_match(m.source_file, 'sales_[0-9]{3}_[0-9]{8}\\.csv')
             AND substr(m.source_file, 11, 8) <> strftime(m.delivery_date - 1, '%Y%m%d')) AS wrong_date,
       CASE WHEN COUNT(*) = MAX(e.expected_files)
             AND COUNT(*) FILTER (WHERE f.first_day < m.delivery_date) = 0
             AND COUNT(*) FILTER (WHERE NOT suffix(m.source_file, '.csv')) = 0
             AND COUNT(*) FILTER (WHERE NOT regexp_full_match(m.source_file, 'sales_[0-9]{3}_[0-9]{8}\\.csv')) = 0
             AND COUNT(*) FILTER (WHERE regexp_full_match(m.source_file, 'sales_[0-9]{3}_[0-9]{8}\\.csv')
                   AND substr(m.source_file, 11, 8) <> strftime(m.delivery_date - 1, '%Y%m%d')) = 0
            THEN 'PASSED' ELSE 'FAILED' END AS status
FROM m JOIN f USING (source_file) CROSS JOIN e
GROUP BY m.delivery_date
"""

FILE_ARRIVAL_CHECK_SQL = """
WITH s AS (SELECT DISTINCT store_id FROM stores WHERE regexp_full_match(store_id, 'S[0-9]{3}')),
d AS (SELECT CAST(x AS DATE) AS business_date
      FROM generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY) g(x)),
e AS (SELECT s.store_id, d.business_date,
             'sales_' || substr(s.store_id, 2, 3) || '_' || strftime(d.business_date, '%Y%m%d') || '.csv'
               AS expected_file
      FROM s CROSS JOIN d)
SELECT * FROM e WHERE expected_file NOT IN (SELECT source_file FROM store_sales WHERE source_file IS NOT NULL)
"""

FOREIGN_KEY_CHECK_SQL = f"""
WITH {SILVER_SALES_CTE},
c AS (SELECT DISTINCT UPPER(TRIM(customer_id, ' ')) AS k FROM shoppers WHERE customer_id IS NOT NULL),
p AS (SELECT DISTINCT UPPER(TRIM(product_id, ' ')) AS k FROM products WHERE product_id IS NOT NULL),
f AS (SELECT s.sale_id, s.customer_id, s.product_id,
             s.customer_id NOT IN (SELECT k FROM c) AS customer_missing,
             s.product_id NOT IN (SELECT k FROM p) AS product_missing
      FROM silver s)
SELECT * FROM f WHERE customer_missing OR product_missing
"""

SALES_DAILY_EXACT_DISTINCT_SQL = f"""
WITH {SILVER_SALES_CTE}
SELECT sale_date, COUNT(*) AS sale_rows, COUNT(DISTINCT customer_id)::DOUBLE AS approx_customers,
       COUNT(DISTINCT product_id)::DOUBLE AS approx_products
FROM silver GROUP BY sale_date
"""

SALES_PARTITIONED_EXPORT_SQL = f"""
WITH {SILVER_SALES_CTE}
SELECT sale_id, store_id, customer_id, product_id, sale_date, quantity, price, sales_amount,
       CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(day(sale_date) AS INTEGER) AS day
FROM silver
"""

SALES_CLUSTER_REWRITE_SQL = f"""
WITH {SILVER_SALES_CTE}
SELECT sale_id, store_id, customer_id, product_id, sale_date, quantity, price, sales_amount FROM silver
"""

SALES_BRONZE_INGEST_SQL = """
SELECT sale_id, store_id, customer_id, product_id, sale_date, quantity, price, source_file, ingested_at,
       CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
       'Retail Batch Pipeline' AS pipeline_name, 'Bronze' AS layer_name,
       sha256(concat_ws('||', sale_id, store_id, customer_id, product_id, sale_date, quantity, price)) AS record_hash
FROM store_sales WHERE rescued_data IS NULL
"""

SCHEMA_CHECK_SQL = """
WITH n AS (SELECT COUNT(*) - COUNT(sale_id) AS c1, COUNT(*) - COUNT(store_id) AS c2,
                  COUNT(*) - COUNT(customer_id) AS c3, COUNT(*) - COUNT(product_id) AS c4,
                  COUNT(*) - COUNT(sale_date) AS c5, COUNT(*) - COUNT(quantity) AS c6,
                  COUNT(*) - COUNT(price) AS c7 FROM store_sales),
c AS (
  SELECT 'sale_id' AS column_name, 'bigint' AS expected_type, 'bigint' AS actual_type, c1 AS bad_rows FROM n
  UNION ALL SELECT 'store_id', 'string', 'string', c2 FROM n
  UNION ALL SELECT 'customer_id', 'string', 'string', c3 FROM n
  UNION ALL SELECT 'product_id', 'string', 'string', c4 FROM n
  UNION ALL SELECT 'sale_date', 'date', 'date', c5 FROM n
  UNION ALL SELECT 'quantity', 'int', 'int', c6 FROM n
  UNION ALL SELECT 'price', 'double', 'double', c7 FROM n
  UNION ALL SELECT 'source_file', NULL, 'string', 0
  UNION ALL SELECT 'ingested_at', NULL, 'timestamp', 0
  UNION ALL SELECT 'rescued_data', NULL, 'string', 0)
SELECT column_name, expected_type, actual_type, bad_rows::BIGINT AS bad_rows,
       CASE WHEN actual_type IS NULL THEN 'MISSING' WHEN expected_type IS NULL THEN 'UNEXPECTED'
            WHEN expected_type <> actual_type THEN 'TYPE_MISMATCH' WHEN bad_rows > 0 THEN 'NULLS' ELSE 'PASSED' END
         AS status
FROM c
"""

SALES_NIGHTLY_VALIDATION_SQL = f"""
WITH {SILVER_SALES_CTE},
file_days AS ({LANDING_FILE_CHECK_SQL}),
schema_rows AS ({SCHEMA_CHECK_SQL}),
f AS (SELECT
  (SELECT COUNT(*) FROM file_days WHERE status = 'FAILED') AS f1,
  (SELECT COUNT(*) FROM schema_rows WHERE status NOT IN ('UNEXPECTED', 'PASSED')) AS f2,
  (SELECT COUNT(*) FROM (SELECT sale_id FROM silver GROUP BY sale_id HAVING COUNT(*) > 1)) AS f3,
  (SELECT COUNT(*) FILTER (WHERE quantity < 1) + COUNT(*) FILTER (WHERE price < 0.01 OR price > 100000)
        + COUNT(*) FILTER (WHERE sales_amount <> CAST(ROUND(CAST(quantity AS DECIMAL(38,10))
              * CAST(CAST(price AS VARCHAR) AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)))
        + COUNT(*) FILTER (WHERE sale_date > DATE '2026-06-30') FROM silver) AS f4,
  (SELECT ABS((SELECT COUNT(*) FROM store_sales WHERE rescued_data IS NULL) - (SELECT COUNT(*) FROM silver))) AS f5,
  (SELECT (COUNT(*) FILTER (WHERE sale_id IS NULL) > 0)::INT + (COUNT(*) FILTER (WHERE store_id IS NULL) > 0)::INT
        + (COUNT(*) FILTER (WHERE customer_id IS NULL) > 0)::INT + (COUNT(*) FILTER (WHERE product_id IS NULL) > 0)::INT
        + (COUNT(*) FILTER (WHERE sale_date IS NULL) > 0)::INT + (COUNT(*) FILTER (WHERE quantity IS NULL) > 0)::INT
        + (COUNT(*) FILTER (WHERE price IS NULL) > 0)::INT FROM silver) AS f6),
r AS (
  SELECT 1 AS check_order, 'FILE' AS validation_name, f1 AS failed_records, TRUE AS ran FROM f
  UNION ALL SELECT 2, 'SCHEMA', f2, f1 = 0 FROM f
  UNION ALL SELECT 3, 'DUPLICATE', f3, f1 = 0 AND f2 = 0 FROM f
  UNION ALL SELECT 4, 'BUSINESS', f4, f1 = 0 AND f2 = 0 AND f3 = 0 FROM f
  UNION ALL SELECT 5, 'RECONCILIATION', f5, f1 = 0 AND f2 = 0 AND f3 = 0 AND f4 = 0 FROM f
  UNION ALL SELECT 6, 'NULL', f6, TRUE FROM f)
SELECT CAST(check_order AS INTEGER) AS check_order, validation_name,
       CASE WHEN failed_records > 0 THEN 'FAILED' ELSE 'PASSED' END AS status, failed_records::BIGINT AS failed_records
FROM r WHERE ran
"""

REPEATED_KEY_REPORT_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, COUNT(*) AS duplicate_count
FROM {table} GROUP BY {key} HAVING COUNT(*) > 1
""" for table, key in (("store_sales", "sale_id"), ("shoppers", "customer_id"), ("products", "product_id"))
)

_FIRST_DELIVERY = SILVER_SALES_CTE.replace("silver AS", "silver1 AS").replace(
    "rescued_data IS NULL", "rescued_data IS NULL AND ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)
_DAILY = DAILY_SALES_SUMMARY_SQL.split(SILVER_SALES_CTE, 1)[1]
SALES_NIGHTLY_RUN_SQL = f"""
WITH {_FIRST_DELIVERY}, {SILVER_SALES_CTE},
merged AS (SELECT * FROM silver UNION ALL SELECT * FROM silver1 WHERE sale_id NOT IN (SELECT sale_id FROM silver WHERE sale_id IS NOT NULL)),
gold1 AS ({_DAILY.replace("FROM silver", "FROM silver1")}),
gold2 AS ({_DAILY.replace("FROM silver", "FROM merged")})
SELECT * FROM gold2 UNION ALL SELECT * FROM gold1 WHERE sale_date NOT IN (SELECT sale_date FROM gold2 WHERE sale_date IS NOT NULL)
"""


def _silver_of(name: str, condition: str) -> str:
    """Silver built from a part of the landing rows."""
    return SILVER_SALES_CTE.replace("silver AS", f"{name} AS", 1).replace("WHERE rescued_data IS NULL", f"WHERE rescued_data IS NULL AND {condition}")


SALES_PARTITION_MERGE_SQL = f"""
WITH {_silver_of("old", "ingested_at < TIMESTAMPTZ '2026-06-24 00:00:00+00'")},
{_silver_of("batch", "ingested_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00'")},
changes AS (
  SELECT b.*, o.sale_id IS NOT NULL AS known, o.sale_date AS old_date FROM batch b LEFT JOIN old o USING (sale_id)
  WHERE o.sale_id IS NULL OR (b.store_id, b.customer_id, b.product_id, b.sale_date, b.quantity, b.price)
        IS DISTINCT FROM (o.store_id, o.customer_id, o.product_id, o.sale_date, o.quantity, o.price)),
merged AS (
  SELECT sale_date, sales_amount FROM old WHERE sale_id NOT IN (SELECT sale_id FROM changes)
  UNION ALL SELECT sale_date, sales_amount FROM changes),
days AS (
  SELECT sale_date, COUNT(*) FILTER (WHERE e = 'in') AS rows_inserted, COUNT(*) FILTER (WHERE e = 'same') AS rows_updated,
         COUNT(*) FILTER (WHERE e = 'out') AS rows_removed
  FROM (SELECT sale_date, CASE WHEN known AND old_date = sale_date THEN 'same' ELSE 'in' END AS e FROM changes
        UNION ALL SELECT old_date, 'out' FROM changes WHERE known AND old_date <> sale_date)
  GROUP BY sale_date)
SELECT sale_date, (SELECT COUNT(*) FROM old o WHERE o.sale_date = d.sale_date) AS rows_before, rows_inserted, rows_updated, rows_removed,
       (SELECT COUNT(*) FROM merged m WHERE m.sale_date = d.sale_date) AS rows_after,
       CAST(COALESCE((SELECT SUM(sales_amount) FROM merged m WHERE m.sale_date = d.sale_date), 0) AS DECIMAL(18,2)) AS revenue_after
FROM days d
"""

# Exact figures that the estimates of the moving reach are held against.
EXACT_CUSTOMER_REACH_SQL = f"""
WITH {SILVER_SALES_CTE},
days AS (SELECT DISTINCT sale_date AS day FROM silver)
SELECT day, COUNT(*) FILTER (WHERE sale_date > day - 28), COUNT(DISTINCT customer_id) FILTER (WHERE sale_date > day - 28),
       COUNT(DISTINCT customer_id) FILTER (WHERE sale_date >= DATE_TRUNC('month', day))
FROM days JOIN silver ON sale_date <= day AND sale_date > day - 32 GROUP BY day
"""

LANDING_SCHEMA_DRIFT_SQL = r"""
WITH declared AS (
  SELECT source_file, rescued_data, UNNEST(['sale_id', 'store_id', 'customer_id', 'product_id', 'sale_date', 'quantity', 'price']) AS c,
         UNNEST([sale_id::VARCHAR, store_id, customer_id, product_id, sale_date::VARCHAR, quantity::VARCHAR,
                 CASE WHEN price = FLOOR(price) THEN price::HUGEINT::VARCHAR ELSE price::VARCHAR END]) AS v FROM store_sales),
cells AS (
  SELECT source_file, c, COALESCE(json_extract_string(rescued_data, '$."' || c || '"'), v) AS v FROM declared
  UNION ALL
  SELECT source_file, k, json_extract_string(rescued_data, '$."' || k || '"')
  FROM (SELECT source_file, rescued_data, UNNEST(json_keys(rescued_data)) AS k FROM store_sales WHERE rescued_data IS NOT NULL)
  WHERE k NOT IN ('sale_id', 'store_id', 'customer_id', 'product_id', 'sale_date', 'quantity', 'price', '_file_path')),
kinds AS (
  SELECT source_file, c, CASE WHEN COALESCE(TRIM(v), '') = '' THEN 'EMPTY' WHEN regexp_full_match(TRIM(v), '-?[0-9]+') THEN 'INTEGER'
         WHEN regexp_full_match(TRIM(v), '-?[0-9]+\.[0-9]+') THEN 'DECIMAL'
         WHEN regexp_full_match(TRIM(v), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(TRIM(v) AS DATE) IS NOT NULL THEN 'DATE' ELSE 'STRING' END AS t
  FROM cells),
files AS (
  SELECT source_file, c, list_filter(list(DISTINCT t), lambda x: x <> 'EMPTY') AS ts FROM kinds GROUP BY ALL),
types AS (
  SELECT c, ts, CASE WHEN len(ts) = 0 THEN 'EMPTY' WHEN len(ts) = 1 THEN ts[1]
                     WHEN list_has_all(['INTEGER', 'DECIMAL'], ts) THEN 'DECIMAL' ELSE 'STRING' END AS t FROM files),
merged AS (SELECT c, list_distinct(flatten(list(ts))) AS ts FROM types GROUP BY c)
SELECT c AS column_name, t AS file_type, COUNT(*) AS files,
       ANY_VALUE(CASE WHEN len(m.ts) = 0 THEN 'EMPTY' WHEN len(m.ts) = 1 THEN m.ts[1]
                      WHEN list_has_all(['INTEGER', 'DECIMAL'], m.ts) THEN 'DECIMAL' ELSE 'STRING' END) AS merged_type
FROM types JOIN merged m USING (c) GROUP BY c, t
"""
