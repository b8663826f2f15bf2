"""Reference SQL (DuckDB dialect) for profiling, classification and compliance.

The profile is one ``UNION ALL`` branch per column, generated from the
declared schemas of the governed tables.
"""

from __future__ import annotations

from lakekit.plans.governance import ACTIVE_ROW_POLICIES, GOVERNED_TABLES
from lakekit.plans.governed_sql import EMAIL_RE, _columns

PHONE_RE = "^\\+?[0-9]{10,15}$"


def _text(c: str, dtype: str) -> str:
    if dtype == "timestamp":
        return f"rtrim(rtrim(strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
    if dtype == "date":
        return f"strftime({c}, '%Y-%m-%d')"
    return f"CAST({c} AS VARCHAR)"


def _profile_branch(table: str, c: str, dtype: str) -> str:
    is_string = dtype == "string"
    lo = "NULL::VARCHAR" if is_string else _text(f"MIN({c})", dtype)
    hi = "NULL::VARCHAR" if is_string else _text(f"MAX({c})", dtype)
    email = f"COALESCE(bool_or(regexp_matches({c}, '{EMAIL_RE}')), FALSE)" if is_string else "FALSE"
    phone = f"COALESCE(bool_or(regexp_matches({c}, '{PHONE_RE}')), FALSE)" if is_string else "FALSE"
    return f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, '{dtype}' AS data_type, COUNT(*) AS row_count,
       COUNT(*) - COUNT({c}) AS null_count,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c}))::DOUBLE / COUNT(*) * 100 ELSE 0.0 END AS null_percentage,
       COUNT(DISTINCT {c}) + CASE WHEN COUNT(*) > COUNT({c}) THEN 1 ELSE 0 END AS distinct_count,
       CASE WHEN COUNT(*) > 0
            THEN (COUNT(DISTINCT {c}) + CASE WHEN COUNT(*) > COUNT({c}) THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) * 100
            ELSE 0.0 END AS uniqueness_percentage,
       {lo} AS min_value, {hi} AS max_value, {'FALSE' if is_string else 'TRUE'} AS contains_numeric,
       {email} AS contains_email_pattern, {phone} AS contains_phone_pattern
FROM {table}"""


PROFILE_CTE = "pf AS (" + "\nUNION ALL".join(
    _profile_branch(t, c, d) for t in GOVERNED_TABLES for c, d in _columns(t)
) + ")"

CLASSES_CTE = f"""
{PROFILE_CTE},
cl0 AS (
  SELECT table_name, column_name,
         CASE WHEN lower(column_name) LIKE '%email%' OR contains_email_pattern THEN 'PII'
              WHEN lower(column_name) LIKE '%phone%' OR lower(column_name) LIKE '%mobile%' OR contains_phone_pattern
                THEN 'PII'
              WHEN lower(column_name) LIKE '%date_of_birth%' OR lower(column_name) LIKE '%dob%'
                   OR lower(column_name) LIKE '%birth_date%' THEN 'PII'
              WHEN lower(column_name) LIKE '%salary%' OR lower(column_name) LIKE '%income%'
                   OR lower(column_name) LIKE '%transaction_amount%' OR lower(column_name) LIKE '%payment_amount%'
                   OR lower(column_name) LIKE '%account_balance%' THEN 'FINANCIAL'
              WHEN lower(column_name) LIKE '%card_number%' OR lower(column_name) LIKE '%credit_card%'
                   OR lower(column_name) LIKE '%debit_card%' OR lower(column_name) LIKE '%cvv%'
                   OR lower(column_name) = 'pan' THEN 'PCI'
              ELSE 'INTERNAL' END AS classification,
         CASE WHEN lower(column_name) LIKE '%email%' OR contains_email_pattern THEN 0.98
              WHEN lower(column_name) LIKE '%phone%' OR lower(column_name) LIKE '%mobile%' OR contains_phone_pattern
                THEN 0.95
              WHEN lower(column_name) LIKE '%date_of_birth%' OR lower(column_name) LIKE '%dob%'
                   OR lower(column_name) LIKE '%birth_date%' THEN 0.97
              WHEN lower(column_name) LIKE '%salary%' OR lower(column_name) LIKE '%income%'
                   OR lower(column_name) LIKE '%transaction_amount%' OR lower(column_name) LIKE '%payment_amount%'
                   OR lower(column_name) LIKE '%account_balance%' THEN 0.95
              WHEN lower(column_name) LIKE '%card_number%' OR lower(column_name) LIKE '%credit_card%'
                   OR lower(column_name) LIKE '%debit_card%' OR lower(column_name) LIKE '%cvv%'
                   OR lower(column_name) = 'pan' THEN 0.99
              ELSE 0.60 END AS confidence_score
  FROM pf
),
cl AS (
  SELECT table_name, column_name, classification,
         CASE classification WHEN 'PII' THEN 'CONFIDENTIAL' WHEN 'INTERNAL' THEN 'INTERNAL' ELSE 'RESTRICTED' END
           AS sensitivity_level,
         confidence_score, classification = 'PII' AS contains_pii,
         classification = 'FINANCIAL' AS contains_financial_data, classification = 'PCI' AS contains_pci_data,
         classification <> 'INTERNAL' AS masking_required, classification <> 'INTERNAL' AS encryption_required
  FROM cl0
)
"""

COMPLIANCE_CTE = f"""
{CLASSES_CTE},
cc AS (
  SELECT table_name, column_name, 'PII_MASKING_REQUIRED' AS check_name, 'SECURITY' AS check_category,
         CASE WHEN contains_pii AND NOT masking_required THEN 'FAIL' ELSE 'PASS' END AS status,
         CASE WHEN contains_pii AND NOT masking_required THEN 'CRITICAL' ELSE 'HIGH' END AS severity FROM cl
  UNION ALL
  SELECT table_name, column_name, 'ENCRYPTION_REQUIRED', 'SECURITY',
         CASE WHEN (contains_pii OR contains_financial_data OR contains_pci_data) AND NOT encryption_required
              THEN 'FAIL' ELSE 'PASS' END,
         CASE WHEN (contains_pii OR contains_financial_data OR contains_pci_data) AND NOT encryption_required
              THEN 'CRITICAL' ELSE 'HIGH' END FROM cl
  UNION ALL
  SELECT table_name, column_name, 'PCI_SECURITY_CONTROLS', 'SECURITY',
         CASE WHEN contains_pci_data AND NOT (sensitivity_level = 'RESTRICTED' AND masking_required
                                              AND encryption_required) THEN 'FAIL' ELSE 'PASS' END,
         'CRITICAL' FROM cl
  UNION ALL
  SELECT table_name, column_name, 'SENSITIVITY_CLASSIFICATION', 'GOVERNANCE',
         CASE WHEN (classification IN ('PCI', 'FINANCIAL') AND sensitivity_level <> 'RESTRICTED')
                OR (classification = 'PII' AND sensitivity_level NOT IN ('CONFIDENTIAL', 'RESTRICTED'))
              THEN 'FAIL' ELSE 'PASS' END,
         CASE WHEN (classification IN ('PCI', 'FINANCIAL') AND sensitivity_level <> 'RESTRICTED')
                OR (classification = 'PII' AND sensitivity_level NOT IN ('CONFIDENTIAL', 'RESTRICTED'))
              THEN 'CRITICAL' ELSE 'HIGH' END FROM cl
  UNION ALL
  SELECT table_name, column_name, 'CLASSIFICATION_CONFIDENCE', 'GOVERNANCE',
         CASE WHEN confidence_score >= 0.95 THEN 'PASS' WHEN confidence_score >= 0.80 THEN 'REVIEW' ELSE 'FAIL' END,
         CASE WHEN confidence_score >= 0.95 THEN 'LOW' WHEN confidence_score >= 0.80 THEN 'MEDIUM' ELSE 'HIGH' END
  FROM cl
)
"""

_ACTIVE = ", ".join(f"'{t}'" for t in ACTIVE_ROW_POLICIES)

MISSING_RLS_CTE = f"""
mr AS (
  SELECT table_name, COUNT(*) AS sensitive_columns,
         lower('rls_' || table_name || '_' || MIN(column_name)) AS proposed_policy, 'PROPOSED' AS policy_status
  FROM cl WHERE (contains_pii OR contains_pci_data OR contains_financial_data) AND table_name NOT IN ({_ACTIVE})
  GROUP BY table_name
)
"""

PLAN_CTE = """
mp AS (
  SELECT table_name, column_name, classification,
         CASE WHEN classification = 'PCI' AND (lower(column_name) LIKE '%last4%' OR lower(column_name) LIKE '%last_4%')
                THEN 'LAST4'
              WHEN classification = 'PCI' THEN 'FULL'
              WHEN lower(column_name) LIKE '%email%' THEN 'EMAIL'
              WHEN lower(column_name) LIKE '%phone%' OR lower(column_name) LIKE '%mobile%' THEN 'PHONE'
              WHEN classification IN ('PII', 'FINANCIAL') THEN 'PARTIAL'
              ELSE 'FULL' END AS mask_type,
         replace(lower('mask_' || table_name || '_' || column_name), '-', '_') AS policy_name,
         ['data_owner', CASE classification WHEN 'PCI' THEN 'security_admin' WHEN 'PII' THEN 'data_engineer'
                                            ELSE 'finance_manager' END] AS allowed_roles
  FROM cl WHERE masking_required
)
"""

COLUMN_PROFILE_SQL = f"WITH {PROFILE_CTE} SELECT * FROM pf"
COLUMN_CLASSIFICATION_SQL = f"WITH {CLASSES_CTE} SELECT * FROM cl"
COLUMN_COMPLIANCE_SQL = f"WITH {COMPLIANCE_CTE} SELECT * FROM cc"
COMPLIANCE_SUMMARY_SQL = f"""
WITH {COMPLIANCE_CTE}
SELECT check_category, COUNT(*) AS total_checks, COUNT(*) FILTER (WHERE status = 'PASS') AS passed,
       COUNT(*) FILTER (WHERE status = 'FAIL') AS failed, COUNT(*) FILTER (WHERE status = 'REVIEW') AS review
FROM cc GROUP BY check_category ORDER BY check_category
"""
TABLES_MISSING_ROW_POLICY_SQL = f"WITH {CLASSES_CTE}, {MISSING_RLS_CTE} SELECT * FROM mr"
MASKING_POLICY_PLAN_SQL = f"WITH {CLASSES_CTE}, {PLAN_CTE} SELECT * FROM mp"

# The planned masks of the customer feed (email, phone and birth date) for a data engineer.
APPLY_MASKING_POLICIES_SQL = """
SELECT customer_id, first_name,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(substr(email, 2), '@') > 0
              THEN substr(email, 1, 1) || '***@' || substr(email, strpos(email, '@') + 1)
            ELSE '********' END AS email,
       CASE WHEN phone IS NULL THEN NULL WHEN length(phone) <= 4 THEN '******' ELSE '******' || right(phone, 4) END
         AS phone,
       NULL::DATE AS date_of_birth, city
FROM shoppers
"""

GOVERNANCE_SCAN_SQL = f"""
WITH {COMPLIANCE_CTE}, {MISSING_RLS_CTE}, {PLAN_CTE},
t AS (SELECT DISTINCT table_name FROM pf),
steps AS (
  SELECT table_name, 'PROFILE' AS step, TRUE AS ok FROM t
  UNION ALL SELECT table_name, 'CLASSIFY', TRUE FROM t
  UNION ALL SELECT table_name, 'COMPLIANCE', TRUE FROM t
  UNION ALL SELECT t.table_name, 'MASKING',
         NOT EXISTS (SELECT 1 FROM cl WHERE cl.table_name = t.table_name AND masking_required
                     AND NOT EXISTS (SELECT 1 FROM mp WHERE mp.table_name = cl.table_name
                                     AND mp.column_name = cl.column_name)) FROM t
  UNION ALL SELECT table_name, 'ROW_POLICY', table_name NOT IN (SELECT table_name FROM mr) FROM t
)
SELECT table_name, step, CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN ok THEN 'INFO' ELSE 'HIGH' END AS severity, DATE '2026-07-01' AS audit_date
FROM steps
"""

COLUMN_TAGS_SQL = f"""
WITH {CLASSES_CTE}, r AS (SELECT lower(trim(table_name)) AS t, lower(trim(column_name)) AS c, upper(trim(classification)) AS tag, updated_at, tag_id
      FROM column_tag_registry WHERE upper(trim(classification_status)) = 'ACTIVE'),
curated AS (SELECT t AS table_name, c AS column_name, tag FROM r
            WHERE tag IN ('PUBLIC', 'INTERNAL', 'CONFIDENTIAL', 'PII', 'SENSITIVE', 'FINANCIAL', 'RESTRICTED')
            QUALIFY ROW_NUMBER() OVER (PARTITION BY t, c ORDER BY updated_at DESC NULLS LAST, tag_id DESC, tag DESC) = 1),
t AS (SELECT cl.table_name, cl.column_name, cl.classification, COALESCE(c.tag, cl.classification) AS tag,
             CASE WHEN c.tag IS NOT NULL THEN 'CURATED' ELSE 'AUTOMATIC' END AS tag_source
      FROM cl LEFT JOIN curated c ON cl.table_name = c.table_name AND cl.column_name = c.column_name),
l AS (SELECT *, CAST(CASE tag WHEN 'PUBLIC' THEN 1 WHEN 'INTERNAL' THEN 2 WHEN 'CONFIDENTIAL' THEN 3 WHEN 'PII' THEN 4
                              WHEN 'SENSITIVE' THEN 5 WHEN 'FINANCIAL' THEN 5 WHEN 'RESTRICTED' THEN 6 END AS INTEGER)
                 AS classification_level FROM t)
SELECT *, classification_level >= 3 AS access_restricted, classification_level >= 4 AS masking_required FROM l
"""
