"""Reference SQL (DuckDB dialect) of the reports on the governance registry and the access log."""

_ASSETS = """
reg AS (SELECT DISTINCT ON (entry_id) *, LOWER(TRIM(catalog_name)) || '.' || LOWER(TRIM(schema_name)) AS layer FROM governance_registry),
assets AS (
  SELECT layer || '.' || LOWER(TRIM(table_name)) AS table_name, layer, NULLIF(TRIM(business_owner), '') AS business_owner,
         UPPER(criticality) AS criticality, UPPER(data_classification) AS data_classification, COALESCE(contains_pii, FALSE) AS contains_pii,
         COALESCE(contains_financial_data, FALSE) AS contains_financial_data, COALESCE(contains_pci_data, FALSE) AS contains_pci_data
  FROM reg WHERE record_type = 'data_assets' AND layer || table_name IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY layer, LOWER(TRIM(table_name)) ORDER BY entry_id DESC) = 1),
sensitive AS (SELECT table_name FROM assets WHERE contains_pii OR contains_pci_data OR contains_financial_data)
"""

_REPORT = f"""
{_ASSETS},
guarded AS (SELECT layer || '.' || LOWER(TRIM(table_name)) AS t FROM reg WHERE record_type = 'row_policies' AND UPPER(policy_status) = 'ACTIVE' AND layer || table_name IS NOT NULL),
report AS (
  SELECT * EXCLUDE (layer), table_name IN (SELECT t FROM guarded) AS has_active_policy, table_name IN (SELECT table_name FROM sensitive) AS policy_required,
         CASE WHEN business_owner IS NULL OR (table_name IN (SELECT table_name FROM sensitive) AND table_name NOT IN (SELECT t FROM guarded))
              THEN 'NON_COMPLIANT' ELSE 'COMPLIANT' END AS compliance_status
  FROM assets)
"""

ASSET_COMPLIANCE_SQL = f"WITH {_REPORT} SELECT * FROM report"

GOVERNANCE_METRICS_SQL = f"""
WITH {_REPORT}
SELECT COUNT(*) AS total_assets, COUNT(*) FILTER (WHERE compliance_status = 'COMPLIANT') AS compliant_assets,
       COUNT(*) FILTER (WHERE compliance_status = 'NON_COMPLIANT') AS non_compliant_assets, COUNT(*) FILTER (WHERE contains_pii) AS pii_assets,
       COUNT(*) FILTER (WHERE contains_pci_data) AS pci_assets, COUNT(*) FILTER (WHERE contains_financial_data) AS financial_assets
FROM report
"""

METADATA_ISSUES_SQL = f"""
WITH {_REPORT}
SELECT table_name, 'MISSING_OWNER' AS issue_type, 'HIGH' AS severity FROM report WHERE business_owner IS NULL
UNION ALL SELECT table_name, 'MISSING_CLASSIFICATION', 'MEDIUM' FROM report WHERE data_classification IS NULL
UNION ALL SELECT table_name, 'CRITICAL_ASSET_WITHOUT_OWNER', 'CRITICAL' FROM report WHERE criticality = 'CRITICAL' AND business_owner IS NULL
UNION ALL SELECT table_name, 'SENSITIVE_WITHOUT_ROW_POLICY', 'HIGH' FROM report WHERE policy_required AND NOT has_active_policy
"""

POLICY_ROW_FILTER_SQL = """
SELECT * FROM shop_orders WHERE region IN (
  SELECT UPPER(TRIM(access_value)) FROM governance_registry
  WHERE record_type = 'row_access_policies' AND principal_name = 'analyst.one' AND access_type = 'REGION' AND object_name = 'orders' AND is_active)
"""

MAPPING_ROW_FILTER_SQL = """
WITH seen AS (
  SELECT UPPER(region) AS r FROM governance_registry
  WHERE record_type = 'region_mappings' AND UPPER(access_status) = 'ACTIVE' AND UPPER(principal_name) IN ('SALES_WEST', 'ALL')
    AND effective_from <= DATE '2026-06-30' AND COALESCE(effective_to, DATE '9999-12-31') >= DATE '2026-06-30')
SELECT * FROM shop_orders WHERE UPPER(region) IN (SELECT r FROM seen) OR EXISTS (SELECT 1 FROM seen WHERE r = 'ALL')
"""

_ACCESS = f"""
{_ASSETS},
grants AS (
  SELECT principal_type, LOWER(TRIM(principal_name)) AS p, layer, LOWER(TRIM(object_name)) AS o, TRIM(UNNEST(string_split(privilege, ','))) AS privilege,
         list_position(['MASKED', 'READ_ONLY', 'FULL'], access_level) AS level
  FROM reg WHERE record_type = 'access_grants' AND access_status = 'ACTIVE'),
principals AS (
  SELECT LOWER(TRIM(user_name)) AS u, LOWER(TRIM(group_name)) AS p FROM reg WHERE record_type = 'group_members'
  UNION SELECT LOWER(TRIM(user_name)), LOWER(TRIM(user_name)) FROM reg WHERE record_type = 'group_members'
  UNION SELECT p, p FROM grants WHERE principal_type = 'USER'),
access AS (
  SELECT u AS "user", a.table_name, privilege, MAX(level) AS level
  FROM principals JOIN grants g USING (p) JOIN assets a ON a.layer = g.layer AND (g.o = '*' OR a.table_name = g.layer || '.' || g.o)
  WHERE level > 0 GROUP BY ALL)
"""

EFFECTIVE_ACCESS_SQL = f"""
WITH {_ACCESS}
SELECT "user", table_name, privilege, (['MASKED', 'READ_ONLY', 'FULL'])[level] AS access_level FROM access
"""

_READS = """
reads AS (
  SELECT LOWER(TRIM(user_name)) AS "user", LOWER(TRIM(catalog_name)) || '.' || LOWER(TRIM(schema_name)) || '.' || LOWER(TRIM(table_name)) AS table_name,
         COUNT(*) AS access_count, MAX(access_time) AS last_access_time
  FROM (SELECT DISTINCT ON (access_id) * FROM access_log)
  WHERE action = 'SELECT' AND CAST(access_time AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-30' - 90
    AND CAST(access_time AT TIME ZONE 'UTC' AS DATE) <= DATE '2026-06-30'
  GROUP BY ALL HAVING table_name IN (SELECT table_name FROM sensitive))
"""

SENSITIVE_ACCESS_AUDIT_SQL = f"WITH {_ASSETS}, {_READS} SELECT * FROM reads"

ACCESS_REVIEW_SQL = f"""
WITH {_ACCESS}, {_READS},
granted AS (SELECT "user", table_name, MAX(level) AS level FROM access
            WHERE privilege IN ('SELECT', 'ALL') AND table_name IN (SELECT table_name FROM sensitive) GROUP BY ALL),
both_sides AS (SELECT COALESCE(g."user", r."user") AS u, string_split(COALESCE(g.table_name, r.table_name), '.') AS t, level, access_count, last_access_time
               FROM granted g FULL JOIN reads r ON g."user" = r."user" AND g.table_name = r.table_name)
SELECT u AS user_name, t[1] AS catalog_name, t[2] AS schema_name, t[3] AS table_name, (['MASKED', 'READ_ONLY', 'FULL'])[level] AS granted_level,
       COALESCE(access_count, 0) AS reads, last_access_time AS last_read,
       CASE WHEN level IS NULL THEN 'UNAUTHORISED' WHEN access_count IS NULL THEN 'UNUSED' ELSE 'IN_USE' END AS finding
FROM both_sides
"""
