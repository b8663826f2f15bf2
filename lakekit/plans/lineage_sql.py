"""Reference SQL (DuckDB dialect) for the lineage registry and walks over it.

The walks are recursive queries over all paths up to a depth that no path of the test
tables exceeds, an independent statement of the frontier joins the jobs use.
"""

from lakekit.plans.governance_sql import COLUMN_TAGS_SQL

REGISTRY_CTE = """
names AS (
  SELECT NULLIF(lower(trim(source_table)), '') AS source_table, COALESCE(NULLIF(lower(trim(source_column)), ''), '*') AS source_column,
         NULLIF(lower(trim(target_table)), '') AS target_table, COALESCE(NULLIF(lower(trim(target_column)), ''), '*') AS target_column,
         relationship_type, pipeline_name, transformation_type,
         COALESCE(NULLIF(upper(trim(data_classification)), ''), 'UNKNOWN') AS data_classification,
         COALESCE(is_active, TRUE) AS is_active, declared_at, record_id
  FROM lineage_records),
registry AS (
  SELECT source_table, source_column, target_table, target_column,
         COALESCE(relationship_type, CASE WHEN '*' IN (source_column, target_column) THEN 'TRANSFORMED_FROM' ELSE 'DERIVED_FROM' END)
           AS relationship_type,
         pipeline_name, transformation_type, data_classification, is_active
  FROM names WHERE source_table IS NOT NULL AND target_table IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY source_table, source_column, target_table, target_column, pipeline_name
                             ORDER BY declared_at DESC, record_id DESC) = 1)
"""

LINEAGE_REGISTRATION_SQL = f"WITH {REGISTRY_CTE} SELECT * FROM registry"

LINEAGE_IMPACT_SQL = f"""
WITH RECURSIVE {REGISTRY_CTE},
active AS (SELECT * FROM registry WHERE is_active),
hops AS (
  SELECT CASE WHEN source_column = '*' THEN source_table ELSE source_table || '.' || source_column END AS f,
         CASE WHEN target_column = '*' THEN target_table ELSE target_table || '.' || target_column END AS t
  FROM active
  UNION SELECT source_table, source_table || '.' || source_column FROM active WHERE source_column <> '*'
  UNION SELECT target_table, target_table || '.' || target_column FROM active WHERE target_column <> '*'),
walk(node, depth) AS (
  SELECT 'shoppers', 0 UNION SELECT h.t, w.depth + 1 FROM walk w JOIN hops h ON w.node = h.f WHERE w.depth < 150)
SELECT 'shoppers' AS start_nodes, node, CAST(MIN(depth) AS INTEGER) AS depth, 'downstream' AS direction
FROM walk WHERE node <> 'shoppers' GROUP BY node
"""

UNMASKED_COLUMN_EXPOSURE_SQL = f"""
WITH RECURSIVE {REGISTRY_CTE},
tags AS ({COLUMN_TAGS_SQL}),
walk AS (
  SELECT table_name AS s, column_name AS sc, classification, table_name AS t, column_name AS c, 0 AS hops
  FROM tags WHERE masking_required
  UNION
  SELECT w.s, w.sc, w.classification, e.target_table, e.target_column, w.hops + 1
  FROM walk w JOIN registry e ON w.t = e.source_table AND w.c = e.source_column
  WHERE e.is_active AND e.target_column <> '*' AND e.source_column <> '*' AND e.relationship_type <> 'MASKED' AND w.hops < 150)
SELECT s AS source_table, sc AS source_column, classification, t AS table_name, c AS column_name, CAST(MIN(hops) AS INTEGER) AS hops
FROM walk WHERE (s, sc) <> (t, c) GROUP BY ALL
"""
