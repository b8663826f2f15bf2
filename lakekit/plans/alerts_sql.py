"""Reference SQL (DuckDB dialect) for the alert and incident reports.

The repeat-window and duplicate-incident rules are stated directly, as
correlated look-ups over all other alerts or incidents, which makes them an
independent check of the ordered-window formulations the jobs use.
"""

from lakekit.plans.operations_sql import RUNS_CTE
from lakekit.plans.sales_sql import half_up_ratio

EVENTS_CTE = """
ev AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id) AS rn FROM ops_events) WHERE rn = 1)
"""

ALERTS_CTE = f"""
{EVENTS_CTE},
al AS (
  SELECT entity_id,
         arg_min({{'v': pipeline_name}}, (event_time, event_id)).v AS pipeline_name,
         arg_min({{'v': severity}}, (event_time, event_id)).v AS severity,
         arg_min({{'v': title}}, (event_time, event_id)).v AS title,
         arg_min(message, (event_time, event_id)) AS message,
         MIN(event_time) AS created_time
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY entity_id ORDER BY event_time, event_id) AS k
        FROM ev WHERE entity_type = 'ALERT') WHERE k = 1
  GROUP BY entity_id
)
"""

_DEDUPE = """
SELECT entity_id AS alert_id, pipeline_name, title, severity, created_time,
       CASE WHEN ROW_NUMBER() OVER (PARTITION BY pipeline_name, title, severity ORDER BY created_time, entity_id) = 1
            THEN 'PROCESSED' ELSE 'DUPLICATE' END AS dedupe_status
"""

ALERT_DEDUPE_SQL = f"WITH {ALERTS_CTE} {_DEDUPE} FROM al"

ALERT_STREAM_DEDUPE_SQL = f"""
WITH {ALERTS_CTE}
SELECT a.entity_id AS alert_id, a.pipeline_name, a.title, a.severity, a.created_time
FROM al a
WHERE NOT EXISTS (
  SELECT 1 FROM al b
  WHERE b.entity_id <> a.entity_id
    AND b.pipeline_name IS NOT DISTINCT FROM a.pipeline_name
    AND b.title IS NOT DISTINCT FROM a.title
    AND b.severity IS NOT DISTINCT FROM a.severity
    AND ((b.created_time >= a.created_time - INTERVAL 20 MINUTE AND b.created_time < a.created_time)
         OR (b.created_time = a.created_time AND b.entity_id < a.entity_id)))
"""

ALERT_ROUTING_SQL = f"""
WITH {ALERTS_CTE},
v AS (SELECT *, pipeline_name IS NOT NULL AND severity IS NOT NULL AND title IS NOT NULL AND message IS NOT NULL
                AND severity IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL') AS ok FROM al),
d AS ({_DEDUPE} FROM v WHERE ok),
ch AS (SELECT * FROM (VALUES ('INFO', 'slack'), ('INFO', 'teams'),
                             ('WARNING', 'slack'), ('WARNING', 'teams'), ('WARNING', 'email'),
                             ('ERROR', 'slack'), ('ERROR', 'teams'), ('ERROR', 'email'), ('ERROR', 'incident'),
                             ('CRITICAL', 'slack'), ('CRITICAL', 'teams'), ('CRITICAL', 'email'),
                             ('CRITICAL', 'incident')) t(severity, channel))
SELECT entity_id AS alert_id, severity, NULL::VARCHAR AS channel, 'REJECTED' AS status FROM v WHERE NOT ok
UNION ALL SELECT alert_id, severity, NULL::VARCHAR, 'SUPPRESSED' FROM d WHERE dedupe_status = 'DUPLICATE'
UNION ALL SELECT d.alert_id, d.severity, ch.channel, 'QUEUED' FROM d JOIN ch ON d.severity = ch.severity
  WHERE d.dedupe_status = 'PROCESSED'
"""

_ALERT_STATE_CTE = f"""
{EVENTS_CTE},
a AS (SELECT * FROM ev WHERE entity_type = 'ALERT'),
st AS (
  SELECT entity_id AS alert_id,
         arg_min({{'v': pipeline_name}}, (event_time, event_id)).v AS pipeline_name,
         arg_min({{'v': severity}}, (event_time, event_id)).v AS severity,
         arg_min({{'v': title}}, (event_time, event_id)).v AS title,
         MIN(event_time) AS created_time,
         arg_max({{'v': status}}, (event_time, event_id)).v AS status,
         arg_max({{'a': actor}}, (event_time, event_id)).a AS status_by,
         MAX(event_time) AS status_time,
         arg_max({{'a': actor}}, (event_time, event_id)) FILTER (WHERE status = 'ACKNOWLEDGED') AS ack,
         MAX(event_time) FILTER (WHERE status = 'ACKNOWLEDGED') AS acknowledged_time,
         MAX(event_time) FILTER (WHERE status = 'RESOLVED') AS resolved_time,
         arg_max({{'n': note}}, (event_time, event_id)) FILTER (WHERE status = 'RESOLVED') AS res
  FROM a GROUP BY entity_id
)
"""

ALERT_STATE_SQL = f"""
WITH {_ALERT_STATE_CTE}
SELECT alert_id, pipeline_name, severity, title, created_time, status, status_by, status_time,
       ack.a AS acknowledged_by, acknowledged_time, resolved_time, res.n AS resolution,
       COALESCE(status <> 'RESOLVED', TRUE) AS is_active
FROM st
"""

ALERT_STATISTICS_SQL = f"""
WITH {_ALERT_STATE_CTE},
m AS (SELECT COALESCE(severity, 'UNKNOWN') AS severity, status, COALESCE(status <> 'RESOLVED', TRUE) AS is_active,
             CASE WHEN status = 'RESOLVED' THEN epoch_us(resolved_time) - epoch_us(created_time) END AS us
      FROM st)
SELECT severity, COUNT(*) AS total_alerts, COUNT(*) FILTER (WHERE is_active) AS active_alerts,
       COUNT(*) FILTER (WHERE status = 'ACKNOWLEDGED') AS acknowledged_alerts,
       COUNT(*) FILTER (WHERE status = 'RESOLVED') AS resolved_alerts,
       CASE WHEN COUNT(us) = 0 THEN 0::DECIMAL(12,2)
            ELSE CAST({half_up_ratio('SUM(us)', 'COUNT(us) * 60000000')} AS DECIMAL(12,2)) END AS avg_resolution_minutes
FROM m GROUP BY severity
"""

_INCIDENT_CTE = f"""
{EVENTS_CTE},
i AS (SELECT * FROM ev WHERE entity_type = 'INCIDENT'),
inc AS (
  SELECT entity_id AS incident_id,
         arg_min({{'v': pipeline_name}}, (event_time, event_id)).v AS pipeline_name,
         arg_min({{'v': severity}}, (event_time, event_id)).v AS severity,
         arg_min({{'v': title}}, (event_time, event_id)).v AS title,
         MIN(event_time) AS created_time,
         arg_max({{'v': status}}, (event_time, event_id)).v AS status,
         arg_max({{'a': actor}}, (event_time, event_id)) FILTER (WHERE status = 'ASSIGNED') AS asg,
         MAX(event_time) FILTER (WHERE status = 'RESOLVED') AS resolved_time,
         MAX(event_time) FILTER (WHERE status = 'CLOSED') AS closed_time,
         arg_max(root_cause, (event_time, event_id)) FILTER (WHERE root_cause IS NOT NULL) AS root_cause,
         MIN(event_time) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) AS ended_time
  FROM i GROUP BY entity_id
),
incs AS (
  SELECT incident_id, pipeline_name, severity, title, created_time, status, asg.a AS assignee, resolved_time,
         closed_time, root_cause, COALESCE(status NOT IN ('RESOLVED', 'CLOSED'), TRUE) AS is_active, ended_time
  FROM inc
)
"""

INCIDENT_STATE_SQL = f"WITH {_INCIDENT_CTE} SELECT * EXCLUDE (ended_time) FROM incs"

OPS_ARCHIVE_SPLIT_SQL = f"""
WITH {_ALERT_STATE_CTE}, {_INCIDENT_CTE.replace(EVENTS_CTE + ",", "", 1)}
SELECT 'ALERT' AS entity_type, alert_id AS entity_id, status,
       CASE WHEN status = 'RESOLVED' THEN 'ARCHIVED' ELSE 'LIVE' END AS archive_state FROM st
UNION ALL
SELECT 'INCIDENT', incident_id, status, CASE WHEN status = 'CLOSED' THEN 'ARCHIVED' ELSE 'LIVE' END FROM incs
"""

INCIDENT_DUPLICATES_SQL = f"""
WITH {_INCIDENT_CTE}
SELECT a.incident_id, a.title, a.created_time,
       (SELECT b.incident_id FROM incs b
        WHERE a.title IS NOT NULL AND b.title = a.title AND b.created_time < a.created_time
          AND (b.ended_time IS NULL OR b.ended_time > a.created_time)
        ORDER BY b.created_time, b.incident_id LIMIT 1) AS duplicate_of
FROM incs a
"""

_ESCALATION_CTE = """
esc AS (
  SELECT incident_id, severity, age_minutes,
         CAST(CASE UPPER(TRIM(severity))
              WHEN 'WARNING' THEN CASE WHEN age_minutes >= 30 THEN 1 END
              WHEN 'ERROR' THEN CASE WHEN age_minutes >= 30 THEN 2 WHEN age_minutes >= 15 THEN 1 END
              WHEN 'CRITICAL' THEN CASE WHEN age_minutes >= 60 THEN 3 WHEN age_minutes >= 30 THEN 2
                                        WHEN age_minutes >= 5 THEN 1 END
              END AS INTEGER) AS escalation_level
  FROM (SELECT incident_id, severity,
               CAST(FLOOR((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_time)) / 60000000.0)
                    AS BIGINT) AS age_minutes
        FROM incs WHERE is_active)
)
"""

INCIDENT_ESCALATION_SQL = f"""
WITH {_INCIDENT_CTE}, {_ESCALATION_CTE}
SELECT * FROM esc WHERE escalation_level IS NOT NULL
"""

ESCALATION_STATISTICS_SQL = f"""
WITH {_INCIDENT_CTE}, {_ESCALATION_CTE}
SELECT COUNT(*) AS total_escalations, COUNT(*) FILTER (WHERE escalation_level = 1) AS level_1,
       COUNT(*) FILTER (WHERE escalation_level = 2) AS level_2, COUNT(*) FILTER (WHERE escalation_level = 3) AS level_3
FROM esc WHERE escalation_level IS NOT NULL
"""

INCIDENT_DISTRIBUTION_SQL = f"""
WITH {_INCIDENT_CTE}
SELECT 'severity' AS dimension, COALESCE(severity, 'LOW') AS value, COUNT(*) AS incidents FROM incs GROUP BY 2
UNION ALL SELECT 'status', COALESCE(status, 'OPEN'), COUNT(*) FROM incs GROUP BY 2
UNION ALL SELECT 'root_cause', COALESCE(root_cause, 'UNKNOWN'), COUNT(*) FROM incs GROUP BY 2
"""

INCIDENT_SUMMARY_SQL = f"""
WITH {_INCIDENT_CTE},
g AS (SELECT DATE_TRUNC('month', CAST(created_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month,
             COUNT(*) AS total_incidents, COUNT(*) FILTER (WHERE status = 'OPEN') AS open_incidents,
             COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_incidents,
             SUM(COALESCE(epoch_us(resolved_time) - epoch_us(created_time), 0)) FILTER (WHERE status = 'RESOLVED') AS us,
             COUNT(*) FILTER (WHERE status = 'RESOLVED') AS n
      FROM incs GROUP BY 1),
m AS (SELECT month, total_incidents, open_incidents, critical_incidents,
             CASE WHEN n = 0 THEN 0::DECIMAL(12,2) ELSE CAST({half_up_ratio('us', 'n * 60000000')} AS DECIMAL(12,2)) END
               AS mttr_minutes FROM g)
SELECT *, CASE WHEN critical_incidents > 0 THEN 'CRITICAL' WHEN open_incidents > 5 THEN 'WARNING' ELSE 'STABLE' END
            AS overall_status,
       list_filter([CASE WHEN mttr_minutes > 20 THEN 'HIGH_MTTR' END,
                    CASE WHEN critical_incidents > 0 THEN 'CRITICAL_PRESENT' END,
                    CASE WHEN total_incidents > 10 THEN 'HIGH_VOLUME' END], lambda x: x IS NOT NULL) AS issues
FROM m
"""

TOP_RECURRING_INCIDENTS_SQL = f"""
WITH {_INCIDENT_CTE},
c AS (SELECT pipeline_name, COUNT(*) AS incidents FROM incs WHERE pipeline_name IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY incidents DESC, pipeline_name) AS INTEGER) AS rank, pipeline_name, incidents
FROM c ORDER BY incidents DESC, pipeline_name LIMIT 5
"""

ROOT_CAUSE_REPORT_SQL = f"""
WITH {_ALERT_STATE_CTE}, {_INCIDENT_CTE.replace(EVENTS_CTE + ",", "", 1)}, {RUNS_CTE},
notes AS (SELECT entity_id, arg_max({{'n': note}}, (event_time, event_id)).n AS note
          FROM ev WHERE entity_type = 'INCIDENT' AND status = 'RESOLVED' GROUP BY entity_id)
SELECT i.incident_id, i.pipeline_name, i.created_time, i.title AS issue,
       (SELECT alert_id FROM st WHERE st.pipeline_name = i.pipeline_name AND st.created_time <= i.created_time
          AND st.created_time >= i.created_time - INTERVAL 24 HOURS ORDER BY st.created_time DESC, alert_id LIMIT 1) AS detected_by,
       (SELECT run_id FROM runs r WHERE r.pipeline_name = i.pipeline_name AND r.status = 'FAILED' AND r.start_time <= i.created_time
          AND r.start_time >= i.created_time - INTERVAL 24 HOURS ORDER BY r.start_time DESC, run_id LIMIT 1) AS failed_run_id,
       COALESCE(i.root_cause, 'UNKNOWN') AS root_cause,
       CAST({half_up_ratio("(epoch_us(i.resolved_time) - epoch_us(i.created_time))", "60000000")} AS DECIMAL(18,2)) AS impact_minutes,
       n.note AS resolution
FROM incs i LEFT JOIN notes n ON n.entity_id = i.incident_id
"""
