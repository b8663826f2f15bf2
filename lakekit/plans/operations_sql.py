"""Reference SQL (DuckDB dialect) for the run, SLA and health reports.

Rates and means are formed with exact integer arithmetic (``half_up_ratio``)
because DuckDB divides decimals in floating point.
"""

from lakekit.plans.sales_sql import half_up_ratio

# One row per run: smallest copy of repeated reports, normalized status, exact duration in microseconds.
RUNS_CTE = """
runs AS (
  SELECT * EXCLUDE (status, rn), COALESCE(UPPER(TRIM(status)), 'UNKNOWN') AS status,
         epoch_us(end_time) - epoch_us(start_time) AS dur_us
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY
          pipeline_name NULLS LAST, status NULLS LAST, start_time NULLS LAST, end_time NULLS LAST,
          records_read NULLS LAST, records_written NULLS LAST, records_failed NULLS LAST,
          duplicate_records NULLS LAST, validation_failures NULLS LAST, validation_percentage NULLS LAST,
          sla_minutes NULLS LAST, retry_count NULLS LAST, recovery_minutes NULLS LAST,
          acknowledgement_minutes NULLS LAST) AS rn
        FROM pipeline_runs) WHERE rn = 1
)
"""

_DURATION = f"CAST({half_up_ratio('dur_us', '60000000')} AS DECIMAL(12,2))"
_SR = (
    "CASE WHEN COALESCE(records_read, 0) = 0 THEN 0::DECIMAL(12,2) ELSE CAST("
    + half_up_ratio("(records_read - COALESCE(records_failed, 0)) * 100", "records_read")
    + " AS DECIMAL(12,2)) END"
)
_QS = (
    "CASE WHEN COALESCE(records_read, 0) = 0 THEN 0::DECIMAL(12,2) ELSE CAST("
    + half_up_ratio(
        "(records_read - COALESCE(duplicate_records, 0) - COALESCE(validation_failures, 0)) * 100", "records_read"
    )
    + " AS DECIMAL(12,2)) END"
)
_EXACT_MIN = "(dur_us::DOUBLE / 60000000)"
_DELAY = f"(CAST(dur_us AS DECIMAL(38,0)) * 0.000001 / 60)"

RUN_METRICS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, pipeline_name, status, start_time, {_DURATION} AS duration_minutes, records_read,
       {_SR} AS success_rate, {_QS} AS quality_score
FROM runs
"""

METRIC_SERIES_SQL = f"""
WITH {RUNS_CTE},
r AS (SELECT *, COALESCE(end_time, start_time) AS mt FROM runs)
SELECT run_id, 'PipelineDuration' AS metric_name, pipeline_name AS dimension,
       CAST({_DURATION} AS DOUBLE) AS metric_value, 'Minutes' AS unit, mt AS metric_time FROM r WHERE dur_us IS NOT NULL
UNION ALL SELECT run_id, 'RecordsRead', pipeline_name, records_read::DOUBLE, 'Count', mt FROM r WHERE records_read IS NOT NULL
UNION ALL SELECT run_id, 'RecordsWritten', pipeline_name, records_written::DOUBLE, 'Count', mt FROM r WHERE records_written IS NOT NULL
UNION ALL SELECT run_id, 'RecordsFailed', pipeline_name, records_failed::DOUBLE, 'Count', mt FROM r WHERE records_failed IS NOT NULL
UNION ALL SELECT run_id, 'ValidationFailure', pipeline_name, validation_failures::DOUBLE, 'Count', mt FROM r WHERE validation_failures IS NOT NULL
UNION ALL SELECT run_id, 'SuccessRate', pipeline_name, CAST({_SR} AS DOUBLE), 'Percent', mt FROM r
UNION ALL SELECT run_id, 'QualityScore', pipeline_name, CAST({_QS} AS DOUBLE), 'Percent', mt FROM r
UNION ALL SELECT run_id, 'PipelineSuccess', pipeline_name, CASE WHEN status = 'SUCCESS' THEN 1.0 ELSE 0.0 END, 'Count', mt FROM r
UNION ALL SELECT run_id, 'PipelineFailure', pipeline_name, CASE WHEN status = 'FAILED' THEN 1.0 ELSE 0.0 END, 'Count', mt FROM r
UNION ALL SELECT run_id, 'SLABreach', pipeline_name, CASE WHEN {_EXACT_MIN} > sla_minutes THEN 1.0 ELSE 0.0 END, 'Count', mt FROM r
UNION ALL SELECT run_id, 'RecordsProcessed', pipeline_name, records_written::DOUBLE, 'Count', mt FROM r WHERE records_written IS NOT NULL
UNION ALL SELECT run_id, 'TaskDuration', pipeline_name || '/' || t.task_name,
       CAST(ROUND(CAST(CAST(t.duration_minutes AS VARCHAR) AS DECIMAL(28,10)), 2) AS DOUBLE), 'Minutes', mt
  FROM (SELECT run_id, pipeline_name, mt, UNNEST(tasks) AS t FROM r) WHERE t.duration_minutes IS NOT NULL
"""

TASK_SLA_STATUS_SQL = f"""
WITH {RUNS_CTE},
t AS (SELECT run_id, pipeline_name, UNNEST(tasks) AS t, UNNEST(range(1, len(tasks) + 1)) AS pos FROM runs)
SELECT run_id, pipeline_name, CAST(pos AS INTEGER) AS task_position, t.task_name AS task_name,
       t.duration_minutes AS duration_minutes, t.sla_minutes AS sla_minutes,
       CASE WHEN t.duration_minutes IS NULL OR t.sla_minutes IS NULL THEN 'UNKNOWN'
            WHEN t.duration_minutes <= t.sla_minutes THEN 'PASSED' ELSE 'BREACHED' END AS sla_status
FROM t
"""

RUN_SLA_REPORT_SQL = f"""
WITH {RUNS_CTE},
t AS (SELECT run_id, UNNEST(tasks) AS t FROM runs),
ts AS (SELECT run_id, COUNT(*) AS total,
              COUNT(*) FILTER (WHERE t.duration_minutes <= t.sla_minutes) AS passed,
              list_sort(list(t.task_name) FILTER (WHERE t.duration_minutes > t.sla_minutes), 'ASC', 'NULLS LAST') AS breached
       FROM t GROUP BY run_id)
SELECT r.run_id, r.pipeline_name,
       CASE WHEN r.dur_us IS NULL OR r.sla_minutes IS NULL THEN 'UNKNOWN'
            WHEN {_EXACT_MIN} <= r.sla_minutes THEN 'MET' ELSE 'BREACHED' END AS run_sla_status,
       COALESCE(ts.total, 0)::BIGINT AS tasks_total, COALESCE(ts.passed, 0)::BIGINT AS tasks_passed,
       CASE WHEN COALESCE(ts.total, 0) = 0 THEN 0::DECIMAL(7,2)
            ELSE CAST({half_up_ratio('ts.passed * 100', 'ts.total')} AS DECIMAL(7,2)) END AS task_pass_percentage,
       COALESCE(ts.breached, []::VARCHAR[]) AS breached_tasks
FROM runs r LEFT JOIN ts ON r.run_id = ts.run_id
"""

_HEALTH_CTE = f"""
h AS (
  SELECT run_id, pipeline_name, start_time, sr, qs, val, met,
         CAST(ROUND(0.5 * sr, 2) + CASE WHEN met THEN 20 ELSE 0 END + ROUND(0.2 * val, 2) + ROUND(0.1 * qs, 2)
              AS DECIMAL(12,2)) AS health_score
  FROM (SELECT run_id, pipeline_name, start_time, {_SR} AS sr, {_QS} AS qs,
               COALESCE(CAST(CAST(validation_percentage AS VARCHAR) AS DECIMAL(28,10)), 0) AS val,
               NOT COALESCE({_EXACT_MIN} > sla_minutes, FALSE) AS met
        FROM runs)
)
"""

WEIGHTED_HEALTH_SQL = f"""
WITH {RUNS_CTE}, {_HEALTH_CTE}
SELECT run_id, pipeline_name, start_time, health_score,
       CASE WHEN health_score >= 90 THEN 'HEALTHY' WHEN health_score >= 75 THEN 'WARNING' ELSE 'CRITICAL' END
         AS health_status,
       CASE WHEN health_score >= 95 THEN 'LOW' WHEN health_score >= 80 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       list_filter([CASE WHEN sr < 99 THEN 'LOW_SUCCESS_RATE' END, CASE WHEN NOT met THEN 'SLA_MISSED' END,
                    CASE WHEN val < 98 THEN 'LOW_VALIDATION' END, CASE WHEN qs < 98 THEN 'LOW_QUALITY' END],
                   lambda x: x IS NOT NULL) AS issues
FROM h
"""

HEALTH_TREND_SQL = f"""
WITH {RUNS_CTE}, {_HEALTH_CTE},
c AS (SELECT run_id, pipeline_name, start_time, health_score,
             CAST(health_score - LAG(health_score) OVER (PARTITION BY pipeline_name ORDER BY start_time, run_id)
                  AS DECIMAL(12,2)) AS score_change FROM h)
SELECT *, CASE WHEN score_change > 0 THEN 'IMPROVING' WHEN score_change < 0 THEN 'DECLINING'
               WHEN score_change = 0 THEN 'STABLE' END AS trend
FROM c
"""

RUN_STATISTICS_SQL = f"""
WITH {RUNS_CTE},
a AS (SELECT pipeline_name, COUNT(*) AS total_runs,
             COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
             COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
             MIN(dur_us) AS mn, MAX(dur_us) AS mx, SUM(dur_us) AS sm, COUNT(dur_us) AS n
      FROM runs GROUP BY pipeline_name)
SELECT pipeline_name, total_runs, successful_runs, failed_runs,
       total_runs - successful_runs - failed_runs AS other_runs,
       CAST({half_up_ratio('successful_runs * 100', 'total_runs')} AS DECIMAL(7,2)) AS success_rate,
       CAST({half_up_ratio('failed_runs * 100', 'total_runs')} AS DECIMAL(7,2)) AS failure_rate,
       CAST({half_up_ratio('successful_runs * 100', 'total_runs')} AS DECIMAL(7,2)) AS availability,
       COALESCE(CAST({half_up_ratio('mn', '60000000')} AS DECIMAL(12,2)), 0) AS min_runtime_minutes,
       COALESCE(CAST({half_up_ratio('mx', '60000000')} AS DECIMAL(12,2)), 0) AS max_runtime_minutes,
       CASE WHEN n = 0 THEN 0::DECIMAL(12,2)
            ELSE CAST({half_up_ratio('sm', 'n * 60000000')} AS DECIMAL(12,2)) END AS avg_runtime_minutes
FROM a
"""

TOP_FAILING_JOBS_SQL = f"""
WITH {RUNS_CTE},
f AS (SELECT pipeline_name, COUNT(*) AS failed_runs FROM runs WHERE status = 'FAILED' GROUP BY pipeline_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY failed_runs DESC, pipeline_name) AS INTEGER) AS rank, pipeline_name, failed_runs
FROM f
"""


def _mean_sql(c: str) -> str:
    exact = f"CAST(CAST({c} AS VARCHAR) AS DECIMAL(28,10))"
    return (
        f"CASE WHEN COUNT({c}) = 0 THEN 0::DECIMAL(12,2) "
        f"ELSE CAST({half_up_ratio(f'SUM({exact})', f'COUNT({c})', 10)} AS DECIMAL(12,2)) END"
    )


MTTR_MTTA_SQL = f"""
WITH {RUNS_CTE}
SELECT pipeline_name, COUNT(recovery_minutes) AS recoveries, {_mean_sql('recovery_minutes')} AS mttr_minutes,
       COUNT(acknowledgement_minutes) AS acknowledgements, {_mean_sql('acknowledgement_minutes')} AS mtta_minutes
FROM runs GROUP BY pipeline_name
"""

_PENALTY_CTE = f"""
p0 AS (
  SELECT pipeline_name, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS run_date,
         COUNT(*) FILTER (WHERE status = 'FAILED') AS failure_count,
         COALESCE(SUM(retry_count), 0)::BIGINT AS retry_count,
         arg_max({{'d': dur_us, 's': sla_minutes}}, (start_time, run_id)) AS last_run
  FROM runs GROUP BY ALL
),
p AS (
  SELECT pipeline_name, run_date, failure_count, retry_count,
         CAST({half_up_ratio('last_run.d', '60000000')} AS DECIMAL(12,2)) AS runtime_minutes,
         COALESCE(last_run.s, 60.0) AS sla_minutes,
         COALESCE(last_run.d::DOUBLE / 60000000 <= COALESCE(last_run.s, 60.0), TRUE) AS met
  FROM p0
),
ph AS (
  SELECT *, CAST(GREATEST(0, 100 - 10 * failure_count - 5 * retry_count - CASE WHEN met THEN 0 ELSE 20 END)
                 AS INTEGER) AS health_score FROM p
),
jp AS (
  SELECT pipeline_name, run_date, failure_count, retry_count, runtime_minutes, sla_minutes, health_score,
         CASE WHEN health_score >= 90 THEN 'HEALTHY' WHEN health_score >= 75 THEN 'GOOD'
              WHEN health_score >= 60 THEN 'WARNING' ELSE 'CRITICAL' END AS health_category,
         CASE WHEN met THEN 'WITHIN_SLA' ELSE 'SLA_BREACHED' END AS sla_status,
         CASE WHEN retry_count >= 3 THEN 'HIGH' ELSE 'NORMAL' END AS retry_level
  FROM ph
)
"""

JOB_PENALTY_HEALTH_SQL = f"WITH {RUNS_CTE}, {_PENALTY_CTE} SELECT * FROM jp"

PLATFORM_HEALTH_SQL = f"""
WITH {RUNS_CTE}, {_PENALTY_CTE}
SELECT DATE_TRUNC('month', run_date)::DATE AS month, COUNT(*) AS total,
       CAST({half_up_ratio('SUM(health_score)', 'COUNT(*)')} AS DECIMAL(7,2)) AS average_score,
       COUNT(*) FILTER (WHERE health_category = 'HEALTHY') AS healthy,
       COUNT(*) FILTER (WHERE health_category = 'GOOD') AS good,
       COUNT(*) FILTER (WHERE health_category = 'WARNING') AS warning,
       COUNT(*) FILTER (WHERE health_category = 'CRITICAL') AS critical
FROM jp GROUP BY 1
"""

TOP_UNHEALTHY_JOBS_SQL = f"""
WITH {RUNS_CTE}, {_PENALTY_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY health_score, pipeline_name, run_date) AS INTEGER) AS rank,
       pipeline_name, run_date, health_score, health_category
FROM jp ORDER BY health_score, pipeline_name, run_date LIMIT 5
"""

SLA_COMPLIANCE_SQL = f"""
WITH {RUNS_CTE},
m AS (SELECT *, (dur_us IS NOT NULL AND sla_minutes IS NOT NULL AND {_EXACT_MIN} <= sla_minutes) AS met,
             {_DELAY} - CAST(CAST(sla_minutes AS VARCHAR) AS DECIMAL(28,10)) AS delay FROM runs),
a AS (SELECT pipeline_name, COUNT(*) AS total_runs, COUNT(*) FILTER (WHERE NOT met) AS breaches,
             COUNT(*) FILTER (WHERE met) AS met_n,
             SUM(delay) FILTER (WHERE NOT met AND delay IS NOT NULL) AS dsum,
             COUNT(*) FILTER (WHERE NOT met AND delay IS NOT NULL) AS dn
      FROM m GROUP BY pipeline_name),
c AS (SELECT pipeline_name, total_runs, breaches,
             CAST({half_up_ratio('met_n * 100', 'total_runs')} AS DECIMAL(7,2)) AS compliance,
             CASE WHEN dn = 0 THEN 0::DECIMAL(12,2) ELSE CAST({half_up_ratio('dsum', 'dn', 12)} AS DECIMAL(12,2)) END
               AS average_delay
      FROM a)
SELECT *, CASE WHEN compliance >= 99 THEN 'EXCELLENT' WHEN compliance >= 95 THEN 'GOOD'
               WHEN compliance >= 90 THEN 'WARNING' ELSE 'CRITICAL' END AS rating,
       list_filter([CASE WHEN compliance < 95 THEN 'LOW_COMPLIANCE' END,
                    CASE WHEN average_delay > 20 THEN 'HIGH_DELAY' END,
                    CASE WHEN breaches > 10 THEN 'MANY_BREACHES' END], lambda x: x IS NOT NULL) AS issues
FROM c
"""

SLA_DELAY_BUCKETS_SQL = f"""
WITH {RUNS_CTE},
d AS (SELECT CASE WHEN {_DELAY} - CAST(CAST(sla_minutes AS VARCHAR) AS DECIMAL(28,10)) > 0
                  THEN {_DELAY} - CAST(CAST(sla_minutes AS VARCHAR) AS DECIMAL(28,10)) ELSE 0 END AS delay
      FROM runs),
b AS (SELECT CASE WHEN delay <= 15 THEN '0-15' WHEN delay <= 30 THEN '15-30' WHEN delay <= 60 THEN '30-60'
                  ELSE '60+' END AS bucket FROM d),
l AS (SELECT * FROM (VALUES ('0-15'), ('15-30'), ('30-60'), ('60+')) v(bucket))
SELECT l.bucket, COUNT(b.bucket) AS runs FROM l LEFT JOIN b ON l.bucket = b.bucket GROUP BY l.bucket
"""

TOP_SLA_VIOLATORS_SQL = f"""
WITH {RUNS_CTE},
b AS (SELECT run_id, pipeline_name, {_DELAY} - CAST(CAST(sla_minutes AS VARCHAR) AS DECIMAL(28,10)) AS delay
      FROM runs WHERE dur_us IS NOT NULL AND sla_minutes IS NOT NULL AND {_EXACT_MIN} > sla_minutes)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY delay DESC, run_id) AS INTEGER) AS rank, run_id, pipeline_name,
       CAST(ROUND(delay, 2) AS DECIMAL(12,2)) AS delay_minutes
FROM b ORDER BY delay DESC, run_id LIMIT 5
"""

OPERATIONS_DASHBOARD_SQL = f"""
WITH {RUNS_CTE}, {_HEALTH_CTE},
rd AS (SELECT CAST(r.start_time AT TIME ZONE 'UTC' AS DATE) AS day,
              COALESCE(SUM(r.records_read), 0)::BIGINT AS records_read,
              COALESCE(SUM(r.records_written), 0)::BIGINT AS records_written,
              COUNT(*) FILTER (WHERE r.status = 'SUCCESS') AS successful_runs,
              COUNT(*) FILTER (WHERE r.status = 'FAILED') AS failed_runs,
              SUM(h.health_score) AS hs, COUNT(h.health_score) AS hn,
              COUNT(*) FILTER (WHERE r.dur_us IS NOT NULL AND r.sla_minutes IS NOT NULL
                               AND r.dur_us::DOUBLE / 60000000 <= r.sla_minutes) AS met, COUNT(*) AS n
       FROM runs r LEFT JOIN h ON r.run_id = h.run_id GROUP BY 1),
ev AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
              COUNT(DISTINCT entity_id) FILTER (WHERE entity_type = 'INCIDENT' AND status = 'OPEN') AS incidents_opened,
              COUNT(DISTINCT entity_id) FILTER (WHERE entity_type = 'ALERT' AND status = 'NEW') AS alerts_raised
       FROM ops_events WHERE (entity_type = 'INCIDENT' AND status = 'OPEN') OR (entity_type = 'ALERT' AND status = 'NEW')
       GROUP BY 1)
SELECT COALESCE(rd.day, ev.day) AS day,
       COALESCE(rd.records_read, 0)::BIGINT AS records_read, COALESCE(rd.records_written, 0)::BIGINT AS records_written,
       COALESCE(rd.successful_runs, 0)::BIGINT AS successful_runs, COALESCE(rd.failed_runs, 0)::BIGINT AS failed_runs,
       COALESCE(CASE WHEN rd.hn > 0 THEN CAST({half_up_ratio('rd.hs', 'rd.hn', 2)} AS DECIMAL(12,2)) END, 0)
         AS average_health,
       COALESCE(CASE WHEN rd.n > 0 THEN CAST({half_up_ratio('rd.met * 100', 'rd.n')} AS DECIMAL(7,2)) END, 0)
         AS sla_compliance,
       COALESCE(ev.incidents_opened, 0)::BIGINT AS incidents_opened,
       COALESCE(ev.alerts_raised, 0)::BIGINT AS alerts_raised
FROM rd FULL OUTER JOIN ev ON rd.day = ev.day
"""

RUN_REPORT_BY_PERIOD_SQL = f"""
WITH {RUNS_CTE},
r AS (SELECT *, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day,
             (dur_us IS NOT NULL AND sla_minutes IS NOT NULL AND {_EXACT_MIN} <= sla_minutes) AS met FROM runs),
p AS (SELECT *, 'DAILY' AS period_type, day AS period_start FROM r
      UNION ALL SELECT *, 'WEEKLY', DATE_TRUNC('week', day)::DATE FROM r
      UNION ALL SELECT *, 'MONTHLY', DATE_TRUNC('month', day)::DATE FROM r
      UNION ALL SELECT *, 'TOTAL', NULL FROM r)
SELECT period_type, period_start, pipeline_name, COUNT(*) AS total_runs, COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       CAST({half_up_ratio("COUNT(*) FILTER (WHERE status = 'SUCCESS') * 100", 'COUNT(*)')} AS DECIMAL(7,2)) AS availability,
       CAST({half_up_ratio("COUNT(*) FILTER (WHERE met) * 100", 'COUNT(*)')} AS DECIMAL(7,2)) AS sla_compliance,
       {_mean_sql('recovery_minutes')} AS mttr_minutes, {_mean_sql('acknowledgement_minutes')} AS mtta_minutes
FROM p GROUP BY GROUPING SETS ((period_type, period_start, pipeline_name), (period_type, period_start))
"""

SLA_BREACH_ALERTING_SQL = f"""
WITH {RUNS_CTE},
t AS (SELECT run_id, UNNEST(tasks) AS t FROM runs),
ts AS (SELECT run_id, list_sort(list(t.task_name) FILTER (WHERE t.duration_minutes > t.sla_minutes), 'ASC', 'NULLS LAST') AS breached
       FROM t GROUP BY run_id),
b AS (SELECT *, end_time AS raised_at, dur_us - CAST(CAST(sla_minutes AS VARCHAR) AS DECIMAL(28,10)) * 60000000 AS late_us
      FROM runs WHERE {_EXACT_MIN} > sla_minutes)
SELECT b.run_id, b.pipeline_name, 'CRITICAL' AS severity, 'Pipeline SLA Breached' AS title, b.raised_at,
       CAST({half_up_ratio('late_us', '60000000', 10)} AS DECIMAL(18,2)) AS delay_minutes, COALESCE(ts.breached, []::VARCHAR[]) AS breached_tasks,
       CASE WHEN EXISTS (
         SELECT 1 FROM b o WHERE o.run_id <> b.run_id AND o.pipeline_name = b.pipeline_name
           AND ((o.raised_at >= b.raised_at - INTERVAL 20 MINUTE AND o.raised_at < b.raised_at)
                OR (o.raised_at = b.raised_at AND o.run_id < b.run_id))) THEN 'SUPPRESSED' ELSE 'PROCESSED' END AS alert_status
FROM b LEFT JOIN ts USING (run_id)
"""
