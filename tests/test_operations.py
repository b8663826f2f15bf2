import pytest
from pyspark.sql import functions as F

from lakekit.operators.operations import breach_alerts
from lakekit.plans import operations, operations_sql
from lakekit.streaming.sla import watch_sla_breaches
from oracle import assert_same, data_root, duck

CASES = [
    (operations.run_metrics, operations_sql.RUN_METRICS_SQL),
    (operations.metric_series, operations_sql.METRIC_SERIES_SQL),
    (operations.task_sla_status, operations_sql.TASK_SLA_STATUS_SQL),
    (operations.run_sla_report, operations_sql.RUN_SLA_REPORT_SQL),
    (operations.weighted_health, operations_sql.WEIGHTED_HEALTH_SQL),
    (operations.health_trend, operations_sql.HEALTH_TREND_SQL),
    (operations.run_statistics, operations_sql.RUN_STATISTICS_SQL),
    (operations.top_failing_jobs, operations_sql.TOP_FAILING_JOBS_SQL),
    (operations.mttr_mtta, operations_sql.MTTR_MTTA_SQL),
    (operations.job_penalty_health, operations_sql.JOB_PENALTY_HEALTH_SQL),
    (operations.platform_health, operations_sql.PLATFORM_HEALTH_SQL),
    (operations.top_unhealthy_jobs, operations_sql.TOP_UNHEALTHY_JOBS_SQL),
    (operations.sla_compliance, operations_sql.SLA_COMPLIANCE_SQL),
    (operations.sla_delay_buckets, operations_sql.SLA_DELAY_BUCKETS_SQL),
    (operations.top_sla_violators, operations_sql.TOP_SLA_VIOLATORS_SQL),
    (operations.run_report_by_period, operations_sql.RUN_REPORT_BY_PERIOD_SQL),
    (operations.sla_breach_alerting, operations_sql.SLA_BREACH_ALERTING_SQL),
    (operations.operations_dashboard, operations_sql.OPERATIONS_DASHBOARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)


def test_breach_alerts_survive_restarts_and_late_reports(spark, sf001, tmp_path):
    root, work = tmp_path / "tables", str(tmp_path / "work")
    runs = operations.read_table(spark, sf001, "pipeline_runs").withColumn("late", F.crc32("run_id") % 2 == 0)
    folder = str(root / "pipeline_runs.parquet")
    runs.where("late").drop("late").write.mode("append").parquet(folder)
    first = watch_sla_breaches(spark, str(root), work).count()
    assert watch_sla_breaches(spark, str(root), work).count() == first > 0
    runs.where("NOT late").drop("late").write.mode("append").parquet(folder)
    alerts = watch_sla_breaches(spark, str(root), work)
    assert_same(alerts, duck(sf001), operations_sql.SLA_BREACH_ALERTING_SQL)
    processed = alerts.where("alert_status = 'PROCESSED'").count()
    assert processed > 0
    assert spark.read.parquet(f"{work}/outbox").count() == 3 * processed
    assert spark.read.parquet(f"{work}/incidents").count() == processed


def test_suppressed_breaches_suppress_later_ones(spark):
    # Minutes after midnight at which runs end, per pipeline.
    ends = {"a": [0, 20, 40, 61, 61], "b": [10, 31]}
    rows = [(f"{name}{i}", name, minute, 30.0, 10.0) for name, minutes in ends.items() for i, minute in enumerate(minutes)]
    runs = spark.createDataFrame(rows, "run_id string, pipeline_name string, minute int, duration double, sla_minutes double").selectExpr(
        "run_id", "pipeline_name", "timestamp'2026-01-01' + make_dt_interval(0, 0, minute) AS end_time", "cast(duration AS decimal(28,10)) AS duration_exact",
        "sla_minutes", "cast(NULL AS array<struct<task_name: string, sla_minutes: double, duration_minutes: double, status: string>>) AS tasks",
    )
    alerts = {r.run_id: (r.alert_status, float(r.delay_minutes), r.breached_tasks) for r in breach_alerts(runs).collect()}
    assert {run for run, (status, *_) in alerts.items() if status == "SUPPRESSED"} == {"a1", "a2", "a4"}
    assert set(map(str, (a[1:] for a in alerts.values()))) == {"(20.0, [])"}
