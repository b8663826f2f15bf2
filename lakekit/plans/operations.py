"""Operational reports over the pipeline run history and lifecycle events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.operators import operations as ops
from lakekit.session import fresh_work_dir
from lakekit.sources.tables import read_table
from lakekit.streaming.sla import watch_sla_breaches


def runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run with normalized status and exact durations."""
    return ops.clean_runs(read_table(spark, root, "pipeline_runs"))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_metrics(runs(spark, root))


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.metric_series(runs(spark, root))


def task_sla_status(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_sla(runs(spark, root))


def run_sla_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_sla(runs(spark, root))


def weighted_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.weighted_health(runs(spark, root))


def health_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.health_trend(weighted_health(spark, root))


def run_statistics(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_statistics(runs(spark, root))


def top_failing_jobs(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_failed_pipelines(runs(spark, root))


def mttr_mtta(spark: SparkSession, root: str) -> DataFrame:
    return ops.mttr_mtta(runs(spark, root))


def job_penalty_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.penalty_health(runs(spark, root))


def platform_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.platform_health(job_penalty_health(spark, root))


def top_unhealthy_jobs(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_unhealthy(job_penalty_health(spark, root), 5)


def sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    return ops.sla_compliance(runs(spark, root))


def sla_delay_buckets(spark: SparkSession, root: str) -> DataFrame:
    return ops.sla_delay_buckets(runs(spark, root))


def top_sla_violators(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_sla_violators(runs(spark, root), 5)


def operations_dashboard(spark: SparkSession, root: str) -> DataFrame:
    r = runs(spark, root)
    return ops.operations_kpis(r, ops.weighted_health(r), read_table(spark, root, "ops_events"))


def run_report_by_period(spark: SparkSession, root: str) -> DataFrame:
    return ops.report_by_period(runs(spark, root))


def sla_breach_alerting(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for all runs that missed their SLA, as written by watching the run reports."""
    return watch_sla_breaches(spark, root, fresh_work_dir(spark, "sla_breaches"))
