"""Alert and incident reports from the lifecycle event log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators import alerts as ops
from lakekit.plans.operations import runs
from lakekit.session import fresh_work_dir
from lakekit.sources.tables import read_table
from lakekit.streaming.alerts import stream_alert_dedupe

ESCALATION_AS_OF = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)


def events(spark: SparkSession, root: str) -> DataFrame:
    return ops.unique_events(read_table(spark, root, "ops_events"))


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return ops.entity_first_events(events(spark, root), "ALERT")


def alert_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_dedupe(alerts(spark, root))


def alert_stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Alerts surviving a 20-minute repeat window, computed by draining the event stream."""
    return stream_alert_dedupe(spark, root, fresh_work_dir(spark, "alert_stream"), 20)


def alert_routing(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_routing(alerts(spark, root))


def alert_state(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_state(events(spark, root))


def alert_statistics(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_statistics(alert_state(spark, root))


def incident_state_full(spark: SparkSession, root: str) -> DataFrame:
    return ops.incident_state(events(spark, root))


def incident_state(spark: SparkSession, root: str) -> DataFrame:
    return incident_state_full(spark, root).select(*ops.INCIDENT_STATE_COLUMNS)


def ops_archive_split(spark: SparkSession, root: str) -> DataFrame:
    return ops.archive_split(alert_state(spark, root), incident_state(spark, root))


def incident_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ops.incident_duplicates(incident_state_full(spark, root))


def incident_escalation(spark: SparkSession, root: str) -> DataFrame:
    return ops.incident_escalation(incident_state(spark, root), ESCALATION_AS_OF)


def escalation_statistics(spark: SparkSession, root: str) -> DataFrame:
    return ops.escalation_statistics(incident_escalation(spark, root))


def incident_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.incident_distribution(incident_state(spark, root))


def incident_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.incident_summary(incident_state(spark, root))


def top_recurring_incidents(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_recurring_incidents(incident_state(spark, root), 5)


def root_cause_report(spark: SparkSession, root: str) -> DataFrame:
    """Issue, detecting alert, failed run, cause, impact and resolution of every incident."""
    failed = runs(spark, root).where(F.col("status") == "FAILED")
    return ops.root_causes(incident_state(spark, root), alert_state(spark, root), failed, events(spark, root))
