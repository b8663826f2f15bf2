"""Alerts for runs that miss their SLA, raised while the monitor reports runs.

Each micro-batch keeps one report per run under its batch id.  The alert table is built
from all kept reports, so neither the order in which runs arrive nor a restart changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.dedupe import pick_one_per_key
from lakekit.operators.operations import breach_alerts, clean_runs
from lakekit.sources.tables import schema_of
from lakekit.streaming.files import batch_folder, drain, stream_table

CHANNELS = ("email", "slack", "teams")


def watch_sla_breaches(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Take in newly reported runs and write the alerts, the outbox and the incidents.

    Every alert that is not suppressed is queued once per channel and opens one incident;
    nothing is sent.  Returns the alert table.
    """
    reports = f"{work}/run_reports"

    def keep(batch: DataFrame, batch_id: int) -> None:
        pick_one_per_key(batch, ["run_id"]).write.mode("overwrite").parquet(batch_folder(reports, batch_id))

    drain(stream_table(spark, root, "pipeline_runs"), f"{work}/checkpoint", keep)
    runs = clean_runs(spark.read.schema(schema_of("pipeline_runs")).option("recursiveFileLookup", True).parquet(reports))
    breach_alerts(runs).write.mode("overwrite").parquet(f"{work}/alerts")
    alerts = spark.read.parquet(f"{work}/alerts")
    processed = alerts.where("alert_status = 'PROCESSED'")
    processed.select(
        F.col("run_id").alias("alert_id"), "severity", F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"), F.lit("QUEUED").alias("status")
    ).write.mode("overwrite").parquet(f"{work}/outbox")
    processed.select(
        F.concat(F.lit("INC-"), "run_id").alias("incident_id"), F.col("run_id").alias("alert_id"), "pipeline_name", "title", "severity",
        F.lit("OPEN").alias("status"), F.col("raised_at").alias("opened_at"),
    ).write.mode("overwrite").parquet(f"{work}/incidents")
    return alerts
