"""Streaming alert deduplication over lifecycle events, exact under late arrival.

Each micro-batch reduces its events to one "first event" per alert and writes
that partial result under its batch id.  Reading the state merges partial
results with the same struct minimum, so an alert whose events arrive in
several batches, hours late, still gets its true first event.  Deduplication
then runs over the merged alerts.  The state grows with the number of alerts,
not with the number of events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.alerts import alert_window_dedupe
from lakekit.sources.folders import exists
from lakekit.streaming.files import batch_folder, drain, stream_table

FIRST_EVENT_SCHEMA = (
    "entity_id string, first struct<event_time: timestamp, event_id: bigint, pipeline_name: string, "
    "severity: string, title: string, message: string>"
)


def _first_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("entity_type") == "ALERT").groupBy("entity_id").agg(
        F.min(F.struct("event_time", "event_id", "pipeline_name", "severity", "title", "message")).alias("first")
    )


def stream_alert_first_events(spark: SparkSession, root: str, state_dir: str, checkpoint: str) -> None:
    """Drain new event files into per-batch partial first-event tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _first_events(batch).write.mode("overwrite").parquet(batch_folder(state_dir, batch_id))

    drain(stream_table(spark, root, "ops_events"), checkpoint, handle)


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Alerts from the merged partial states: attributes of each alert's first event."""
    if not exists(spark, state_dir):
        parts = spark.createDataFrame([], FIRST_EVENT_SCHEMA)
    else:
        parts = spark.read.schema(FIRST_EVENT_SCHEMA).parquet(state_dir)
    merged = parts.groupBy("entity_id").agg(F.min("first").alias("first"))
    return merged.select(
        "entity_id",
        F.col("first.pipeline_name").alias("pipeline_name"),
        F.col("first.severity").alias("severity"),
        F.col("first.title").alias("title"),
        F.col("first.message").alias("message"),
        F.col("first.event_time").alias("created_time"),
    )


def stream_alert_dedupe(spark: SparkSession, root: str, work_dir: str, window_minutes: int = 20) -> DataFrame:
    """Alerts kept after dropping repeats of the same key within ``window_minutes``."""
    state_dir = os.path.join(work_dir, "alert_first_events")
    stream_alert_first_events(spark, root, state_dir, os.path.join(work_dir, "checkpoint"))
    return alert_window_dedupe(read_alerts(spark, state_dir), window_minutes)
