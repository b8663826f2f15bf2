"""Streaming bronze ingestion of the nightly store sales files.

New landing rows are drained once (``availableNow``).  Each micro-batch is
persisted once, then split: rows whose raw text did not parse go to
quarantine with their rescued text, the rest to bronze with ingestion
metadata and a row hash, and one audit row records the counts of both writes.
Every output is written to a folder named by the batch id and overwritten on
replay, so a retried batch writes nothing twice and a restart from the
checkpoint adds no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import record_hash, utc_date
from lakekit.sources.files import counted_overwrite
from lakekit.streaming.files import batch_folder, drain, stream_table

# The seven business columns of a sale, hashed in this order.
HASHED_COLUMNS = ["sale_id", "store_id", "customer_id", "product_id", "sale_date", "quantity", "price"]
RAW_COLUMNS = HASHED_COLUMNS + ["source_file", "ingested_at"]


def bronze_rows(batch: DataFrame, pipeline: str, layer: str = "Bronze") -> DataFrame:
    return batch.where(F.col("rescued_data").isNull()).select(
        *RAW_COLUMNS,
        utc_date("ingested_at").alias("ingestion_date"),
        F.lit(pipeline).alias("pipeline_name"),
        F.lit(layer).alias("layer_name"),
        record_hash(HASHED_COLUMNS).alias("record_hash"),
    )


def quarantine_rows(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("rescued_data").isNotNull()).select(
        "rescued_data", "source_file", "ingested_at", F.lit("MALFORMED_RECORD").alias("quarantine_reason")
    )


def stream_bronze_split(spark: SparkSession, root: str, work_dir: str, pipeline: str,
                        stream: DataFrame | None = None) -> dict[str, str]:
    """Drain new landing rows into bronze, quarantine and audit folders.

    ``stream`` defaults to the store_sales table of ``root``; a stream of CSV
    landing files (``streaming.files.stream_csv_landing``) works the same way.
    """
    paths = {name: os.path.join(work_dir, name) for name in ("bronze", "quarantine", "audit")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            written = counted_overwrite(bronze_rows(batch, pipeline), batch_folder(paths["bronze"], batch_id))
            quarantined = counted_overwrite(quarantine_rows(batch), batch_folder(paths["quarantine"], batch_id))
            counts = {"rows_read": written + quarantined, "rows_written": written, "rows_quarantined": quarantined}
            audit = spark.range(0, 1, numPartitions=1).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(pipeline).alias("pipeline_name"),
                *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()],
            )
            audit.write.mode("overwrite").parquet(batch_folder(paths["audit"], batch_id))
        finally:
            batch.unpersist()

    source = stream if stream is not None else stream_table(spark, root, "store_sales")
    drain(source, os.path.join(work_dir, "checkpoint"), handle)
    return paths
